"""Tests for quality rules that filter lines, then documents. The junk lines are synthetic."""

import re

from tallyhouse.llm import queries
from tallyhouse.llm.quality_rules import apply_quality_rules
from tallyhouse.sources.tables import load_table
from tests.compare import assert_same_rows
from tests.llm import brute_force

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_text_metrics_match_brute_force(documents, rng, sample):
    parts = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "é🍕",
        "#",
        "\t",
        "\r\n",
        "\x0b",
        "\xa0",
        "\x1c",
        " \n",
    ]
    docs = {
        -n: "".join(rng.choices(parts[: rng.randint(1, 12)], k=n % 60))
        for n in range(1, 300)
    }
    docs |= sample | {-999: None}
    actual = (
        apply_quality_rules(documents(docs)).select("doc_id", *METRIC_COLUMNS).collect()
    )
    assert_same_rows(
        actual,
        [(n, *brute_force.compute_text_metrics(text)) for n, text in docs.items()],
    )


def test_removes_failing_lines_and_rejects_mostly_junk_documents(documents, prose):
    junk = [
        "Home | News | About us",
        "Read more »",
        "This site uses cookies.",
        "no full stop",
    ]
    junk.append("BUY!!! NOW!!! $$$.")
    first = prose(40)
    last = f"“{prose(20)}” 終わり。"
    docs = {
        1: "\n".join([first, *junk, "", last]),
        2: "\n".join([prose(8), *junk]),
        3: prose(9),
    }
    valid, mostly_junk, short = sorted(apply_quality_rules(documents(docs)).collect())
    assert valid.kept and valid.text == f"{first}\n\n{last}"
    removed_counts = (
        valid.n_navigation_lines,
        valid.n_boilerplate_lines,
        valid.n_punctuation_lines,
    )
    assert removed_counts == (2, 1, 2)
    assert (
        not mostly_junk.kept and not mostly_junk.base_failed and mostly_junk.lost > 0.5
    )
    assert not short.kept and short.base_failed and short.lost == 0


def test_filter_decisions_match_labels(spark, medium_dir):
    labels = load_table(spark, medium_dir, "labels")
    labelled_rows = (
        queries.quality_verdicts(spark, medium_dir).join(labels, "doc_id").collect()
    )
    passed_base_rules = [row for row in labelled_rows if not row.base_failed]
    assert sum(row.kept == row.quality for row in passed_base_rules) >= 0.99 * len(
        passed_base_rules
    )


def test_query_plan_has_no_python_udfs_or_shuffles(spark, small_dir, capsys):
    queries.quality_verdicts(spark, small_dir).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
