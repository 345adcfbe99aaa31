"""Tests for PII detection and redaction. All names, numbers and addresses are synthetic."""

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.llm import crf, pii, queries
from tallyhouse.llm.pii_patterns import find_pattern_spans
from tests.compare import rows
from tests.llm import brute_force

TEXT_FRAGMENTS = [
    "a",
    "é",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "_",
    "1",
    "255",
    "256",
    "1.2",
    "4111",
    "b.c",
    "\n",
]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_pattern_spans_match_brute_force(text):
    assert find_pattern_spans(text) == brute_force.find_pii_matches(text)


def test_long_runs_are_searched_in_linear_time():
    text = "a" * 300_000 + " " + "1" * 300_000 + ".1.1.1 x@y.z"
    assert find_pattern_spans(text) == [("email", len(text) - 5, len(text))]


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 5, 2, 5])
    scores = rng.normal(size=(3, lengths.sum()))
    transitions = rng.normal(size=(3, 3))
    expected_tags = []
    expected_marginals = np.zeros_like(scores)
    for tokens in np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1]):
        paths = list(itertools.product(range(3), repeat=len(tokens)))
        weights = np.exp(
            [
                scores[p, tokens].sum() + transitions[(0, *p[:-1]), p].sum()
                for p in paths
            ]
        )
        expected_tags += paths[weights.argmax()]
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            expected_marginals[path, tokens] += probability

    chains = crf.Chains.of(lengths)
    marginals, _ = crf.compute_marginals(chains, scores[:, chains.tokens], transitions)
    assert marginals == pytest.approx(expected_marginals[:, chains.tokens])
    assert (
        crf.viterbi(chains, scores[:, chains.tokens], transitions).tolist()
        == expected_tags
    )


def test_tagger_detects_unseen_pii_and_ignores_other_text(table, documents, rng, words):
    def make_example(index):
        first, last = (word.capitalize() for word in words(2))
        title, value, kind = [
            ("Dr. ", f"{first} {last}", "name"),
            ("", f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}", "phone"),
            (
                "",
                f"{rng.randint(100, 999)}-00-{rng.randint(1000, 9999)}",
                "national_id",
            ),
            ("", f"{first} {last} {rng.randint(1, 2030)}", None),
        ][index % 4]
        prefix = " ".join(["Été🍕", *words(rng.randint(0, 6)), title])
        text = (
            prefix
            + value
            + rng.choice([" ", ", ", ".\n"])
            + " ".join(words(rng.randint(0, 6)))
        )
        return text, [(kind, len(prefix), len(prefix + value))] if kind else []

    tagger = pii.train_tagger(
        table(f"text string, spans {pii.SPANS_SCHEMA}", map(make_example, range(400)))
    )
    held_out = [make_example(index) for index in range(200)]
    docs = documents({n: text for n, (text, _) in enumerate(held_out)})
    result = pii.find_pii(docs, tagger)
    is_correct = [
        list(map(tuple, row.spans)) == held_out[row.doc_id][1]
        for row in result.collect()
    ]
    assert sum(is_correct) >= 0.98 * len(held_out)


def test_report_includes_every_pattern_match(table, documents, sample):
    docs = sample | {
        -1: "é +1 4111 1111 1111 1111, a@b.c_d@e.f 1.2.3.4.5 300.1.2.3.4",
        -2: None,
    }
    docs[-3] = "🍕 4111-1111-1111-1111 or +1.20.30.40.50"
    labelled = [("see 1.2.3.4 now", [("host", 0, 15), (None, 0, 1)]), (None, None)]
    tagger = pii.train_tagger(table(f"text string, spans {pii.SPANS_SCHEMA}", labelled))
    report = queries.build_pii_report(documents(docs), tagger).collect()
    assert len(report) == len(docs)
    for row in report:
        matches = brute_force.find_pii_matches(docs[row.doc_id])
        expected_spans = [":".join(map(str, match)) for match in matches]
        kinds = [kind for kind, _, _ in matches]
        assert row[1:5] == tuple(map(kinds.count, ["email", "ip", "card", "phone"]))
        assert row.base_sha256 == brute_force.sha256(",".join(expected_spans))
        assert row.spans.split(",")[: len(expected_spans)] == expected_spans


def test_redaction(table):
    spans = [("b", 6, 8), ("a", 2, 4), ("c", 7, 9)]
    tagged_df = table(
        f"text string, spans {pii.SPANS_SCHEMA}", [("é123456789", spans), ("clean", [])]
    )
    assert rows(tagged_df.select(pii.redact(col("text"), col("spans")))) == [
        ("clean",),
        ("é1[a]45[b]9",),
    ]
