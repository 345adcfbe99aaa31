"""Tests for line-level deduplication. All footers and names are synthetic."""

import re

import pytest

from tallyhouse.llm.corpus import restore_columns
from tallyhouse.llm.line_dedup import drop_recurring_lines, find_recurring_lines
from tallyhouse.sources.tables import load_table
from tests.compare import rows


@pytest.fixture
def bodies(prose):
    """Build texts that line deduplication must preserve.

    They cover common prefixes, a rare footer, lines repeated within a document and exact
    duplicate documents.
    """
    texts = {n: f"One of the {prose(9)}\n\nIt was a {prose(2)}" for n in range(30)}
    texts |= {n: f"{prose(8)}\nOnly four texts say {n}." for n in range(30, 34)}
    return (
        texts | dict.fromkeys(range(40, 50), prose(10)) | {50: "Again and again.\n" * 9}
    )


@pytest.fixture
def pages(bodies):
    names = ["ann", "bo", "cy", "di", "ed"]
    towns = ["Alton", "Brill", "Cray", "Dent", "Eyam", "Ford"]
    footers = {
        n: f"\nPosted in forum by {names[n % 5]} from {towns[n % 6]} on 2024-01-{n + 1} at noon"
        f"\n  {n} people   liked this"
        for n in range(30)
    }
    pages = {n: body + footers.get(n, "") for n, body in bodies.items()}
    return pages | {99: pages[0]}


def test_variable_fields_become_wildcards_even_if_values_repeat(documents, pages):
    template_counts = (
        find_recurring_lines(documents(pages)).groupBy("line_no", "template").count()
    )
    assert rows(template_counts) == [
        (3, "Posted in forum by <*> from <*> on <*> at noon", 31),
        (4, "<*> people liked this", 31),
    ]


@pytest.mark.parametrize("keep_first", [False, True])
def test_only_recurring_templates_are_dropped(documents, bodies, pages, keep_first):
    cleaned = drop_recurring_lines(documents(pages), keep_first=keep_first).collect()
    expected_first = (pages if keep_first else bodies)[0]
    assert {row.doc_id: row.text for row in cleaned} == bodies | {
        0: expected_first,
        99: expected_first,
    }
    assert sum(row.n_dropped for row in cleaned) == (58 if keep_first else 62)


@pytest.mark.parametrize("keep_first", [False, True])
def test_drops_exact_and_long_lines_shared_by_two_or_more_documents(
    documents, prose, keep_first
):
    passage, long_prefix = prose(60), prose(20)
    shared_lines = [passage] * 2 + [
        f"{long_prefix} 2024-01-01",
        f"{long_prefix} 2025-02-02",
    ]
    shared_lines += ["Only four texts say this."] * 4
    unique_texts = {n: prose(40) for n in range(len(shared_lines))}
    docs = {n: f"{unique_texts[n]}\n{line}" for n, line in enumerate(shared_lines)}
    cleaned = drop_recurring_lines(documents(docs), keep_first=keep_first).collect()
    first_occurrences = {n: docs[n] for n in (0, 2, 4) if keep_first}
    assert {row.doc_id: row.text for row in cleaned} == unique_texts | first_occurrences


def test_drops_mostly_variable_lines_only_on_exact_match(documents, prose):
    unique_texts = {
        n: f"{prose(9)}\nhttps://example.com/{n}\n{n} {n + 1} total" for n in range(6)
    }
    footer = "\nhttps://example.com/terms\nCopyright 2019-2024 https://example.com"
    cleaned = drop_recurring_lines(
        documents({n: text + footer for n, text in unique_texts.items()})
    )
    assert dict(cleaned.select("doc_id", "text").collect()) == unique_texts


def test_large_corpus_plan_shuffles_text_only_once(
    spark, small_dir, as_if_huge, capsys
):
    docs = load_table(spark, small_dir, "documents")
    restore_columns(drop_recurring_lines(docs), docs.columns, rewritten=True).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    exchanges = re.findall(r"^\(\d+\) Exchange\nInput.*", plan, re.MULTILINE)
    assert "".join(exchanges).count("text#") == 1
    (record_fields,) = re.findall(r"struct\((.*)\) AS record#", plan)
    assert "source#" in record_fields and "text#" not in record_fields
