"""Test every operator and pipeline stage on nulls, duplicates, conflicting columns and empty tables."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import corpus_pipeline
from tallyhouse.llm import pii, queries
from tallyhouse.llm.corpus import to_unique_documents, restore_columns
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.jaccard_join import similarity_groups
from tallyhouse.llm.language_model import score_documents, train_language_model
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.line_dedup import drop_recurring_lines
from tallyhouse.llm.quality_classifier import score_quality, train_classifier
from tallyhouse.llm.quality_rules import apply_quality_rules
from tallyhouse.llm.substring_dedup import remove_repeated_substrings
from tests.compare import rows

SENTENCE = "These twelve plain words were made up for this very small test."
LONG = " ".join(f"word{n}" for n in range(40_000)) + "."
EDGE_CASE_ROWS = [
    (None, SENTENCE),
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, SENTENCE),
    (4, SENTENCE),
]
EDGE_CASE_ROWS += [(5, "Lesser."), (5, LONG), (-6, "é🍕\0")]
CONFLICTING_COLUMNS = [
    "TEXT",
    "record",
    "c0",
    "words",
    "kept",
    "spans",
    "score",
    "length",
    "a.b",
    "score",
]


def items(docs):
    return docs.sparkSession.sql("SELECT 1 AS item_id, 'word7 word8' AS text")


def make_null_spans_df(docs):
    return docs.sparkSession.sql(
        f"SELECT 'text' AS text, CAST(NULL AS {pii.SPANS_SCHEMA}) AS spans"
    )


def make_labels_df(docs):
    return docs.sparkSession.sql(
        "VALUES (4, 1), (4, 1), (1, 0), (2, NULL), (NULL, 1)"
    ).toDF("doc_id", "quality")


PER_ROW_OPERATORS = {
    "quality rules": apply_quality_rules,
    "personal data": lambda docs: pii.find_pii(
        docs, pii.train_tagger(make_null_spans_df(docs))
    ),
    "classifier": lambda docs: score_quality(
        docs, train_classifier(docs, make_labels_df(docs), steps=3)
    ),
}
PER_DOCUMENT_OPERATORS = {
    "packing": lambda docs: queries.build_sequence_layout(docs).filter("piece = 0"),
    "substrings": remove_repeated_substrings,
    "similarity": similarity_groups,
    "licences": scan_licenses,
    "lines": drop_recurring_lines,
    "contamination": lambda docs: find_contamination(docs, items(docs)),
    "language model": lambda docs: score_documents(docs, train_language_model(docs)),
}


@pytest.fixture(scope="module")
def build(table):
    def make_docs_with_conflicting_columns(data):
        docs = table("doc_id int, text string", data).withColumn(
            "path", lit(None).cast("string")
        )
        return docs.select(
            "*", *[lit(n).alias(name) for n, name in enumerate(CONFLICTING_COLUMNS)]
        )

    return make_docs_with_conflicting_columns


def ids(df):
    return [doc_id for doc_id, _ in rows(df.select("doc_id", F.hash("*")))]


@pytest.mark.parametrize("name", PER_ROW_OPERATORS)
def test_per_row_operators_preserve_all_rows(build, name):
    assert ids(PER_ROW_OPERATORS[name](build(EDGE_CASE_ROWS))) == [
        None,
        -6,
        1,
        2,
        3,
        4,
        4,
        5,
        5,
    ]


@pytest.mark.parametrize("name", PER_DOCUMENT_OPERATORS)
def test_per_document_operators_return_one_row_per_id(build, name):
    assert ids(PER_DOCUMENT_OPERATORS[name](build(EDGE_CASE_ROWS))) == [
        -6,
        1,
        2,
        3,
        4,
        5,
    ]


@pytest.mark.parametrize("name", [*PER_ROW_OPERATORS, *PER_DOCUMENT_OPERATORS])
def test_empty_input_returns_no_rows(build, name):
    assert ids((PER_ROW_OPERATORS | PER_DOCUMENT_OPERATORS)[name](build([]))) == []


def test_deduplication_keeps_max_text_per_id(build):
    docs = build(EDGE_CASE_ROWS)
    restored = restore_columns(to_unique_documents(docs), docs.columns)
    assert restored.dtypes == docs.dtypes
    assert {row[0]: row[1] for row in restored.collect()} == dict(EDGE_CASE_ROWS[1:])


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.keep_sound_documents, [None, 4, 4, 5]),
        (corpus_pipeline.drop_boilerplate, [-6, 1, 2, 3, 4, 5]),
        (corpus_pipeline.drop_near_duplicates, [-6, 1, 2, 3, 4, 5]),
        (corpus_pipeline.drop_contaminated, [-6, 1, 2, 3, 4, 5]),
    ],
)
def test_stage_preserves_input_columns(spark, build, small_dir, stage, kept):
    docs = build(EDGE_CASE_ROWS)
    result = stage(spark, docs, small_dir)
    assert result.dtypes == docs.dtypes
    actual = rows(result)
    assert [row[0] for row in actual] == kept
    assert {row[3:] for row in actual} == {tuple(range(len(CONFLICTING_COLUMNS)))}
