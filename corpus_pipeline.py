"""Five-stage pipeline that turns raw documents into a training sequence layout.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last returns documents with the same columns as its input.

The first stage filters out null and empty texts, and an empty input produces an empty output. From
the second stage on, rows with a null id are dropped and rows are deduplicated by id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tallyhouse.llm.corpus import (
    materialize_and_join,
    to_unique_documents,
    restore_columns,
)
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.jaccard_join import similarity_groups
from tallyhouse.llm.line_dedup import drop_recurring_lines
from tallyhouse.llm.quality_rules import apply_quality_rules
from tallyhouse.llm.queries import build_sequence_layout
from tallyhouse.sources.tables import load_table
from tallyhouse.sources.workspace import new_scratch_path, temporary_results


def keep_sound_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove the lines that fail the quality rules, and the documents that the rules reject."""
    return restore_columns(
        apply_quality_rules(docs).filter("kept"), docs.columns, rewritten=True
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep recurring lines only in their first document, and drop documents this leaves blank."""
    cleaned_df = drop_recurring_lines(docs, keep_first=True)
    became_blank = (col("n_dropped") > 0) & ~col("text").rlike(r"\S")
    return restore_columns(
        cleaned_df.filter(~became_blank), docs.columns, rewritten=True
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document of each connected component at Jaccard similarity >= 0.8."""
    components_df = similarity_groups(docs, shingle_words=5, threshold=0.8)
    return _exclude_documents(
        docs, components_df.filter(col("doc_id") != col("component_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain ten consecutive words from a benchmark item."""
    contamination_df = find_contamination(docs, load_table(spark, sf_dir, "benchmark"))
    return _exclude_documents(docs, contamination_df.filter(size("spans") > 0))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the resulting pieces into training sequences."""
    return build_sequence_layout(docs)


STAGES = [
    ("quality_rules", keep_sound_documents),
    ("line_dedup", drop_boilerplate),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = new_scratch_path(spark, name)
        with temporary_results():
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    remaining_df = materialize_and_join(
        to_unique_documents(docs), excluded_df.select("doc_id"), "doc_id", "left_anti"
    )
    return restore_columns(remaining_df, docs.columns)
