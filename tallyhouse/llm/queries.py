"""Predefined corpus jobs. Each takes a session and a data directory and processes all documents."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.jaccard_join import similarity_groups
from tallyhouse.llm.language_model import score_documents, train_language_model
from tallyhouse.llm.line_dedup import drop_recurring_lines
from tallyhouse.llm.packing import pack_pieces
from tallyhouse.llm.pii import Tagger, find_pii
from tallyhouse.llm.pii_patterns import PATTERN_KINDS
from tallyhouse.llm.quality_classifier import score_quality, train_classifier
from tallyhouse.llm.quality_rules import apply_quality_rules
from tallyhouse.llm.spans import total_span_length
from tallyhouse.llm.substring_dedup import remove_repeated_substrings
from tallyhouse.llm.tokenizing import tokenize
from tallyhouse.sources.tables import load_table

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_sequence_layout(_load_documents(spark, data_dir))


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with a checksum.

    The tokenizer is loaded from a local directory, which defaults to ``$TOKENIZER_DIR``.
    """
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).absolute()
    pieces_df = tokenize(docs, f"file://{path}", SEQUENCE_TOKENS, end_id=0)
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def build_pii_report(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return each document's pattern match counts, a digest of those matches, and all PII spans."""

    def count_matches(kind: str) -> Column:
        matches = F.filter("pattern_spans", lambda span: span.kind == kind)
        return size(matches).cast("long").alias(f"n_{kind}")

    def format_spans(column: str) -> Column:
        formatted = transform(
            column, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return find_pii(docs, tagger).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        sha2(format_spans("pattern_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes.

    Returns each document's removal counts and a digest of its remaining text.
    """
    return remove_repeated_substrings(
        _load_documents(spark, data_dir), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        total_span_length("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively by Jaccard similarity >= 0.85 on four-word shingles."""
    return similarity_groups(
        _load_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules measure in each document, and whether they keep it."""
    input_metrics = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    cleaning_metrics = [
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost",
    ]
    quality_df = apply_quality_rules(_load_documents(spark, data_dir))
    return quality_df.select(
        "doc_id", *input_metrics, "base_failed", "kept", *cleaning_metrics
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    return drop_recurring_lines(_load_documents(spark, data_dir)).drop("record")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated words and matching benchmark items by 10-gram overlap."""
    benchmark_df = load_table(spark, data_dir, "benchmark")
    return find_contamination(
        _load_documents(spark, data_dir), benchmark_df, window_words=10
    ).select(
        "doc_id",
        "n_words",
        total_span_length("spans").alias("n_hit"),
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 3/4 of the labels."""
    docs = _load_documents(spark, data_dir)
    held_out = _is_held_out(folds=4)
    network = train_classifier(
        docs, load_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.7).cast("int").alias("predicted")
    scores_df = score_quality(docs, network)
    return scores_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 6/7 of the corpus."""
    docs = _load_documents(spark, data_dir)
    held_out = _is_held_out(folds=7)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.smoothing.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents")


def _is_held_out(folds: int) -> Column:
    """Return whether a document is in the fold held out from training."""
    return crc32(col("doc_id").cast("string")) % folds == 2
