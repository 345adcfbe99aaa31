"""Score document quality with a byte-level neural network trained on labelled documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from tallyhouse.llm.batches import Texts, map_batches
from tallyhouse.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    chunk_counts,
    extract_chunks,
)
from tallyhouse.llm.corpus import (
    bounded_sample,
    to_unique_documents,
    to_document_rows,
    select_with_record,
)
from tallyhouse.llm.hashing import ranges
from tallyhouse.sources.workspace import materialize


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_documents: int = 8_000,
    max_chunks: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network on the documents whose ``label_column`` in ``labels`` is 0 or 1.

    Training uses a bounded sample, at most 25 MB by default: up to ``max_documents`` documents
    sampled by id hash, with up to ``max_chunks`` evenly spaced chunks from each.

    Null and non-binary labels are ignored, and multiple labels for a document are averaged.
    Documents are deduplicated by id, and those without one are dropped. With no labelled documents,
    the network scores every text 0.5.
    """
    texts_df = to_unique_documents(docs).select("doc_id", "text")
    labels_df = select_with_record(labels, "doc_id", label_column).toDF(
        "doc_id", "mark", "record"
    )
    labels_df = labels_df.withColumn("mark", col("mark").try_cast("double")).filter(
        "mark IN (0, 1)"
    )
    labels_df = labels_df.groupBy("doc_id").agg(avg("mark").alias("mark"))
    labels_df = materialize(
        labels_df.join(texts_df.select("doc_id"), "doc_id", "left_semi"), "labels"
    )
    sampled_labels_df = bounded_sample(
        labels_df, xxhash64("doc_id", lit(seed)), max_documents
    )

    def sample_chunks(batch: pa.RecordBatch):
        texts = Texts.of(batch["text"])
        available = chunk_counts(texts)
        counts = np.minimum(available, max_chunks)
        chunk_indices = (
            (ranges(0, counts) + 0.5) * np.repeat(available / counts, counts)
        ).astype(int)
        doc_chunks = np.split(
            extract_chunks(texts, counts, chunk_indices, CHUNK_BYTES),
            np.cumsum(counts)[:-1],
        )
        yield batch["doc_id"], batch["mark"], counts, [
            chunks.tobytes() for chunks in doc_chunks
        ]

    schema = "doc_id long, mark double, count long, chunks binary"
    sample = map_batches(
        texts_df.join(broadcast(sampled_labels_df), "doc_id"), sample_chunks, schema
    )
    sample = sample.toArrow().sort_by("doc_id")

    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng, filters=32, units=32)
    if len(sample):
        chunks = np.frombuffer(b"".join(sample["chunks"].to_pylist()), np.uint8)
        counts = sample["count"].to_numpy()
        targets = sample["mark"].to_numpy()
        network.fit(rng, chunks.reshape(-1, CHUNK_BYTES), counts, targets, steps)
    return network


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability of label 1 given only its text.

    Null text is scored as empty text (one chunk of padding), and empty input returns no rows.
    Every row is scored, including duplicates and rows without an id. Other columns are ignored.
    """

    def score_batch(batch: pa.RecordBatch):
        yield batch["doc_id"], network.probabilities(Texts.of(batch["text"]))

    return map_batches(
        to_document_rows(docs).select("doc_id", "text"),
        score_batch,
        "doc_id long, score double",
    )
