"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.queries import SEQUENCE_TOKENS, TOKENIZER_FILE
from tests.compare import assert_same_rows, rows
from tests.llm import brute_force


def test_pipeline_applies_every_stage(spark, tmp_path, prose, tokenizer_dir):
    question = prose(20)
    footer = "\nThank you for reading issue 7 of our paper."
    clean_docs = {n: f"{prose(150)}\n{prose(900 if n == 3 else 30)}" for n in range(8)}
    docs = {n: text + footer for n, text in clean_docs.items()}
    docs[1] += "\nHome | News | About us"
    docs |= {10: "too short.", 11: None, 12: " | ".join(prose(40).split())}
    docs |= {
        13: docs[2],
        14: "Changed " + docs[4],
        15: f"{prose(50)} {question.upper()}",
    }
    tables = {
        "documents": {"doc_id": list(docs), "text": list(docs.values())},
        "benchmark": {"item_id": [1], "text": [question]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")

    tokenizer = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))
    expected = brute_force.chunk_documents(
        clean_docs | {0: docs[0]}, tokenizer, SEQUENCE_TOKENS
    )
    packed_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert_same_rows([row[:5] for row in packed_rows], list(expected))


def test_duplicate_passage_is_kept_only_in_first_document(spark, documents, prose):
    passage = prose(60)
    first = prose(40)
    second = prose(40)
    docs = {1: f"{first}\n{passage}", 2: f"{passage}\n{second}"}
    cleaned = corpus_pipeline.drop_boilerplate(spark, documents(docs), "")
    assert rows(cleaned) == [(1, docs[1]), (2, second)]


def test_n_chars_is_recomputed_after_cleaning(spark, table, prose):
    text = prose(30)
    docs = table(
        "n_chars int, text string, doc_id long", [(999, f"{text}\nRead more", 1)]
    )
    assert rows(corpus_pipeline.keep_sound_documents(spark, docs, "")) == [
        (len(text), text, 1)
    ]
