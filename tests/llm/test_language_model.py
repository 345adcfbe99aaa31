"""The Bloom filter language model."""

import math
import pickle

import pytest

from tallyhouse.llm import language_model, queries
from tallyhouse.llm.language_model import score_documents, train_language_model
from tests.compare import assert_same_rows, rows
from tests.llm import brute_force


def test_sample_corpus_matches_brute_force(spark, small_dir, sample):
    training_texts = [
        text
        for doc_id, text in sample.items()
        if not brute_force.is_held_out(doc_id, 7)
    ]
    scored = queries.language_model_scores(spark, small_dir).collect()
    actual = [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scored]
    assert_same_rows(
        actual, list(brute_force.compute_unigram_scores(sample, training_texts))
    )
    training_token_count = sum(row.n_tokens for row in scored if not row.held_out)
    assert {row.train_tokens for row in scored} == {training_token_count}
    assert all(-math.inf < row.score < 0 for row in scored)
    assert sum(row.score - row.base_score for row in scored if row.held_out) > 0


def test_scores_depend_on_word_order_but_not_broadcast_limits(documents, rng, words):
    phrases = [words(5) for _ in range(40)]

    def sample_phrase_words():
        return [word for phrase in rng.choices(phrases, k=20) for word in phrase]

    training_docs = {
        n: " ".join(sample_phrase_words() + words(3)) for n in range(60)
    } | {-1: None}
    held_out = sample_phrase_words()
    docs = {
        1: " ".join(held_out),
        2: " ".join(rng.sample(held_out, len(held_out))),
        3: "",
    }
    docs |= {4: " ".join(words(100)), 5: training_docs[0].upper()}
    model = train_language_model(documents(training_docs))
    broadcast_scores = sorted(score_documents(documents(docs), model).collect())
    expected = list(brute_force.compute_unigram_scores(docs, training_docs.values()))
    assert_same_rows([row[:4] for row in broadcast_scores], expected)
    assert broadcast_scores[0].base_score == pytest.approx(
        broadcast_scores[1].base_score
    )
    assert (
        2 * broadcast_scores[0].score
        > broadcast_scores[1].score
        > broadcast_scores[3].score
    )

    max_page_bytes = max(len(row.cells) for row in model.pages.collect())
    sharded_scores = score_documents(
        documents(docs), model, 25 * max_page_bytes, common_words=30
    )
    assert_same_rows(sharded_scores.collect(), broadcast_scores)


def test_ngrams_seen_once_in_training_increase_score(documents, words):
    rare_words = words(100)
    training_docs = dict.fromkeys(range(1, 20), " ".join(words(100))) | {
        0: " ".join(rare_words)
    }
    docs = documents({1: training_docs[0], 2: " ".join(reversed(rare_words))})
    model = train_language_model(documents(training_docs))
    duplicate_row, reversed_row = sorted(score_documents(docs, model).collect())
    assert duplicate_row.base_score == pytest.approx(reversed_row.base_score)
    assert duplicate_row.score > reversed_row.score + len(rare_words)


def test_non_broadcast_filter_returns_same_scores_in_one_pass(
    documents, sample, monkeypatch
):
    docs = documents(sample | {-1: None, -2: "", -3: "again " * 50_000})
    model = train_language_model(docs)
    broadcast_scores = sorted(score_documents(docs, model).collect())

    materialized_columns = []
    materialize = language_model.materialize

    def spy_materialize(df, purpose):
        materialized_columns.append(df.columns)
        return materialize(df, purpose)

    monkeypatch.setattr(language_model, "materialize", spy_materialize)
    monkeypatch.setattr(language_model, "_MAX_ASKERS", 30)
    assert (
        sorted(score_documents(docs, model, filter_bytes=0).collect())
        == broadcast_scores
    )
    assert len(materialized_columns) == 1 and "text" not in materialized_columns[0]
    assert score_documents(documents({}), model, filter_bytes=0).isEmpty()


def test_filter_over_size_limit_is_not_broadcast(spark, documents, sample, monkeypatch):
    docs = documents(sample)
    model = train_language_model(docs)
    filter_size = sum(len(row.cells) for row in model.pages.collect())
    broadcast_sizes = []
    broadcast = spark.sparkContext.broadcast
    materialized_columns = []
    materialize_in_turn = language_model.materialize_in_turn

    def spy_broadcast(value):
        broadcast_sizes.append(len(pickle.dumps(value)))
        return broadcast(value)

    def spy_materialize_in_turn(parts, purpose):
        materialized_columns.extend(part.columns for part in parts)
        return materialize_in_turn(parts, purpose)

    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    monkeypatch.setattr(language_model, "materialize_in_turn", spy_materialize_in_turn)
    assert score_documents(
        docs, model, filter_size - 1, common_words=10
    ).count() == len(sample)
    assert max(broadcast_sizes) < filter_size / 10
    assert materialized_columns == [["bundle", "shard", "levels"]] * 3


@pytest.mark.parametrize("filter_bytes", [0, 2**20])
def test_empty_model_treats_all_tokens_as_unknown(documents, filter_bytes):
    model = train_language_model(documents({}))
    scored = score_documents(documents({1: "a b"}), model, filter_bytes)
    assert rows(scored) == [(1, 3, 0, 0.0, 0.0)]


def test_score_is_independent_of_preceding_document(documents):
    model = train_language_model(
        documents(dict.fromkeys(range(200), "the usual ending"))
    )
    docs = {1: "the usual ending", 2: "the usual", 3: "something else", 4: "the usual"}
    scored = score_documents(documents(docs).coalesce(1), model)
    scores = dict(scored.select("doc_id", "score").collect())
    assert scores[2] == scores[4]
