"""Tests for the language ID conditional random field: brute-force checks and held-out accuracy."""

from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from recordflow.llm import chains, queries
from recordflow.llm.chains import forward_backward
from recordflow.llm.documents import read_documents
from recordflow.llm.language_id import (
    fit_language_model,
    identify_languages,
    label_words,
)
from tests.llm.samples import EDGE_CASE_ROWS, to_multiset, create_documents_df
from tests.support import collect_dicts, collect_tuples


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_language_model(
        read_documents(spark, sample_dir).filter("doc_id % 4 != 0")
    )


@pytest.fixture(scope="module")
def unseen_words(sample_rows):
    """Return the alphabetic words from the held-out documents, grouped by language."""
    words_by_lang = {}
    for row in sample_rows:
        if row["doc_id"] % 4 == 0:
            words_by_lang.setdefault(row["lang"], []).extend(
                filter(str.isalpha, row["text"].split())
            )
    return words_by_lang


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 1, 5, 3, 0])
    scores = 3 * rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    word_marginals = np.zeros_like(scores)
    pair_marginals = np.zeros_like(transitions)
    for start, stop in pairwise([0, *np.cumsum(lengths)]):
        paths = list(product(range(3), repeat=stop - start))
        weights = np.exp(
            [
                sum(scores[start + step, label] for step, label in enumerate(path))
                + sum(transitions[pair] for pair in pairwise(path))
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            for step, label in enumerate(path):
                word_marginals[start + step, label] += probability
            for pair in pairwise(path):
                pair_marginals[pair] += probability

    posterior = forward_backward(scores, transitions, lengths)
    np.testing.assert_allclose(posterior.words, word_marginals)
    np.testing.assert_allclose(posterior.pairs, pair_marginals)


def test_posterior_is_independent_of_block_size(monkeypatch):
    rng = np.random.default_rng(2)
    lengths = np.array([29, 0, 3, 35, 400])
    scores = rng.normal(size=(lengths.sum(), 3))
    transitions = 3 * rng.normal(size=(3, 3))
    baseline = forward_backward(scores, transitions, lengths)
    monkeypatch.setattr(chains, "_BLOCK_WORDS", 7)
    for actual, expected in zip(
        forward_backward(scores, transitions, lengths), baseline
    ):
        np.testing.assert_allclose(actual, expected)


def test_document_scores_match_brute_force_enumeration(spark, model, unseen_words):
    num_languages = len(model.languages)
    lexicon = model.lexicon
    columns = (
        column.to_pylist()
        for column in (lexicon.words, lexicon.languages, lexicon.shares)
    )
    shares = {
        word: dict(zip(languages, word_shares))
        for word, languages, word_shares in zip(*columns)
    }
    weights = model.weights.astype(float)

    def compute_emission_scores(word):
        total = sum(
            weights[:, 2**16 + n] * share for n, share in shares.get(word, {}).items()
        )
        for start, stop in combinations(range(len(word) + 1), 2):
            ngram_hash = 1
            for character in word[start:stop]:
                ngram_hash = (ngram_hash + ord(character)) * 0x9E3779B97F4A7C15 % 2**64
            if stop - start <= 4:
                total = total + weights[:, ngram_hash >> 48] / len(word) ** 0.5
                total += weights[:, ngram_hash >> 48 ^ 0x5555] * (start == 0)
                total += weights[:, ngram_hash >> 48 ^ 0x3333] * (stop == len(word))
        return total

    texts = [
        [*unseen_words["en"][n : n + 2], *unseen_words["fr"][n : n + 3]]
        for n in range(6)
    ]
    predictions_df = identify_languages(
        create_documents_df(spark, enumerate(map(" ".join, texts))), model
    )
    for words, (_, language, score) in zip(
        texts, collect_tuples(predictions_df, "doc_id", "lang_pred", "score")
    ):
        emissions, mass = [
            compute_emission_scores(word.lower()) for word in words
        ], np.zeros(num_languages)
        for path in product(range(num_languages), repeat=len(words)):
            transition_score = sum(
                weights[prev, curr - num_languages] for prev, curr in pairwise(path)
            )
            weight = np.exp(
                transition_score
                + sum(emission[label] for emission, label in zip(emissions, path))
            )
            mass += weight * np.bincount(path, minlength=num_languages)
        assert language == model.languages[mass.argmax()]
        assert score == pytest.approx(mass.max() / mass.sum(), abs=1e-4)


def test_fits_300_languages_with_sparse_lexicon(spark):
    # Synthetic languages, each with a single word made from a unique character.
    docs = create_documents_df(
        spark, [(n, f"{chr(0x4E00 + n) * 3} " * 6, f"l{n}") for n in range(300)]
    )
    fitted_model = fit_language_model(docs, steps=2)
    assert (
        len(fitted_model.lexicon.shares.flatten()) == 300
        and fitted_model.nbytes < 100 << 20
    )
    predictions_df = identify_languages(docs.coalesce(1), fitted_model)
    assert collect_tuples(predictions_df, "doc_id", "lang_pred") == collect_tuples(
        docs, "doc_id", "lang"
    )


def test_forward_backward_is_numerically_stable_on_long_chain_with_extreme_scores():
    scores = np.tile([[900.0, -900.0], [-900.0, 900.0]], (10_000, 1))
    posterior = forward_backward(
        scores, np.array([[5.0, -5.0], [-5.0, 5.0]]), np.array([20_000])
    )
    np.testing.assert_allclose(posterior.words, scores > 0)


def test_labels_code_switched_text_per_word(spark, model, unseen_words):
    ground_truth = [
        (word, language)
        for segment in range(30)
        for language, words in unseen_words.items()
        for word in words[segment * 50 : segment * 50 + 8]
    ]
    text = " ".join(word for word, _ in ground_truth)
    labelled = collect_tuples(
        label_words(create_documents_df(spark, [(1, text)]), model),
        "position",
        "word",
        "lang",
    )
    assert [word for _, word, _ in labelled] == [
        word.lower() for word, _ in ground_truth
    ]
    assert (
        np.mean(
            [
                actual == expected
                for (*_, actual), (_, expected) in zip(labelled, ground_truth)
            ]
        )
        > 0.93
    )


def test_self_transitions_have_highest_learned_weight(model):
    assert (model.transitions.argmax(axis=1) == np.arange(len(model.languages))).all()


def test_prediction_uses_full_text_not_prefix(spark, model, unseen_words):
    text = " ".join(unseen_words["en"][:3000] + unseen_words["de"][:2500] * 4)
    [row] = collect_dicts(
        identify_languages(create_documents_df(spark, [(1, text, "en")]), model)
    )
    assert (row["lang_pred"], row["words"]) == ("de", 13_000)
    assert row["score"] == pytest.approx(10 / 13, abs=0.03) and row["switches"] >= 1


@pytest.mark.parametrize("steps", [1, 5])
def test_training_uses_every_word_of_sampled_text(spark, steps):
    # Synthetic text: each rare word is a single character that occurs once, far from the next one.
    rare_words = [chr(0x4E00 + number) for number in range(100)]
    text = " ".join("filler " * 400 + word for word in rare_words)
    docs = create_documents_df(spark, [(1, text, "en"), (2, "wort " * 400, "de")])
    fitted_model = fit_language_model(docs, steps=steps)
    features = fitted_model.lexicon.features(pa.array(rare_words))
    untrained_words = set(
        features.words[~fitted_model.weights[:, features.buckets].any(axis=0)]
    )
    assert len(untrained_words) == 0


def test_fit_and_predict_handle_edge_case_rows(odd_docs):
    fitted_model = fit_language_model(odd_docs, steps=5)
    assert fitted_model.languages == ("de", "en")
    rows = collect_dicts(identify_languages(odd_docs, fitted_model))
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row["score"] <= 1 for row in rows
    )
    undetermined = [
        (row["doc_id"], row["score"]) for row in rows if row["lang_pred"] == "und"
    ]
    assert undetermined == [(4, 0), (5, 0), (6, 0), (7, 0), (None, 0)]
    assert label_words(odd_docs, fitted_model).count() == sum(
        row["words"] for row in rows
    )


def test_model_is_independent_of_partitioning(odd_docs):
    single_partition_model, multi_partition_model = (
        fit_language_model(odd_docs.repartition(n), steps=5) for n in (1, 5)
    )
    np.testing.assert_array_equal(
        single_partition_model.weights, multi_partition_model.weights
    )


def test_empty_training_set_predicts_undetermined(no_docs, odd_docs):
    untrained_model = fit_language_model(no_docs)
    assert set(
        to_multiset(identify_languages(odd_docs, untrained_model), "lang_pred")
    ) == {("und",)}
    assert identify_languages(no_docs, untrained_model).count() == 0


def test_held_out_accuracy_on_sample(spark, sample_dir, sample_rows):
    predictions_df = queries.document_languages(spark, sample_dir)
    eval_df = predictions_df.join(read_documents(spark, sample_dir), "doc_id")
    counts = to_multiset(eval_df.select("held_out", col("lang") == col("lang_pred")))
    assert counts.total() == len(sample_rows)
    assert counts[True, True] > 200 and counts[True, False] <= 0.02 * counts[True, True]
