"""Tests for the toxicity classifier. The toxic terms are made-up words."""

import math
import random
import zlib
from collections import Counter

import pytest

from recordflow.llm import queries
from recordflow.llm.learning import CodePointBatch
from recordflow.llm.toxicity import (
    NGRAM_SIZES,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.samples import EDGE_CASE_ROWS, to_multiset, create_documents_df
from tests.support import create_df, read_input_rows, collect_dicts, collect_tuples

LABEL_SCHEMA = {"doc_id": "bigint", "toxic": "int"}
NEUTRAL_WORDS = (
    "river garden window market evening letter station winter bridge".split()
)
TOXIC_WORDS = ["zorblax", "quuxwit"]


def generate_text(seed: int, num_words: int = 20) -> str:
    return " ".join(random.Random(seed).choices(NEUTRAL_WORDS, k=num_words))


TRAINING_ROWS = [
    (n, generate_text(n) + (f" {TOXIC_WORDS[n % 2]}" if n % 3 == 0 else ""))
    for n in range(90)
]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 3 == 0)) for n in range(90)] + [
        (None, 1),
        (1, None),
        (3, 0),
        (500, 1),
    ]
    return fit_toxicity_model(
        create_documents_df(spark, TRAINING_ROWS * 2),
        create_df(spark, LABEL_SCHEMA, labels),
    )


def test_identical_ngrams_hash_to_same_bucket_across_windows():
    text = "".join(random.Random(0).choices("ab日", k=140_000))
    buckets_by_ngram = {}
    for size, offset, buckets in CodePointBatch([text]).ngrams(range(2, 4), 22):
        for start, bucket in enumerate(buckets.tolist(), offset):
            buckets_by_ngram.setdefault(text[start : start + size], []).append(bucket)
    assert sum(map(len, buckets_by_ngram.values())) == 2 * len(text) - 3
    assert (
        len(
            {
                bucket
                for ngram_buckets in buckets_by_ngram.values()
                for bucket in ngram_buckets
            }
        )
        == len(buckets_by_ngram)
        == 9 + 27
    )


def test_ratios_match_naive_bayes_log_counts_of_distinct_texts(model):
    counts = {False: Counter(), True: Counter()}
    for doc_id, text in TRAINING_ROWS:
        padded = f" {text} "
        spans = [
            (start, size)
            for size in NGRAM_SIZES
            for start in range(len(padded) - size + 1)
        ]
        counts[doc_id % 3 == 0].update(
            {padded[start : start + size] for start, size in spans}
        )
    toxic_fraction = counts[True].total() / (
        counts[True].total() + counts[False].total()
    )
    expected = math.log((counts[True]["zorblax"] / toxic_fraction + 2) / 2)
    assert model.ratios[0] == pytest.approx(expected, rel=1e-3)
    assert (model.weights >= 0).all() and model.bias < 0


def test_detects_toxic_words_in_variant_spellings_and_at_end_of_long_text(spark, model):
    rows = [
        (1, generate_text(100)),
        (2, generate_text(101, 50_000)),
        (3, f"ZORBLAX! {generate_text(102, 8)}"),
        (4, f"{generate_text(103, 8)} megaquuxwits"),
        (5, generate_text(104, 50_000) + " zorblax" * 2000),
    ]
    scored_df = score_toxicity(create_documents_df(spark, rows), model)
    assert collect_tuples(scored_df, "doc_id", "predicted") == [
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 1),
        (5, 1),
    ]
    assert collect_tuples(
        drop_toxic(create_documents_df(spark, rows), model), "doc_id"
    ) == [(1,), (2,)]


def test_detects_toxic_passage_at_any_position_in_long_text(spark, model):
    words = generate_text(105, 18_000).split()
    offsets = [0, *range(9000, 9150, 3), len(words)]
    rows = [
        (offset, " ".join(words[:offset] + ["zorblax"] * 5 + words[offset:]))
        for offset in offsets
    ]
    docs = create_documents_df(
        spark, [(-1, " ".join(words)), *rows, (-2, generate_text(106))]
    ).coalesce(1)
    assert collect_tuples(drop_toxic(docs, model), "doc_id") == [(-2,), (-1,)]


def test_detects_both_frequent_and_rare_toxic_words(spark):
    rng = random.Random(1)
    toxic_words = ["".join(rng.choices("bcdfgjkpquvxyz", k=9)) for _ in range(200)]
    occurrences = toxic_words[:100] * 30 + toxic_words[100:] * 15
    train_texts = [f"{generate_text(n)} {word}" for n, word in enumerate(occurrences)]
    train_texts += [generate_text(n) for n in range(10_000, 16_000)]
    labels_df = create_df(
        spark,
        LABEL_SCHEMA,
        [(n, int(n < len(occurrences))) for n in range(len(train_texts))],
    )
    fitted_model = fit_toxicity_model(
        create_documents_df(spark, enumerate(train_texts)), labels_df
    )
    test_texts = [
        f"{generate_text(20_000 + n)} {word}"
        for n, word in enumerate([*toxic_words, *NEUTRAL_WORDS])
    ]
    filtered_df = drop_toxic(
        create_documents_df(spark, enumerate(test_texts)), fitted_model
    )
    assert collect_tuples(filtered_df, "doc_id") == [
        (n,) for n in range(200, len(test_texts))
    ]


def test_scores_match_brute_force_sliding_window_ngram_counts(spark, model):
    weight_by_bucket = dict(zip(model.buckets.tolist(), model.ratios * model.weights))

    def hash_ngram(ngram):
        value = 1
        for character in ngram:
            value = (value + ord(character)) * 0x9E3779B97F4A7C15 % 2**64
        return value >> 42

    def reference_score(text):
        text = f" {text.lower()} ".replace("\n", " ")
        spans = [
            (offset, size)
            for size in NGRAM_SIZES
            for offset in range(len(text) - size + 1)
        ]
        matches = [
            (offset, bucket)
            for offset, size in spans
            if (bucket := hash_ngram(text[offset : offset + size])) in weight_by_bucket
        ]

        def score_window(start, length):
            counts = Counter(
                bucket for offset, bucket in matches if start <= offset < start + length
            )
            return sum(
                weight_by_bucket[bucket] * n / (n + length / 500)
                for bucket, n in counts.items()
            )

        wide_scores = [
            score_window(start, 4000) for start in range(-2000, len(text), 2000)
        ]
        narrow_scores = [
            score_window(start, 1000) - math.log(4)
            for start in range(-500, len(text), 500)
        ]
        return 1 / (
            1
            + math.exp(
                -model.bias
                - max(score_window(0, len(text)), *wide_scores, *narrow_scores)
            )
        )

    texts = [
        "",
        generate_text(1),
        f"Zorblax\n{generate_text(2)}",
        f"{generate_text(3, 900)} quuxwit {generate_text(4, 900)}",
    ]
    texts += [
        f"{generate_text(5, 2000)} " + f"{generate_text(6, 100)} zorb " * 6,
        "zorblax " * 3 + generate_text(7, 2000),
    ]
    scores = collect_tuples(
        score_toxicity(create_documents_df(spark, enumerate(texts)), model),
        "doc_id",
        "score",
    )
    assert [value for _, value in scores] == pytest.approx(
        list(map(reference_score, texts))
    )


def test_edge_case_rows_are_scored_and_preserved(odd_docs, no_docs, model):
    scores = collect_tuples(score_toxicity(odd_docs, model), "doc_id", "score")
    baseline_score = 1 / (1 + math.exp(-model.bias))
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[4] == dict(scores)[5] == pytest.approx(baseline_score)
    assert to_multiset(drop_toxic(odd_docs, model)) == to_multiset(odd_docs)
    assert score_toxicity(no_docs, model).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 1), (4, 1), (11, 1)]])
def test_scores_default_to_half_when_a_class_is_missing(spark, odd_docs, labels):
    untrained_model = fit_toxicity_model(
        odd_docs, create_df(spark, LABEL_SCHEMA, labels)
    )
    assert set(
        to_multiset(score_toxicity(odd_docs, untrained_model), "score", "predicted")
    ) == {(0.5, 0)}


def test_held_out_precision_and_recall_on_sample(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_input_rows(data_dir, "labels")
    }
    rows = collect_dicts(queries.toxicity_scores(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in rows)
    confusion_matrix = Counter(
        (true_labels.get(row["doc_id"]), row["predicted"])
        for row in rows
        if row["held_out"]
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.95
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )
