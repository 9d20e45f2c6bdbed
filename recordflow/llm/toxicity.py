"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

Each n-gram feature is scaled by its log-count ratio between toxic and clean texts (Wang and
Manning, "Baselines and Bigrams", 2012). Only n-grams associated with toxicity are used, so benign
words cannot offset abusive ones. Character n-grams also catch inflected and misspelled forms.

Features are frequencies, so a short toxic passage would be diluted in a long text. Each text is
therefore scored both in full and in overlapping sliding windows, and the maximum score is used.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, greatest, lit, ln, xxhash64

from recordflow.execution import cached, materialize, register_pickle_by_value
from recordflow.llm.batches import iter_batch_slices, rows_of, iter_slice_bounds
from recordflow.llm.documents import balanced_sample, select_id_and_text, null_to_empty
from recordflow.llm.learning import CodePointBatch, minimize_lbfgs

register_pickle_by_value(__name__)

DEFAULT_THRESHOLD = 0.7
NGRAM_SIZES = range(3, 8)

_HASH_BITS = 22
# A feature reaches half its maximum value when its n-gram occurs once per this many characters.
_HALF_SATURATION_CHARS = 500
# Window length in characters -> log-odds subtracted from its score. Windows overlap by 50%.
# There are four times as many short windows, and so more chances of a false positive.
_WINDOWS = {4000: 0.0, 1000: math.log(4)}
# Pseudo-count added to each n-gram's document frequencies, split in proportion to class size.
_SMOOTHING = 2.0
# Bytes of text scored at a time. The decoded code points use several times as much memory.
_SCORING_SLICE_BYTES = 1 << 20
# Partition count of the training sample, and the maximum number of optimizer passes over it.
_SAMPLE_PARTITIONS = 8
_MAX_PASSES = 40


@dataclass(frozen=True)
class ToxicityModel:
    """Hash ``buckets``, log-count ``ratios`` and fitted ``weights`` of the selected n-grams."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the maximum toxicity probability over the full text and its windows.

        Null and empty texts get the lowest score.
        """
        buckets = self.buckets
        scaled_weights = self.ratios * self.weights
        bias = self.bias

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            logits = np.full(len(texts), bias)
            for start, stop in iter_slice_bounds(texts, _SCORING_SLICE_BYTES):
                logits[start:stop] += _max_window_scores(
                    texts[start:stop].to_pylist(), buckets, scaled_weights
                )
            return pa.array(_sigmoid(logits))

        return toxicity(null_to_empty(text))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_g_statistic: float = 10.83,
    l2_penalty: float = 3.0,
) -> ToxicityModel:
    """Train on the ``docs`` that have an entry in ``labels`` (``doc_id``, ``toxic`` as 1 or 0).

    At most ``max_examples`` distinct texts are sampled, up to half from each class. N-grams are
    counted in Spark, and all with a G-test statistic of at least ``min_g_statistic`` become
    features, with no cap on their number. One in 2,000 reaches the default by chance. Class weights
    are balanced. Examples stay on the executors; only gradient sums are sent to the driver.

    Null labels and ids are ignored. Conflicting labels for the same id or text resolve to toxic.
    If either class has no examples, the model scores every text 0.5.
    """
    examples = _sample_training_examples(docs, labels, max_examples)
    selected_ngrams = _select_informative_ngrams(examples, min_g_statistic)
    buckets = selected_ngrams["bucket"].to_numpy()
    ratios = selected_ngrams["ratio"].to_numpy()
    if not len(buckets):
        return ToxicityModel(buckets, ratios, np.zeros(0), 0.0)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches):
            rows, features, values = _extract_features(
                batch["text"].to_pylist(), buckets
            )
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.record_batch(
                {
                    "toxic": batch["toxic"],
                    "features": pa.ListArray.from_arrays(
                        offsets, features.astype(np.int32)
                    ),
                    "values": pa.ListArray.from_arrays(
                        offsets, values.astype(np.float32)
                    ),
                }
            )

    schema = "toxic boolean, features array<int>, values array<float>"
    with cached(examples.mapInArrow(featurize, schema)) as features_df:
        coefficients = _fit_weights(features_df, ratios, l2_penalty)
    return ToxicityModel(buckets, ratios, coefficients[:-1], float(coefficients[-1]))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) per document.

    The score depends only on the full, untruncated text, so duplicate rows score the same and other
    columns are ignored. Null and empty texts get the model's lowest score. Null ids are preserved,
    and empty input gives empty output. No shuffle is required.
    """
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    return docs.filter(model.score() < threshold)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    deduped_labels = materialize(
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .withColumn("draw", xxhash64("doc_id"))
    )
    class_counts = dict(deduped_labels.groupBy("toxic").count().collect())
    sampled_labels = balanced_sample(
        deduped_labels, "toxic", class_counts, max_examples
    )
    texts = materialize(
        select_id_and_text(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("draw", xxhash64("text"))
    )
    # One doc_id can map to many texts, so apply the limit to the texts as well.
    sampled_hashes = texts.select("draw").orderBy("draw").limit(max_examples)
    sample = texts.join(broadcast(sampled_hashes), "draw", "left_semi")
    return materialize(sample.repartition(_SAMPLE_PARTITIONS, "draw")).coalesce(
        _SAMPLE_PARTITIONS
    )


def _select_informative_ngrams(examples: DataFrame, min_g_statistic: float) -> pa.Table:
    """Return ``bucket`` and log-count ``ratio`` of significant toxic n-grams, strongest first."""
    counts = materialize(
        examples.select("text", "toxic")
        .mapInArrow(_count_document_frequencies, "bucket int, clean int, toxic int")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not total_clean or not total_toxic:
        return pa.table({"bucket": np.zeros(0, np.int32), "ratio": np.zeros(0)})

    toxic = col("toxic")
    clean = col("clean")
    toxic_fraction = total_toxic / (total_toxic + total_clean)
    ratio = ln(toxic / toxic_fraction + _SMOOTHING) - ln(
        clean / (1 - toxic_fraction) + _SMOOTHING
    )
    log_likelihood_ratio = sum(
        count * ln(greatest(count, lit(1)) / ((toxic + clean) * expected_fraction))
        for count, expected_fraction in (
            (toxic, toxic_fraction),
            (clean, 1 - toxic_fraction),
        )
    )
    return (
        counts.filter(
            (toxic > 1) & (ratio > 0) & (2 * log_likelihood_ratio >= min_g_statistic)
        )
        .select("bucket", ratio.alias("ratio"), log_likelihood_ratio.alias("evidence"))
        .toArrow()
        .sort_by([("evidence", "descending"), ("bucket", "ascending")])
    )


def _to_normalized_code_points(texts: list[str]) -> CodePointBatch:
    """Lowercase, pad with spaces and replace newlines so that word boundaries are consistent."""
    return CodePointBatch([f" {text.lower()} ".replace("\n", " ") for text in texts])


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic texts in a partition that contain each n-gram."""
    counts = np.zeros((2, 1 << _HASH_BITS), np.int32)
    last_seen_row = np.full(1 << _HASH_BITS, -1, np.int32)
    rows = (row for batch in batches for row in rows_of(batch))
    for row_idx, (text, toxic) in enumerate(rows):
        for _, _, buckets in _to_normalized_code_points([text]).ngrams(
            NGRAM_SIZES, _HASH_BITS
        ):
            unseen = buckets[last_seen_row[buckets] != row_idx]
            last_seen_row[unseen] = row_idx
            counts[int(toxic), unseen] += 1
    seen = np.flatnonzero(last_seen_row >= 0).astype(np.int32)
    yield pa.record_batch(
        {"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
    )


def _extract_features(
    texts: list[str], buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse ``(rows, features, values)`` by row. Values grow from 0 to 1 with frequency."""
    code_points = _to_normalized_code_points(texts)
    rows, _, features = _find_ngram_occurrences(code_points, buckets)
    return _compute_frequency_features(rows, features, code_points.lengths)


def _max_window_scores(
    texts: list[str], buckets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each text's maximum weighted feature sum over the full text and its windows."""

    def score_spans(
        spans: np.ndarray, features: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        spans, features, values = _compute_frequency_features(spans, features, lengths)
        return np.bincount(spans, values * weights[features], len(lengths))

    code_points = _to_normalized_code_points(texts)
    rows, offsets, features = _find_ngram_occurrences(code_points, buckets)
    max_scores = score_spans(rows, features, code_points.lengths)
    for window_size, penalty in _WINDOWS.items():
        window_counts = code_points.lengths // (window_size // 2) + 2
        first_window_ids = np.cumsum(window_counts) - window_counts
        window_ids = first_window_ids[rows] + offsets // (window_size // 2)
        # Windows that extend past the text keep their full length to avoid overweighting its edges.
        lengths = np.full(window_counts.sum(), window_size)
        window_scores = score_spans(
            np.append(window_ids, window_ids + 1), np.tile(features, 2), lengths
        )
        max_scores = np.maximum(
            max_scores, np.maximum.reduceat(window_scores, first_window_ids) - penalty
        )
    return max_scores


def _find_ngram_occurrences(
    code_points: CodePointBatch, buckets: np.ndarray
) -> np.ndarray:
    """Return ``(rows, offsets, features)`` for every occurrence of a selected n-gram."""
    is_selected = np.zeros(1 << _HASH_BITS, bool)
    bucket_to_feature = np.zeros(1 << _HASH_BITS, np.int32)
    is_selected[buckets], bucket_to_feature[buckets] = True, np.arange(len(buckets))

    parts = [np.zeros((3, 0), np.int64)]
    for ngram_size, start, hashes in code_points.ngrams(NGRAM_SIZES, _HASH_BITS):
        matches = np.flatnonzero(is_selected[hashes])
        rows = np.searchsorted(code_points.ends, start + matches, "right")
        offsets = start + matches - code_points.starts[rows]
        in_bounds = offsets + ngram_size <= code_points.lengths[rows]
        parts.append(
            np.stack([rows, offsets, bucket_to_feature[hashes[matches]]])[:, in_bounds]
        )
    return np.hstack(parts)


def _compute_frequency_features(
    spans: np.ndarray, features: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate occurrences into sparse ``(spans, features, values)``, scaled by span length."""
    num_features = features.max(initial=0) + 1
    flat_indices, counts = np.unique(
        spans * num_features + features, return_counts=True
    )
    spans, features = np.divmod(flat_indices, num_features)
    return spans, features, counts / (counts + lengths[spans] / _HALF_SATURATION_CHARS)


def _fit_weights(
    examples: DataFrame, ratios: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit non-negative, L2-regularized weights for the scaled features. The bias comes last."""
    class_counts = dict(examples.groupBy("toxic").count().collect())
    toxic_class_weight = class_counts[False] / class_counts[True]
    penalties = np.append(np.full(len(ratios), l2_penalty), 0)

    def evaluate_loss(weights: np.ndarray) -> list[np.ndarray]:
        """Return the loss, its gradient and its Hessian diagonal."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batch_sums = (
                _compute_loss_sums(batch, ratios, weights, toxic_class_weight)
                for batch in batches
            )
            yield pa.record_batch(
                {"sums": [sum(batch_sums, np.zeros(1 + 2 * len(weights))).tobytes()]}
            )

        partition_sums = sorted(
            examples.mapInArrow(sum_partition, "sums binary").collect()
        )
        return np.split(
            sum(np.frombuffer(row.sums) for row in partition_sums),
            [1, 1 + len(weights)],
        )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        (loss,), gradient, _ = evaluate_loss(weights)
        return loss + penalties @ weights**2 / 2, gradient + penalties * weights

    lower_bounds = np.append(np.zeros(len(ratios)), -np.inf)
    hessian_diag = evaluate_loss(np.zeros(len(lower_bounds)))[2] + penalties
    return minimize_lbfgs(objective, lower_bounds, hessian_diag, _MAX_PASSES)


def _compute_loss_sums(
    examples: pa.RecordBatch,
    ratios: np.ndarray,
    weights: np.ndarray,
    toxic_class_weight: float,
) -> np.ndarray:
    toxic = examples["toxic"].to_numpy(zero_copy_only=False)
    rows = examples["features"].value_parent_indices().to_numpy()
    features = examples["features"].flatten().to_numpy().astype(np.intp)
    values = examples["values"].flatten().to_numpy() * ratios[features]
    sample_weights = np.where(toxic, toxic_class_weight, 1.0)
    logits = np.bincount(rows, values * weights[features], len(toxic)) + weights[-1]
    residuals = sample_weights * (_sigmoid(logits) - toxic)
    hessians = sample_weights * _sigmoid(logits) * _sigmoid(-logits)
    return np.hstack(
        [
            sample_weights @ np.logaddexp(0, np.where(toxic, -logits, logits)),
            np.bincount(features, values * residuals[rows], len(ratios)),
            residuals.sum(),
            np.bincount(features, values**2 * hessians[rows], len(ratios)),
            hessians.sum(),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
