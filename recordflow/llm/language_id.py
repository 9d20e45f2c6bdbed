"""Word-level language identification with a linear-chain conditional random field.

Each word is scored per language from its prefixes and suffixes, its character n-grams, and a
lexicon of each language's most frequent words. Learned transition scores link adjacent words, and
the forward-backward algorithm computes per-word probabilities. Mixed-language texts are therefore
labelled segment by segment (King and Abney, "Labeling the Languages of Words in Mixed-Language
Documents", 2013).

Language labels are only available per document, so training sequences are built by concatenating
runs of words from different documents, with each word inheriting its document's language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, xxhash64

from recordflow.execution import (
    materialize,
    materialize_and_count,
    register_pickle_by_value,
)
from recordflow.llm.batches import MAX_SLICE_BYTES, iter_batch_slices
from recordflow.llm.chains import forward_backward
from recordflow.llm.documents import balanced_sample, select_id_and_text
from recordflow.llm.learning import CodePointBatch, minimize_adam

register_pickle_by_value(__name__)

UNDETERMINED_LANGUAGE = "und"
# The model is broadcast with the tasks and takes about 0.5 MB per language.
MAX_MODEL_BYTES = 1 << 30

_HASH_BITS = 16
_NGRAM_SIZES = range(1, 5)
# Salts that hash prefixes and suffixes to different buckets from the same n-gram inside a word.
_PREFIX, _SUFFIX = 0x5555, 0x3333
# Training sequence sizes: mean words per run, runs per sequence, and sequences per batch.
_RUN_WORDS = 16
_CHAIN_RUNS = 4
_BATCH_CHAINS = 256
# Maximum number of batches collected to the driver at once, regardless of text length.
_BATCHES_PER_CHUNK = 64
_L2_PENALTY = 1.0
# Each word has dozens of features, so featurise only this many words at a time to bound memory.
_WORDS_PER_CHUNK = 1 << 14
# Longer words are excluded from the lexicon to bound its size in bytes.
_MAX_LEXICON_WORD_LENGTH = 64
_MIN_LEXICON_COUNT = 3


class _TokenizedTexts(NamedTuple):
    """The ``distinct`` words, each token's ``index`` into them, and token ``counts`` per text."""

    distinct: pa.Array
    index: np.ndarray
    counts: np.ndarray


class _WordFeatures(NamedTuple):
    """Sparse hashed features and per-language lexicon shares for a set of distinct words."""

    words: np.ndarray
    buckets: np.ndarray
    values: np.ndarray
    lexicon: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """Frequent ``words`` and their relative frequencies, normalised across languages.

    Storage is sparse: each word lists only the indices of the ``languages`` that contain it, along
    with the corresponding ``shares``.
    """

    words: pa.Array
    languages: pa.ListArray
    shares: pa.ListArray
    language_count: int

    def features(self, words: pa.Array) -> _WordFeatures:
        """Extract affix, n-gram and lexicon features. N-grams are down-weighted in longer words."""
        code_points = CodePointBatch(words.to_pylist())
        char_to_word = np.repeat(
            np.arange(len(words), dtype=np.int32), code_points.lengths
        )
        ngram_weights = (1 / np.sqrt(code_points.lengths)).astype(np.float32)
        parts = [
            (np.zeros(0, np.int32), np.zeros(0, np.uint16), np.zeros(0, np.float32))
        ]
        for size, offset, buckets in code_points.ngrams(_NGRAM_SIZES, _HASH_BITS):
            word_ids = char_to_word[offset : offset + len(buckets)]
            starts = offset + np.arange(len(buckets))
            buckets = buckets.astype(np.uint16)
            overrun = starts + size - code_points.ends[word_ids]
            in_word = overrun <= 0
            parts.append(
                (word_ids[in_word], buckets[in_word], ngram_weights[word_ids[in_word]])
            )
            is_prefix = in_word & (starts == code_points.starts[word_ids])
            for is_affix, salt in ((is_prefix, _PREFIX), (overrun == 0, _SUFFIX)):
                parts.append(
                    (
                        word_ids[is_affix],
                        buckets[is_affix] ^ salt,
                        np.ones(is_affix.sum(), np.float32),
                    )
                )

        lexicon_indices = pc.index_in(words, self.words)
        languages = self.languages.take(lexicon_indices)
        coords = (
            languages.value_parent_indices().to_numpy(),
            languages.flatten().to_numpy(),
        )
        shares = np.zeros((len(words), self.language_count), np.float32)
        shares[coords] = self.shares.take(lexicon_indices).flatten()
        return _WordFeatures(*map(np.concatenate, zip(*parts)), shares)


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF for language identification.

    ``weights`` has one row per language: hashed features, lexicon features, then transitions.
    """

    languages: tuple[str, ...]
    lexicon: Lexicon
    weights: np.ndarray

    @property
    def transitions(self) -> np.ndarray:
        """The transition score matrix, indexed by ``[from_language, to_language]``."""
        return _split_weights(self.weights)[2]

    @property
    def nbytes(self) -> int:
        """The combined size of the weights and the lexicon, in bytes."""
        lexicon_arrays = self.lexicon.words, self.lexicon.languages, self.lexicon.shares
        return self.weights.nbytes + sum(array.nbytes for array in lexicon_arrays)

    @property
    def slice_bytes(self) -> int:
        """Bytes of text to label at once, limited because each word has a score per language."""
        return min(MAX_SLICE_BYTES, 4 * MAX_SLICE_BYTES // len(self.languages))

    def label(self, texts: pa.Array) -> tuple[_TokenizedTexts, np.ndarray]:
        """Tokenize complete texts and return the tokens with their per-language probabilities."""
        tokens = _tokenize_texts(texts)
        scores = np.empty((len(tokens.distinct), len(self.languages)), np.float32)
        for start in range(0, len(scores), _WORDS_PER_CHUNK):
            chunk = slice(start, start + _WORDS_PER_CHUNK)
            scores[chunk] = _compute_scores(
                self.lexicon.features(tokens.distinct[chunk]), self.weights
            )
        return (
            tokens,
            forward_backward(
                scores[tokens.index], self.transitions, tokens.counts
            ).words,
        )


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 4000,
    lexicon_size: int = 20_000,
    steps: int = 80,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    The lexicon is built from all of these rows. It contains the words with a relative frequency of
    at least ``1 / lexicon_size`` in a language, so at most ``lexicon_size`` words per language. The
    weights are fitted on a sample of at most ``max_examples`` texts, balanced across languages.
    Training uses every word in the sample, in mini-batches, and runs for ``steps`` steps or one
    full epoch, whichever is longer. If no rows qualify, the model's only language is ``und``.
    Duplicate rows all count towards the lexicon but are deduplicated in the sample.
    """
    labelled = select_id_and_text(docs, col("lang")).filter(
        r"lang IS NOT NULL AND text RLIKE '\\p{L}'"
    )
    doc_counts, language_count = materialize_and_count(labelled.groupBy("lang").count())
    _check_model_size(4 * language_count << _HASH_BITS)
    doc_counts = dict(doc_counts.collect())
    languages = tuple(sorted(doc_counts)) or (UNDETERMINED_LANGUAGE,)

    keyed_docs = labelled.select(
        "lang", xxhash64(lit(seed), "doc_id", "text").alias("draw"), "text"
    )
    sampled_keys = materialize(
        balanced_sample(keyed_docs.drop("text"), "lang", doc_counts, max_examples)
    )
    sample = keyed_docs.join(
        broadcast(sampled_keys), ["lang", "draw"], "left_semi"
    ).distinct()
    runs, run_count = materialize_and_count(
        sample.mapInArrow(
            _split_into_word_runs, "draw bigint, lang string, words array<string>"
        )
    )

    lexicon = _build_lexicon(labelled, languages, lexicon_size)
    weights = np.zeros((len(languages), (1 << _HASH_BITS) + 2 * len(languages)))
    if run_count:
        batch_count = -(-run_count // (_CHAIN_RUNS * _BATCH_CHAINS))
        batches = _iter_training_batches(runs, batch_count, languages, lexicon)
        # Cache batches in memory only when training runs for more than one epoch.
        batch_iter = cycle(batches) if batch_count < steps else batches
        steps = max(steps, batch_count)
        learning_rates = np.repeat([0.03, 0.15], [1 << _HASH_BITS, 2 * len(languages)])
        weights = minimize_adam(
            lambda w: _compute_gradient(w, *next(batch_iter)),
            weights,
            steps,
            learning_rates,
        )
    return LanguageModel(languages, lexicon, weights.astype(np.float32))


def label_words(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each word.

    Returns ``doc_id``, zero-based ``position``, ``word``, ``lang`` and ``probability``. Words are
    split on whitespace, lower-cased and stripped of leading and trailing non-letters. Texts without
    letters produce no rows.
    """
    _check_model_size(model.nbytes)

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches, model.slice_bytes):
            tokens, probabilities = model.label(batch["text"])
            doc_indices = np.repeat(np.arange(len(batch)), tokens.counts)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "position": np.arange(len(doc_indices))
                    - np.searchsorted(doc_indices, doc_indices),
                    "word": tokens.distinct.take(tokens.index),
                    "lang": pa.array(model.languages).take(
                        probabilities.argmax(axis=1)
                    ),
                    "probability": probabilities.max(axis=1).astype(np.float64),
                }
            )

    schema = (
        "doc_id bigint, position bigint, word string, lang string, probability double"
    )
    return select_id_and_text(docs).mapInArrow(label_batches, schema)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each document.

    Returns ``doc_id``, ``lang_pred``, ``score`` and the counts of ``words`` and language
    ``switches``. The prediction is the language with the highest mean probability over all words,
    and the score is that mean. Ties are broken alphabetically. Null texts and texts without letters
    get ``und`` with score 0. The result depends only on the text, which is never truncated, so
    duplicate rows get the same result and other columns are ignored. Null ids are preserved, and
    empty input returns no rows. No shuffle is required.
    """
    _check_model_size(model.nbytes)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        language_names = pa.array([*model.languages, UNDETERMINED_LANGUAGE])
        for batch in iter_batch_slices(batches, model.slice_bytes):
            tokens, probabilities = model.label(batch["text"])
            doc_indices = np.repeat(np.arange(len(batch)), tokens.counts)
            totals = np.stack(
                [
                    np.bincount(doc_indices, probs, len(batch))
                    for probs in probabilities.T
                ]
            )
            is_switch = (np.diff(probabilities.argmax(axis=1)) != 0) & (
                np.diff(doc_indices) == 0
            )
            predictions = np.where(
                tokens.counts > 0, totals.argmax(axis=0), len(model.languages)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": language_names.take(predictions),
                    "score": np.minimum(
                        totals.max(axis=0) / np.maximum(tokens.counts, 1), 1.0
                    ),
                    "words": tokens.counts,
                    "switches": np.bincount(
                        doc_indices[1:][is_switch], minlength=len(batch)
                    ),
                }
            )

    schema = (
        "doc_id bigint, lang_pred string, score double, words bigint, switches bigint"
    )
    return select_id_and_text(docs).mapInArrow(predict_batches, schema)


def _check_model_size(model_bytes: int) -> None:
    if model_bytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"A language model of {model_bytes} bytes is too large to broadcast."
        )


def _tokenize_texts(texts: pa.Array) -> _TokenizedTexts:
    """Split texts into words, using dictionary encoding to normalise each distinct token once."""
    raw_tokens = pc.ascii_split_whitespace(texts)
    encoded = raw_tokens.flatten().dictionary_encode()
    matches = pc.extract_regex(
        pc.utf8_lower(encoded.dictionary), r"(?P<word>\pL(?:.*[\pL\pM])?)"
    )
    normalized = pc.struct_field(matches, "word").dictionary_encode()
    word_ids = normalized.indices.fill_null(-1).to_numpy()[encoded.indices.to_numpy()]
    is_word = word_ids >= 0
    doc_indices = raw_tokens.value_parent_indices().to_numpy()[is_word]
    return _TokenizedTexts(
        normalized.dictionary,
        word_ids[is_word],
        np.bincount(doc_indices, minlength=len(texts)),
    )


def _build_lexicon(
    labelled: DataFrame, languages: tuple[str, ...], lexicon_size: int
) -> Lexicon:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                tokens = _tokenize_texts(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                counts = np.bincount(tokens.index, minlength=len(tokens.distinct))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(counts)),
                        "word": tokens.distinct,
                        "n": counts,
                    }
                )

    word_counts = materialize(
        labelled.select("lang", "text")
        .mapInArrow(count_words, "lang string, word string, n bigint")
        .filter(length("word") <= _MAX_LEXICON_WORD_LENGTH)
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") >= _MIN_LEXICON_COUNT)
    )
    totals = broadcast(word_counts.groupBy("lang").agg(F.sum("n").alias("total")))
    entries = word_counts.join(totals, "lang").selectExpr(
        "lang", "word", "n / total AS frequency"
    )
    entries = entries.filter(col("frequency") >= 1 / lexicon_size).toArrow()
    entries = entries.sort_by([("word", "ascending"), ("lang", "ascending")])
    words = entries["word"].combine_chunks().dictionary_encode()
    word_ids = words.indices.to_numpy()
    frequencies = entries["frequency"].to_numpy()
    offsets = np.searchsorted(word_ids, np.arange(len(words.dictionary) + 1)).astype(
        np.int32
    )
    language_ids = pc.index_in(entries["lang"].combine_chunks(), pa.array(languages))
    shares = (frequencies / np.bincount(word_ids, frequencies)[word_ids]).astype(
        np.float32
    )
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values) for values in (language_ids, shares)
    )
    return Lexicon(words.dictionary, *list_arrays, len(languages))


def _split_into_word_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each text into random-length runs of words, each with its own random ``draw`` key."""
    for batch in batches:
        for i, seed in enumerate(batch["draw"].to_pylist()):
            tokens = _tokenize_texts(batch["text"][i : i + 1])
            rng = np.random.default_rng(abs(seed))
            split_points = np.flatnonzero(
                rng.random(len(tokens.index)) < 1 / _RUN_WORDS
            )
            offsets = np.union1d(split_points, [0, len(tokens.index)]).astype(np.int32)
            runs = pa.ListArray.from_arrays(offsets, tokens.distinct.take(tokens.index))
            yield pa.record_batch(
                {
                    "draw": rng.integers(1 << 63, size=len(runs)),
                    "lang": pa.repeat(batch["lang"][i], len(runs)),
                    "words": runs,
                }
            )


def _iter_training_batches(
    runs: DataFrame, batch_count: int, languages: tuple[str, ...], lexicon: Lexicon
) -> Iterator[tuple[_WordFeatures, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of code-switched sequences as ``(features, word_ids, labels, lengths)``.

    ``word_ids`` maps each token to its row in ``features``.
    """
    batched_runs = runs.withColumn("batch", col("draw") % batch_count)
    for start in range(0, batch_count, _BATCHES_PER_CHUNK):
        chunk = batched_runs.filter(
            col("batch").between(start, start + _BATCHES_PER_CHUNK - 1)
        ).toArrow()
        for batch_id in range(start, min(start + _BATCHES_PER_CHUNK, batch_count)):
            batch = chunk.filter(pc.equal(chunk["batch"], batch_id))
            batch = batch.sort_by([("draw", "ascending"), ("lang", "ascending")])
            word_runs = batch["words"].combine_chunks()
            words = word_runs.flatten().dictionary_encode()
            run_ids = word_runs.value_parent_indices()
            labels = (
                pc.index_in(batch["lang"], pa.array(languages)).take(run_ids).to_numpy()
            )
            lengths = np.bincount(run_ids.to_numpy() // _CHAIN_RUNS)
            yield lexicon.features(
                words.dictionary
            ), words.indices.to_numpy(), labels, lengths


def _split_weights(weights: np.ndarray) -> list[np.ndarray]:
    return np.hsplit(weights, [1 << _HASH_BITS, -len(weights)])


def _compute_scores(features: _WordFeatures, weights: np.ndarray) -> np.ndarray:
    hashed_weights, lexicon_weights, _ = _split_weights(weights)
    scores = features.lexicon @ lexicon_weights.T
    for language_id, language_weights in enumerate(hashed_weights):
        contributions = language_weights[features.buckets] * features.values
        scores[:, language_id] += np.bincount(
            features.words, contributions, len(scores)
        )
    return scores


def _compute_gradient(
    weights: np.ndarray,
    features: _WordFeatures,
    word_ids: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return the gradient of the L2-regularised negative log-likelihood.

    This is the expected minus the observed feature counts, plus the regularisation term.
    """
    token_grad, transition_grad = forward_backward(
        _compute_scores(features, weights)[word_ids],
        _split_weights(weights)[2],
        lengths,
    )
    token_grad[np.arange(len(labels)), labels] -= 1
    non_initial = np.delete(np.arange(len(labels)), np.cumsum(lengths) - lengths)
    np.subtract.at(transition_grad, (labels[non_initial - 1], labels[non_initial]), 1)

    word_grad = np.stack(
        [np.bincount(word_ids, grad, len(features.lexicon)) for grad in token_grad.T]
    )
    hashed_grad = [
        np.bincount(
            features.buckets, grad[features.words] * features.values, 1 << _HASH_BITS
        )
        for grad in word_grad
    ]
    return (
        np.hstack([hashed_grad, word_grad @ features.lexicon, transition_grad])
        + _L2_PENALTY * weights
    )
