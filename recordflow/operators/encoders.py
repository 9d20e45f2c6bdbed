"""Text embedding encoders, either built in or backed by an external model."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    log1p,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from recordflow.execution import (
    materialize,
    materialize_and_count,
    create_empty_df,
    register_pickle_by_value,
)
from recordflow.functions.text import tokenize
from recordflow.functions.vectors import matrix_to_arrow, to_matrix, normalize_rows
from recordflow.operators.clustering import sum_over_batches
from recordflow.operators.grouping import look_up
from recordflow.schemas import Schema, to_ddl

register_pickle_by_value(__name__)

# Words are identified by their 64-bit hash.
WORD_VECTORS_SCHEMA: Schema = {
    "word": "bigint",
    "common": "boolean",
    "vector": "array<float>",
}

# Maximum number of word vectors to broadcast. The rest are joined, which gives the same result.
MAX_COMMON_WORDS = 1 << 16

_OVERSAMPLING_DIMS = 16
# Singular values below this fraction of the largest are treated as rounding error.
_RANK_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Encoder:
    """A named text encoder. Vectors are comparable only if their encoder names match.

    ``embed(df, text_col, row_id)`` sets the ``embedding`` column. ``row_id`` must be a unique key.
    """

    name: str
    dimension: int
    embed: Callable[[DataFrame, str, str], DataFrame]


def column_encoder(
    name: str, dimension: int, encode: Callable[[Column], Column]
) -> Encoder:
    """Create an encoder from a column function, such as a pandas UDF wrapping a neural model."""
    return Encoder(
        name,
        dimension,
        lambda df, text_col, _: df.withColumn("embedding", encode(col(text_col))),
    )


def hashing_encoder(dimension: int) -> Encoder:
    """Create an encoder that sums hash-seeded random word vectors and needs no training.

    Texts that share words get similar embeddings. Only a text with no words gets a zero vector.
    """

    @arrow_udf("array<float>")
    def encode(texts: pa.Array) -> pa.Array:
        row_idx, words = _flatten_words(texts)
        unique_words, word_idx = np.unique(words, return_inverse=True)
        word_vectors = _hashed_directions(unique_words, dimension)
        sums = _sparse_dense_matmul(
            row_idx, word_idx, np.ones(len(row_idx)), word_vectors, len(texts)
        )
        return matrix_to_arrow(normalize_rows(sums))

    return column_encoder(
        f"hashing-{dimension}", dimension, lambda text: encode(_hash_words(text))
    )


def fit_word_vectors(
    corpus: DataFrame,
    dimension: int,
    iterations: int = 3,
    max_common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Learn a vector for every word in ``text`` using latent semantic analysis.

    The leading singular vectors of the IDF-weighted document-term matrix are computed by
    randomised subspace iteration (Halko, Martinsson and Tropp, 2011) over the full vocabulary.
    They are stored as a table with one row per word, and each iteration reads every text once.
    """
    texts, text_count = materialize_and_count(
        corpus.select(
            monotonically_increasing_id().alias("row"),
            _hash_words("text").alias("words"),
        )
    )
    doc_freqs, vocab_size = materialize_and_count(
        texts.select(explode("words").alias("word")).groupBy("word").count()
    )
    if not vocab_size:
        return create_empty_df(corpus.sparkSession, WORD_VECTORS_SCHEMA)
    subspace_dim = dimension + _OVERSAMPLING_DIMS

    @arrow_udf("array<double>")
    def init_vectors(words: pa.Array) -> pa.Array:
        return _to_list_array(_hashed_directions(words.to_numpy(), subspace_dim))

    rank = struct((-col("count")).alias("rarity"), "word")
    common_cutoff = (
        doc_freqs.orderBy(rank).limit(max_common_words).agg(F.max(rank)).scalar()
    )
    idf = log1p(text_count / col("count")).alias("idf")
    word_weights = materialize(
        doc_freqs.select("word", (rank <= common_cutoff).alias("common"), idf)
    )
    subspace = word_weights.withColumn("vector", init_vectors("word"))
    transform = np.eye(subspace_dim)
    for _ in range(iterations):
        product = _multiply_by_covariance(
            texts, _WordTable(subspace, vocab_size > max_common_words), transform
        )
        subspace = materialize(product.join(word_weights, "word"))
        transform, singular_values = _compute_orthonormal_transform(
            subspace, subspace_dim
        )
    projection = (transform * np.sqrt(singular_values / singular_values[0]))[
        :, :dimension
    ]

    @arrow_udf("array<float>")
    def project_vectors(vectors: pa.Array, weights: pa.Array) -> pa.Array:
        return matrix_to_arrow(
            weights.to_numpy()[:, None] * (to_matrix(vectors) @ projection)
        )

    return subspace.select(
        "word", "common", project_vectors("vector", "idf").alias("vector")
    )


def word_vector_encoder(name: str, word_vectors: DataFrame) -> Encoder:
    """Create an encoder that sums a text's word vectors and normalises the sum to unit length.

    The embedding is null if none of the text's words are in the vocabulary.
    """
    dimension, has_rare = word_vectors.selectExpr(
        "max(size(vector))", "any(NOT common)"
    ).first()
    if not dimension:
        return column_encoder(name, 0, lambda text: lit(None).cast("array<float>"))
    table = _WordTable(word_vectors.withColumn("idf", lit(1.0)), has_rare)
    common_broadcast = table.common

    @arrow_udf("array<float>")
    def encode(texts: pa.Array, rare_entries: pa.Array) -> pa.Array:
        row_idx, word_idx, _, _, vectors = _lookup_known_words(
            texts, rare_entries, common_broadcast
        )
        sums = _sparse_dense_matmul(
            row_idx, word_idx, np.ones(len(row_idx)), vectors, len(texts)
        )
        return matrix_to_arrow(normalize_rows(sums), null=~sums.any(axis=1))

    def embed(df: DataFrame, text_col: str, row_id: str) -> DataFrame:
        df = table.with_rare(df, _hash_words(text_col), row_id)
        return df.withColumn("embedding", encode(_hash_words(text_col), "_rare")).drop(
            "_rare"
        )

    return Encoder(name, dimension, embed)


class _WordTable:
    """Per-word ``idf`` and ``vector`` lookup. Common words are broadcast; rare words are joined."""

    def __init__(self, table: DataFrame, has_rare: bool):
        common = table.where("common").toArrow().sort_by("word")
        arrays = (
            common["word"].to_numpy(),
            common["idf"].to_numpy(),
            to_matrix(common["vector"]),
        )
        self.common = table.sparkSession.sparkContext.broadcast(arrays)
        self._table, self._has_rare = table, has_rare

    def with_rare(self, df: DataFrame, words: Column, row_id: str) -> DataFrame:
        """Add a ``_rare`` array holding the table entries for each row's rare ``words``."""
        if not self._has_rare:
            return df.withColumn("_rare", expr("CAST(NULL AS array<int>)"))
        rare_words = df.select(row_id, explode(words).alias("word")).join(
            broadcast(self._table.where("common").select("word")), "word", "left_anti"
        )
        matched = look_up(
            rare_words, self._table.where("NOT common"), ["word"], row_id, "inner"
        )
        entries = sort_array(collect_list(struct("word", "idf", "vector")))
        return df.join(
            matched.groupBy(row_id).agg(entries.alias("_rare")), row_id, "left"
        )


def _hashed_directions(words: np.ndarray, dimension: int) -> np.ndarray:
    """Generate a vector of values in [-1, 1] per word, using SplitMix64 seeded with its hash."""
    steps = np.arange(1, dimension + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    state = words.view(np.uint64)[:, None] + steps
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        state = (state ^ state >> np.uint64(shift)) * np.uint64(factor)
    return state.view(np.int64) / 2**63


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _hash_words(text: Column | str) -> Column:
    """Hash each distinct word in the text."""
    return F.transform(array_distinct(tokenize(text)), lambda word: xxhash64(word))


def _flatten_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten lists of words into parallel arrays of row indices and word hashes."""
    return texts.value_parent_indices().to_numpy(), texts.flatten().to_numpy()


def _lookup_known_words(
    texts: pa.Array, rare_entries: pa.Array, common_broadcast: Broadcast
) -> list[np.ndarray]:
    """Return ``[row_idx, word_idx, words, idf, vectors]`` for the in-vocabulary words.

    The first two arrays have one element per occurrence. ``word_idx`` indexes into the last three.
    """
    common_words, idf, vectors = common_broadcast.value
    row_idx, words = _flatten_words(texts)
    word_idx = np.searchsorted(common_words, words).clip(max=len(common_words) - 1)
    is_common = common_words[word_idx] == words
    used_idx, word_idx = np.unique(word_idx[is_common], return_inverse=True)
    common_arrays = [
        row_idx[is_common],
        word_idx,
        common_words[used_idx],
        idf[used_idx],
        vectors[used_idx],
    ]
    if not len(entries := rare_entries.flatten()):
        return common_arrays
    words, idf, vectors = entries.flatten()
    words, first_idx, word_idx = np.unique(
        words, return_index=True, return_inverse=True
    )
    rare_arrays = [
        rare_entries.value_parent_indices(),
        word_idx + len(used_idx),
        words,
        idf.take(first_idx),
    ]
    return list(
        map(
            np.concatenate,
            zip(common_arrays, [*rare_arrays, to_matrix(vectors.take(first_idx))]),
        )
    )


def _sparse_dense_matmul(
    row_idx: np.ndarray,
    col_idx: np.ndarray,
    weights: np.ndarray,
    dense: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Multiply a sparse matrix in coordinate (COO) format by a dense matrix."""
    columns = [
        np.bincount(row_idx, weights * values[col_idx], num_rows)
        for values in dense.T.copy()
    ]
    return np.column_stack(columns).astype(np.float64)


def _multiply_by_covariance(
    texts: DataFrame, table: _WordTable, transform: np.ndarray
) -> DataFrame:
    """Compute ``X.T @ X @ vectors @ transform``, where ``X`` has each text's unit-norm IDF weights.

    Each task pre-aggregates its partial sums for common words before the shuffle.
    """
    common_broadcast = table.common

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_words = common_broadcast.value[0]
        totals = np.zeros_like(common_broadcast.value[2])
        for batch in batches:
            row_idx, word_idx, words, idf, vectors = _lookup_known_words(
                *batch.columns, common_broadcast
            )
            weights = (
                idf[word_idx]
                / np.sqrt(np.bincount(row_idx, idf[word_idx] ** 2))[row_idx]
            )
            projected = (
                _sparse_dense_matmul(row_idx, word_idx, weights, vectors, len(batch))
                @ transform
            )
            sums = _sparse_dense_matmul(
                word_idx, row_idx, weights, projected, len(words)
            )
            is_common = np.isin(words, common_words)
            totals[np.searchsorted(common_words, words[is_common])] += sums[is_common]
            yield pa.record_batch(
                {"word": words[~is_common], "part": _to_list_array(sums[~is_common])}
            )
        is_nonzero = totals.any(axis=1)
        yield pa.record_batch(
            {
                "word": common_words[is_nonzero],
                "part": _to_list_array(totals[is_nonzero]),
            }
        )

    texts = table.with_rare(texts, col("words"), "row").select("words", "_rare")
    sum_exprs = ", ".join(f"sum(part[{axis}])" for axis in range(len(transform)))
    partial_sums = texts.mapInArrow(multiply, "word bigint, part array<double>")
    return partial_sums.groupBy("word").agg(expr(f"array({sum_exprs}) AS vector"))


def _compute_orthonormal_transform(
    subspace: DataFrame, subspace_dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the transform from ``vector`` to its left singular vectors, and the singular values."""

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        vectors = to_matrix(batch["vector"])
        return vectors.T @ vectors

    eigenvectors, eigenvalues, _ = np.linalg.svd(
        sum_over_batches(
            subspace.select("vector"), compute_gram_matrix, (subspace_dim, subspace_dim)
        )
    )
    singular_values = np.sqrt(eigenvalues)
    signs = np.where(eigenvectors.sum(axis=0) < 0, -1, 1)
    norms = np.where(
        singular_values > _RANK_TOLERANCE * singular_values[0], singular_values, np.inf
    )
    return eigenvectors * signs / norms, singular_values
