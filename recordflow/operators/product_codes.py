"""Product quantization: search compact codes first, then rerank the best using full vectors.

The residual between a unit vector and its inverted list's centroid is split into 4-dimensional
subvectors, each stored as the index of the nearest of 256 codewords (Jegou, Douze and Schmid, "Product
Quantization for Nearest Neighbor Search", 2011). A code is one sixteenth the size of its vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from recordflow.execution import materialize, register_pickle_by_value
from recordflow.functions.vectors import cosine_similarity, to_matrix, normalize_rows
from recordflow.operators.grouping import rank_and_limit, ranking_order
from recordflow.operators.keys import prefilter_by_values
from recordflow.operators.vector_search import topk_in_lists

register_pickle_by_value(__name__)

# Maximum size of the hash-based sample used to fit the codebook. All vectors are still encoded.
MAX_SAMPLE_VECTORS = 1 << 13

_NUM_CODEWORDS = 256
_SUBVECTOR_DIM = 4
_KMEANS_ITERATIONS = 8


def fit_codebook(
    members_df: DataFrame, sample_size: int = MAX_SAMPLE_VECTORS
) -> np.ndarray:
    """Fit a codebook whose row ``n`` holds codeword ``n`` of every subspace.

    ``members_df`` must include the ``centroid`` of each row's inverted list.
    """
    sample_df = members_df.orderBy(xxhash64("emb_id")).limit(sample_size)
    sample = (
        sample_df.select("emb_id", "embedding", "centroid").toArrow().sort_by("emb_id")
    )
    residuals = np.random.default_rng(0).permutation(
        np.unique(_compute_residuals(sample), axis=0)
    )
    codebook = residuals[:_NUM_CODEWORDS].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _codebook_indices(_encode(residuals, codebook), codebook)
        sums = np.zeros_like(codebook)
        counts = np.zeros_like(codebook)
        np.add.at(sums, assignments, residuals)
        np.add.at(counts, assignments, 1)
        np.divide(sums, counts, out=codebook, where=counts > 0)
    return codebook


def with_codes(members_df: DataFrame, codebook: np.ndarray) -> DataFrame:
    """Replace ``centroid`` with each row's similarity to it (``centroid_cos``) and its PQ ``code``."""
    members_df = members_df.drop("centroid_cos", "code")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            residuals = _compute_residuals(batch)
            codes = pa.array([code.tobytes() for code in _encode(residuals, codebook)])
            centroid_cos = pa.array(1 - (residuals**2).sum(axis=1) / 2)
            batch = batch.drop_columns("centroid")
            yield batch.append_column("centroid_cos", centroid_cos).append_column(
                "code", codes
            )

    passthrough_ddl = members_df.drop("centroid").schema.toDDL()
    return members_df.mapInArrow(
        encode_batches, f"{passthrough_ddl}, centroid_cos double, code binary"
    )


def nearest_by_codes(
    members_df: DataFrame,
    probes_df: DataFrame,
    codebook: np.ndarray,
    k: int,
    shortlist_size: int,
) -> DataFrame:
    """Shortlist each query's best PQ codes in its probed lists, then return the top ``k`` by exact ``cos``.

    Full vectors are read only from lists that contain a shortlisted row. If the probes have
    ``filters``, only members with matching ``facets`` are shortlisted.
    """

    def estimate_similarity(
        query_batch: pa.RecordBatch, code_batch: pa.RecordBatch
    ) -> np.ndarray:
        codes = np.frombuffer(b"".join(code_batch["code"].to_pylist()), np.uint8)
        residuals = codebook[
            _codebook_indices(codes.reshape(len(code_batch), -1), codebook)
        ]
        centroid_cos = query_batch["centroid_cos"].to_numpy()[:, None]
        return (
            centroid_cos
            + normalize_rows(to_matrix(query_batch["embedding"])) @ residuals.T
        )

    probes_df = materialize(probes_df)
    facet_cols = ["facets"] if "filters" in probes_df.columns else []
    codes_df = members_df.select("list_id", "emb_id", "code", *facet_cols)
    shortlist_df = materialize(
        topk_in_lists(codes_df, probes_df, shortlist_size, estimate_similarity).drop(
            "cos", "hit_rank"
        )
    )
    vectors_df = prefilter_by_values(
        members_df.select("list_id", "emb_id", "embedding"), "list_id", shortlist_df
    )
    queries_df = probes_df.filter("probe_no = 1").selectExpr(
        "query_id", "embedding AS asked"
    )
    scored_df = (
        vectors_df.join(shortlist_df, ["list_id", "emb_id"])
        .join(queries_df, "query_id")
        .select(
            "query_id", "emb_id", cosine_similarity("embedding", "asked").alias("cos")
        )
    )
    return rank_and_limit(scored_df, ["query_id"], ranking_order("cos", "emb_id"), k)


def _compute_residuals(members: pa.RecordBatch | pa.Table) -> np.ndarray:
    return normalize_rows(to_matrix(members["embedding"])) - normalize_rows(
        to_matrix(members["centroid"])
    )


def _encode(residuals: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    codes = []
    for start in range(0, codebook.shape[1], _SUBVECTOR_DIM):
        subvectors, codewords = (
            matrix[:, start : start + _SUBVECTOR_DIM]
            for matrix in (residuals, codebook)
        )
        codes.append(
            (subvectors @ codewords.T - (codewords**2).sum(axis=1) / 2).argmax(axis=1)
        )
    return np.column_stack(codes).astype(np.uint8)


def _codebook_indices(
    codes: np.ndarray, codebook: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the codebook index arrays that reconstruct the encoded vectors."""
    dims = np.arange(codebook.shape[1])
    return codes[:, dims // _SUBVECTOR_DIM], dims
