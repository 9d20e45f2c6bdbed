"""Tests for the Feistel permutation and the shard assignment based on it."""

import math
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from recordflow.llm import queries
from recordflow.llm.sharding import (
    FeistelPermutation,
    row_number_at,
    shard_documents,
    write_shards,
)
from tests.llm.samples import EDGE_CASE_ROWS, assert_columns_preserved, to_multiset
from tests.support import get_physical_plan, collect_dicts, collect_tuples


def assert_shards_balanced_and_contiguous(assignments, num_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(assignments):
        slots_by_shard[shard].append(slot)
    assert list(slots_by_shard) == list(range(num_shards))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert (
        max(map(len, slots_by_shard.values())) - min(map(len, slots_by_shard.values()))
        <= 1
    )


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64, 1057])
def test_permutation_is_bijective_and_invertible(spark, size):
    permutation = FeistelPermutation(size, seed=size)
    permuted_df = spark.range(size).withColumn("to", permutation.forward(col("id")))
    rows = collect_tuples(
        permuted_df.withColumn("back", permutation.inverse(col("to")))
    )
    assert (
        sorted(permuted for _, permuted, _ in rows)
        == [restored for *_, restored in rows]
        == list(range(size))
    )


def test_row_numbers_beyond_32_bits_round_trip(spark):
    size = 10**12 + 39
    permutation = FeistelPermutation(size)
    permuted_df = spark.range(size - 200, size).withColumn(
        "to", permutation.forward(col("id"))
    )
    rows = collect_tuples(
        permuted_df.withColumn("back", permutation.inverse(col("to")))
    )
    assert all(
        original == restored and 0 <= permuted < size
        for original, permuted, restored in rows
    )


def test_different_seeds_produce_uncorrelated_permutations(spark):
    permuted_cols = [
        FeistelPermutation(5000, n).forward(col("id")).alias(f"seed{n}") for n in (0, 1)
    ]
    correlations = np.corrcoef(
        np.array(collect_tuples(spark.range(5000).select("id", *permuted_cols))).T
    )
    assert np.abs(correlations - np.eye(3)).max() < 0.05


def test_edge_case_rows_get_deterministic_invertible_slots(odd_docs):
    sharded_df = shard_documents(odd_docs, 4, seed=7)
    assert_shards_balanced_and_contiguous(
        collect_tuples(sharded_df, "shard", "slot"), 4
    )
    assert_columns_preserved(sharded_df, odd_docs, "shard", "slot")

    row_number_col = row_number_at(
        col("shard"), col("slot"), len(EDGE_CASE_ROWS), 4, seed=7
    ).alias("at")
    doc_ids = sorted(
        (row[0] for row in EDGE_CASE_ROWS),
        key=lambda doc_id: (doc_id is not None, doc_id),
    )
    expected = [
        (row_number, row_number, doc_id) for row_number, doc_id in enumerate(doc_ids)
    ]
    assert (
        collect_tuples(sharded_df.select("row_number", row_number_col, "doc_id"))
        == expected
    )
    assert to_multiset(sharded_df) == to_multiset(
        shard_documents(odd_docs.repartition(5), 4, seed=7)
    )
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", get_physical_plan(sharded_df)
    )


def test_written_parts_contain_consecutive_slots(odd_docs, tmp_path):
    write_shards(shard_documents(odd_docs, 2), str(tmp_path / "out"), rows_per_part=4)
    parts = [pq.read_table(tmp_path / f"out/shard=0/part={part}") for part in range(3)]
    assert [part["slot"].to_pylist() for part in parts] == [
        [0, 1, 2, 3],
        [4, 5, 6, 7],
        [8, 9],
    ]


def test_write_preserves_input_column_named_part(spark, tmp_path):
    docs = spark.range(2).selectExpr(
        "id AS doc_id", "if(id = 0, 'intro', 'body') AS Part"
    )
    write_shards(shard_documents(docs, 1), str(tmp_path / "out"))
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "out")), *docs.columns
    ) == collect_tuples(docs)


def test_shard_assignments_match_reference_feistel_network(spark):
    count, seed = 103, 5
    high_radix = math.isqrt(count - 1) + 1
    low_radix = math.ceil(count / high_radix)

    def permute(index):
        for round_key in range(1, 9):
            (left, right), digest = divmod(index, low_radix), 42
            for value, num_bytes in ((seed, 8), (round_key, 4), (right, 8)):
                digest = xxh64_intdigest(value.to_bytes(num_bytes, "little"), digest)
            index = (
                right * high_radix + (left + digest - (digest >> 63 << 64)) % high_radix
            )
        return index if index < count else permute(index)

    sharded_df = shard_documents(
        spark.range(count).selectExpr("3 * id AS doc_id"), 4, seed
    )
    expected = [(3 * index, *divmod(permute(index), 4)) for index in range(count)]
    assert collect_tuples(sharded_df, "doc_id", "slot", "shard") == expected


def test_empty_input_returns_no_rows(no_docs):
    assert shard_documents(no_docs, 8).count() == 0


def test_query_shards_every_sample_document(spark, sample_dir, sample_rows):
    rows = collect_dicts(queries.shuffled_shards(spark, sample_dir))
    assert_shards_balanced_and_contiguous(
        [(row["shard"], row["slot"]) for row in rows], 8
    )
    texts = {row["doc_id"]: row["text"].encode() for row in sample_rows}
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in rows
    ) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
