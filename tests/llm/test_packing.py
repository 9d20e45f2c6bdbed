"""Round-trip tests for packing documents into power-of-two length buckets."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from recordflow.llm import queries
from recordflow.llm.documents import storage_order_key
from recordflow.llm.packing import (
    bucket_pieces,
    pack_documents,
    compute_piece_lengths,
    split_documents,
    write_buckets,
)
from tests.llm.samples import EDGE_CASE_ROWS, to_multiset
from tests.support import collect_dicts, collect_tuples


def reference_split_chunks(doc_id, ids, max_length):
    """Split token IDs into chunks, greedily taking the largest power-of-two length that fits."""
    start = 0
    while start < len(ids):
        length = max(
            2**k for k in range(20) if 2**k <= min(max_length, len(ids) - start)
        )
        yield doc_id, start, length, len(ids), np.array(
            ids[start:][:length], "<u4"
        ).tobytes()
        start += length


def test_piece_lengths_follow_binary_decomposition():
    assert compute_piece_lengths(2 * 4096 + 512 + 8 + 1, 4096) == [
        4096,
        4096,
        512,
        8,
        1,
    ]
    assert compute_piece_lengths(4096, 4096) == [4096]
    assert compute_piece_lengths(3, 1) == [1, 1, 1]


def test_edge_case_rows_round_trip_with_contiguous_slots(
    odd_docs, word_tokenizer, plain_ids, tmp_path
):
    packed_df = bucket_pieces(
        split_documents(odd_docs, word_tokenizer, 2, 1024), batch_tokens=1 << 16
    )
    expected = Counter(
        piece
        for doc_id, text, *_ in EDGE_CASE_ROWS
        for piece in reference_split_chunks(doc_id, plain_ids(text), 1024)
    )
    assert (
        to_multiset(packed_df, "doc_id", "start", "length", "doc_tokens", "token_ids")
        == expected
    )

    rows = sorted(collect_dicts(packed_df), key=lambda row: row["sequence_id"])
    assert [row["sequence_id"] for row in rows] == list(range(len(rows)))
    assert [row["length"] for row in rows] == sorted(
        (row["length"] for row in rows), reverse=True
    )
    slots_by_length = defaultdict(list)
    for row in rows:
        assert (row["offset"], row["batch"]) == (
            0,
            row["slot"] * row["length"] // (1 << 16),
        )
        slots_by_length[row["length"]].append(row["slot"])
    assert all(slots == list(range(len(slots))) for slots in slots_by_length.values())

    write_buckets(packed_df, str(tmp_path / "buckets"))
    for length, slots in slots_by_length.items():
        bucket = pq.read_table(tmp_path / f"buckets/length={length}")
        assert sorted(bucket["slot"].to_pylist()) == slots


def test_sequences_are_independent_of_partitioning(odd_docs, word_tokenizer):
    single_partition_df, multi_partition_df = (
        pack_documents(odd_docs.repartition(n), word_tokenizer, 2) for n in (1, 5)
    )
    assert to_multiset(single_partition_df) == to_multiset(multi_partition_df)


def test_buckets_can_preserve_storage_order(spark, word_tokenizer, tmp_path):
    docs = spark.range(0, 60, 1, 12).selectExpr(
        "-id AS doc_id", "repeat('a b ', int(id)) AS text"
    )
    docs.write.parquet(str(tmp_path / "sorted"))
    stored_df = spark.read.parquet(str(tmp_path / "sorted"))
    packed_df = pack_documents(
        stored_df, word_tokenizer, 2, max_length=16, order=storage_order_key(stored_df)
    )
    rows = collect_tuples(packed_df, "sequence_id", "length", "doc_id", "start")
    assert rows == sorted(rows, key=lambda row: (-row[1], -row[2], row[3]))


def test_empty_input_returns_no_sequences(no_docs, word_tokenizer):
    assert pack_documents(no_docs, word_tokenizer, 2).count() == 0


def test_max_length_must_be_power_of_two(odd_docs, word_tokenizer):
    with pytest.raises(ValueError, match="power of two"):
        split_documents(odd_docs, word_tokenizer, 2, 1000)


def test_query_checksums_match_reference_on_sample(
    spark, sample_dir, sample_rows, plain_ids
):
    expected = Counter(
        (*piece[:4], zlib.crc32(piece[4]))
        for row in sample_rows
        for piece in reference_split_chunks(row["doc_id"], plain_ids(row["text"]), 4096)
    )
    pieces_df = queries.packed_pieces(spark, sample_dir)
    assert (
        to_multiset(pieces_df, "doc_id", "start", "length", "doc_tokens", "ids_crc32")
        == expected
    )
