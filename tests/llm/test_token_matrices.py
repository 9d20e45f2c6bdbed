"""Test best-fit packing against a linear search, and round-trip the written token matrices."""

from collections import Counter
from itertools import pairwise

import numpy as np
import tokenizers
from hypothesis import given
from hypothesis import strategies as st

from recordflow.llm import queries
from recordflow.llm.best_fit import best_fit_decreasing
from recordflow.llm.token_matrices import (
    load_shard,
    read_sequences,
    write_token_matrices,
)
from recordflow.llm.tokenizers import vocabulary_path
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df
from tests.support import collect_dicts


def extract_validated_segments(rows, row_length):
    """Validate each row's position IDs and padding, then yield its ``(doc_id, start, ids)`` segments."""
    for row in rows:
        ids = np.frombuffer(row["input_ids"], "<u2").tolist()
        spans, padding = (
            list(pairwise(row["cu_seqlens"])),
            row_length - row["cu_seqlens"][-1],
        )
        positions = [
            position for start, stop in spans for position in range(stop - start)
        ]
        assert (
            np.frombuffer(row["position_ids"], "<u2").tolist()
            == positions + [0] * padding
        )
        assert ids[row_length - padding :] == [2] * padding
        for doc_id, doc_start, (start, stop) in zip(
            row["doc_ids"], row["doc_starts"], spans
        ):
            yield doc_id, doc_start, tuple(ids[start:stop])


def split_into_chunks(doc_id, ids, row_length):
    return [
        (doc_id, start, tuple(ids[start : start + row_length]))
        for start in range(0, len(ids), row_length)
    ]


@given(
    st.integers(1, 40).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c)))
    )
)
def test_segment_tree_best_fit_matches_linear_search(case):
    capacity, sizes = case
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= capacity), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)

    bins = best_fit_decreasing(sizes, capacity)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    assert sorted(sum(sizes[item] for item in items) for items in bins) == sorted(loads)


def test_edge_case_rows_round_trip_with_partition_independent_files(
    spark, odd_docs, word_tokenizer, plain_ids, tmp_path
):
    for num_partitions in (1, 5):
        output_dir = str(tmp_path / f"from {num_partitions}")
        write_token_matrices(
            odd_docs.repartition(num_partitions),
            word_tokenizer,
            output_dir,
            2,
            100,
            200_000,
        )
    files_a, files_b = (
        {f.name: f.read_bytes() for f in d.glob("shard-*")} for d in tmp_path.iterdir()
    )
    assert files_a == files_b and len(files_a) > 2

    rows = collect_dicts(read_sequences(spark, output_dir))
    expected = (
        chunk
        for doc_id, text, *_ in EDGE_CASE_ROWS
        for chunk in split_into_chunks(doc_id, plain_ids(text), 100)
    )
    assert Counter(extract_validated_segments(rows, 100)) == Counter(expected)

    last_row = rows[-1]
    shard = load_shard(output_dir, last_row["shard"])
    start, stop = shard["row_bounds"][last_row["row"] :][:2]
    assert shard["cu_seqlens"][start:stop].tolist() == last_row["cu_seqlens"]
    mmap_matrix = np.load(
        f"{output_dir}/shard-{last_row['shard']:07d}.npy", mmap_mode="r"
    )
    assert mmap_matrix[last_row["row"]].tobytes() == last_row["input_ids"]


def test_split_document_decodes_to_original_text(spark, byte_tokenizer, tmp_path):
    text = "Grüße aus 東京 🙂\n\n  with   all its blanks\t" * 20
    write_token_matrices(
        create_documents_df(spark, [(1, text)]), byte_tokenizer, str(tmp_path), 2, 7
    )
    segments = sorted(
        extract_validated_segments(
            collect_dicts(read_sequences(spark, str(tmp_path))), 7
        )
    )
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        vocabulary_path("byte_bpe_50k.json")
    )
    assert (
        reference_tokenizer.decode(
            [token for *_, ids in segments for token in ids][:-1]
        )
        == text
    )


def test_empty_input_writes_empty_index(spark, no_docs, word_tokenizer, tmp_path):
    write_token_matrices(no_docs, word_tokenizer, str(tmp_path), 2)
    assert read_sequences(spark, str(tmp_path)).count() == 0


def test_query_packs_sample_with_under_one_percent_padding(
    spark, sample_dir, sample_rows, plain_ids
):
    rows = collect_dicts(queries.packed_token_matrices(spark, sample_dir))
    encoded = ((row["doc_id"], plain_ids(row["text"])) for row in sample_rows)
    chunks = [
        chunk
        for doc_id, ids in encoded
        for chunk in split_into_chunks(doc_id, ids, 4096)
    ]
    assert Counter(extract_validated_segments(rows, 4096)) == Counter(chunks)
    assert sum(len(ids) for *_, ids in chunks) > 0.99 * 4096 * len(rows)
