"""Test SimHash near-duplicate detection against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col, explode, xxhash64

from recordflow.llm import queries
from recordflow.llm.simhash import (
    find_near_duplicate_edges,
    find_hot_variants,
    drop_near_duplicates,
    mark_near_duplicates,
    wildcard_variants,
)
from tests.llm.samples import EDGE_CASE_ROWS, assert_columns_preserved, to_multiset
from tests.support import create_df, collect_tuples


def reference_simhash(text, words_per_shingle=4):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - words_per_shingle + 1, 1)) if words else ()
    shingles = (" ".join(words[start : start + words_per_shingle]) for start in starts)
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    bits = ("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return int("".join(bits) or "0", 2)


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(values, max_distance):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_simhash_components(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    values = {value for _, value in fingerprints}
    components = find_connected_components(
        values, find_pairs_within_distance(values, 4)
    )
    ids_by_component = {}
    for doc_id, value in fingerprints:
        ids_by_component.setdefault(components[value], []).extend(
            [] if doc_id is None else [doc_id]
        )
    return Counter(
        (
            doc_id,
            f"{value:016x}",
            min(ids_by_component[components[value]], default=None),
        )
        for doc_id, value in fingerprints
    )


@pytest.mark.parametrize(
    "distance, sizes",
    [(4, ()), (4, (1000, 5)), (4, (1, 4096)), (4, (1, 5)), (1, (2, 5)), (7, (16, 20))],
)
def test_edges_produce_same_components_as_brute_force(spark, distance, sizes):
    rng, values = random.Random(distance), {0, 2**64 - 1, 2**63}

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for _ in range(150):
        value = rng.getrandbits(64)
        values |= {
            value,
            flip_random_bits(value, distance),
            flip_random_bits(value, distance + 1),
        }
    values |= {flip_random_bits(value, rng.randrange(6)) for _ in range(150)}
    values = [value - (value >> 63 << 64) for value in values]

    fingerprints_df = create_df(
        spark, {"fingerprint": "bigint"}, [(value,) for value in values]
    )
    edges = collect_tuples(find_near_duplicate_edges(fingerprints_df, distance, *sizes))
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_pairs_within_distance(values, distance)
    )


@pytest.mark.parametrize("distance", [1, 4])
def test_hot_variants_from_segment_counts_match_direct_counts(spark, distance):
    masked_hash = xxhash64("id").bitwiseAND(-(2**63) + 0x3000_0300_0030_0003)
    fingerprints_df = spark.range(1000, numPartitions=2).select(
        masked_hash.alias("fingerprint")
    )
    variants_df = fingerprints_df.select(
        explode(wildcard_variants(col("fingerprint"), distance))
    )
    counts = collect_tuples(variants_df.groupBy("col").count())
    threshold = sorted(count for _, count in counts)[len(counts) // 2]
    expected = [(variant, count) for variant, count in counts if count > threshold]
    assert (
        expected
        and collect_tuples(find_hot_variants(fingerprints_df, distance, threshold))
        == expected
    )


def test_dense_cluster_produces_bounded_edge_count(spark):
    cluster_df = spark.range(1 << 11)
    assert 2047 <= find_near_duplicate_edges(cluster_df).count() < 64 * 2048


@pytest.mark.parametrize("sizes", [(1000, 5), (1, 1000), (1, 1)])
def test_finds_pair_sharing_one_variant_at_every_wildcard_position(spark, sizes):
    rng = random.Random(0)
    segments = [range(21), range(21, 42), range(42, 64)]
    pairs = set()
    for wildcard in range(64):
        other_segment_bits = (
            rng.sample(bits, 2) for bits in segments if wildcard not in bits
        )
        value = rng.getrandbits(64)
        neighbor = value ^ sum(1 << bit for bit in sum(other_segment_bits, [wildcard]))
        pairs.add(frozenset(x - (x >> 63 << 64) for x in (value, neighbor)))
    fingerprints_df = create_df(
        spark, {"fingerprint": "bigint"}, [(x,) for pair in pairs for x in pair]
    )
    assert (
        set(
            map(
                frozenset,
                collect_tuples(find_near_duplicate_edges(fingerprints_df, 5, *sizes)),
            )
        )
        == pairs
    )


def test_finds_near_duplicates_among_unrelated_fingerprints_sharing_a_segment(spark):
    rng, values = random.Random(0), []
    for _ in range(500):
        value = rng.getrandbits(42) << 21
        bits = rng.sample(range(21, 42), 2) + rng.sample(range(42, 63), 2)
        values += [value, value ^ sum(1 << bit for bit in bits)]
    fingerprints_df = create_df(
        spark, {"fingerprint": "bigint"}, [(value,) for value in values]
    )
    edges = collect_tuples(find_near_duplicate_edges(fingerprints_df, cell_size=300))
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_pairs_within_distance(values, 4)
    )


def test_edge_case_rows_match_brute_force(odd_docs):
    assert to_multiset(mark_near_duplicates(odd_docs)) == reference_simhash_components(
        EDGE_CASE_ROWS
    )


def test_deduplication_keeps_one_row_per_component(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    expected_ids = [None, -(2**63), 1, 4, 7, 8, 9, 10, 11, 11, 2**63 - 1]
    assert collect_tuples(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in expected_ids
    ]
    assert_columns_preserved(deduplicated_df, odd_docs)


def test_empty_input_returns_no_components(no_docs):
    assert mark_near_duplicates(no_docs).count() == 0


def test_query_matches_brute_force_on_sample(spark, sample_dir, sample_rows):
    expected = reference_simhash_components(
        (row["doc_id"], row["text"]) for row in sample_rows
    )
    assert any(doc_id != component for doc_id, _, component in expected)
    assert to_multiset(queries.simhash_components(spark, sample_dir)) == expected
