"""Compare per-key operators and graph algorithms with plain Python references on skewed data."""

import random
from itertools import accumulate
from statistics import median_low

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, count_distinct, expr, xxhash64

from recordflow.operators import graph, grouping
from recordflow.operators.keys import with_surrogate_keys
from tests import plain_python
from tests.support import (
    NO_BROADCAST_CONF,
    create_df,
    get_physical_plan,
    settings,
    collect_tuples,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

_rng = random.Random(5)
ROWS = [
    (_rng.choice([0, _rng.randrange(200)]), row_id, _rng.randrange(9))
    for row_id in range(600)
]
ROWS_BY_KEY = {
    key: [row for row in ROWS if row[0] == key]
    for key in sorted({row[0] for row in ROWS})
}


@pytest.fixture
def rows(spark):
    return create_df(spark, {"key": "bigint", "id": "bigint", "value": "bigint"}, ROWS)


def test_first_and_last_per_key(rows):
    def sort_key(row):
        return row[2], row[1]

    first_df = grouping.first_per_key(rows, ["key"], ["value"], size=count("*"))
    assert collect_tuples(first_df) == [
        (*min(group, key=sort_key), len(group)) for group in ROWS_BY_KEY.values()
    ]
    last_df = grouping.last_per_key(rows, ["key"], ["value"])
    assert collect_tuples(last_df) == [
        max(group, key=sort_key) for group in ROWS_BY_KEY.values()
    ]


def test_find_duplicate_key_rows(rows):
    duplicates_df = grouping.find_duplicate_key_rows(rows, ["key"], "id")
    assert collect_tuples(duplicates_df, "key", "id", "group_first", "group_size") == [
        (*row[:2], group[0][1], len(group))
        for group in ROWS_BY_KEY.values()
        for row in group
        if len(group) > 1
    ]


def test_look_up_defaults_to_left_join(spark, rows):
    lookup_df = spark.range(0, 200, 3).selectExpr("id AS key", "-id AS found")
    expected_df = rows.join(lookup_df, "key", "left")
    assert collect_tuples(
        grouping.look_up(rows, lookup_df, ["key"], "id")
    ) == collect_tuples(expected_df)


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_look_up_matches_plain_join(spark, how):
    skewed_df = spark.range(300).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 7, 6)) AS k"
    )
    lookup_df = spark.range(6).selectExpr("id % 4 AS k", "id AS value")
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = grouping.look_up(skewed_df, lookup_df, ["k"], "id", how)
        assert collect_tuples(joined_df) == collect_tuples(
            skewed_df.join(lookup_df, "k", how)
        ) and "_slice" in get_physical_plan(joined_df)


def test_tiled_join_matches_plain_join(spark):
    left_df = spark.range(60).selectExpr("id AS a", "if(id % 2 = 0, 0, id) AS k")
    right_df = spark.range(40).selectExpr("id AS b", "if(id % 3 = 0, 0, id % 20) AS k")
    joined_df = grouping.tiled_join(left_df, right_df, ["k"], "a", "b", tile_rows=4)
    assert collect_tuples(joined_df) == collect_tuples(left_df.join(right_df, "k"))


def test_deduplicate_wide_rows_compares_all_columns_within_key(spark):
    values = [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, "c"), (2, "a")]
    df = create_df(spark, {"k": "int", "data": "string"}, values)
    assert collect_tuples(grouping.deduplicate_wide_rows(df, ["k"])) == collect_tuples(
        df.distinct()
    )


def test_running_totals_accumulate_across_blocks(rows):
    blocked_df = rows.selectExpr("*", "id DIV 50 AS block", "nullif(value, 0) AS peak")
    totals_df = grouping.with_running_totals(
        blocked_df, "key", "block", "id", sums=["value"], maxima=["peak"]
    )
    expected = []
    for group in ROWS_BY_KEY.values():
        values = [row[2] for row in group]
        for row, running_sum, running_max in zip(
            group, accumulate(values), accumulate(values, max)
        ):
            expected.append((*row[:2], running_sum, running_max or None))
    assert collect_tuples(totals_df, "key", "id", "value", "peak") == expected


def test_top_k_breaks_ties_by_id(rows):
    noisy_df = rows.withColumn("value", expr("value + id * 1e-13"))
    top_k_df = grouping.top_k(noisy_df, "key", grouping.ranking_order("value", "id"), 3)
    assert collect_tuples(top_k_df, "key", "hit_rank", "id") == [
        (key, rank, row[1])
        for key, group in ROWS_BY_KEY.items()
        for rank, row in enumerate(sorted(group, key=lambda row: -row[2])[:3], 1)
    ]


def test_rank_by_count_assigns_same_rank_to_ties(rows):
    assert collect_tuples(
        grouping.rank_by_count(rows, "key", "value", "rank"), "id", "rank"
    ) == [
        (row_id, 1 + sum(other[2] > value for other in ROWS_BY_KEY[key]))
        for key, row_id, value in ROWS
    ]


@pytest.mark.parametrize(
    "values", [[], [7], [4, 4, 9, 1], [-(2**63), 2**63 - 1, *range(-9, 50_000, 7)]]
)
def test_lower_median(spark, values):
    median = grouping.lower_median(create_df(spark, {"x": "bigint"}, zip(values)), "x")
    assert median == (median_low(values) if values else None)


def test_split_into_ranges_keeps_equal_values_together(rows):
    ranges = [
        collect_tuples(range_df, "value", "id")
        for range_df in grouping.split_into_ranges(rows, col("value"), 3)
    ]
    assert [row for range_rows in ranges for row in range_rows] == collect_tuples(
        rows, "value", "id"
    )
    assert ranges[0][-1][0] < ranges[1][0][0] <= ranges[1][-1][0] < ranges[2][0][0]


def test_surrogate_keys_are_unique_deterministic_and_above_existing_ids(spark):
    def compute_key_stats(num_partitions, existing_df):
        new_df = spark.range(200_000, numPartitions=num_partitions).toDF("key")
        keyed_df = with_surrogate_keys(new_df, existing_df, "id", ["key"])
        return keyed_df.agg(
            count_distinct("id"), F.min("id"), bit_xor(xxhash64("key", "id"))
        ).first()

    distinct_count, min_id, checksum = compute_key_stats(3, spark.range(1000))
    assert distinct_count == 200_000 and min_id > 999
    assert compute_key_stats(7, spark.range(1000))[2] == checksum
    assert compute_key_stats(2, spark.range(0))[1] > 0


@pytest.mark.parametrize("chunk_rows", [40, graph.CHUNK_ROWS])
def test_connected_components_on_path_star_and_random_graphs(spark, chunk_rows):
    rng = random.Random(2)
    path = rng.sample(range(1000, 1400), 400)
    edges = [
        *zip(path, path[1:]),
        *((node, node + 1) for node in range(2000, 2300)),
        *((3150, node) for node in range(3000, 3300)),
        *((rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(220)),
    ]
    with settings(spark, NO_COALESCE_CONF):
        components_df = graph.connected_components(
            create_df(spark, {"a": "bigint", "b": "bigint"}, edges), chunk_rows
        )
        assert collect_tuples(components_df) == sorted(
            plain_python.find_connected_components(edges).items()
        )


def test_find_chain_roots_resolves_each_node_to_its_root(spark):
    chain = random.Random(4).sample(range(300), 300)
    pointers = [(*pair, 2) for pair in zip(chain[1:], chain)] + [
        (900, chain[5], 3),
        (901, 902, 0),
    ]
    pointers = create_df(
        spark, {"id": "bigint", "target": "bigint", "distance": "int"}, pointers
    )
    with settings(spark, NO_COALESCE_CONF):
        roots = collect_tuples(graph.find_chain_roots(pointers, 16))
    expected = [
        (node, chain[0], 2 * hops, hops) for hops, node in enumerate(chain) if hops
    ]
    assert roots == sorted([*expected, (900, chain[0], 13, 6), (901, 902, 0, 1)])
