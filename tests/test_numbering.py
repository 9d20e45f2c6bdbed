"""Tests for global row numbers and running totals."""

from pyspark.sql.functions import col

from recordflow.operators.numbering import number_rows
from tests.support import NO_BROADCAST_CONF, get_physical_plan, settings, collect_tuples


def test_running_totals_follow_sort_order_across_range_partitions(spark):
    df = spark.range(0, 500, 1, 5).selectExpr(
        "id % 250 AS value", "id % 250 % 7 + 1 AS size"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df, total = number_rows(df, [-col("value")], col("size"))
        actual = collect_tuples(numbered_df, "number", "row.value", "row.size")

    expected, running_total = [], 0
    for value in sorted([*range(250)] * 2, reverse=True):
        expected.append((running_total, value, value % 7 + 1))
        running_total += value % 7 + 1
    assert (actual, total) == (expected, running_total)
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_input_rows_are_shuffled_only_for_the_join(spark):
    with settings(spark, NO_BROADCAST_CONF):
        numbered_df, _ = number_rows(spark.range(10), [col("id")])
        post_join_plan, _ = get_physical_plan(numbered_df).split("SortMergeJoin")
    assert "Window" in post_join_plan and "Exchange" not in post_join_plan
