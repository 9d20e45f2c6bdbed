"""Skew-resistant per-key operators for data in which one key may hold a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    percentile_approx,
    pmod,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from recordflow.execution import materialize, will_broadcast

# Maximum number of salt buckets a key's rows are spread over before the results are combined.
_SALT_BUCKETS = 1024


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order``, plus any aggregates over all of the key's rows.

    With map-side aggregation, a hot key shuffles only one row per task. The remaining columns
    break ties, which makes the result deterministic.
    """
    return _extreme_per_key(F.min, rows, key, order, aggregates)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order``. See :func:`first_per_key`."""
    return _extreme_per_key(F.max, rows, key, order, aggregates)


def _extreme_per_key(
    agg_fn,
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    other_columns = [
        name for name in rows.columns if name not in key and name not in order
    ]
    aggregated = rows.groupBy(*key).agg(
        agg_fn(struct(*order, *other_columns)).alias("_row"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return aggregated.select(*key, "_row.*", *aggregates).select(
        *rows.columns, *aggregates
    )


def find_duplicate_key_rows(
    rows: DataFrame, key: Sequence[str], row_id: str
) -> DataFrame:
    """Return rows with a duplicate non-null key, adding ``group_first`` and ``group_size``.

    ``group_first`` is the key's lowest ``row_id``. A window over the key would send a hot key to
    a single task. Instead, each key is salted by ``row_id``, the window runs over the per-bucket
    aggregates only, and the results are joined back on the salted key.
    """
    salted = _with_salt(rows, row_id)
    key_window = Window.partitionBy(*key)
    group_stats = (
        salted.groupBy(*key, "_slice")
        .agg(F.min(row_id).alias("_first"), F.count("*").alias("_size"))
        .select(
            *key,
            "_slice",
            F.min("_first").over(key_window).alias("group_first"),
            F.sum("_size").over(key_window).alias("group_size"),
        )
        .filter("group_size > 1")
    )
    return salted.join(group_stats, [*key, "_slice"]).drop("_slice")


def look_up(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    row_id: str,
    how: str = "left",
) -> DataFrame:
    """Join ``rows``, whose join key may be skewed, to a lookup table of any size.

    Unless the lookup table is small enough to broadcast, ``rows`` is salted by ``row_id`` and the
    lookup rows are replicated only to the salt buckets that occur.
    """
    if will_broadcast(lookup_df):
        return rows.join(lookup_df, list(key), how)
    salted = _with_salt(rows, row_id)
    replicated = salted.select(*key, "_slice").distinct().join(lookup_df, list(key))
    return salted.join(replicated, [*key, "_slice"], how).drop("_slice")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    left_id: str,
    right_id: str,
    tile_rows: int = 1024,
) -> DataFrame:
    """Inner-join two DataFrames on a key that may be skewed on either or both sides.

    On each side, a key's rows are hashed by ID into buckets of about ``tile_rows`` rows, and each
    pair of buckets becomes a separate join key. Both inputs are read several times.
    """

    def count_buckets(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*key).agg(ceil(F.count("*") / tile_rows).alias(name))

    def assign_tiles(
        df: DataFrame, row_id: str, salt_column: str, explode_column: str
    ) -> DataFrame:
        return (
            look_up(df, bucket_counts, key, row_id, "inner")
            .withColumn(salt_column, pmod(xxhash64(row_id), salt_column))
            .withColumn(
                explode_column, explode(sequence(lit(0), col(explode_column) - 1))
            )
        )

    bucket_counts = materialize(
        count_buckets(left, "_left").join(count_buckets(right, "_right"), list(key))
    )
    tile_key = [*key, "_left", "_right"]
    joined = assign_tiles(left, left_id, "_left", "_right").join(
        assign_tiles(right, right_id, "_right", "_left").hint("merge"), tile_key
    )
    return joined.drop("_left", "_right")


def deduplicate_wide_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute ``rows.distinct()`` efficiently for wide rows whose narrow ``key`` rarely repeats.

    Duplicate keys are found from the key columns alone, and only their rows are compared in full.
    """
    hashed = rows.withColumn("_key", xxhash64(*key))
    duplicate_keys = materialize(
        hashed.groupBy("_key").count().filter("count > 1").select("_key")
    )
    if not will_broadcast(duplicate_keys):
        return rows.distinct()
    deduplicated = hashed.join(duplicate_keys, "_key", "left_semi").distinct()
    return (
        hashed.join(duplicate_keys, "_key", "left_anti")
        .union(deduplicated)
        .drop("_key")
    )


def _with_salt(rows: DataFrame, row_id: str) -> DataFrame:
    return rows.withColumn("_slice", pmod(xxhash64(row_id), lit(_SALT_BUCKETS)))


def with_running_totals(
    rows: DataFrame,
    key: str,
    block: str,
    order: str,
    *,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Replace columns with their running sum or maximum per ``key``, ordered by ``(block, order)``.

    Each window partition holds a single block. The carry-over from preceding blocks comes from a
    second window over the per-block aggregates.
    """
    agg_fns = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    prior_blocks = (
        Window.partitionBy(key)
        .orderBy(block)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = (
        Window.partitionBy(key, block)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    carry_over = (
        rows.groupBy(key, block)
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()))
        .select(
            key,
            block,
            *(
                agg_fn(name).over(prior_blocks).alias(f"_{name}")
                for name, agg_fn in agg_fns.items()
            ),
        )
    )
    running = {
        name: F.sum(name).over(block_window) + zeroifnull(f"_{name}") for name in sums
    }
    running |= {
        name: greatest(F.max(name).over(block_window), f"_{name}") for name in maxima
    }
    return (
        rows.join(carry_over, [key, block]).withColumns(running).select(*rows.columns)
    )


def ranking_key(score: str) -> Column:
    """Return a sort key under which scores are tied if equal when rounded to nine decimals."""
    return expr(f"floor({score} * 1e9 + 0.5D)")


def ranking_order(score: str, row_id: str) -> list[Column]:
    """Return the sort order for rankings: score descending, then ID ascending."""
    return [ranking_key(score).desc(), col(row_id)]


def rank_and_limit(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key, ranked in ``hit_rank``, for groups of bounded size."""
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("hit_rank", rank).filter(col("hit_rank") <= k)


def top_k(rows: DataFrame, key: str, order: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows per key, ranked in ``hit_rank``, for groups of any size.

    The limit is applied in stages: per task, then per salt bucket of tasks, and finally per key.
    """
    salted = rows.withColumn("_slice", spark_partition_id() % _SALT_BUCKETS)
    candidates = rank_and_limit(salted, [key, "_slice"], order, k).drop(
        "_slice", "hit_rank"
    )
    return rank_and_limit(candidates, [key], order, k)


def rank_by_count(
    rows: DataFrame, key: str, count_column: str, rank_column: str
) -> DataFrame:
    """Add each row's rank within ``key``, by ``count_column`` descending. Ties share a rank.

    The window runs over a key's few distinct counts rather than over all of its rows.
    """
    higher_counts = (
        Window.partitionBy(key)
        .orderBy(desc(count_column))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        rows.groupBy(key, count_column)
        .agg(F.count("*").alias("_rows"))
        .select(
            key,
            count_column,
            (zeroifnull(F.sum("_rows").over(higher_counts)) + 1).alias(rank_column),
        )
    )
    return rows.join(ranks, [key, count_column])


def lower_median(rows: DataFrame, column: str) -> int | None:
    """Return the exact lower median of an integer column, or ``None`` if it has no values."""
    return select_nth_smallest(rows, column, lambda count: (count + 1) // 2)


def select_nth_smallest(
    rows: DataFrame, column: str, rank_fn: Callable[[int], int]
) -> int | None:
    """Return the nth smallest value of an integer column.

    ``rank_fn`` maps the number of non-null values to the 1-based rank n. Each pass builds a
    histogram of a few thousand buckets and narrows the search to one of them, so the data is
    never sorted and no task holds all distinct values.
    """
    stats = [F.min(column), F.max(column), F.count(column)]
    low, high, count = rows.agg(*stats).first()
    rank = rank_fn(count)
    while low != high:
        bucket = shiftright(column, max((high - low).bit_length() - 12, 0))
        histogram = (
            rows.filter(col(column).between(low, high)).groupBy(bucket).agg(*stats)
        )
        for _, low, high, count in sorted(histogram.collect()):
            if rank <= count:
                break
            rank -= count
    return low


def split_into_ranges(
    rows: DataFrame, split_key: Column, num_ranges: int
) -> Iterator[DataFrame]:
    """Split ``rows`` into up to ``num_ranges`` similarly sized ranges of a non-null ``split_key``.

    Rows with equal keys stay together, and every row belongs to exactly one range.
    """
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    boundaries = (
        rows.agg(percentile_approx(split_key, quantiles)).first()[0]
        if quantiles
        else None
    )
    remaining = rows
    for boundary in sorted(set(boundaries or ())):
        yield remaining.filter(split_key <= boundary)
        remaining = rows.filter(split_key > boundary)
    yield remaining
