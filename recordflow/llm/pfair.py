"""Compute one period, of any length, of the earliest-deadline-first schedule for integer shares.

A long period is split into chunks (the ``stretch`` column) that are scheduled in parallel. Each task
must know which blocks are still pending at the start of its chunk. The backlog, the number of blocks
pending at a slot, depends only on the shares. If the backlog was ``n`` at some slot, at most ``n``
of the blocks pending later were released before that slot, and within those bounds the pending
blocks are the ones with the latest deadlines. The last slot at which the backlog had each value is
therefore enough to reproduce the schedule of a sequential pass from slot 0.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lead,
    map_from_entries,
    sequence,
    struct,
)

from recordflow.execution import (
    create_literal_df,
    materialize,
    register_pickle_by_value,
)
from recordflow.llm.batches import rows_of, to_record_batch
from recordflow.schemas import Schema, to_ddl

register_pickle_by_value(__name__)

# Number of slots held in memory at a time.
SLOTS_PER_CHUNK = 1 << 15

_PERIOD_SCHEMA: Schema = {"index": "bigint", "turn": "bigint", "phase": "bigint"}
_BACKLOG_MINIMA_SCHEMA: Schema = {
    "stretch": "bigint",
    "backlog": "bigint",
    "slot": "bigint",
}


def schedule_period(spark: SparkSession, shares: Sequence[int]) -> DataFrame:
    """Return the slot within the period (``phase``) for each share ``index`` and ``turn``."""
    period, chunk_size = sum(shares), SLOTS_PER_CHUNK
    if period <= chunk_size:
        rows = [
            dict(zip(_PERIOD_SCHEMA, row))
            for row in schedule_chunk(shares, 0, period, {})
        ]
        return create_literal_df(spark, rows, _PERIOD_SCHEMA)

    def find_chunk_minima(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (chunk,) in (row for batch in batches for row in rows_of(batch)):
            minima = find_backlog_minima(
                shares, chunk * chunk_size, (chunk + 1) * chunk_size
            )
            yield _to_int64_batch(
                [(chunk, *item) for item in minima.items()], _BACKLOG_MINIMA_SCHEMA
            )

    def schedule_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, minima in zip(batch["stretch"].to_pylist(), batch["lows"]):
                start = chunk * chunk_size
                stop = min((chunk + 1) * chunk_size, period)
                rows = schedule_chunk(shares, start, stop, dict(minima.as_py() or ()))
                yield _to_int64_batch(list(rows), _PERIOD_SCHEMA)

    last_chunk = (period - 1) // chunk_size
    valid_until = lead("stretch", 1, last_chunk).over(
        Window.partitionBy("backlog").orderBy("stretch")
    )
    prior_minima = (
        spark.range(last_chunk)
        .mapInArrow(find_chunk_minima, to_ddl(_BACKLOG_MINIMA_SCHEMA))
        .withColumn("until", valid_until)
        .withColumn("stretch", explode(sequence(col("stretch") + 1, "until")))
        .groupBy("stretch")
        .agg(map_from_entries(collect_list(struct("backlog", "slot"))).alias("lows"))
    )
    chunks = (
        spark.range(last_chunk + 1)
        .toDF("stretch")
        .join(prior_minima, "stretch", "left")
    )
    num_partitions = min(last_chunk + 1, spark.sparkContext.defaultParallelism)
    return materialize(
        chunks.repartition(num_partitions).mapInArrow(
            schedule_batches, to_ddl(_PERIOD_SCHEMA)
        )
    )


def find_backlog_minima(shares: Sequence[int], start: int, stop: int) -> dict[int, int]:
    """Return ``{backlog: slot}`` for the strict suffix minima of the backlog in a chunk.

    These are the slots that start with a lower backlog than every later slot before ``stop``.
    """
    period = sum(shares)
    start_counts = _count_released_before(shares, start)
    stop_counts = _count_released_before(shares, stop)
    releases_per_slot = Counter(
        turn * period // share
        for share, start_turn, stop_turn in zip(shares, start_counts, stop_counts)
        for turn in range(start_turn, stop_turn)
    )
    minima = {}
    backlog = sum(stop_counts) - stop
    min_backlog = len(shares)
    for slot in reversed(range(start, stop)):
        backlog += 1 - releases_per_slot[slot]
        if backlog < min_backlog:
            minima[backlog], min_backlog = slot, backlog
    return minima


def schedule_chunk(
    shares: Sequence[int], start: int, stop: int, backlog_minima: Mapping[int, int]
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(index, turn, slot)`` for each slot in ``[start, stop)``.

    ``backlog_minima`` holds the most recent :func:`find_backlog_minima` entries before ``start``.
    """
    period = sum(shares)
    served = _count_served_before(shares, start, backlog_minima)
    release_queue = sorted(
        (turn * period // shares[index], index) for index, turn in enumerate(served)
    )
    ready_queue = []
    for slot in range(start, stop):
        while release_queue and release_queue[0][0] <= slot:
            _, index = heapq.heappop(release_queue)
            heapq.heappush(
                ready_queue, (-(-(served[index] + 1) * period // shares[index]), index)
            )
        _, index = heapq.heappop(ready_queue)
        yield index, served[index], slot
        served[index] += 1
        heapq.heappush(release_queue, (served[index] * period // shares[index], index))


def _count_released_before(shares: Sequence[int], slot: int) -> list[int]:
    period = sum(shares)
    return [-(-slot * share // period) for share in shares]


def _count_served_before(
    shares: Sequence[int], slot: int, backlog_minima: Mapping[int, int]
) -> list[int]:
    """Count each share's blocks released before ``slot``, excluding the latest if still pending."""
    period = sum(shares)
    served = _count_released_before(shares, slot)
    latest_releases = sorted(
        ((turns - 1) * period // shares[i], i) for i, turns in enumerate(served)
    )
    release_bounds = accumulate(
        (backlog_minima.get(backlog, 0) for backlog in range(sum(served) - slot)), max
    )
    deadline_max_heap = []
    for earliest_release in reversed(list(release_bounds)):
        while latest_releases and latest_releases[-1][0] >= earliest_release:
            _, index = latest_releases.pop()
            deadline = -(-served[index] * period // shares[index])
            heapq.heappush(deadline_max_heap, (-deadline, -index))
        served[-heapq.heappop(deadline_max_heap)[1]] -= 1
    return served


def _to_int64_batch(rows: Sequence[tuple], schema: Schema) -> pa.RecordBatch:
    return to_record_batch(rows, pa.schema(dict.fromkeys(schema, pa.int64())))
