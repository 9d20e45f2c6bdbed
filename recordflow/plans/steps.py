"""Run a load stage in checkpointed batches, so a restart resumes after the last completed one."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from recordflow.execution import create_literal_df
from recordflow.operators.grouping import split_into_ranges
from recordflow.plans.warehouse import PipelineRun
from recordflow.registry import DatasetSpec
from recordflow.schemas import Schema

# ``through`` is a completed batch's high-water mark, or null for the final, open-ended batch.
COMPLETED_STEPS: Schema = {"input_digest": "string", "through": "bigint"}


def compute_checksum(rows: DataFrame) -> tuple:
    """Return an order-independent checksum: the row count and the sum of the row hashes."""
    hashes = xxhash64(*rows.columns).cast("decimal(38, 0)")
    return tuple(rows.agg(count("*"), F.sum(hashes)).first())


def run_in_steps(
    run: PipelineRun,
    spec: DatasetSpec,
    stage: str,
    load: Callable[[PipelineRun, DatasetSpec, DataFrame], int],
    rows: DataFrame,
    *,
    position: Column,
    steps: int,
    depends_on: Sequence,
) -> Iterator[int]:
    """Call ``load`` on each pending batch of ``rows`` and yield each step's inserted row count.

    ``depends_on`` identifies all of the stage's inputs. A step already completed with the same
    values and ``spec`` yields 0 and reads nothing. A step is checkpointed only after all of its
    writes succeed, so ``load`` must be idempotent.
    """
    progress = run.warehouse.table(
        f"progress/{stage}-steps-{spec.name}", COMPLETED_STEPS
    )
    digest = hashlib.sha256(repr((spec, *depends_on)).encode()).hexdigest()
    completed_df = progress.read().filter(col("input_digest") == digest)
    watermarks = [row["through"] for row in completed_df.collect()]
    for _ in watermarks:
        run.log(
            spec.name, stage, detail="finished earlier", rows_read=0, rows_inserted=0
        )
        yield 0
    if None in watermarks:
        return
    pending_df = rows.filter(position > max(watermarks)) if watermarks else rows
    batches = list(split_into_ranges(pending_df, position, steps - len(watermarks)))
    for batch in batches:
        rows_inserted = load(run, spec, batch)
        watermark = (
            None if batch is batches[-1] else batch.agg(F.max(position)).first()[0]
        )
        step = {"input_digest": digest, "through": watermark}
        progress.append(
            create_literal_df(progress.spark, [step], COMPLETED_STEPS).coalesce(1)
        )
        yield rows_inserted
