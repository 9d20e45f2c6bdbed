"""Run a streaming job over the data that has arrived since its last run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from recordflow.execution import scratch_scope
from recordflow.plans.warehouse import PipelineRun, Warehouse


def process_available_batches(
    warehouse: Warehouse,
    job_name: str,
    stream: DataFrame,
    batch_handler: Callable[[PipelineRun, DataFrame, str], None],
    *,
    self_limiting: bool = False,
) -> None:
    """Process every micro-batch that the job has not completed yet, then stop.

    ``batch_handler`` receives a run, the batch and a tag. Spark retries an interrupted batch with
    the same tag, so tagged writes happen exactly once. Python data sources do not support the
    ``availableNow`` trigger and must be ``self_limiting``: their offset stops advancing on its own.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark), warehouse.run() as run:
            batch_handler(run, batch, f"{job_name}-{batch_id}")

    writer = stream.writeStream.foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", warehouse.progress_folder(job_name))
    if not self_limiting:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    query = writer.start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
