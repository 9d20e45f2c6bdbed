"""Handle invalid records by quarantining them or failing the load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from recordflow.operators.keys import anti_join_stored
from recordflow.operators.quality import DataQualityError
from recordflow.operators.staging import LANDING_ORDER
from recordflow.plans.warehouse import PipelineRun
from recordflow.registry import DatasetSpec


def set_aside(
    run: PipelineRun, spec: DatasetSpec, stage: str, rows: DataFrame, tag: str = ""
) -> int:
    """Quarantine rows with lineage, ``data`` and ``reasons`` columns, unless already quarantined."""
    table = run.warehouse.quarantine(spec)
    new_df = anti_join_stored(run.stamp(rows, stage=stage), table.read(), table.key)
    return table.append(new_df, tag)["rows"]


def quarantine_orphans(
    run: PipelineRun, spec: DatasetSpec, validated_df: DataFrame
) -> dict[str, int]:
    """Quarantine parsed rows with non-empty ``reasons``, and return audit counts for the input."""
    row_count, orphan_count = validated_df.selectExpr(
        "count(*)", "count_if(reasons != '')"
    ).first()
    if orphan_count:
        record_json = to_json(struct(*spec.fields))
        set_aside(
            run,
            spec,
            "core",
            validated_df.filter("reasons != ''").withColumn("data", record_json),
        )
    return {"rows_read": row_count, "rows_set_aside": orphan_count}


def raise_on_invalid_rows(spec: DatasetSpec, invalid_df: DataFrame) -> None:
    """Raise ``DataQualityError`` with the lineage and ``reasons`` of the earliest row, if any."""
    if first_invalid := invalid_df.orderBy(*LANDING_ORDER).first():
        location = (
            f"record {first_invalid['row_number']} of {first_invalid['source_file']}"
        )
        raise DataQualityError(f"{spec.name}: {location}: {first_invalid['reasons']}")
