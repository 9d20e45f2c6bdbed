"""Expose warehouse tables as Spark SQL temporary views."""

from __future__ import annotations

from recordflow.functions.json_canonical import register_sql_functions
from recordflow.operators.evictions import REPORT_VIEW, select_report_columns
from recordflow.plans.corpus import duplicate_marks, search_table
from recordflow.plans.warehouse import DIMENSIONS, Warehouse
from recordflow.registry import DATASETS, Registry


def register_views(warehouse: Warehouse, registry: Registry = DATASETS) -> list[str]:
    """Register a temporary view of each table's current snapshot and return the view names.

    Each dataset gets landing, staging, core and quarantine views, named like ``core_evictions``.
    The ``canonical_json`` SQL function is also registered.
    """
    tables = {name: warehouse.dimension(name) for name in DIMENSIONS} | {
        "audit_log": warehouse.audit_log(),
        "file_log": warehouse.file_log(),
        "search_table": search_table(warehouse),
        "duplicate_marks": duplicate_marks(warehouse),
    }
    for spec in registry.values():
        for layer in (
            warehouse.landing,
            warehouse.staging,
            warehouse.core,
            warehouse.quarantine,
        ):
            tables[f"{layer.__name__}_{spec.name}"] = layer(spec)
    views = {name: table.read() for name, table in tables.items()}
    if "evictions" in registry:
        views[REPORT_VIEW] = select_report_columns(views["core_evictions"])
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    register_sql_functions(warehouse.spark)
    return list(views)
