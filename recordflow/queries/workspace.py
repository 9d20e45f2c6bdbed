"""Scratch warehouse setup for queries that write tables."""

from __future__ import annotations

from functools import partial

from recordflow.execution import run_concurrently
from recordflow.plans.warehouse import Warehouse
from recordflow.registry import EVICTIONS
from recordflow.sources.inputs import Inputs

# Number of batches used to replay a stored table through a streaming or merge job.
REPLAY_BATCHES = 3


def create_warehouse(inputs: Inputs, label: str, *seed_tables: str) -> Warehouse:
    """Create a warehouse seeded with copies of the named dimension tables or ``eviction_facts``."""
    warehouse = Warehouse.fresh(inputs.spark, label)

    def copy_table(name: str) -> None:
        table = (
            warehouse.core(EVICTIONS)
            if name == "eviction_facts"
            else warehouse.dimension(name)
        )
        table.append(inputs[name])

    run_concurrently(inputs.spark, *(partial(copy_table, name) for name in seed_tables))
    return warehouse
