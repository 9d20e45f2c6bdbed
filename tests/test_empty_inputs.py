"""Test that every query runs when all non-static input tables are empty."""

import pyarrow.parquet as pq
import pytest

from recordflow.cli import get_named_queries
from recordflow.sources.inputs import INPUT_SCHEMAS

STATIC_TABLES = (
    "districts",
    "supervisors",
    "supervisor_terms",
    "campaign_positions",
    "search_queries",
    "flashpoint_rules",
    "golden_cases",
)

# These queries still produce output because they return totals or rows from the static tables.
NON_EMPTY_QUERIES = {
    "constraint_report",
    "dedup_metrics",
    "evictions_quality_checks",
    "evictions_rerun_audit",
    "foreign_key_check",
    "golden_case_verdicts",
    "seed_dimensions",
    "supervisor_history_merge",
    "vector_index_recall",
}


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_SCHEMAS:
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(
            table if name in STATIC_TABLES else table.slice(0, 0),
            input_dir / f"{name}.parquet",
        )
    return str(input_dir)


@pytest.mark.parametrize(
    "query", get_named_queries().values(), ids=list(get_named_queries())
)
def test_query_runs_on_empty_tables(results, query):
    assert bool(results[query].result()) == (query.__name__ in NON_EMPTY_QUERIES)
