"""Look up the cases for search hits by id, without full table scans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, shiftright, struct

from recordflow.execution import run_concurrently, materialize
from recordflow.operators import hybrid_search
from recordflow.operators.grouping import first_per_key, look_up, with_running_totals
from recordflow.operators.keys import fetch_by_values, lookup_write_options
from recordflow.operators.staging import LANDING_ORDER
from recordflow.plans.corpus import search_table
from recordflow.plans.warehouse import PipelineRun, Warehouse
from recordflow.registry import REQUESTS, DatasetSpec
from recordflow.schemas import LINEAGE, Schema
from recordflow.sources.tables import Table

CASE_ROWS_SCHEMA: Schema = {"case_id": "string", "emb_id": "bigint"}

# Case versions are numbered in buckets of at most 2 ** _ID_RANGE_BITS rows of one source file.
_ID_RANGE_BITS = 16


class CaseIndex:
    """A secondary index on ``case_id`` over the search table's ids and staged request versions.

    Files are range-partitioned by id and each row group has a Bloom filter, so looking up a few ids
    reads only a few pages. A case with very many rows spans several files. Ids are matched exactly.
    The search table itself uses the same layout for ``emb_id``.
    """

    def __init__(self, warehouse: Warehouse, spec: DatasetSpec = REQUESTS):
        self._spec = spec
        self._search = search_table(warehouse)
        self._staging = warehouse.staging(spec)
        (self._id,) = spec.business_key
        self._fields = {
            name: dtype for name, dtype in spec.field_schema.items() if name != self._id
        }
        versions_schema = {"case_id": "string"} | LINEAGE | self._fields
        options = lookup_write_options("case_id")
        self.search_rows = warehouse.table(
            "search/cases/search_rows", CASE_ROWS_SCHEMA, options=options
        )
        self.versions = warehouse.table(
            "search/cases/versions", versions_schema, options=options
        )

    def update(self, run: PipelineRun) -> None:
        """Incrementally index the search rows and staged versions added since the last update."""

        def sync_table(
            target: Table, source: Table, id_column: str, *order_by: str
        ) -> None:
            indexed_version = max(map(int, target.tags()), default=0)
            source_version = source.version()
            if source_version > indexed_version:
                new_rows = source.read_since(indexed_version).withColumnRenamed(
                    id_column, "case_id"
                )
                new_rows = _range_partition_by_case(
                    new_rows.filter("case_id IS NOT NULL"), *order_by
                )
                metrics = target.append(new_rows, str(source_version))
                run.log(self._spec.name, "case_index", rows_inserted=metrics["rows"])

        run_concurrently(
            run.warehouse.spark,
            lambda: sync_table(self.search_rows, self._search, "case_id", "emb_id"),
            lambda: sync_table(self.versions, self._staging, self._id, *LANDING_ORDER),
        )

    def compact(self, run: PipelineRun) -> None:
        """Compact the updates, each of which spans the full id range, to recluster rows by id."""

        def compact_table(table: Table, *order_by: str) -> None:
            if len(table.tags()) > 1:
                row_count = table.replace(
                    _range_partition_by_case(table.read().distinct(), *order_by)
                )["rows"]
                run.log(
                    self._spec.name,
                    "case_index",
                    detail="compacted",
                    rows_total=row_count,
                )

        run_concurrently(
            run.warehouse.spark,
            lambda: compact_table(self.search_rows, "emb_id"),
            lambda: compact_table(self.versions, *LANDING_ORDER),
        )

    def link(self, hits: DataFrame) -> DataFrame:
        """Add each hit's ``case_id``, whether it is ``linked`` to a fact, and the fact's fields."""
        hits = materialize(hits)
        search_rows = materialize(self._rows_of(hits))
        facts = first_per_key(
            self._versions_of(search_rows), ["case_id"], LANDING_ORDER
        )
        return hybrid_search.join_hits_to_cases(
            hits, search_rows, facts.select("case_id", *self._fields)
        )

    def history(self, lookup_keys: DataFrame) -> DataFrame:
        """Return all versions of the cases in ``lookup_keys``, by ``case_id``, ``emb_id`` or both.

        ``version_no`` starts at 1 and follows landing order, so version 1 is the case's fact. A
        case without versions has one row, numbered 0. Each row also includes the case's
        ``search_rows`` count and ``latest_emb_id``. Null and unknown ``emb_id`` values are ignored.
        """
        case_id_dfs = (
            [lookup_keys.select("case_id")] if "case_id" in lookup_keys.columns else []
        )
        if "emb_id" in lookup_keys.columns:
            case_id_dfs.append(
                self._rows_of(materialize(lookup_keys.select("emb_id"))).select(
                    "case_id"
                )
            )
        if not case_id_dfs:
            raise ValueError("Name the cases in a column case_id or emb_id.")
        cases = materialize(case_id_dfs[0].union(case_id_dfs[-1]).dropna().distinct())

        search_stats = fetch_by_values(
            self.search_rows.read(), "case_id", cases
        ).groupBy("case_id")
        search_stats = search_stats.agg(
            count_distinct("emb_id").alias("search_rows"),
            F.max("emb_id").alias("latest_emb_id"),
        )
        cases = materialize(
            cases.join(search_stats, "case_id", "left").fillna({"search_rows": 0})
        )
        versions = materialize(self._versions_of(cases))
        unmatched_cases = cases.join(
            versions.select("case_id").distinct(), "case_id", "left_anti"
        )
        result = look_up(
            _with_version_numbers(versions), cases, ["case_id"], "row_number", "inner"
        )
        result = result.unionByName(unmatched_cases, allowMissingColumns=True).fillna(
            {"version_no": 0}
        )
        return result.select(
            "case_id",
            "version_no",
            *LINEAGE,
            *self._fields,
            "search_rows",
            "latest_emb_id",
        )

    def _rows_of(self, hits: DataFrame) -> DataFrame:
        return fetch_by_values(
            self._search.read().select("emb_id", "case_id"), "emb_id", hits
        )

    def _versions_of(self, cases: DataFrame) -> DataFrame:
        # Deduplicate, because an update after staging is compacted re-indexes its old rows.
        return fetch_by_values(self.versions.read(), "case_id", cases).distinct()


def _range_partition_by_case(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition by ``case_id``, using ``order_by`` to spread large cases over partitions."""
    return df.repartitionByRange("case_id", *order_by).sortWithinPartitions("case_id")


def _with_version_numbers(versions: DataFrame) -> DataFrame:
    bucket = struct(
        "landed_at", "source_file", shiftright("row_number", _ID_RANGE_BITS)
    )
    bucketed = versions.withColumns({"stretch": bucket, "version_no": lit(1)})
    numbered = with_running_totals(
        bucketed, "case_id", "stretch", "row_number", sums=["version_no"]
    )
    return numbered.withColumn("version_no", col("version_no").cast("int"))
