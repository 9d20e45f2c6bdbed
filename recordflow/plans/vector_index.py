"""Persistent inverted-file (IVF) index for approximate nearest-neighbour search."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    try_divide,
    xxhash64,
    zeroifnull,
)

from recordflow.execution import (
    MAX_BROADCAST_BYTES,
    cached,
    run_concurrently,
    create_literal_df,
    materialize,
    materialize_and_count,
    create_empty_df,
)
from recordflow.functions.vectors import is_valid_vector, to_matrix
from recordflow.operators import clustering, product_codes
from recordflow.operators.centroids import Centroids
from recordflow.operators.filtered_probes import select_filtered_probes
from recordflow.operators.grouping import look_up
from recordflow.operators.keys import (
    anti_join_stored,
    fetch_by_values,
    filter_to_batch_range,
)
from recordflow.operators.list_splitting import (
    find_oversized_lists,
    pack_members,
    split_oversized_lists,
)
from recordflow.operators.search_filters import FACETS_TYPE, with_facets, with_filters
from recordflow.operators.vector_search import nearest_in_lists, vector_topk
from recordflow.plans.warehouse import PipelineRun, Warehouse
from recordflow.registry import REQUESTS
from recordflow.schemas import Schema
from recordflow.sources.tables import Table

CENTROIDS: Schema = {"list_id": "int", "centroid": "array<double>"}
CODEBOOK: Schema = {"number": "int", "codewords": "array<double>"}
LIST_MEMBERS: Schema = {
    "emb_id": "bigint",
    "code": "binary",
    "embedding": "array<float>",
    "facets": FACETS_TYPE,
    "centroid_cos": "double",
    "list_id": "int",
    "ingested_at": "timestamp",
    "addition": "bigint",
}
TOMBSTONES: Schema = {"list_id": "int", "emb_id": "bigint", "addition": "bigint"}
LIST_SIZES: Schema = {"list_id": "int", "size": "bigint"}
REORGANISATIONS: Schema = {
    "run_at": "timestamp",
    "state": "string",
    "lists": "bigint",
    "largest_list": "bigint",
    "recall": "double",
    "scanned_share": "double",
}

DEFAULT_PROBES = 10
# With product quantization (PQ), rerank this many candidates per requested hit by full vector.
DEFAULT_RERANK = 3
# Number of stored vectors sampled as queries to measure recall when no queries are provided.
_NUM_RECALL_QUERIES = 100
# Rebuilding whenever the index grows by this factor limits the amortized cost to 4/3 rewrites
# per vector.
_MAX_GROWTH_FACTOR = 4
# Lists below this fraction of the size limit don't justify a partition. Splits leave at least 1/4.
_SHORT_LIST_FRACTION = 1 / 8
# Columns carried over when a vector is reassigned to another list.
_PASSTHROUGH_COLUMNS = ("emb_id", "embedding", "facets", "list_id", "ingested_at")


class VectorIndex:
    """An inverted-file (IVF) index with vectors partitioned by list.

    Deletes only write tombstones, which searches filter out. A split retires oversized lists and
    rewrites their vectors to new ones. A merge retires undersized lists and reassigns their
    vectors to the remaining ones. A rebuild writes a new generation of all tables alongside the
    old one, dropping deleted vectors and retired lists. Its rows in ``reorganisations`` are
    written last and commit it as the current generation.
    """

    def __init__(self, warehouse: Warehouse, dimension: int, name: str = "vectors"):
        self.dimension = dimension
        self._warehouse = warehouse
        self._root = f"search/{name}"
        self.reorganisations = warehouse.table(
            f"{self._root}/reorganisations", REORGANISATIONS
        )

    @property
    def centroids(self) -> Table:
        """The centroid of each list, including retired lists."""
        return self._current().centroids

    @property
    def lists(self) -> Table:
        """The stored vectors, partitioned by list, including deleted vectors and retired lists."""
        return self._current().lists

    def members(self) -> DataFrame:
        """Return one row per searchable vector, with its list's ``centroid``."""
        index = self._current()
        return index.with_centroid(index.members())

    def list_count(self) -> int:
        """Return the number of active lists available to searches and inserts."""
        index = self._current()
        return (
            index.stored_sizes().count()
            if index.is_edited()
            else index.centroids.count()
        )

    def add(self, run: PipelineRun, corpus: DataFrame, lists: int = 100) -> None:
        """Insert each valid, unindexed vector into the list of its nearest centroid.

        The first call fits up to ``lists`` centroids. Later calls do not update them, so call
        :meth:`split_long_lists` periodically, and :meth:`reorganise` when :meth:`is_outgrown`.
        """
        index = self._current()
        valid_df = corpus.filter(is_valid_vector("embedding", self.dimension))
        if not index.centroids.count():
            centroids = clustering.fit_centroids(
                valid_df.select("emb_id", "embedding"), lists
            )
            _write_matrix(index.centroids, centroids)
        new_df = with_facets(valid_df, "embedding")
        if index.lists.count():
            new_df = anti_join_stored(
                new_df,
                filter_to_batch_range(index.members(), "emb_id", corpus),
                ["emb_id"],
            )
        members = run.stamp(index.closest().assign(new_df))
        if index.codebook.count():
            members = product_codes.with_codes(
                index.with_centroid(members), index.codewords()
            )
        run.log(REQUESTS.name, "vector_index", rows_inserted=index.store(members))

    def withdraw(self, run: PipelineRun, df: DataFrame) -> None:
        """Soft-delete vectors by ``emb_id``, ignoring unknown IDs. They can be re-added later."""
        index = self._current()
        ids_df = materialize(df.select("emb_id"))
        tombstones = fetch_by_values(
            index.members().select(*TOMBSTONES), "emb_id", ids_df
        )
        metrics = index.withdrawn.append(tombstones.sortWithinPartitions("list_id"))
        run.log(REQUESTS.name, "vector_index", rows_dropped=metrics["rows"])

    def is_outgrown(self) -> bool:
        """Return whether the index has grown fourfold since its build and has an oversized list."""
        index = self._current()
        if len(index.lists.tags()) < 2 or not (count := index.count()):
            return False
        initial_count = (
            index.stored_sizes(addition=0).agg(zeroifnull(F.sum("size"))).first()[0]
        )
        oversized = index.sizes().filter(col("size") > _default_size_limit(count))
        return count >= _MAX_GROWTH_FACTOR * initial_count and not oversized.isEmpty()

    def split_long_lists(
        self, run: PipelineRun, max_list_size: int | None = None
    ) -> int:
        """Split lists with over ``max_list_size`` distinct vector directions and return how many.

        Cost scales with the size of those lists rather than the index: lists with fewer rows than
        the limit are not read, and only split lists are rewritten. The default limit matches
        :meth:`reorganise`. Moved vectors are encoded with the existing codebook. On failure, the
        old lists stay active.
        """
        index = self._current()
        if not (count := index.count()):
            return 0
        limit = _default_size_limit(count) if max_list_size is None else max_list_size
        candidates = index.sizes().filter(col("size") > limit)
        if candidates.isEmpty():
            return 0
        packed_df = pack_members(
            fetch_by_values(
                index.members().select(*_PASSTHROUGH_COLUMNS), "list_id", candidates
            )
        )
        oversized, num_lists = materialize_and_count(
            find_oversized_lists(packed_df, limit)
        )
        if num_lists:
            split_result = split_oversized_lists(
                fetch_by_values(packed_df, "list_id", oversized), limit, self.dimension
            )
            counts = {
                "rows_updated": index.replace_lists(oversized, *split_result),
                "rows_total": count,
            }
            run.log(
                REQUESTS.name,
                "split_lists",
                detail=f"lists={num_lists} limit={limit}",
                **counts,
            )
        return num_lists

    def merge_short_lists(
        self, run: PipelineRun, min_list_size: int | None = None
    ) -> int:
        """Merge lists with fewer than ``min_list_size`` vectors into others and return how many.

        Deletes leave undersized lists, each costing a search a probe and a partition read. Their
        vectors move to the nearest remaining list, and no other vectors are read or written. The
        largest list is always retained. The default threshold is one eighth of the size limit of
        :meth:`reorganise`. On failure, the old lists stay active.
        """
        index = self._current()
        if not (count := index.count()):
            return 0
        min_size = (
            _default_size_limit(count) * _SHORT_LIST_FRACTION
            if min_list_size is None
            else min_list_size
        )
        sizes = materialize(index.sizes())
        largest_id = sizes.orderBy(desc("size"), "list_id").first()["list_id"]
        undersized = sizes.filter(
            (col("size") < min_size) & (col("list_id") != largest_id)
        )
        retired_lists, num_lists = materialize_and_count(undersized.select("list_id"))
        if num_lists:
            counts = {
                "rows_updated": index.dissolve_lists(retired_lists),
                "rows_total": count,
            }
            run.log(
                REQUESTS.name,
                "merge_lists",
                detail=f"lists={num_lists} least={min_size}",
                **counts,
            )
        return num_lists

    def reorganise(
        self,
        run: PipelineRun,
        max_list_size: int | None = None,
        queries: DataFrame | None = None,
    ) -> None:
        """Rebuild the index, splitting oversized lists and PQ-encoding all vectors.

        Lists are split until none exceeds ``max_list_size`` distinct vector directions, by default
        twice the square root of the vector count. The largest list size, the recall of ``queries``
        and the fraction of vectors they scan are logged before and after, at a search depth of
        10% of the index (at least 1,000 vectors). On failure, the old lists stay active.
        """
        old_index = self._current()
        generation_name = f"generation-{uuid.uuid4().hex}"
        if not (count := old_index.count()):
            return
        new_index = _IndexGeneration(
            self._warehouse, f"{self._root}/{generation_name}", self.dimension
        )
        vectors = old_index.members().select(*_PASSTHROUGH_COLUMNS)
        limit = _default_size_limit(count) if max_list_size is None else max_list_size
        members, centroids = split_oversized_lists(vectors, limit, self.dimension)
        new_index.centroids.append(centroids)
        members = new_index.with_centroid(materialize(members))
        _write_matrix(new_index.codebook, product_codes.fit_codebook(members))
        new_index.store(product_codes.with_codes(members, new_index.codewords()))

        if queries is None:
            sample_df = vectors.orderBy(xxhash64("emb_id")).limit(_NUM_RECALL_QUERIES)
            queries = materialize(
                sample_df.selectExpr("emb_id AS query_id", "embedding")
            )
        exact_hits = materialize(
            vector_topk(vectors, queries, dimension=self.dimension)
        )
        depth = max(1000, math.ceil(count / 10))
        reports = run_concurrently(
            self._warehouse.spark,
            lambda: {"state": "before"}
            | old_index.appraise(queries, exact_hits, depth),
            lambda: {"state": "after"} | new_index.appraise(queries, exact_hits, depth),
        )
        reports_df = create_literal_df(self._warehouse.spark, reports, REORGANISATIONS)
        self.reorganisations.append(
            run.stamp(reports_df, "run_at").coalesce(1), generation_name
        )
        for report in reports:
            detail = " ".join(f"{metric}={value}" for metric, value in report.items())
            run.log(REQUESTS.name, "reorganise", detail=detail, rows_total=count)

    def search(
        self,
        queries: DataFrame,
        k: int = 200,
        *,
        probes: int = DEFAULT_PROBES,
        min_vectors: int = 1000,
        rerank: int | None = DEFAULT_RERANK,
        filtered: bool = False,
    ) -> DataFrame:
        """Search each query's nearest ``probes`` lists, or more if needed to reach ``min_vectors``.

        A rebuilt index scans its PQ codes and reranks the top ``rerank * k`` by full vector. With
        ``rerank=None`` it scans the full vectors. In both cases ``cos`` is the exact cosine.

        If ``filtered``, only vectors matching a query's district, category and date filters are
        returned or count towards ``min_vectors``. Facets are extracted from ``meta`` on insert.
        """
        index = self._current()
        select_probes = index.filtered_order if filtered else index.probe_order
        return index.search(select_probes(queries, probes, min_vectors), k, rerank)

    def recall(
        self, queries: DataFrame, exact_hits: DataFrame, probe_counts: Sequence[int]
    ) -> DataFrame:
        """Return the recall and the fraction of vectors scanned for each number of ``probes``."""
        index = self._current()
        hits = materialize(exact_hits.select("query_id", "emb_id"))
        hits = hits.join(index.members(), "emb_id")
        hits = hits.groupBy("query_id", "list_id").agg(F.count("*").alias("hits"))
        probes_df = index.probe_order(queries, probes=index.centroids.count())
        probes_col = explode(lit(list(probe_counts))).alias("probes")
        per_query = (
            probes_df.join(hits, ["query_id", "list_id"], "left")
            .select("query_id", "probe_no", "list_size", "hits", probes_col)
            .groupBy("probes", "query_id")
            .agg(
                expr(
                    "sum(if(probe_no <= probes, coalesce(hits, 0), 0)) / sum(hits) AS recall"
                ),
                expr(
                    "sum(if(probe_no <= probes, list_size, 0)) / sum(list_size) AS scanned"
                ),
            )
        )
        probe_counts_df = queries.sparkSession.range(1).select(probes_col)
        return (
            per_query.unionByName(probe_counts_df, allowMissingColumns=True)
            .groupBy("probes")
            .agg(
                F.count("query_id").alias("query_count"),
                avg("recall").alias("mean_recall"),
                F.min("recall").alias("min_recall"),
                avg("scanned").alias("scanned_share"),
            )
        )

    def _current(self) -> _IndexGeneration:
        folder = "/".join([self._root, *self.reorganisations.tags()[-1:]])
        return _IndexGeneration(self._warehouse, folder, self.dimension)


class _IndexGeneration:
    """One generation of centroids and lists. If it has a codebook, all vectors are PQ-encoded.

    Once a split or merge has tagged the centroids, only lists in :meth:`stored_sizes` are active.
    Those sizes take effect when their vectors are committed, so a single write atomically
    activates the new lists and retires the old ones.
    """

    def __init__(self, warehouse: Warehouse, folder: str, dimension: int):
        self.dimension = dimension
        self.centroids = warehouse.table(f"{folder}/centroids", CENTROIDS)
        self.codebook = warehouse.table(f"{folder}/codebook", CODEBOOK)
        self.lists = warehouse.table(
            f"{folder}/lists", LIST_MEMBERS, partition_by=["list_id"]
        )
        self.withdrawn = warehouse.table(f"{folder}/withdrawn", TOMBSTONES)
        self._sizes = warehouse.table(f"{folder}/sizes", LIST_SIZES)

    def is_edited(self) -> bool:
        return bool(self.centroids.tags())

    def of_open_lists(self, table: Table) -> DataFrame:
        df = table.read()
        return (
            df.join(self.stored_sizes(), "list_id", "left_semi")
            if self.is_edited()
            else df
        )

    def members(self) -> DataFrame:
        stored_df = self.of_open_lists(self.lists)
        return stored_df.join(self.withdrawn.read(), list(TOMBSTONES), "left_anti")

    def count(self) -> int:
        if self.is_edited():
            return self.sizes().agg(F.sum("size")).first()[0]
        return self.lists.count() - self.withdrawn.count()

    def closest(self) -> Centroids:
        return Centroids(
            self.of_open_lists(self.centroids), self.centroids.count(), self.dimension
        )

    def codewords(self) -> np.ndarray:
        return to_matrix(self.codebook.read().toArrow().sort_by("number")["codewords"])

    def with_centroid(self, members: DataFrame) -> DataFrame:
        # Prefer a broadcast: a salted join shuffles all members, plus a centroid copy for every few.
        if self.centroids.count() * self.dimension * 8 <= MAX_BROADCAST_BYTES:
            return members.join(broadcast(self.centroids.read()), "list_id")
        return look_up(members, self.centroids.read(), ["list_id"], "emb_id", "inner")

    def stored_sizes(self, addition: int = -1) -> DataFrame:
        """Return the list sizes recorded for a committed append, by default the latest."""
        if not (tags := self.lists.tags()):
            return create_empty_df(self.lists.spark, LIST_SIZES)
        return self._sizes.read_tag(tags[addition])

    def sizes(self) -> DataFrame:
        if not self.withdrawn.count():
            return self.stored_sizes()
        return _update_list_sizes(
            self.stored_sizes(), self.of_open_lists(self.withdrawn), -1
        )

    def replace_lists(
        self, retired_lists: DataFrame, members: DataFrame, centroids: DataFrame
    ) -> int:
        """Replace ``retired_lists`` with new lists, whose incoming IDs start at 0."""
        offset_ids = {"list_id": col("list_id") + self.centroids.count()}
        self.centroids.append(
            centroids.withColumns(offset_ids), f"split-{uuid.uuid4().hex}"
        )
        members = members.withColumns(offset_ids)
        if self.codebook.count():
            members = self.with_centroid(materialize(members))
            members = product_codes.with_codes(members, self.codewords())
        return self.store(members, retired_lists)

    def dissolve_lists(self, retired_lists: DataFrame) -> int:
        """Reassign each member of ``retired_lists`` to the nearest remaining list."""
        self.centroids.append(
            create_empty_df(self.lists.spark, CENTROIDS), f"merge-{uuid.uuid4().hex}"
        )
        active_centroids = self.of_open_lists(self.centroids).join(
            retired_lists, "list_id", "left_anti"
        )
        members = fetch_by_values(
            self.members().select(*_PASSTHROUGH_COLUMNS), "list_id", retired_lists
        )
        members = Centroids(
            active_centroids, self.centroids.count(), self.dimension
        ).assign(members)
        if self.codebook.count():
            members = product_codes.with_codes(
                self.with_centroid(members), self.codewords()
            )
        return self.store(members, retired_lists)

    def store(self, members: DataFrame, retired_lists: DataFrame | None = None) -> int:
        tag = f"addition-{uuid.uuid4().hex}"
        sizes = self.stored_sizes()
        sizes = (
            sizes
            if retired_lists is None
            else sizes.join(retired_lists, "list_id", "left_anti")
        )
        with cached(
            members.withColumn("addition", lit(self.lists.version()))
        ) as members:
            self._sizes.append(_update_list_sizes(sizes, members, 1), tag)
            return self.lists.append(members.hint("rebalance", "list_id"), tag)["rows"]

    def probe_order(
        self, queries: DataFrame, probes: int, min_vectors: int = 0
    ) -> DataFrame:
        valid_queries = queries.filter(is_valid_vector("embedding", self.dimension))
        return self.closest().probe_order(
            valid_queries, self.sizes(), probes, min_vectors
        )

    def filtered_order(
        self, queries: DataFrame, probes: int, min_vectors: int
    ) -> DataFrame:
        query_df = materialize(with_filters(queries, "embedding"))
        members = self.members()
        return select_filtered_probes(
            query_df, self.probe_order, members, self.count(), probes, min_vectors
        )

    def search(self, probes_df: DataFrame, k: int, rerank: int | None) -> DataFrame:
        members = self.members()
        if rerank and self.codebook.count():
            return product_codes.nearest_by_codes(
                members, probes_df, self.codewords(), k, rerank * k
            )
        facet_columns = ["facets"] if "filters" in probes_df.columns else []
        vectors = members.select("list_id", "emb_id", "embedding", *facet_columns)
        return nearest_in_lists(
            vectors, probes_df.drop("centroid_cos", "list_size", "probe_no"), k
        )

    def appraise(
        self, queries: DataFrame, exact_hits: DataFrame, min_vectors: int
    ) -> dict:
        """Return list size statistics and the measured recall and scan fraction at this depth."""
        probes_df = materialize(self.probe_order(queries, 1, min_vectors))
        approx_hits = self.search(probes_df, 200, DEFAULT_RERANK).withColumn(
            "hit", lit(1)
        )
        joined_df = exact_hits.join(approx_hits, ["query_id", "emb_id"], "left")
        scanned_share = try_divide(
            F.sum("list_size") / self.count(), count_distinct("query_id")
        )
        metrics = self.sizes().agg(
            F.count("*").alias("lists"), F.max("size").alias("largest_list")
        )
        metrics = metrics.withColumns(
            {
                "recall": joined_df.agg(F.round(avg(zeroifnull("hit")), 4)).scalar(),
                "scanned_share": probes_df.agg(F.round(scanned_share, 4)).scalar(),
            }
        )
        return metrics.first().asDict()


def _default_size_limit(count: int) -> int:
    """Return ``ceil(2 * sqrt(count))``."""
    return math.isqrt(4 * count - 1) + 1


def _update_list_sizes(sizes: DataFrame, members: DataFrame, delta: int) -> DataFrame:
    deltas = members.selectExpr("list_id", f"{delta}L AS size")
    return sizes.union(deltas).groupBy("list_id").agg(F.sum("size").alias("size"))


def _write_matrix(table: Table, matrix: np.ndarray) -> None:
    """Overwrite ``table`` with a small matrix as indexed rows. Do nothing if it is empty."""
    if len(matrix):
        arrow_table = pa.table(
            [np.arange(len(matrix)), list(matrix)], list(table.schema)
        )
        table.replace(table.spark.createDataFrame(arrow_table).coalesce(1))
