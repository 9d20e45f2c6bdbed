"""Select which inverted lists of a vector index to probe for filtered queries.

A query with a selective filter has few matching vectors in its nearest lists, so the usual probe
depth would return too few results. Depth is therefore measured in vectors that pass the filter.
These are counted from the lists' facets alone, at a few bytes per vector, and the search expands
only for queries that still have too few. Lists with no matching vectors are skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from recordflow.execution import materialize, materialize_and_count
from recordflow.operators.centroids import PROBE_ORDER_SCHEMA
from recordflow.operators.grouping import look_up
from recordflow.operators.keys import prefilter_by_values
from recordflow.operators.search_filters import passes_filters

# Each iteration multiplies the probe depth by this factor.
_PROBE_GROWTH_FACTOR = 8

# Returns each query's nearest lists, given a minimum list count and a minimum total vector count.
ProbeOrder = Callable[[DataFrame, int, int], DataFrame]


def select_filtered_probes(
    queries: DataFrame,
    rank_lists: ProbeOrder,
    members: DataFrame,
    member_count: int,
    num_probes: int,
    min_vectors: int,
) -> DataFrame:
    """Return the lists to probe for queries with ``filters``, numbered by ``probe_no``.

    Each query gets its nearest ``num_probes`` lists, plus as many more as needed to cover
    ``min_vectors`` members whose ``facets`` match. Lists with no matches are dropped. If the whole
    index has fewer matches than that, all of them are searched and the search is exact.
    """
    completed = []
    depth_multiplier = 1
    pending_count = True
    while pending_count:
        probed = rank_lists(
            queries, num_probes * depth_multiplier, min_vectors * depth_multiplier
        )
        probed = materialize(
            probed.join(queries.select("query_id", "filters"), "query_id")
        )
        flagged = _with_probe_flags(
            _with_passing_counts(probed, members), member_count, num_probes, min_vectors
        )
        flagged, pending_count = materialize_and_count(flagged, col("short"))
        completed.append(flagged.filter("needed AND NOT short"))
        queries = flagged.filter("short AND probe_no = 1")
        depth_multiplier = depth_multiplier * _PROBE_GROWTH_FACTOR
    selected = reduce(DataFrame.union, completed).withColumn(
        "probe_no", expr("int(useful_no)")
    )
    return selected.select(*PROBE_ORDER_SCHEMA, "filters")


def _with_passing_counts(probed: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``passing``, the number of members of each probed list that match the query's filters."""
    facet_counts = (
        prefilter_by_values(members, "list_id", probed)
        .groupBy("list_id", "facets")
        .count()
    )
    passing_counts = (
        look_up(
            facet_counts,
            probed["query_id", "list_id", "filters"],
            ["list_id"],
            "facets",
            "inner",
        )
        .filter(passes_filters())
        .groupBy("query_id", "list_id")
        .agg(F.sum("count").alias("passing"))
    )
    return probed.join(passing_counts, ["query_id", "list_id"], "left").fillna(
        {"passing": 0}
    )


def _with_probe_flags(
    probed: DataFrame, member_count: int, num_probes: int, min_vectors: int
) -> DataFrame:
    """Flag queries that need a deeper search (``short``) and the lists to probe (``needed``)."""
    query_window = Window.partitionBy("query_id")
    running_window = query_window.orderBy("probe_no")
    has_matches = col("passing") > 0
    prior_matches = F.sum("passing").over(running_window) - col("passing")
    has_unprobed_members = F.sum("list_size").over(query_window) < member_count
    return probed.withColumns(
        {
            "short": (F.sum("passing").over(query_window) < min_vectors)
            & has_unprobed_members,
            "needed": has_matches
            & ((col("probe_no") <= num_probes) | (prior_matches < min_vectors)),
            "useful_no": count_if(has_matches).over(running_window),
        }
    )
