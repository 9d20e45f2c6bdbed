"""Optional district, category and date filters for search queries."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, struct

from recordflow.execution import register_pickle_by_value
from recordflow.operators.requests import with_metadata

register_pickle_by_value(__name__)

# Maps each query filter column to the request facet it applies to and its comparison operator.
FILTERS = {
    "district": ("district", "="),
    "category": ("category", "="),
    "date_from": ("opened_date", ">="),
    "date_to": ("opened_date", "<="),
}

FACET_NAMES = ("district", "category", "opened_date")
FACETS_TYPE = "struct<district: bigint, category: string, opened_date: date>"

PASSES_FILTERS_SQL = " AND ".join(
    f"(filters.{name} IS NULL OR facets.{facet} {comparison} filters.{name})"
    for name, (facet, comparison) in FILTERS.items()
)
HAS_FILTERS_SQL = " OR ".join(f"filters.{name} IS NOT NULL" for name in FILTERS)

_ARROW_COMPARISONS = {"=": "equal", ">=": "greater_equal", "<=": "less_equal"}


def prepare_search_inputs(
    corpus: DataFrame,
    content_col: str,
    queries: DataFrame,
    query_col: str,
    filtered: bool,
) -> tuple[DataFrame, DataFrame]:
    """Select each input's id and search column, plus ``facets`` and ``filters`` if ``filtered``."""
    if not filtered:
        return corpus.select("emb_id", content_col), queries.select(
            "query_id", query_col
        )
    return with_facets(corpus, content_col), with_filters(queries, query_col)


def with_facets(corpus: DataFrame, content_col: str) -> DataFrame:
    """Select ``emb_id``, ``content_col`` and ``facets`` (null if the corpus has no ``meta``)."""
    if "meta" not in corpus.columns:
        return corpus.select(
            "emb_id", content_col, lit(None).cast(FACETS_TYPE).alias("facets")
        )
    facets = struct(*FACET_NAMES).cast(FACETS_TYPE).alias("facets")
    return with_metadata(corpus, *FACET_NAMES).select("emb_id", content_col, facets)


def with_filters(queries: DataFrame, query_col: str) -> DataFrame:
    """Select ``query_id``, ``query_col`` and a ``filters`` struct."""
    return queries.select("query_id", query_col, struct(*FILTERS).alias("filters"))


def passes_filters() -> Column:
    """Check ``facets`` against ``filters``. Null filters are ignored; a null facet fails others."""
    return expr(PASSES_FILTERS_SQL)


def compute_filter_mask(facets: pa.StructArray, filters: Mapping) -> np.ndarray:
    """Apply :func:`passes_filters` logic within a task, returning a boolean mask for one query."""
    mask = np.ones(len(facets), bool)
    for name, (facet, comparison) in FILTERS.items():
        if filters[name] is not None:
            matches = pc.call_function(
                _ARROW_COMPARISONS[comparison], [facets.field(facet), filters[name]]
            )
            mask &= matches.fill_null(False).to_numpy(zero_copy_only=False)
    return mask
