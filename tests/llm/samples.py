"""Small sample document tables for tests. All text is synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from recordflow.llm.documents import DOCUMENTS_SCHEMA
from tests.support import create_df, collect_dicts

LONG_TEXT = " ".join(
    f"word{number % 977} und{number % 13}é" for number in range(40_000)
)

# (doc_id, text, lang, source) rows covering nulls in every column, ties and duplicates.
EDGE_CASE_ROWS = [
    (1, "The quick brown fox jumps over the lazy dog", "en", "web"),
    (2, "The quick  brown\tfox jumps over the lazy\r\ndog", "en", "web"),
    (3, "the QUICK brown fox jumps over the lazy dog", None, "books"),
    (4, None, "en", "web"),
    (5, "", "fr", None),
    (6, " \n\t ", "fr", None),
    (7, "12 345 !?", "de", "web"),
    (8, "Ünïcödé é   日本語 🙂🙂 it's <|endoftext|>\nΟΔΟΣ", "de", "books"),
    (9, LONG_TEXT, "en", "web"),
    (10, "a row that comes twice", "en", "web"),
    (10, "a row that comes twice", "en", "web"),
    (11, "one id on two texts", "en", "news"),
    (11, "and this is its other text", "en", "news"),
    (None, "a text without an id", "en", "news"),
    (None, "a text without an id", "en", "web"),
    (None, "one id on two texts", None, None),
    (None, None, None, None),
    (-(2**63), "the smallest id", "en", "web"),
    (2**63 - 1, "the largest id", "en", "web"),
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key number place size index share start block slot shard Position digest content keep_id "
    "fingerprint identity first root score terms kept table draw length toxic sections "
    "a.b _metadata"
).split()


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Create documents from tuples of their leading columns.

    If ``clashing`` is true, also add columns whose names conflict with the operators' own.
    """
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows)
    conflicting_columns = [
        create_map(lit("own"), lit(name)).alias(name)
        for name in CONFLICTING_COLUMN_NAMES
    ]
    return docs.select("*", *conflicting_columns) if clashing else docs


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return Counter(
        tuple(map(_to_hashable, row.values())) for row in collect_dicts(selected_df)
    )


def assert_columns_preserved(
    result_df: DataFrame, input_df: DataFrame, *ignored_columns: str
) -> None:
    """Assert that every row of ``result_df`` is in ``input_df``, apart from ``ignored_columns``."""
    preserved_columns = [
        f"`{name}`" for name in input_df.columns if name not in ignored_columns
    ]
    assert to_multiset(result_df, *preserved_columns) <= to_multiset(
        input_df, *preserved_columns
    )


def _to_hashable(value):
    return tuple(value) if isinstance(value, list) else value
