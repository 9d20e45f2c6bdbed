"""Build and parse the text and metadata columns of service requests in the search table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from recordflow.execution import with_columns_no_pushdown
from recordflow.functions.json_fields import to_compact_json, extract_json_fields
from recordflow.functions.text import canonical_text
from recordflow.functions.values import parse_integer, parse_iso_date

# The request fields that make up the searchable text, and those that go into the metadata.
TEXT_FIELDS = ("category", "subcategory", "description", "address", "agency_notes")
META_FIELDS = ("source_file", "district", "opened_date", "category")

_META_PARSERS = {"district": parse_integer, "opened_date": parse_iso_date}


def search_text() -> Column:
    """Build the searchable text of a request fact."""
    return canonical_text(*TEXT_FIELDS)


def pack_metadata() -> Column:
    """Serialize the metadata fields of a request fact as JSON."""
    return to_compact_json(struct(*META_FIELDS))


def with_metadata(corpus: DataFrame, *field_names: str) -> DataFrame:
    """Add the given ``meta`` fields as typed columns, null if missing or unparseable."""
    parsed_df = corpus.withColumn("_meta", extract_json_fields("meta", field_names))
    typed_cols = {
        name: _META_PARSERS.get(name, col)(f"_meta.{name}") for name in field_names
    }
    return with_columns_no_pushdown(parsed_df, typed_cols).drop("_meta")
