"""Parse landed JSON records into typed rows and facts, driven by the dataset's registry entry."""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    concat_ws,
    expr,
    isnull,
    lit,
    lower,
    size,
    struct,
    to_json,
    trim,
    try_element_at,
    when,
)

from recordflow.execution import with_columns_no_pushdown
from recordflow.functions.hashes import fallback_key, typed_row_hash
from recordflow.functions.json_fields import extract_json_entries, extract_json_fields
from recordflow.functions.text import normalize_address, trim_to_null
from recordflow.functions.values import parse_date, parse_integer
from recordflow.operators.grouping import first_per_key, last_per_key
from recordflow.registry import DatasetSpec
from recordflow.schemas import LINEAGE

LANDING_ORDER = list(LINEAGE)

# SQL predicates on the ``verdict`` of a typed record.
IS_ACCEPTED = "verdict = 'accepted'"
IS_DROPPED = "verdict = 'dropped'"
IS_SET_ASIDE = "verdict = 'set_aside'"


def parse_and_validate_records(landing_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Return every landed row with its typed fields, lineage, raw ``data`` and validation result.

    ``verdict`` is ``accepted``, ``dropped`` or ``set_aside`` (quarantined). ``reasons`` is a
    comma-separated list of all the row's validation errors, in alphabetical order.
    """
    raw_df = landing_df.selectExpr(
        "ingested_at AS landed_at", "source_file", "row_number", "data"
    )
    parsed_df = with_columns_no_pushdown(
        raw_df,
        {"_raw": extract_json_fields("data", map(spec.source_name, spec.fields))},
    )
    raw_cols = {name: F.col(f"_raw.`{spec.source_name(name)}`") for name in spec.fields}
    if spec.blank_is_null:
        raw_cols = {name: trim_to_null(col) for name, col in raw_cols.items()}
    parsers = {
        "text": lambda col: col,
        "trimmed": trim,
        "address": normalize_address,
        "date": partial(parse_date, formats=spec.date_formats),
        "integer": parse_integer,
    }
    typed_df = with_columns_no_pushdown(
        parsed_df,
        {
            name: parsers[field_type](raw_cols[name])
            for name, field_type in spec.fields.items()
        },
    )

    conditions = _rejection_conditions(spec, raw_cols)
    reasons = concat_ws(
        ",", *(when(conditions[reason], reason) for reason in sorted(conditions))
    )
    verdict = expr("if(reasons = '', 'accepted', 'set_aside')")
    if spec.on_missing_key == "drop" and "null_key" in conditions:
        verdict = when(conditions["null_key"], "dropped").otherwise(verdict)
    return typed_df.withColumn("reasons", reasons).select(
        *spec.fields, *LINEAGE, "data", "reasons", verdict.alias("verdict")
    )


def _rejection_conditions(
    spec: DatasetSpec, raw_cols: dict[str, Column]
) -> dict[str, Column]:
    """Map each rejection reason to the condition that triggers it."""
    conditions: dict[str, list[Column]] = {}
    if spec.fallback_key:
        conditions["not_an_object"] = [isnull("_raw")]
    else:
        conditions["null_key"] = [isnull(name) for name in spec.business_key]
        if spec.on_missing_key == "set_aside":
            conditions["blank_key"] = [trim(name) == "" for name in spec.business_key]
    if spec.on_unreadable == "set_aside":
        for name, field_type in spec.fields.items():
            if field_type in ("date", "integer"):
                reason = "bad_date" if field_type == "date" else f"bad_{name}"
                conditions.setdefault(reason, []).append(
                    isnull(name) & (raw_cols[name] != "")
                )
    return {
        reason: reduce(or_, predicates) for reason, predicates in conditions.items()
    }


def select_accepted(typed_df: DataFrame) -> DataFrame:
    """Return the typed fields and lineage of the accepted records."""
    return typed_df.filter(IS_ACCEPTED).drop("data", "reasons", "verdict")


def with_row_hash(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Add a ``row_hash`` of the typed fields, unless the column already exists."""
    if "row_hash" in df.columns:
        return df
    return df.withColumn("row_hash", typed_row_hash(spec.fields))


def deduplicate_versions(
    df: DataFrame, spec: DatasetSpec, **aggregates: Column
) -> DataFrame:
    """Deduplicate on ``row_hash``, keeping the lineage of the earliest landed record."""
    return first_per_key(
        with_row_hash(df, spec), ["row_hash"], LANDING_ORDER, **aggregates
    )


def with_core_key(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Add ``case_id`` and its ``key_kind`` (id or hash) if the dataset has a fallback key."""
    if not spec.fallback_key:
        return df
    (id_col,) = spec.business_key
    return df.withColumns(
        {
            "case_id": coalesce(id_col, fallback_key(spec.fallback_key)),
            "key_kind": when(isnull(id_col), "hash").otherwise("id"),
        }
    )


def get_first_versions(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Return the earliest landed version of each business key."""
    return first_per_key(with_core_key(df, spec), spec.core_key, LANDING_ORDER)


def get_latest_versions(
    df: DataFrame, spec: DatasetSpec, **aggregates: Column
) -> DataFrame:
    """Return the latest landed version of each business key."""
    return last_per_key(
        with_core_key(df, spec), spec.core_key, LANDING_ORDER, **aggregates
    )


def get_first_state(
    landing_df: DataFrame, spec: DatasetSpec, *fields: str
) -> DataFrame:
    """Return the earliest accepted version of each business key, directly from landed records.

    Pass only the required ``fields`` to keep the other columns out of the shuffle.
    """
    return first_per_key(
        _extract_versions(landing_df, spec, fields), spec.core_key, LANDING_ORDER
    )


def get_current_state(
    landing_df: DataFrame, spec: DatasetSpec, *fields: str
) -> DataFrame:
    """Like :func:`get_first_state`, but return the latest version of each business key."""
    return last_per_key(
        _extract_versions(landing_df, spec, fields), spec.core_key, LANDING_ORDER
    )


def _extract_versions(
    landing_df: DataFrame, spec: DatasetSpec, fields: tuple[str, ...]
) -> DataFrame:
    accepted_df = with_core_key(
        select_accepted(parse_and_validate_records(landing_df, spec)), spec
    )
    return accepted_df.select(
        *dict.fromkeys([*spec.core_key, *(fields or spec.fields), *LANDING_ORDER])
    )


def normalize_field_name_case(landing_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Return landed objects missing an exact-case key field, with field names recased to the spec.

    If several field names differ only in case, the last occurrence is used.
    """
    entries = F.col("entries")

    def get_value_ignore_case(name: str) -> Column:
        matching_entries = F.filter(
            entries, lambda entry: lower(entry["key"]) == name.lower()
        )
        return try_element_at(matching_entries, lit(-1))["value"].alias(name)

    key_names = lit([spec.source_name(name) for name in spec.business_key])
    is_missing_key = size(array_except(key_names, entries["key"])) > 0
    normalized_record = struct(
        *(get_value_ignore_case(spec.source_name(name)) for name in spec.fields)
    )
    return (
        with_columns_no_pushdown(landing_df, {"entries": extract_json_entries("data")})
        .filter(is_missing_key)
        .withColumn("data", to_json(normalized_record))
        .drop("entries")
    )
