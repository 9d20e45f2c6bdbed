"""Record fingerprinting, duplicate load detection and field profiling for landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    regexp_replace,
    reverse,
    sha2,
    size,
    struct,
    substring,
    trim,
    when,
    xxhash64,
)

from recordflow.execution import with_columns_no_pushdown, materialize
from recordflow.functions.hashes import record_fingerprint
from recordflow.functions.json_canonical import normalized_json
from recordflow.functions.json_fields import STRING_BODY_PATTERN, extract_json_entries
from recordflow.operators.grouping import find_duplicate_key_rows

# A load is a single ingestion of a single source file.
LOAD_KEY = ["source_file", "ingested_at"]

# 2^16 HyperLogLog registers give a standard error of 0.4%.
_SKETCH_PRECISION = 16


def with_fingerprints(records: DataFrame) -> DataFrame:
    """Add the ``normalized`` form of ``data`` and its ``row_hash``, both null for invalid JSON."""
    normalized = records.withColumn("normalized", normalized_json("data"))
    return normalized.withColumn("row_hash", record_fingerprint("normalized"))


def find_duplicate_loads(landing: DataFrame) -> DataFrame:
    """Map each load to the earliest load with the same ``(row_number, data)`` rows, in any file.

    A load's checksum is the sum of its rows' SHA-256 digests, computed in four 64-bit segments.
    Sums are order-independent and allow partial aggregation, so even the largest load is never
    gathered in a single task.
    """
    digests = landing.select(
        *LOAD_KEY, sha2(concat_ws(":", "row_number", "data"), 256).alias("digest")
    )
    digest_sums = [
        F.sum(conv(substring("digest", start, 16), 16, 10).cast("decimal(38, 0)"))
        for start in range(1, 64, 16)
    ]
    loads = materialize(
        digests.groupBy(*LOAD_KEY).agg(
            count("*").alias("landed_rows"),
            concat_ws(":", *digest_sums).alias("content"),
        )
    ).withColumn("load", struct("ingested_at", "source_file"))
    duplicates = find_duplicate_key_rows(loads, ["content"], "load").select(
        *LOAD_KEY, "group_first"
    )
    first_load = coalesce("group_first", "load")
    return loads.join(duplicates, LOAD_KEY, "left").select(
        *LOAD_KEY,
        "landed_rows",
        first_load["source_file"].alias("first_file"),
        first_load["ingested_at"].alias("first_ingested_at"),
        (first_load != col("load")).alias("is_replay"),
    )


def profile_fields(landing: DataFrame, by: str) -> DataFrame:
    """Count present, null, blank and nested values per ``by`` group and top-level JSON field.

    ``distinct_values`` is the approximate number of distinct scalars, compared as strings.
    """
    # Prefix every string with $. Otherwise the string "[]" looks like an array once parsed as text.
    prefixed_json = regexp_replace("data", f'"({STRING_BODY_PATTERN})"', r'"\$$1"')
    entries = col("entries")
    keys = col("entries.key")
    last_entry_per_key = F.filter(
        entries,
        lambda entry, i: array_position(reverse(keys), entry["key"])
        == size(entries) - i,
    )
    has_duplicate_keys = size(array_distinct(keys)) < size(entries)
    fields = with_columns_no_pushdown(
        landing, {"entries": extract_json_entries(prefixed_json)}
    ).select(
        by, inline(when(has_duplicate_keys, last_entry_per_key).otherwise(entries))
    )
    fields = fields.selectExpr(
        by,
        "substr(key, 2) AS field_name",
        "left(value, 1) IN ('{', '[') AS nested",
        "if(startswith(value, '$'), substr(value, 2), value) AS value",
    )
    # Hash the values first, because the HLL sketch ignores empty strings.
    sketch = hll_sketch_agg(when(~col("nested"), xxhash64("value")), _SKETCH_PRECISION)
    return fields.groupBy(by, "field_name").agg(
        count("*").alias("present_rows"),
        count_if(isnull("value")).alias("null_rows"),
        count_if(trim("value") == "").alias("blank_rows"),
        count_if("nested").alias("nested_rows"),
        hll_sketch_estimate(sketch).alias("distinct_values"),
    )
