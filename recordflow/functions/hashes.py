"""Hash expressions that identify a row in each warehouse layer."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    array_union,
    collate,
    concat,
    element_at,
    get,
    length,
    lit,
    lower,
    map_from_arrays,
    md5,
    sha2,
    struct,
    transform,
)

from recordflow.functions.json_fields import INTEGER_KEY_PATTERN, to_compact_json
from recordflow.functions.text import normalize_content, strip_whitespace


def record_fingerprint(normalized: Column | str) -> Column:
    """Return a landed record's fingerprint: the SHA-256 of its normalised JSON."""
    return sha2(normalized, 256)


def fingerprint_layout(header: Column | str) -> Column:
    """Return the ``(name, position)`` of each field in the normalised record for a flat header.

    Applies the same rules as ``normalized_json``, but once per file instead of once per row.
    """
    collated = array_sort(
        transform(
            header,
            lambda name, position: struct(
                collate(name, "UNICODE").alias("collated"),
                position.alias("position"),
                lower(name).alias("name"),
            ),
        )
    )
    # Wrap the sorted header in a single-element array so that Spark sorts it only once.
    return transform(array(collated), _sort_and_deduplicate_members)[0]


def _sort_and_deduplicate_members(collated: Column) -> Column:
    """Order integer names first and deduplicate by name, using the last occurrence's position."""
    names = collated["name"]
    integer_names = transform(
        F.filter(names, lambda name: name.rlike(rf"^(?:{INTEGER_KEY_PATTERN})\z")),
        lambda name: struct(length(name).alias("digits"), name.alias("name")),
    )

    def get_last_occurrence(name: Column) -> Column:
        occurrences = F.filter(collated, lambda member: member["name"] == name)
        return struct(
            name.alias("name"),
            element_at(occurrences, -1)["position"].alias("position"),
        )

    return transform(
        array_union(array_sort(integer_names)["name"], names), get_last_occurrence
    )


def flat_fingerprint(layout: Column, values: Column) -> Column:
    """Compute the fingerprint of a flat record of strings entirely in the JVM."""
    trimmed = transform(
        layout["position"], lambda position: strip_whitespace(get(values, position))
    )
    return record_fingerprint(to_compact_json(map_from_arrays(layout["name"], trimmed)))


def typed_row_hash(fields: Iterable[str]) -> Column:
    """Return a staged row's hash: the MD5 of its typed fields as JSON, sorted by name."""
    return md5(to_compact_json(struct(*sorted(fields))))


def fallback_key(fields: Iterable[str]) -> Column:
    """Derive a business key for a record without an id by hashing its descriptive fields."""
    return concat(lit("sha256:"), sha2(to_compact_json(struct(*fields)), 256))


def content_hash(text: Column | str) -> Column:
    """Return the SHA-256 of ``text`` after normalising case and whitespace."""
    return sha2(normalize_content(text), 256)
