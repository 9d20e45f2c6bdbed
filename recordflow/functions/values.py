"""Date and integer parsing. Invalid input returns null regardless of ANSI mode."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    greatest,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    try_divide,
    try_multiply,
    unix_micros,
)

DATE_FORMATS = ("yyyy-M-d", "M/d/yyyy", "yyyy/M/d", "yyyyMMdd")

_DATE_PART_PATTERNS = {
    "yyyy": r"(?!0000)(\d{4})",
    "MM": r"(\d\d)",
    "M": r"(\d\d?)",
    "dd": r"(\d\d)",
    "d": r"(\d\d?)",
}
_MINUTES_SECONDS_PATTERN = r":[0-5]\d(?::[0-5]\d(?:\.\d+)?)?"
_TIME_PATTERN = rf"[T ](?:(?:0?\d|1[0-2]){_MINUTES_SECONDS_PATTERN} ?[AaPp][Mm]|(?:[01]?\d|2[0-3]){_MINUTES_SECONDS_PATTERN})"


def parse_date(
    text: Column | str,
    formats: Sequence[str] = DATE_FORMATS,
    *,
    allow_time: bool = True,
) -> Column:
    """Parse a valid date in any of ``formats``, ignoring leading and trailing spaces.

    A plain cast would accept ``2024`` and ``2024-01-15 tbd``, and trying each format in turn
    throws an exception per mismatch. Instead, a single regex rewrites every accepted format to
    year-month-day, and any other input to a string that the cast rejects.
    """
    format_patterns, group_fields = [], []
    for date_format in formats:
        parts = re.findall("yyyy|MM?|dd?|.", date_format)
        fields = [part[0] for part in parts if part in _DATE_PART_PATTERNS]
        if sorted(fields) != ["M", "d", "y"]:
            raise ValueError(
                f"A date format needs yyyy, M and d once each: {date_format!r}"
            )
        format_patterns.append(
            "".join(_DATE_PART_PATTERNS.get(part, re.escape(part)) for part in parts)
        )
        group_fields += fields
    time_pattern = f"(?:{_TIME_PATTERN})?" if allow_time else ""
    pattern = rf"(?s)^(?: *(?:{'|'.join(format_patterns)}){time_pattern} *|.*)\z"
    replacement = "-".join(
        "".join(
            f"${group}"
            for group, field in enumerate(group_fields, 1)
            if field == target_field
        )
        for target_field in "yMd"
    )
    return regexp_replace(text, pattern, replacement).try_cast("date")


def parse_iso_date(text: Column | str) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format."""
    return regexp_extract(text, r"^(?!0000)\d{4}-\d\d-\d\d\z", 0).try_cast("date")


def parse_integer(text: Column | str) -> Column:
    """Parse a 32-bit integer, ignoring surrounding spaces: ``'03'`` is 3, ``'3.0'`` is null."""
    return regexp_extract(text, r"^ *([-+]?\d+) *\z", 1).try_cast("int").cast("bigint")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    micros_per_day = 86_400_000_000
    midnight_micros = micros - pmod(micros, lit(micros_per_day))
    return date_from_unix_date((midnight_micros / micros_per_day).cast("int"))


def per_10k(count: Column | str, population: Column | str) -> Column:
    """Return the rate per 10,000 residents, or null if the population is not positive."""
    return try_divide(try_multiply(count, lit(10_000.0)), greatest(population, lit(0)))
