"""Parse and serialise flat JSON using Spark's built-in functions."""

from __future__ import annotations

import json
import secrets
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    contains,
    from_json,
    get,
    isnotnull,
    lit,
    map_entries,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)

from recordflow.schemas import to_ddl

# Matches the contents of a JSON string. The possessive group already prevents backtracking, and
# Java runs a plain + on a character class several times faster than ++.
STRING_BODY_PATTERN = r'(?:[^"\\]+|\\.)*+'
INTEGER_KEY_PATTERN = "0|[1-9][0-9]*"

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
} | dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1))

# Randomly generated per process to avoid collisions with input data.
SENTINEL = secrets.token_hex(8)

# Spark's parser reformats numbers with a fraction or an exponent, as well as negative zero.
_LOSSY_NUMBER_PATTERN = (
    r"-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][-+]?\d++)?|[eE][-+]?\d++)|-0"
)
_LOSSY_NUMBER_PRECHECK_PATTERN = r"[:,\[]\s*+(?:-?\d++[.eE]|-0)"
_OTHER_TOKENS_PATTERN = rf'(?:[^"\d-]+|"{STRING_BODY_PATTERN}"|(?!-0)-?\d++(?![.eE]))*+'
_NEXT_LOSSY_NUMBER_PATTERN = (
    rf"\G({_OTHER_TOKENS_PATTERN})({_LOSSY_NUMBER_PATTERN})(?=\s*+[,\]}}])"
)

# Control characters that have no short escape and whose hex code contains a letter.
_CONTROL_CODES_WITH_HEX_LETTERS = (0x0B, 0x0E, 0x0F, *range(0x1A, 0x20))


def _parse_object(
    text: Column | str,
    sql_type: str,
    sentinel_key: str,
    extract: Callable[[Column], Column],
) -> Column:
    """Parse ``text`` and apply ``extract``, or return null unless it is exactly one JSON object.

    Spark stops after the first value, so the text is wrapped in an array that must end with a
    sentinel object. Numbers that Spark would reformat are carried as sentinel-wrapped strings;
    :func:`_restore_number_literals` unwraps them.
    """
    marked_json = regexp_replace(
        text, _NEXT_LOSSY_NUMBER_PATTERN, f'$1"<{SENTINEL}:$2:{SENTINEL}>"'
    )
    protected_json = when(
        regexp_like(text, lit(_LOSSY_NUMBER_PRECHECK_PATTERN)), marked_json
    )
    sentinel_suffix = lit(f",{json.dumps({sentinel_key: SENTINEL})}]")
    wrapped_json = concat(lit("["), coalesce(protected_json, text), sentinel_suffix)

    def extract_if_valid(values: Column) -> Column:
        is_single_object = (get(values, 1)[sentinel_key] == SENTINEL) & isnotnull(
            get(values, 0)
        )
        return when(is_single_object, extract(get(values, 0)))

    # Wrap the result in a single-element array so that Spark parses the text only once.
    parsed = array(from_json(wrapped_json, f"array<{sql_type}>", STRICT_JSON_OPTIONS))
    return transform(parsed, extract_if_valid)[0]


def _restore_number_literals(value: Column) -> Column:
    restored = regexp_replace(value, f'"?<{SENTINEL}:|:{SENTINEL}>"?', "")
    return when(value.contains(SENTINEL), restored).otherwise(value)


def extract_json_fields(text: Column | str, names: Iterable[str]) -> Column:
    """Extract the named top-level fields as a struct of strings.

    Returns null unless ``text`` is exactly one JSON object. Names are case-sensitive, and numbers
    keep their original digits. Missing fields and JSON nulls both yield null.
    """
    schema = dict.fromkeys(names, "string")

    def to_struct(fields: Column) -> Column:
        return struct(
            *(_restore_number_literals(fields[name]).alias(name) for name in schema)
        )

    return _parse_object(
        text, f"struct<{to_ddl(schema)}>", next(iter(schema)), to_struct
    )


def extract_json_entries(text: Column | str) -> Column:
    """Extract all top-level ``(key, value)`` string pairs in source order, or null for a non-object."""

    def to_entries(fields: Column) -> Column:
        return map_entries(
            transform_values(fields, lambda _, value: _restore_number_literals(value))
        )

    return _parse_object(text, "map<string, string>", "end", to_entries)


def to_compact_json(value: Column) -> Column:
    """Serialise a struct or map as compact JSON with explicit nulls and lower-case hex escapes."""
    text = to_json(value, {"ignoreNullFields": "false"})
    # Compact JSON never contains a raw line feed, so it is a safe placeholder for escaped backslashes.
    lowercased = replace(text, lit("\\\\"), lit("\n"))
    for code in _CONTROL_CODES_WITH_HEX_LETTERS:
        lowercased = replace(lowercased, lit(f"\\u{code:04X}"), lit(f"\\u{code:04x}"))
    lowercased = replace(lowercased, lit("\n"), lit("\\\\"))
    return when(contains(text, lit("\\u00")), lowercased).otherwise(text)
