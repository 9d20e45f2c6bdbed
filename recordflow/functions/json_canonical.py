"""Canonical serialisation of arbitrary JSON.

A flat record (an object of scalars) is validated with a regex, parsed with ``from_json``, sorted
and serialised with ``to_json``. For any other record, a small Arrow UDF sorts the keys recursively.
Both paths carry numbers as sentinel-wrapped strings, which preserves their digits until Spark
formats them. The expressions are built as SQL text so they can also be used as SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    expr,
    length,
    lit,
    ltrim,
    regexp_extract,
    repeat,
    replace,
    rpad,
    rtrim,
    split,
    struct,
    substr,
    transform,
    when,
)

from recordflow.functions.json_fields import (
    INTEGER_KEY_PATTERN,
    SENTINEL,
    STRICT_JSON_OPTIONS,
    STRING_BODY_PATTERN,
)
from recordflow.functions.json_nested import respell_nested
from recordflow.functions.text import WHITESPACE_CHARACTERS

JSON_WHITESPACE = " \t\r\n"

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
# Spark would lose an unpaired surrogate, so a record containing one is not treated as flat.
_UNICODE_ESCAPE_PATTERN = r"u(?![dD][89a-fA-F])\p{XDigit}{4}|u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_STRING_PATTERN = (
    rf'"(?:[^"\\\x00-\x1f]+|\\(?:["\\/bfnrt]|{_UNICODE_ESCAPE_PATTERN}))*+"'
)
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+"
_MEMBER_PATTERN = f"{_STRING_PATTERN}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(?:{_STRING_PATTERN}|{_NUMBER_PATTERN}|true|false|null){_WHITESPACE_PATTERN}"
_FLAT_OBJECT_PATTERN = rf"^{_WHITESPACE_PATTERN}\{{{_WHITESPACE_PATTERN}(?:{_MEMBER_PATTERN}(?:,{_WHITESPACE_PATTERN}{_MEMBER_PATTERN})*+)?\}}{_WHITESPACE_PATTERN}\z"
_NEXT_UNQUOTED_VALUE_PATTERN = (
    rf'\G((?:"{STRING_BODY_PATTERN}"|[^"\dtf-]+)*+)([^\s,}}]++)'
)
_SENTINEL_PATTERN = f'"{SENTINEL}|{SENTINEL}"'
_NORMALIZED_LITERAL_PATTERN = r"(?:true|false|0|-?[1-9]\d{0,20}(?:\.\d*[1-9])?)"
_UNNORMALIZED_NUMBER_PATTERN = (
    f'"{SENTINEL}(?!{_NORMALIZED_LITERAL_PATTERN}{SENTINEL}")'
)

_TRIM_CHARS_SQL = f"string(X'{WHITESPACE_CHARACTERS.encode().hex()}')"
_JSON_OPTIONS_SQL = f"map({', '.join(f'{name!r}, {value!r}' for name, value in STRICT_JSON_OPTIONS.items())})"


def canonical_json(text: str) -> Column:
    """Return the column as compact JSON with keys sorted recursively by code point.

    Values keep their case, whitespace and digits. For duplicate keys, the last value is kept.
    Invalid JSON yields null.
    """
    nested_json = respell_nested(expr(_null_if_flat_sql(text)), expr("string(NULL)"))
    return _strip_sentinels(
        _coalesce_nested_and_flat(nested_json, _flat_canonical_sql(text))
    )


def normalized_json(text: str) -> Column:
    """Return the column as compact JSON with key order, key case and whitespace normalised.

    At every nesting level, strings are trimmed, numbers take their shortest form, and keys are
    sorted in Unicode collation order and then lower-cased, with integer keys first. If keys
    collide, the later key's value is kept. Invalid JSON yields null.
    """
    non_flat_sql = _null_if_flat_sql(text)
    nested_json = respell_nested(
        expr(non_flat_sql), expr(_collated_keys_sql(non_flat_sql))
    )

    def normalize_part(part: Column, index: Column) -> Column:
        return when(index % 2 == 0, part).otherwise(_normalize_number(part))

    def normalize_numbers(marked_json: Column) -> Column:
        normalized = array_join(
            transform(split(marked_json, _SENTINEL_PATTERN), normalize_part), ""
        )
        return when(
            marked_json.rlike(_UNNORMALIZED_NUMBER_PATTERN), normalized
        ).otherwise(_strip_sentinels(marked_json))

    return transform(
        array(_coalesce_nested_and_flat(nested_json, _flat_normalized_sql(text))),
        normalize_numbers,
    )[0]


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``canonical_json(text)`` as a temporary SQL function in the session."""
    spark.udf.register("respell_nested_json", respell_nested)
    nested_sql = f"respell_nested_json({_null_if_flat_sql('document')}, string(NULL))"
    coalesced_sql = f"if({nested_sql} = '', NULL, coalesce({nested_sql}, {_flat_canonical_sql('document')}))"
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION canonical_json(document string) RETURNS string
        RETURN replace(replace({coalesced_sql}, '"{SENTINEL}'), '{SENTINEL}"')"""
    )


def _coalesce_nested_and_flat(nested_json: Column, flat_sql: str) -> Column:
    """Return the UDF's output, falling back to ``flat_sql`` for flat records, which skip the UDF."""
    return when(nested_json.isNull(), expr(flat_sql)).when(
        nested_json != "", nested_json
    )


def _strip_sentinels(marked_json: Column) -> Column:
    return replace(replace(marked_json, lit(f'"{SENTINEL}')), lit(f'{SENTINEL}"'))


def _let_sql(value: str, name: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body`` via a single-element array, so it is evaluated once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _null_if_flat_sql(text: str) -> str:
    return f"if({text} RLIKE r'{_FLAT_OBJECT_PATTERN}', NULL, {text})"


def _flat_object_sql(text: str, members_sql: str) -> str:
    """Build SQL to reserialise a flat record. ``members_sql`` derives its members from ``entries``."""
    marked_sql = f"""regexp_replace({text}, r'{_NEXT_UNQUOTED_VALUE_PATTERN}', '$1"{SENTINEL}$2{SENTINEL}"')"""
    entries_sql = f"map_entries(from_json({marked_sql}, 'map<string, string>', {_JSON_OPTIONS_SQL}))"
    deduplicate_sql = """if(size(array_distinct(members.key)) = size(members), members,
        transform(array_distinct(members.key),
            name -> element_at(filter(members, member -> member.key = name), -1)))"""
    object_sql = _let_sql(
        entries_sql, "entries", _let_sql(members_sql, "members", deduplicate_sql)
    )
    object_sql = f"to_json(map_from_entries({object_sql}))"
    tokens_sql = r"regexp_extract_all(written, r'\\u....|\\.|[^\\]++', 0)"
    lowercase_sql = rf"transform({tokens_sql}, part -> if(startswith(part, r'\u'), lower(part), part))"
    lowercase_sql = (
        rf"if(contains(written, r'\u00'), array_join({lowercase_sql}, ''), written)"
    )
    return _let_sql(object_sql, "written", lowercase_sql)


def _flat_canonical_sql(text: str) -> str:
    order_sql = "sort_array(transform(entries, (entry, at) -> struct(entry.key, at)))"
    return _flat_object_sql(text, f"transform({order_sql}, place -> entries[place.at])")


def _flat_normalized_sql(text: str) -> str:
    order_sql = f"sort_array(transform(entries, (entry, at) -> struct({_sort_key_sql('entry.key')}, at)))"
    sorted_entries_sql = f"transform({order_sql}, place -> entries[place.at])"
    member_sql = f"struct(lower(entry.key) AS key, btrim(entry.value, {_TRIM_CHARS_SQL}) AS value)"
    return _flat_object_sql(
        text, f"transform({sorted_entries_sql}, entry -> {member_sql})"
    )


def _collated_keys_sql(text: str) -> str:
    """Build SQL that lists the keys at all nesting levels as a JSON array in Unicode collation order."""
    matches_sql = rf"""regexp_extract_all({text}, r'("{STRING_BODY_PATTERN}")\s*:|"{STRING_BODY_PATTERN}"?', 1)"""
    json_array_sql = (
        f"'[' || array_join(array_except({matches_sql}, array('')), ',') || ']'"
    )
    keys_sql = f"CAST(from_json({json_array_sql}, 'array<string>') AS array<string collate UNICODE>)"
    return f"coalesce(to_json(CAST(sort_array({keys_sql}) AS array<string>)), '[]')"


def _sort_key_sql(key: str) -> str:
    """Build two struct fields that sort integer keys numerically, then other keys by collation."""
    digit_count_sql = rf"if({key} < ':' AND {key} RLIKE r'^(?:{INTEGER_KEY_PATTERN})\z', length({key}), NULL)"
    return f"coalesce({digit_count_sql}, {2**31 - 1}) AS digits, collate({key}, 'UNICODE') AS collated"


def _normalize_number(literal: Column) -> Column:
    """Strip redundant zeros, using an exponent only for magnitudes below 1e-6 or at least 1e21.

    The number is formatted from its digit string, so no precision is lost. Booleans and numbers
    whose exponent has more than 36 digits are returned unchanged.
    """
    zero, point = lit("0"), lit(".")
    mantissa = regexp_extract(literal, r"[\d.]+", 0)
    exponent = regexp_extract(concat(literal, lit("e0")), r"[eE]([-+]?\d+)", 1)
    significant_digits = ltrim(replace(mantissa, point), zero)
    scale = length(regexp_extract(literal, r"\.(\d+)", 1))
    power = exponent.try_cast("decimal(36)") + (length(significant_digits) - scale - 1)

    def format_number(number: Column) -> Column:
        def insert_decimal_point(position: Column) -> Column:
            fraction = rtrim(concat(point, substr(digits, position + 1)), point)
            return concat(rpad(digits, position, zero), fraction)

        digits, power = number["digits"], number["power"]
        exponent_prefix = when(power < 0, "e").otherwise("e+")
        unsigned = (
            when(
                ~power.between(-6, 20),
                concat(
                    insert_decimal_point(lit(1)), exponent_prefix, power.cast("string")
                ),
            )
            .when(
                power < 0,
                concat(lit("0."), repeat(zero, -power.cast("int") - 1), digits),
            )
            .otherwise(insert_decimal_point(power.cast("int") + 1))
        )
        sign = when(literal.startswith("-"), "-").otherwise("")
        return when(digits == "", zero).otherwise(concat(sign, unsigned))

    number = struct(
        rtrim(significant_digits, zero).alias("digits"), power.alias("power")
    )
    formatted = when(
        ~literal.rlike(rf"^{_NORMALIZED_LITERAL_PATTERN}\z"),
        transform(array(number), format_number)[0],
    )
    return coalesce(formatted, literal)
