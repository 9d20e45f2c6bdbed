"""Text normalization and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    trim,
    upper,
)

# Characters with the Unicode White_Space property, as a literal string and as a regex.
WHITESPACE_CHARACTERS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_LETTER_OR_DIGIT = r"\p{L}\p{N}"

STREET_ABBREVIATIONS = {
    "STREET": "ST",
    "AVENUE": "AVE",
    "BOULEVARD": "BLVD",
    "ROAD": "RD",
    "DRIVE": "DR",
}


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces (not tabs), returning null if the result is empty."""
    return empty_to_null(trim(text))


def is_not_blank(text: Column | str) -> Column:
    """Return whether the text contains a non-space character, or null for null input."""
    return trim(text) != ""


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE_CHARACTERS))


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim the result."""
    pattern = f"{_WHITESPACE_PATTERN}{{2,}}|[{_WHITESPACE_PATTERN}&&[^ ]]"
    return trim(regexp_replace(text, pattern, " "))


def normalize_content(text: Column | str) -> Column:
    """Lowercase the text and collapse its whitespace."""
    return collapse_whitespace(lower(text))


def normalize_address(address: Column | str) -> Column:
    """Uppercase, strip punctuation and abbreviate street types. Empty results become null."""
    cleaned = regexp_replace(
        upper(address), f"[^{_LETTER_OR_DIGIT}{_WHITESPACE_PATTERN}]+", ""
    )
    # Pad each word with its own spaces so that a literal replace matches whole words.
    padded = regexp_replace(cleaned, rf"{_WHITESPACE_PATTERN}+|^|\z", "  ")
    for word, abbreviation in STREET_ABBREVIATIONS.items():
        padded = replace(padded, lit(f" {word} "), lit(f" {abbreviation} "))
    return trim_to_null(replace(padded, lit("  "), lit(" ")))


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, without stemming or stop word removal."""
    return regexp_extract_all(lower(text), lit(f"[{_LETTER_OR_DIGIT}]+"), 0)


def canonical_text(*fields: Column | str) -> Column:
    """Concatenate fields with ``' | '``, treating nulls as empty strings to preserve positions."""
    return concat_ws(" | ", *(coalesce(field, lit("")) for field in fields))
