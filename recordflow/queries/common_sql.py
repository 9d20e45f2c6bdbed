"""DuckDB SQL expressions shared by the ``*_sql`` modules."""

LANDING_ORDER = "ingested_at, source_file, row_number"
LATEST_FIRST = "ingested_at DESC, source_file DESC, row_number DESC"
IS_KNOWN_DISTRICT = "district IN (SELECT district FROM districts)"
IS_NOT_ORPHAN = f"(district IS NULL OR {IS_KNOWN_DISTRICT})"
IS_JSON_OBJECT = "json_type(if(json_valid(data), data, NULL)) = 'OBJECT'"

_WHITESPACE_CHARS = r"\s\x0b\x{85}\p{Z}"


def field(name: str, column: str = "data") -> str:
    """Return SQL that extracts a top-level JSON field as text, or null for malformed JSON."""
    return f"json_extract_string(if(json_valid({column}), {column}, NULL), '$.{name}')"


def as_date(text: str) -> str:
    """Return SQL that parses a date in any supported format, ignoring any time component."""
    date_text = rf"regexp_replace(trim({text}, ' '), '[T ]\d\d?:\d\d(:\d\d(\.\d+)?)?( ?[AP]M)?$', '')"
    return rf"""(CASE
        WHEN {date_text} SIMILAR TO '\d{{4}}-\d\d?-\d\d?' THEN try_strptime({date_text}, '%Y-%m-%d')
        WHEN {date_text} SIMILAR TO '\d\d?/\d\d?/\d{{4}}' THEN try_strptime({date_text}, '%m/%d/%Y')
        WHEN {date_text} SIMILAR TO '\d{{4}}/\d\d?/\d\d?' THEN try_strptime({date_text}, '%Y/%m/%d')
        WHEN {date_text} SIMILAR TO '\d{{8}}' THEN try_strptime({date_text}, '%Y%m%d')
    END)::DATE"""


def as_iso_date(text: str) -> str:
    """Return SQL that parses a date in ``yyyy-MM-dd`` format."""
    return rf"if({text} SIMILAR TO '\d{{4}}-\d\d-\d\d', try_cast({text} AS DATE), NULL)"


def as_integer(text: str) -> str:
    """Return SQL that parses a 32-bit integer and widens it to ``BIGINT``."""
    return rf"if({text} SIMILAR TO ' *[-+]?\d+ *', try_cast({text} AS INTEGER), NULL)::BIGINT"


def as_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def collapse_whitespace(text: str) -> str:
    """Return SQL that collapses runs of whitespace to one space and trims the result."""
    return f"trim(regexp_replace({text}, '[{_WHITESPACE_CHARS}]+', ' ', 'g'), ' ')"


def strip_whitespace(text: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({text}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def as_address(text: str) -> str:
    """Return SQL that uppercases an address, strips punctuation and abbreviates street suffixes."""
    cleaned = collapse_whitespace(
        rf"regexp_replace(upper({text}), '[^\p{{L}}\p{{N}}{_WHITESPACE_CHARS}]', '', 'g')"
    )
    return f"""nullif(array_to_string([
        CASE word WHEN 'STREET' THEN 'ST' WHEN 'AVENUE' THEN 'AVE' WHEN 'BOULEVARD' THEN 'BLVD'
                  WHEN 'ROAD' THEN 'RD' WHEN 'DRIVE' THEN 'DR' ELSE word END
        FOR word IN string_split({cleaned}, ' ')], ' '), '')"""


def is_valid_vector(vector: str) -> str:
    """Return SQL that checks a vector has exactly 64 elements, all finite and not all zero."""
    return f"""(len({vector}) = 64 AND len([x FOR x IN {vector} IF isfinite(x)]) = 64
        AND len([x FOR x IN {vector} IF x <> 0]) > 0)"""


def cosine_similarity(left: str, right: str) -> str:
    """Return SQL that computes the cosine similarity of two vectors in double precision."""
    return f"list_cosine_similarity({left}::DOUBLE[], {right}::DOUBLE[])"
