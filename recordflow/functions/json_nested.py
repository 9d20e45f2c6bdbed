"""Arrow UDF for canonicalising nested JSON, since Spark expressions cannot recurse."""

from __future__ import annotations

import json
import math
import re
import sys
from collections.abc import Callable
from functools import cache
from json.encoder import encode_basestring
from json.scanner import py_make_scanner

import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from recordflow.execution import register_pickle_by_value
from recordflow.functions.json_fields import INTEGER_KEY_PATTERN, SENTINEL
from recordflow.functions.text import WHITESPACE_CHARACTERS

register_pickle_by_value(__name__)


class _RawJson(str):
    """A string that is already serialised JSON."""


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _make_serializer(collated_names: str | None) -> Callable[[str], str]:
    rank_by_key = {
        key: index for index, key in enumerate(json.loads(collated_names or "[]"))
    }
    trim_chars, normalize_key = (
        (WHITESPACE_CHARACTERS, str.lower) if collated_names else ("", str)
    )

    @cache
    def collation_key(key: str) -> tuple[float, int]:
        digit_count = len(key) if re.fullmatch(INTEGER_KEY_PATTERN, key) else math.inf
        return digit_count, rank_by_key.get(key, len(rank_by_key))

    def serialize_value(value) -> str:
        if type(value) is str:
            return encode_basestring(value.strip(trim_chars))
        if type(value) is list:
            return f"[{','.join([serialize_value(item) for item in value])}]"
        return value if type(value) is _RawJson else json.dumps(value)

    def serialize_object(obj: dict) -> _RawJson:
        sorted_keys = sorted(obj, key=collation_key if collated_names else None)
        deduplicated = {
            encode_basestring(normalize_key(key)): obj[key] for key in sorted_keys
        }
        return _RawJson(
            "{"
            + ",".join(
                [f"{key}:{serialize_value(v)}" for key, v in deduplicated.items()]
            )
            + "}"
        )

    def wrap_number(literal: str) -> _RawJson:
        return _RawJson(f'"{SENTINEL}{literal}{SENTINEL}"')

    hooks = {
        "parse_int": wrap_number,
        "parse_float": wrap_number,
        "parse_constant": _reject_constant,
    }
    c_decoder, py_decoder = (
        json.JSONDecoder(object_hook=serialize_object, **hooks) for _ in range(2)
    )
    py_decoder.scan_once = py_make_scanner(py_decoder)

    def serialize_document(document: str) -> str:
        try:
            return serialize_value(c_decoder.decode(document))
        except RecursionError:
            # Python-to-Python calls use no C stack, so the pure-Python scanner handles any depth.
            original_limit = sys.getrecursionlimit()
            sys.setrecursionlimit(original_limit + 2 * len(document))
            try:
                return serialize_value(py_decoder.decode(document))
            finally:
                sys.setrecursionlimit(original_limit)

    return serialize_document


@arrow_udf(StringType())
def respell_nested(documents: pa.Array, collated_names: pa.Array) -> pa.Array:
    """Return compact JSON with sorted keys and sentinel-wrapped numbers, or ``''`` if invalid.

    If ``collated_names`` lists a document's keys as a JSON array in collation order, the document
    is also normalised.
    """
    get_serializer = cache(_make_serializer)

    def canonicalize(document: str | None, keys_json: str | None) -> bytes | None:
        if document is None:
            return None
        try:
            # An unpaired surrogate cannot be encoded as UTF-8, so it stays escaped.
            return get_serializer(keys_json)(document).encode(
                "utf-8", "backslashreplace"
            )
        except ValueError:
            return b""

    return pa.array(
        map(canonicalize, documents.to_pylist(), collated_names.to_pylist()),
        pa.string(),
    )
