"""Simple, unoptimized Python reference implementations used to verify the Spark jobs."""

from __future__ import annotations

import hashlib
import json
import re
from datetime import date, datetime


def parse_csv_records(text: str) -> list[list[str]] | None:
    """Parse CSV text into records, header first. Return ``None`` on an unterminated quote."""
    text = text.removeprefix("\ufeff") + "\n"
    records = []
    fields = []
    field = ""
    in_field = False
    pos = 0
    while pos < len(text):
        if text[pos] == '"' and not in_field:
            quoted_match = re.compile(r'"((?:[^"]|"")*+)"').match(text, pos)
            if not quoted_match:
                return None
            field = quoted_match[1].replace('""', '"')
            in_field = True
            pos = quoted_match.end()
            continue
        if text[pos] == ",":
            fields = [*fields, field]
            field = ""
            in_field = False
        elif text[pos] == "\n":
            if fields or in_field:
                records.append([*fields, field])
            fields, field, in_field = [], "", False
        elif text[pos : pos + 2] != "\r\n":
            field, in_field = field + text[pos], True
        pos += 1
    return records


def parse_csv_dicts(text: str) -> list[dict] | None:
    """Parse CSV text into dicts keyed by column name. Return ``None`` if the file is malformed."""
    records = parse_csv_records(text)
    if not records:
        return records
    header, *rows = records
    if len(set(header)) < len(header) or any(len(row) > len(header) for row in rows):
        return None
    return [dict(zip(header, row + [""] * len(header))) for row in rows]


def parse_json_records(file_name: str, text: str) -> list | None:
    """Parse a JSON array or JSON Lines file into records.

    Unparsable JSON Lines records become ``...``. Return ``None`` if any other file is not a
    valid JSON array.
    """
    if file_name.endswith(".jsonl"):
        return [parse_json(line) for line in text.split("\n") if line.strip()]
    parsed = parse_json(text)
    return parsed if isinstance(parsed, list) else None


def parse_json(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return ...


def compact(value, **options) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False, **options)


def normalize_record(value):
    """Normalize a record for fingerprinting.

    Assumes keys contain only ASCII letters, digits and underscores.
    """
    if isinstance(value, dict):
        sorted_keys = sorted(
            value, key=lambda key: (key.lower().replace("_", " "), key.swapcase())
        )
        normalized = {key.lower(): normalize_record(value[key]) for key in sorted_keys}
        integer_keys = sorted(
            (key for key in normalized if re.fullmatch("0|[1-9][0-9]*", key)), key=int
        )
        return {key: normalized[key] for key in [*integer_keys, *normalized]}
    if isinstance(value, list):
        return [normalize_record(item) for item in value]
    if isinstance(value, float) and value.is_integer():
        return int(value)
    return value.strip() if isinstance(value, str) else value


def compute_fingerprint(value) -> str:
    return hashlib.sha256(compact(normalize_record(value)).encode()).hexdigest()


def parse_date(text: str | None) -> date | None:
    """Parse a date. Return ``None`` if empty and raise ``ValueError`` if invalid."""
    if not text:
        return None
    date_text = re.sub(r"[T ]\d\d?:\d\d(:\d\d(\.\d+)?)?( [AP]M)?$", "", text.strip(" "))
    for date_format in ("%Y-%m-%d", "%m/%d/%Y", "%Y/%m/%d", "%Y%m%d"):
        try:
            return datetime.strptime(date_text, date_format).date()
        except ValueError:
            continue
    raise ValueError(text)


def parse_integer(text: str | None) -> int | None:
    """Parse a 32-bit integer. Return ``None`` if empty and raise ``ValueError`` if invalid."""
    if text and not -(2**31) <= int(text) < 2**31:
        raise ValueError(text)
    return int(text) if text else None


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_character in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_character in enumerate(right, 1):
            substitution_cost = previous_row[j - 1] + (
                left_character != right_character
            )
            row.append(min(previous_row[j] + 1, row[-1] + 1, substitution_cost))
    return row[-1]


def find_connected_components(edges) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component, ignoring self-loops."""
    components: dict[int, set[int]] = {}
    for left, right in edges:
        if left != right and right not in components.get(left, ()):
            merged = components.get(left, {left}) | components.get(right, {right})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
