"""Test queries over the sample drop folder and JSON archive against a pure-Python reference."""

import json
import re
from collections import Counter

import pytest

from recordflow.queries import archives, archives_sql, files
from tests import plain_python
from tests.plain_python import parse_date, parse_integer
from tests.support import (
    assert_same_rows,
    read_input_rows,
    collect_dicts,
    run_sql,
    collect_tuples,
)

EVICTION_FIELDS = ["case_number", "address", "filing_date", "reason", "district"]


def read_file_texts(data_dir, pattern):
    matches = (
        (re.fullmatch(pattern, row["file_path"]), row)
        for row in read_input_rows(data_dir, "raw_files")
    )
    return dict(sorted((match[1], row["file_text"]) for match, row in matches if match))


def parse_numbered_records(file_texts):
    return [
        (name, row_number, record)
        for name, text in file_texts.items()
        for row_number, record in enumerate(plain_python.parse_csv_dicts(text) or (), 1)
    ]


def trimmed(text):
    return text and text.strip(" ")


@pytest.fixture(scope="module")
def eviction_files(data_dir):
    return read_file_texts(data_dir, r"evictions/([^/]*\.(?i:csv))")


@pytest.fixture(scope="module")
def staged_evictions(eviction_files):
    versions = {}
    for _, _, record in parse_numbered_records(eviction_files):
        key, address, day, reason, district = map(record.get, EVICTION_FIELDS)
        try:
            versions[
                key,
                trimmed(address),
                parse_date(day),
                trimmed(reason),
                parse_integer(district),
            ] = 1
        except ValueError:
            continue
    return [version for version in versions if version[0] is not None]


@pytest.fixture(scope="module")
def eviction_facts(staged_evictions):
    valid_versions = [
        version for version in staged_evictions if version[4] in (None, *range(1, 12))
    ]
    return sorted(
        {version[0]: version for version in reversed(valid_versions)}.values()
    )


def test_dry_run_counts_records(spark, data_dir, eviction_files):
    records_by_file = {
        name: plain_python.parse_csv_dicts(text)
        for name, text in eviction_files.items()
    }
    assert collect_tuples(files.evictions_landing_dry_run(spark, data_dir)) == [
        (name, None, "failed") if records is None else (name, len(records), "prepared")
        for name, records in records_by_file.items()
    ]


@pytest.mark.parametrize(
    "query", [files.evictions_landing_load, files.evictions_stream_landing]
)
def test_csv_landing(spark, data_dir, eviction_files, query):
    assert collect_tuples(query(spark, data_dir)) == [
        (
            name,
            row_number,
            plain_python.compact(record),
            plain_python.compute_fingerprint(record),
        )
        for name, row_number, record in parse_numbered_records(eviction_files)
    ]


def test_header_drift(spark, data_dir, eviction_files):
    expected = []
    for name, text in eviction_files.items():
        [header] = plain_python.parse_csv_records(text.split("\n")[0]) or [[]]
        lowercase_header = [field.lower() for field in header]
        exact_matches = [
            field for field in dict.fromkeys(header) if field in EVICTION_FIELDS
        ]
        expected.append(
            (
                name,
                ",".join(
                    field for field in EVICTION_FIELDS if field not in lowercase_header
                ),
                ",".join(
                    field
                    for field in EVICTION_FIELDS
                    if field in lowercase_header and field not in header
                ),
                ",".join(
                    field for field in header if field.lower() not in EVICTION_FIELDS
                ),
                exact_matches != sorted(exact_matches, key=EVICTION_FIELDS.index),
                len(set(header)) < len(header),
            )
        )
    assert collect_tuples(files.csv_header_drift(spark, data_dir)) == expected


def test_first_run_reports_each_case_once(spark, data_dir, eviction_facts):
    assert collect_tuples(files.evictions_first_run(spark, data_dir)) == eviction_facts
    assert spark.sql("SELECT * FROM v_evictions_report").count() == len(eviction_facts)


def test_rerun_duplicates_rows_only_in_landing(
    spark, data_dir, eviction_files, staged_evictions, eviction_facts
):
    landed_count = len(parse_numbered_records(eviction_files))
    staged_count = len(staged_evictions)
    fact_count = len(eviction_facts)
    assert collect_tuples(files.evictions_rerun_audit(spark, data_dir)) == [
        (1, "core", staged_count, fact_count, fact_count),
        (1, "landing", landed_count, landed_count, landed_count),
        (1, "staging", landed_count, staged_count, staged_count),
        (2, "core", staged_count, 0, fact_count),
        (2, "landing", landed_count, landed_count, 2 * landed_count),
        (2, "staging", 2 * landed_count, 0, staged_count),
    ]


def test_crime_exports(spark, data_dir):
    valid_districts = {None} | {
        row["district"] for row in read_input_rows(data_dir, "districts")
    }
    facts = {}
    for name, _, record in parse_numbered_records(
        read_file_texts(data_dir, r"crime/([^/]*\.csv)")
    ):
        key = record["incident_number"], record["incident_code"]
        try:
            day, district = parse_date(record["incident_date"]), parse_integer(
                record["district"]
            )
        except ValueError:
            continue
        if all(map(trimmed, key)) and district in valid_districts:
            text_values = [
                trimmed(record[field])
                for field in ("category", "resolution", "address")
            ]
            facts.setdefault(key, (*key, day, *text_values, district, name))
    assert collect_tuples(files.crime_export_load(spark, data_dir)) == sorted(
        facts.values()
    )


@pytest.fixture(scope="module")
def dumped_requests(data_dir):
    return [
        (name, row_number, record)
        for name, text in read_file_texts(data_dir, r"requests/([^/]*\.jsonl?)").items()
        for row_number, record in enumerate(
            plain_python.parse_json_records(name, text) or (), 1
        )
        if isinstance(record, dict)
    ]


def test_json_landing(spark, data_dir, dumped_requests):
    landed_rows = collect_tuples(files.requests_json_landing(spark, data_dir))
    assert [
        (name, row_number, json.loads(data), row_hash)
        for name, row_number, data, row_hash in landed_rows
    ] == [
        (name, row_number, record, plain_python.compute_fingerprint(record))
        for name, row_number, record in dumped_requests
    ]


def test_request_files_to_core(spark, data_dir, dumped_requests):
    abbreviations = {
        "STREET": "ST",
        "AVENUE": "AVE",
        "BOULEVARD": "BLVD",
        "ROAD": "RD",
        "DRIVE": "DR",
    }
    counts = Counter()
    seen_versions = set()
    seen_keys = set()
    for name, _, record in dumped_requests:
        get_field = {
            field: trimmed(str(value)) or None
            for field, value in record.items()
            if value is not None
        }.get
        counts[name, "landed"] += 1
        try:
            day, district = parse_date(get_field("opened_date")), parse_integer(
                get_field("district")
            )
        except ValueError:
            counts[name, "rejected"] += 1
            continue
        address_tokens = re.sub(
            r"[^\w\s]|_", "", (get_field("address") or "").upper()
        ).split()
        fallback_key = (
            *(abbreviations.get(token, token) for token in address_tokens),
            day,
            get_field("category"),
            get_field("description"),
        )
        key = get_field("service_request_id") or fallback_key
        version = (
            key,
            fallback_key,
            get_field("subcategory"),
            get_field("agency_notes"),
            district,
        )
        outcome = (
            "repeats"
            if version in seen_versions
            else "later_versions" if key in seen_keys else "facts"
        )
        counts[name, outcome] += 1
        counts[name, "hash_keyed"] += outcome == "facts" and key is fallback_key
        seen_versions.add(version)
        seen_keys.add(key)
    result_df = files.requests_files_to_core(spark, data_dir)
    assert collect_tuples(result_df) == [
        (name, *(counts[name, column] for column in result_df.columns[1:]))
        for name in sorted({name for name, _ in counts})
    ]


def test_archive_fingerprints_and_canonical_json(spark, data_dir):
    key_columns = ("dataset", "source_file", "row_number", "ingested_at")
    rows_by_key = {
        tuple(map(row.get, key_columns)): row
        for row in read_input_rows(data_dir, "archive_landing")
    }
    expected_fingerprints, expected_canonical = [], []
    for key, row in rows_by_key.items():
        value = plain_python.parse_json(row["data"])
        is_valid = None if value is ... else True
        expected_fingerprints.append(
            dict(
                zip(key_columns, key),
                normalized=is_valid
                and plain_python.compact(plain_python.normalize_record(value)),
                row_hash=is_valid and plain_python.compute_fingerprint(value),
            )
        )
        canonical = is_valid and plain_python.compact(value, sort_keys=True)
        expected_canonical.append(dict(zip(key_columns, key), canonical=canonical))
    assert_same_rows(
        collect_dicts(archives.record_fingerprints(spark, data_dir)),
        expected_fingerprints,
    )
    assert_same_rows(
        collect_dicts(archives.canonical_json(spark, data_dir)), expected_canonical
    )


def test_field_profile_is_exact_except_for_approximate_distinct_counts(spark, data_dir):
    actual = collect_dicts(archives.landing_field_profile(spark, data_dir))
    expected = run_sql(data_dir, archives_sql.FIELD_PROFILE_WITH_EXACT_COUNTS)
    approx_counts, exact_counts = (
        {
            (row["dataset"], row["field_name"]): row.pop("distinct_values")
            for row in rows
        }
        for rows in (actual, expected)
    )
    assert_same_rows(actual, expected)
    assert approx_counts == pytest.approx(exact_counts, rel=0.02)
