"""Synthetic edge-case rows, many deliberately malformed, that tests append to the sample tables."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from recordflow.sources.inputs import INPUT_SCHEMAS
from tests.support import at

_VECTOR = [1.0, *[0.5] * 63]
_INVALID_JSON_RECORDS = [
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[{}]",
    "{}",
    '{"case_number":"cut',
    "{} {}",
]


def _make_landing_rows(records: list, *dataset: str) -> list[tuple]:
    payloads = [*map(json.dumps, records), *_INVALID_JSON_RECORDS]
    return [
        (*dataset, file_name, row_number, payload, timestamp)
        for file_name, timestamp in [
            ("", at(31, 12, 1969)),
            ("É.csv", at(1)),
            ("z.csv", at(1)),
        ]
        for row_number, payload in enumerate(payloads, 1)
    ]


def _make_metadata_json(opened_date: str, **extra_fields) -> str:
    return json.dumps({"address": "0|0", "opened_date": opened_date} | extra_fields)


EDGE_CASE_ROWS = {
    "raw_files": [
        ("evictions/_x [1] 9:30%.csv", at(1), "district,case_number\n-0,Z\n"),
        ("evictions/only-a-mark.csv", at(1), "\ufeff"),
        ("evictions_old/a.csv", at(1), "case_number\nY\n"),
        ("requests/null.json", at(1), "null"),
        (
            "evidence/current/a/.b/c d",
            at(1),
            "\r\nfile 1:\r\naction:\r\nMeeting 2024-1-5:\nFile é: x",
        ),
        ("evidence/current_draft/a", at(1), "File 1: elsewhere"),
        ("evidence/previous/no text", at(1), ""),
    ],
    "eviction_landing": _make_landing_rows(
        [
            {"case_number": 7, "district": 3, "filing_date": 20240105, "reason": True},
            {"case_number": "\\N", "filing_date": "0001-01-01", "address": "\t🚧 "},
            {"case_number": None, "district": "x"},
            {"Case_Number": "a", "CASE_NUMBER": "b", "District": None},
        ]
    ),
    "eviction_facts": [
        (-5, "\\N", " - ", date(1990, 1, 31), None, 99, "", "", at(1, 1, 1990)),
        (2**40, "\n", None, date(2040, 12, 31), "\r", None, None, "", at(1)),
    ],
    "archive_landing": [
        *_make_landing_rows(
            [{"service_request_id": 7, "address": "?", "opened_date": " "}], "requests"
        ),
        *_make_landing_rows(
            [{"incident_number": "", "incident_code": 0, "district": 1}], "crime"
        ),
        *_make_landing_rows(
            [
                {
                    "permit_number": n,
                    "units": 2**31 - 1,
                    "completed_date": "20300101",
                    "district": 1,
                }
                for n in "ab"
            ],
            "permits",
        ),
        *_make_landing_rows([{"": {}, "a.b`": " "}], "Permits"),
    ],
    "request_corpus": [
        (
            -(2**40),
            "",
            "",
            _VECTOR,
            _make_metadata_json("0001-01-01", district="x", source_file=None),
        ),
        (
            -1,
            " ",
            " \n",
            [1e30 * x for x in _VECTOR],
            _make_metadata_json("0001-01-04", district=99),
        ),
        (
            0,
            "SR-",
            "light",
            [1e-30 * x for x in _VECTOR],
            _make_metadata_json("0001-01-04", source_file=""),
        ),
        (
            2**40,
            "SR",
            "LIGHT light",
            [float("nan"), *_VECTOR[1:]],
            _make_metadata_json("0001-01-04"),
        ),
        (2**40 + 1, "SR", "|", [None, *_VECTOR[1:]], _make_metadata_json("2024-02-30")),
        (2**40 + 2, None, "🚧", [], '{"address":'),
    ],
    "search_queries": [
        (
            -1,
            "light " * 50,
            [-x for x in _VECTOR],
            99,
            "",
            date(2030, 1, 1),
            date(2000, 1, 1),
        ),
        (0, "🚧", [float("inf"), *_VECTOR[1:]]),
        (2**40, None, _VECTOR, 99),
    ],
    "districts": [(0, None, 0, '{"renter_percent":"many"}'), (-1, "", -3, "[")],
    "supervisors": [("SUP-11", "sup-12"), ("", "")],
    "supervisor_terms": [
        ("", date(2020, 6, 1), date(2019, 6, 1), 1),
        ("", date(1900, 1, 1), None, 99),
    ],
    "vote_files": [("x", None, "", " ", date(1, 1, 1))],
    "vote_records": [("x", " ", -1, "12/31/2099", "y", "", at(1, 1, 1969))] * 2,
    "campaign_positions": [("", " ", "oppose", date(9999, 12, 31)), (None,) * 5],
    "flashpoint_rules": [
        (-1, "", 0, " DELAY", " ", 0.0, 1, date(1900, 1, 1), date(9999, 12, 31)),
        (-2, "", 9, "housing_shortfall", None, float("nan"), 1),
    ],
    "golden_cases": [(-1, "", "", " ", True)],
}


def copy_with_edge_case_rows(source_dir: Path, target_dir: Path) -> str:
    """Copy each input table from ``source_dir`` to ``target_dir``, appending its edge-case rows."""
    for table_name, schema in INPUT_SCHEMAS.items():
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        rows = [dict(zip(schema, row)) for row in EDGE_CASE_ROWS[table_name]]
        extended_table = pa.concat_tables(
            [table, pa.Table.from_pylist(rows, table.schema)]
        )
        pq.write_table(extended_table, target_dir / f"{table_name}.parquet")
    return str(target_dir)
