"""Test queries on a small synthetic city dataset against hand-computed results."""

import hashlib
import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from recordflow.queries import (
    accountability,
    archives,
    dimensions,
    duplicates,
    evidence,
    search,
)
from recordflow.sources.inputs import INPUT_SCHEMAS
from tests.support import assert_same_rows, at, create_df


def day(month: int, day_of_month: int = 1, year: int = 2024) -> date:
    return date(year, month, day_of_month)


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def make_padded_vector(*leading_values: float) -> list[float]:
    return [*map(float, leading_values), *[0.0] * (64 - len(leading_values))]


def records(field_names: str, *rows: tuple) -> list[str]:
    return [json.dumps(dict(zip(field_names.split(), row))) for row in rows]


def load(dataset: str, load_number: int, payloads: list[str]) -> list[tuple]:
    return [
        (dataset, f"{dataset}{load_number}", n, payload, at(load_number))
        for n, payload in enumerate(payloads, 1)
    ]


def make_metadata_json(*values) -> str:
    return records("district source_file opened_date address", values)[0]


CRIME_FIELDS = (
    "incident_number incident_code incident_date district category address resolution"
)
PERMIT_FIELDS = "permit_number district units filed_date issued_date completed_date"
REQUEST_FIELDS = "service_request_id opened_date category address district"

UNCHANGED_MINUTES = (
    "Meeting 2024-01-11: Land\nFile F1: Homes\nAction: Continued\nFile F3: Rents\n"
)
EDITED_MINUTES = "File F2: More homes\nMeeting 2024-01-20: Land\nFile F2: More homes\nFile F1: Homes\n"
DELETED_MINUTES = "Meeting 2023-05-05:\nFile F4: Parks\nFile F9: Unknown"
FIRST_PATH = "evidence/previous/a.txt"

INPUT_TABLES = {
    "districts": [
        (1, "North", 2000, '{"age": {"renter_percent": 1}, "renter_percent": 62.50}'),
        (2, "South", None, '{"age": {"renter_percent": 9}}'),
    ],
    "supervisors": [("ana", "Ana Alder", 1, "Green"), ("bo", "Bo Birch", 1)],
    "supervisor_terms": [
        ("ana", day(1), None, 1),
        ("bo", day(7), day(8), 1),
        ("ana", day(1, year=2020), day(1, year=2021), 2),
        ("bo", day(3), None, None),
    ],
    "eviction_landing": [],
    "eviction_facts": [
        (1, "A", "1 Main Street", day(1, 10), None, 1, "ana"),
        (2, "B", "1 main st.", day(6, 30), None, 1),
        (3, "C", "2 Oak Ave", day(7), None, 1, "ANA"),
        (4, "D", "2  OAK AVENUE", day(7, 31), None, 1),
        (5, "A", "3 Elm Rd", day(8), None, 1, "bo"),
        (6, "F", "9 Bay Rd", day(2, 2), None, 2),
        (7, "G"),
        (8, "H", None, day(2, 2), None, 99),
    ],
    "archive_landing": [
        *load(
            "crime",
            1,
            records(
                CRIME_FIELDS,
                ("I1", "a", "2024-01-05", 1, "THEFT", "7 Old Road", "Open"),
                ("I2", "a", "2024-07-02", 1, "THEFT", "1 Main St"),
                ("I2", "b", "07/02/2024", "01", "ARSON", "1 Main St"),
                ("I3", "a", "soon", 99, " "),
                ("I4", " "),
                *(
                    (f"J{n}", "a", "2024-07-01" if n == 4 else "2024-01-01", 2)
                    for n in range(5)
                ),
            ),
        ),
        *load(
            "crime",
            2,
            records(
                CRIME_FIELDS, (" I1 ", "a", "2024-01-05", 1, "THEFT", "1 Main Street")
            ),
        ),
        *load("crime", 3, ["[1]"]),
        *load("permits", 1, records(PERMIT_FIELDS, ("P2", 1, 2, "2024-01-01"))),
        *load(
            "permits",
            2,
            records(
                PERMIT_FIELDS,
                ("P1", 1, 18, "2024-01-01", "2024-01-11", "2024-01-21"),
                ("P2", 1, 2, "2024-01-01", "2024-01-31", "2024-07-15"),
                ("P3", 1, 5, "2024-02-01"),
                ("P4", 2, 1, "2024-03-10", "2024-02-10", "2024-08-01"),
                ("P5", 1, -4, "2024-01-01", "2024-01-21", "2024-07-01"),
            ),
        ),
        *load(
            "requests",
            1,
            records(
                REQUEST_FIELDS,
                ("SR-1", "2024-01-03", "Lights", "1 Main Street", 1),
                ("SR-1", "2024-05-03", "Changed later", "1 Main Street", 1),
                (None, "2024-01-04", "Lights", "1 Main St", 1),
            ),
        ),
    ],
    "request_corpus": [
        (
            1,
            "SR-1",
            "Broken lamp",
            make_padded_vector(1),
            make_metadata_json(1, "f1", "2024-01-03", "A"),
        ),
        (
            2,
            "SR-1",
            " broken  LAMP",
            make_padded_vector(1),
            make_metadata_json(1, "f2", "2024-01-03", "B"),
        ),
        (
            3,
            None,
            "Lamp broken!",
            make_padded_vector(2),
            make_metadata_json(1, "f1", "2024-01-06", "A"),
        ),
        (
            4,
            "SR-2",
            "Lamp",
            make_padded_vector(3, 4),
            make_metadata_json(2, "f1", "2024-01-03", "A"),
        ),
        (5, "SR-77", "Lämp", make_padded_vector(0, 1), None),
        (6, "SR-3", "Dim lamp", None, make_metadata_json(99, "f2", "2024-01-03", "A")),
        (7, None, "Old lamp", None, make_metadata_json(2)),
    ],
    "search_queries": [(1, "lamp", make_padded_vector(1))],
    "vote_files": [
        ("F1", None, "Land", "housing", day(1)),
        ("F2", None, "Land", " Housing ", day(1)),
        ("F3", None, "Land", "tenants", day(6)),
        ("F4", None, None, None, day(1)),
        ("F5", None, "Land"),
    ],
    "vote_records": [
        (file_no, voter, 1, vote_date, vote, source_file, at(1))
        for file_no, voter, vote_date, vote, source_file in [
            ("F1", "ana", "2024-01-11", "No", "a.txt"),
            ("F1", "BO BIRCH", "01/11/2024", "Excused", "a.txt"),
            ("F2", "ana", "2024-01-16", "nay", "b.txt"),
            ("F3", "ana", "2024-02-01", "Aye", "a.txt"),
            ("F5", "ana", "2024-03-01", "Absent", "a.txt"),
            ("F1", "ana", "2025-01-01", "N", "gone.txt"),
            ("F2", "ana", "2025-01-02", "N", "never.txt"),
        ]
    ],
    "campaign_positions": [("ana", "housing", "support", day(12, year=2023))],
    "raw_files": [
        (f"evidence/{path}", at(1), text)
        for path, text in [
            ("previous/a.txt", UNCHANGED_MINUTES),
            ("previous/b.txt", "old"),
            ("previous/gone.txt", DELETED_MINUTES),
            ("current/a.txt", UNCHANGED_MINUTES),
            ("current/b.txt", EDITED_MINUTES),
        ]
    ],
}

NORTH = ("North", 2000, 62.5)
SOUTH = ("South", None, None)
THE_CASE = (True, day(1, 3), "Lights", "1 MAIN ST", 1)
NO_CASE = (False, None, None, None, None)

# Maps each query to the subset of columns to compare and the full set of expected rows.
EXPECTED_RESULTS = {
    dimensions.evictions_star_enrich: (
        "eviction_id district_name population renter_percent supervisor_name party",
        [
            (1, *NORTH, "Ana Alder", "Green"),
            *((eviction_id, *NORTH, None, None) for eviction_id in (2, 3, 4)),
            (5, *NORTH, "Bo Birch", None),
            (6, *SOUTH, None, None),
            *((eviction_id, *[None] * 5) for eviction_id in (7, 8)),
        ],
    ),
    # Filings span 205 days starting 10 January; 173 of those days fall before July.
    dimensions.supervisor_term_outcomes: (
        "supervisor_id valid_from term_days evictions prior_days prior_evictions rate_ratio",
        [("ana", day(1), 205, 5, 0, 0, None), ("bo", day(7), 31, 2, 173, 2, 173 / 31)],
    ),
    dimensions.evictions_fact_import: (
        "eviction_id outcome first_reasons open_reasons",
        [
            (1, "released", "orphan_supervisor", ""),
            (3, "held", "orphan_supervisor", "orphan_supervisor"),
            (5, "held", "orphan_supervisor,repeated_case", "repeated_case"),
            (8, "held", "orphan_district", "orphan_district"),
            *((eviction_id, "imported", "", "") for eviction_id in (2, 4, 6, 7)),
        ],
    ),
    duplicates.content_dedup: (
        "emb_id case_id text copies",
        [
            (1, "SR-1", "Broken lamp", 2),
            *((*row[:3], 1) for row in INPUT_TABLES["request_corpus"][2:]),
        ],
    ),
    # Row 2 is an exact duplicate of row 1 and row 3 a near-duplicate; rows 4 and 6 fuzzy-match its case ID.
    duplicates.dedup_metrics: (
        "scope source_file input_rows exact_rows near_rows fuzzy_rows kept_rows",
        [
            ("all", "", 7, 1, 1, 2, 3),
            ("file", "", 2, 0, 0, 0, 2),
            ("file", "f1", 3, 0, 1, 1, 1),
            ("file", "f2", 2, 1, 0, 1, 0),
        ],
    ),
    duplicates.fuzzy_pair_similarity: (
        "emb_id_a emb_id_b cos confirmed",
        [(1, 4, 0.6, False), (1, 6, None, None), (4, 6, None, None)],
    ),
    # A keyword match adds 0.6 * 0.1 to the score, and cosine similarity has a weight of 0.4.
    search.hits_to_cases: (
        "emb_id hit_rank score case_id linked opened_date category address district",
        [
            (1, 1, 0.46, "SR-1", *THE_CASE),
            (2, 2, 0.46, "SR-1", *THE_CASE),
            (3, 3, 0.46, None, *NO_CASE),
            (4, 4, 0.3, "SR-2", *NO_CASE),
            (6, 5, 0.06, "SR-3", *NO_CASE),
            (7, 6, 0.06, None, *NO_CASE),
            (5, 7, 0.0, "SR-77", *NO_CASE),
        ],
    ),
    search.search_district_counts: (
        "district matches kept_matches kept_per_10k",
        [(1, 3, 1, 5.0), (2, 2, 1, None)],
    ),
    archives.crime_archive_dedup: (
        f"{CRIME_FIELDS} deliveries",
        [
            ("I1", "a", day(1, 5), 1, "THEFT", "1 MAIN ST", None, 2),
            ("I2", "a", day(7, 2), 1, "THEFT", "1 MAIN ST", None, 1),
            ("I2", "b", day(7, 2), 1, "ARSON", "1 MAIN ST", None, 1),
            ("I3", "a", None, 99, None, None, None, 1),
            *(
                (f"J{n}", "a", day(7 if n == 4 else 1), 2, None, None, None, 1)
                for n in range(5)
            ),
        ],
    ),
    accountability.legislative_behavior: (
        "supervisor_id vote_year roll_calls ayes noes absences excused absence_rate "
        "mean_days_to_vote",
        [
            ("ana", 2024, 4, 1, 2, 1, 0, 0.25, 12.5),
            ("ana", 2025, 2, 0, 2, 0, 0, 0.0, 366.5),
            ("bo", 2024, 1, 0, 0, 0, 1, 0.0, None),
        ],
    ),
    accountability.committee_delays: (
        "committee introduced_year file_count unvoted misdated median_wait max_wait",
        [("", 2024, 1, 1, 0, None, None), ("Land", 2024, 3, 0, 1, 12.5, 15)],
    ),
    accountability.permit_delay_quantiles: (
        "district filed_year waiting issued p50_days p90_days p99_days",
        [(1, 2024, 1, 3, 20, 30, 30), (2, 2024, 0, 0, None, None, None)],
    ),
    accountability.housing_backlog: (
        "district month_start units_awaiting_permit units_under_way units_completed",
        [
            (1, day(1), 0, 2, 18),
            *((1, day(month), 5, 2, 18) for month in range(2, 7)),
            *((1, day(month), 5, 0, 20) for month in (7, 8)),
            *((2, day(month), 0, 0, 0) for month in (1, 2)),
            *((2, day(month), 0, 1, 0) for month in range(3, 8)),
            (2, day(8), 0, 0, 1),
        ],
    ),
    accountability.address_activity: (
        "district address evictions requests crime_incidents district_rank",
        [
            (1, "1 MAIN ST", 2, 2, 2, 1),
            (1, "2 OAK AVE", 2, 0, 0, 1),
            (1, "3 ELM RD", 1, 0, 0, 3),
            (2, "9 BAY RD", 1, 0, 0, 1),
        ],
    ),
    accountability.district_dashboard: (
        "district month_start supervisor_id evictions requests crime_incidents completed_units "
        "evictions_per_10k",
        [
            (1, day(1), "ana", 1, 2, 1, 18, 5.0),
            *((1, day(month), "ana", 0, 0, 0, 0, 0.0) for month in range(2, 6)),
            (1, day(6), "ana", 1, 0, 0, 0, 5.0),
            (1, day(7), "bo", 2, 0, 1, 2, 10.0),
            (1, day(8), "ana", 1, 0, 0, 0, 5.0),
            (2, day(1), None, 0, 0, 4, 0, None),
            (2, day(2), None, 1, 0, 0, 0, None),
            *((2, day(month), None, 0, 0, 0, 0, None) for month in range(3, 7)),
            (2, day(7), None, 0, 0, 1, 0, None),
            (2, day(8), None, 0, 0, 0, 1, None),
        ],
    ),
    # Boundary case, not flagged: district 2's one July incident is exactly 1.5 times its baseline of 4 / 6.
    accountability.crime_spikes: (
        "district month_start incidents baseline top_category",
        [(1, day(7), 1, 1 / 6, "ARSON")],
    ),
    # Boundary case, not flagged: district 1's two July units equal its baseline of 3 divided by 1.5.
    accountability.housing_shortfalls: (
        "district month_start completed_units baseline",
        [(1, day(8), 0, 2 / 6)],
    ),
    evidence.contradiction_receipts: (
        "file_no vote_date source_file doc_status sha256 verifiable",
        [
            (
                "F1",
                day(1, 11),
                "a.txt",
                "unchanged",
                sha256_hex(UNCHANGED_MINUTES),
                True,
            ),
            ("F2", day(1, 16), "b.txt", "changed", sha256_hex(EDITED_MINUTES), False),
            (
                "F1",
                day(1, 1, 2025),
                "gone.txt",
                "missing",
                sha256_hex(DELETED_MINUTES),
                False,
            ),
            ("F2", day(1, 2, 2025), "never.txt", "unknown", None, False),
        ],
    ),
    evidence.roll_call_provenance: (
        "source_file file_no votes finding",
        [
            ("a.txt", "F1", 2, "confirmed"),
            ("a.txt", "F3", 1, "other_date"),
            ("a.txt", "F5", 1, "not_found"),
            ("b.txt", "F2", 1, "undated"),
            ("gone.txt", "F1", 1, "document_missing"),
            ("never.txt", "F2", 1, "document_missing"),
        ],
    ),
    evidence.legislation_trail: (
        "file_no hearings deferrals last_heard last_action roll_calls last_vote_date ayes noes "
        "absences excused days_in_process",
        [
            ("F1", 2, 1, day(1, 20), None, 2, day(1, 1, 2025), 0, 1, 0, 0, 366),
            ("F2", 1, 0, day(1, 20), None, 2, day(1, 2, 2025), 0, 1, 0, 0, 367),
            ("F3", 1, 0, day(1, 11), None, 1, day(2), 1, 0, 0, 0, None),
            ("F4", 0, 0, None, None, 0, None, 0, 0, 0, 0, None),
            ("F5", 0, 0, None, None, 1, day(3), 0, 0, 1, 0, None),
        ],
    ),
    evidence.minutes_files_to_core: (
        "file_no meeting_date committee action_taken file_path line_no sha256 landed_rows "
        "still_listed",
        [
            (
                "F1",
                day(1, 11),
                "Land",
                "continued",
                FIRST_PATH,
                2,
                sha256_hex(UNCHANGED_MINUTES),
                2,
                True,
            ),
            (
                "F3",
                day(1, 11),
                "Land",
                None,
                FIRST_PATH,
                4,
                sha256_hex(UNCHANGED_MINUTES),
                2,
                True,
            ),
            (
                "F4",
                day(5, 5, 2023),
                "",
                None,
                "evidence/previous/gone.txt",
                2,
                sha256_hex(DELETED_MINUTES),
                1,
                False,
            ),
            (
                "F2",
                day(1, 20),
                "Land",
                None,
                "evidence/current/b.txt",
                3,
                sha256_hex(EDITED_MINUTES),
                1,
                True,
            ),
            (
                "F1",
                day(1, 20),
                "Land",
                None,
                "evidence/current/b.txt",
                4,
                sha256_hex(EDITED_MINUTES),
                1,
                True,
            ),
        ],
    ),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("city")
    for table_name, rows in INPUT_TABLES.items():
        table = create_df(spark, INPUT_SCHEMAS[table_name], rows).toArrow()
        pq.write_table(table, input_dir / f"{table_name}.parquet")
    return str(input_dir)


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_results(results, query):
    columns, rows = EXPECTED_RESULTS[query]
    expected = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    assert_same_rows(results[query].result(), expected)
