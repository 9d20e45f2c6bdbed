"""Recovery tests for incremental jobs: inject a crash between two writes, then restart."""

from datetime import date

import pytest

from recordflow import schemas
from recordflow.plans.corpus import search_table
from recordflow.plans.word_index import WordIndex
from recordflow.registry import DATASETS, EVICTIONS, REQUESTS
from recordflow.streaming.corpus import index_new_texts
from recordflow.streaming.facts import (
    count_new_requests,
    load_new_records,
    get_request_counts_table,
)
from recordflow.streaming.landing import (
    CursorPoller,
    land_archive_records,
    land_new_files,
)
from tests.support import (
    at,
    crash_before_writing,
    create_df,
    create_landing_df,
    collect_tuples,
    write_files,
)


def test_each_file_is_ingested_exactly_once(warehouse, tmp_path):
    def ingest_files(files):
        write_files(tmp_path / "drop" / "evictions", files)
        land_new_files(warehouse, EVICTIONS, str(tmp_path / "drop"))

    ingest_files({})
    with crash_before_writing("audit/files"):
        ingest_files(
            {"a 1.csv": "x\n1\n2\n", "broken.csv": 'x\n"', "old/a.csv": "x\n1\n"}
        )
    ingest_files(
        {
            "copy.csv": "x\n1\n2\n",
            "_hidden.csv": "y\n3\n",
            "empty.csv": "",
            "9:30.csv": "z\n4",
        }
    )
    ingest_files({})
    assert collect_tuples(
        warehouse.landing(EVICTIONS).read(), "source_file", "row_number"
    ) == [
        ("9:30.csv", 1),
        ("_hidden.csv", 1),
        ("a 1.csv", 1),
        ("a 1.csv", 2),
        ("copy.csv", 1),
        ("copy.csv", 2),
    ]
    assert collect_tuples(
        warehouse.file_log().read(), "source_file", "record_count"
    ) == [
        ("9:30.csv", 1),
        ("_hidden.csv", 1),
        ("a 1.csv", 2),
        ("broken.csv", None),
        ("copy.csv", 2),
        ("empty.csv", 0),
    ]


def test_batch_interrupted_after_staging_is_loaded_to_core_on_restart(spark, warehouse):
    load_new_records(warehouse, EVICTIONS)
    landing = warehouse.landing(EVICTIONS)
    landing.append(
        create_landing_df(
            spark, ("a", at(1), [{"case_number": "A", "reason": "first"}])
        )
    )
    with crash_before_writing("core/evictions"):
        load_new_records(warehouse, EVICTIONS)
    landing.append(
        create_landing_df(
            spark,
            ("b", at(2), [{"case_number": key, "reason": "second"} for key in "AB"]),
        )
    )
    load_new_records(warehouse, EVICTIONS)
    facts_df = warehouse.core(EVICTIONS).read()
    assert collect_tuples(facts_df, "case_number", "reason") == [
        ("A", "first"),
        ("B", "second"),
    ]


def test_upsert_applies_latest_delivery_even_if_it_repeats_an_old_version(
    spark, warehouse
):
    spec = DATASETS["permits_current"]
    for day, status in enumerate(["issued", "suspended", "issued"], 1):
        permit = {"permit_number": "P", "status": status}
        warehouse.landing(spec).append(
            create_landing_df(spark, ("a", at(day), [permit]))
        )
        load_new_records(warehouse, spec)
        assert collect_tuples(warehouse.core(spec).read(), "status") == [(status,)]
    assert warehouse.staging(spec).count() == 2


def test_stream_ignores_uncommitted_files(spark, warehouse, tmp_path):
    landing = warehouse.landing(EVICTIONS)
    landing.append(create_landing_df(spark, ("a", at(1), [{"case_number": "A"}])))
    [commit_marker] = (tmp_path / "warehouse" / "landing").rglob("_COMMITTED*")
    commit_marker.unlink()
    load_new_records(warehouse, EVICTIONS)
    assert warehouse.core(EVICTIONS).count() == 0
    commit_marker.touch()
    load_new_records(warehouse, EVICTIONS)
    assert warehouse.core(EVICTIONS).count() == 1


@pytest.mark.parametrize("crashes_at", ["marts/request_counts", "audit/stages"])
def test_requests_are_counted_exactly_once(spark, warehouse, crashes_at):
    def make_request(request_no, district=3):
        return {
            "service_request_id": f"SR-{request_no}",
            "opened_date": "2024-01-01",
            "district": district,
        }

    landing = warehouse.landing(REQUESTS)
    landing.append(
        create_landing_df(
            spark, ("a", at(31), [make_request(1), make_request(2, district=None)])
        )
    )
    with crash_before_writing(crashes_at):
        count_new_requests(warehouse)
    landing.append(
        create_landing_df(
            spark,
            (
                "b",
                at(1, month=2),
                [make_request(1, district=4), make_request(2), make_request(3)],
            ),
        )
    )
    count_new_requests(warehouse)
    assert collect_tuples(get_request_counts_table(warehouse).read()) == [
        (3, date(2024, 1, 1), "", 2, 1)
    ]


@pytest.mark.parametrize("crashes_at", ["words/terms", "audit/stages"])
def test_texts_are_indexed_exactly_once(spark, warehouse, crashes_at):
    search_table(warehouse).append(
        create_df(spark, schemas.REQUEST_CORPUS, [(5, None, "a b a"), (6, None, "")])
    )
    with crash_before_writing(crashes_at):
        index_new_texts(warehouse)
    search_table(warehouse).append(
        create_df(spark, schemas.REQUEST_CORPUS, [(2, None, "A c")])
    )
    index_new_texts(warehouse)
    index = WordIndex(warehouse)
    assert collect_tuples(index.term_statistics()) == [
        ("a", 2, 3, 2),
        ("b", 1, 1, 5),
        ("c", 1, 1, 2),
    ]
    assert index.postings.count() == 4


def test_poller_recovers_from_crash_before_cursor_commit(spark, warehouse):
    first_load = ("a", at(1), ["{}", "not JSON"])
    second_load = ("b", at(2), ["{}"])
    assert CursorPoller(warehouse, REQUESTS).poll(create_landing_df(spark)) == 0
    with crash_before_writing("poll-requests"):
        CursorPoller(warehouse, REQUESTS).poll(
            create_landing_df(spark, first_load, first_load)
        )
    poller = CursorPoller(warehouse, REQUESTS)
    assert poller.last_seen() is None
    assert [
        poller.poll(create_landing_df(spark, first_load, second_load)) for _ in range(2)
    ] == [1, 0]
    assert collect_tuples(
        poller.landing.read(), *schemas.LANDED_RECORDS
    ) == collect_tuples(create_landing_df(spark, first_load, second_load))
    assert collect_tuples(poller.cursors.read(), "last_seen") == [(at(1),), (at(2),)]


def test_archive_ingestion_handles_crashes_and_rewritten_files(
    spark, warehouse, tmp_path
):
    loads = [(f"dump{day}", at(day), ["{}", "not JSON"]) for day in (1, 1, 2, 3, 4)]
    archive_path = str(tmp_path / "archive")

    def write_archive(num_loads):
        archive_df = create_landing_df(spark, *loads[:num_loads])
        archive_df = archive_df.selectExpr(
            "*", "explode(array('requests', 'crime')) AS dataset"
        )
        archive_df.repartition(2).write.parquet(archive_path, "overwrite")

    write_archive(3)
    with crash_before_writing("landing/requests"):
        land_archive_records(warehouse, REQUESTS, archive_path, at(1))
    with crash_before_writing("audit/stages"):
        land_archive_records(warehouse, REQUESTS, archive_path, at(2))
    write_archive(5)
    for day in (3, 1, 3):
        land_archive_records(warehouse, REQUESTS, archive_path, at(day))
    landed_df = warehouse.landing(REQUESTS).read()
    assert collect_tuples(landed_df, *schemas.LANDED_RECORDS) == collect_tuples(
        create_landing_df(spark, *loads[1:4])
    )
