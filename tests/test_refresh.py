"""Tests for incremental refresh of the requests warehouse. The inline JSON dumps are synthetic."""

import json
import re

from recordflow.operators.encoders import hashing_encoder
from recordflow.operators.staging import select_accepted, parse_and_validate_records
from recordflow.plans import layers
from recordflow.plans.corpus import search_table
from recordflow.plans.refresh import refresh_requests
from recordflow.plans.search import search
from recordflow.queries.request_files import requests_warehouse_refresh
from recordflow.registry import REQUESTS
from tests.plain_python import parse_json_records
from tests.support import (
    assert_same_rows,
    at,
    crash_before_writing,
    create_df,
    read_input_rows,
    create_landing_df,
    collect_dicts,
    collect_tuples,
    write_files,
)

TEXT_FIELDS = ("category", "subcategory", "description", "address", "agency_notes")


def make_requests_json(*requests):
    return json.dumps(
        [{"service_request_id": key, "description": text} for key, text in requests]
    )


def test_refresh_is_incremental_and_recovers_from_crashes(spark, warehouse, tmp_path):
    encoder = hashing_encoder(8)

    def run_refresh(files):
        write_files(tmp_path / "drop" / "requests", files)
        with warehouse.run() as run:
            refresh_requests(run, str(tmp_path / "drop"), encoder, key_buckets=2)
        return {entry["stage"]: entry for entry in run.entries}

    drop_dir = write_files(
        tmp_path / "drop",
        {"requests/a.json": make_requests_json(("1", "lamp"), ("2", "pipe"))},
    )
    layers.load_dataset(warehouse, "requests", drop_dir, dry_run=False)
    with crash_before_writing("audit/files"):
        run_refresh(
            {
                "_b.json": make_requests_json(("1", "lamp fixed"), ("3", "LAMP")),
                "c.jsonl": "[1]\n",
            }
        )
    with crash_before_writing("search/requests"):
        run_refresh({"d.json": make_requests_json(("4", "tree")), "empty.json": ""})
    assert run_refresh({})["word_index"]["rows_inserted"] == 3

    # Corrupt a.json on purpose: a file that has already landed must not be read again.
    stage_log = run_refresh(
        {
            "a.json": "[{",
            "e.json": make_requests_json(("2", "pipe"), ("5", "dark lamp")),
        }
    )
    counts = [
        (stage_log[stage]["rows_read"], stage_log[stage]["rows_inserted"])
        for stage in ("staging", "core")
    ]
    assert (
        counts == [(2, 1), (1, 1)] and stage_log["vector_index"]["rows_inserted"] == 1
    )
    assert list(run_refresh({})) == ["refresh"]

    assert (
        warehouse.landing(REQUESTS).count() == 7
        and warehouse.core(REQUESTS).count() == 5
    )
    assert collect_tuples(warehouse.quarantine(REQUESTS).read(), "reasons") == [
        ("not_an_object",)
    ]
    embedded_rows = collect_tuples(search_table(warehouse).read(), "emb_id", "case_id")
    assert [case_id for _, case_id in embedded_rows] == ["1", "2", "4", "5"]
    query_df = create_df(
        spark, {"query_id": "bigint", "query_text": "string"}, [(1, "lamp")]
    )
    hits_df = search(warehouse, query_df, encoder, bm25=True).filter("bm25 > 0")
    assert collect_tuples(hits_df, "hit_rank", "case_id") == [(1, "1"), (2, "5")]


def test_incremental_refresh_matches_single_pass_in_delivery_order(spark, data_dir):
    files = [
        (
            row["modified_at"],
            row["file_path"].removeprefix("requests/"),
            row["file_text"],
        )
        for row in read_input_rows(data_dir, "raw_files")
        if re.fullmatch(r"requests/[^/]*\.jsonl?", row["file_path"])
    ]
    loads = [
        (name, at(3 if i == len(files) - 1 else 1 + i % 2), records)
        for i, (_, name, text) in enumerate(sorted(files))
        if (parsed := parse_json_records(name, text.removeprefix("\ufeff")))
        if (
            records := [
                record if isinstance(record, dict) else "[]" for record in parsed
            ]
        )
    ]
    valid_rows = collect_dicts(
        select_accepted(
            parse_and_validate_records(create_landing_df(spark, *loads), REQUESTS)
        )
    )
    valid_rows.sort(
        key=lambda row: (row["landed_at"], row["source_file"], row["row_number"])
    )
    cases_by_key = {}
    seen_contents = set()
    expected = []
    for row in valid_rows:
        key = row["service_request_id"] or tuple(
            row[name] for name in REQUESTS.fallback_key
        )
        cases_by_key.setdefault(key, (row, set()))[1].add(
            tuple(row[name] for name in REQUESTS.fields)
        )
    for row, versions in cases_by_key.values():
        text = " | ".join(row[name] or "" for name in TEXT_FIELDS)
        is_new = (content := " ".join(text.lower().split())) not in seen_contents
        seen_contents.add(content)
        expected.append(
            {
                name: row[name]
                for name in ("source_file", "row_number", "service_request_id")
            }
            | {
                "delivery": row["landed_at"].day,
                "text": text,
                "versions": len(versions),
            }
            | {
                "embedded": is_new,
                "indexed_tokens": is_new * len(re.findall(r"[^\W_]+", content)),
            }
        )

    actual = collect_dicts(requests_warehouse_refresh(spark, data_dir))
    assert_same_rows(actual, expected)
    emb_ids, deliveries = zip(
        *sorted((r["emb_id"], r["delivery"]) for r in actual if r["embedded"])
    )
    assert len(set(emb_ids)) == len(emb_ids) and list(deliveries) == sorted(deliveries)
