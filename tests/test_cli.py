"""End-to-end CLI tests covering file ingestion, report publishing and search."""

import json
import re

import pytest

from recordflow.cli import main
from recordflow.plans.corpus import duplicate_marks
from recordflow.plans.warehouse import Warehouse
from tests.support import collect_tuples, write_files


@pytest.fixture
def folders(spark, tmp_path):
    requests = [
        {"service_request_id": f"SR-{text}", "description": f"Broken {text}"}
        for text in ("lamp", "pipe")
    ]
    files = {
        "evictions/a.csv": "case_number,district\nM1,3\nM2,99\n",
        "requests/a.json": json.dumps(requests),
    }
    return str(tmp_path / "warehouse"), write_files(tmp_path / "drop", files)


def test_individual_pipeline_steps_publish_report(folders, tmp_path, capsys):
    warehouse_dir, drop_dir = folders
    steps = [
        (["seed", warehouse_dir], 0),
        (["land", warehouse_dir, "evictions", drop_dir], 0),
        (["land", warehouse_dir, "evictions", drop_dir, "--write"], 0),
        (["stage", warehouse_dir, "evictions"], 0),
        (["check", warehouse_dir, "evictions"], 1),
        (["core", warehouse_dir, "evictions", "--strict"], 1),
        (["core", warehouse_dir, "evictions"], 0),
        (["load", warehouse_dir, "lobbyists", drop_dir], 1),
        (["publish", warehouse_dir], 0),
        (["publish", warehouse_dir, "--write"], 0),
    ]
    assert [(args, main(args)) for args, _ in steps] == steps
    assert "orphan_district" in capsys.readouterr().err
    [report_path] = (tmp_path / "warehouse" / "published").rglob("*.csv")
    assert (
        report_path.read_text()
        == "case_number,address,filing_date,reason,district\nM1,,,,3\n"
    )

    unreported_sql = (
        "FROM staging_evictions ANTI JOIN v_evictions_report USING (case_number)"
    )
    assert main(["sql", warehouse_dir, unreported_sql]) == 0
    assert "M2|" in capsys.readouterr().out


def test_ingest_embed_index_and_search(folders, capsys):
    warehouse_dir, drop_dir = folders
    assert (
        main(["catch-up", warehouse_dir, "requests", drop_dir])
        == main(["embed", warehouse_dir])
        == 0
    )
    assert main(["search", warehouse_dir, "lamp"]) == 1
    assert main(["index", warehouse_dir, "--dimension", "8"]) == 1
    assert main(["index", warehouse_dir]) == 0
    assert main(["search", warehouse_dir, "lamp", "--dimension", "8"]) == 1
    assert capsys.readouterr().err.count("not hashing-8") == 2
    assert main(["search", warehouse_dir, "broken LAMP", "--top", "1"]) == 0
    output = capsys.readouterr().out
    assert "SR-lamp" in output and "SR-pipe" not in output


def test_dedup_flags_near_and_fuzzy_duplicates(spark, tmp_path, capsys):
    fields = ("service_request_id", "opened_date", "address", "description")
    rows = [
        ("SR-1001", "2024-03-01", "1 Main Street", "The lamp is broken"),
        ("SR-5678", "2024-03-03", "1 main st.", "Broken is the lamp!"),
        ("SR-1O01", "2024-03-01", "1 MAIN ST", "No light at night"),
        ("SR-1002", "2024-03-01", "2 Oak Avenue", "The lamp is broken"),
    ]
    requests_json = json.dumps([dict(zip(fields, row)) for row in rows])
    warehouse_dir = str(tmp_path / "w")
    drop_dir = write_files(tmp_path / "drop", {"requests/a.json": requests_json})
    assert main(["load", warehouse_dir, "requests", drop_dir, "--write"]) == 0
    for _ in range(2):
        assert main(["embed", warehouse_dir]) == main(["dedup", warehouse_dir]) == 0
        assert collect_tuples(
            duplicate_marks(Warehouse(spark, warehouse_dir)).read()
        ) == [
            (1, "kept", None),
            (2, "near", 1),
            (3, "fuzzy", 1),
            (4, "kept", None),
        ]

    assert (
        main(["dedup", warehouse_dir, "--withdraw"])
        == main(["index", warehouse_dir])
        == 0
    )
    assert main(["search", warehouse_dir, "lamp"]) == 0
    assert sorted(re.findall(r"SR-\w+", capsys.readouterr().out)) == [
        "SR-1001",
        "SR-1002",
    ]


def test_queries_are_listed_and_run(spark, data_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "constraint_report: Count the rows" in capsys.readouterr().out
    assert (
        main(
            ["query", "constraint_report", data_dir, "--output", str(tmp_path / "out")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 9


def test_search_and_case_lookup_after_refresh_and_reorganise(folders, capsys):
    warehouse_dir, drop_dir = folders
    assert main(["index-keys", warehouse_dir, "requests", "--buckets", "2"]) == 0
    assert main(["refresh", warehouse_dir, drop_dir, "--buckets", "2"]) == 0
    assert main(["reorganise", warehouse_dir, "--max-list-size", "1"]) == 0
    for command in (["search", "pipe", "--bm25", "--top", "1"], ["cases", "SR-pipe"]):
        assert main([command[0], warehouse_dir, *command[1:]]) == 0
        output = capsys.readouterr().out
        assert "Broken pipe" in output and "SR-lamp" not in output
    assert (
        main(["cases", warehouse_dir, "1", "--hits"]) == 0
        and "SR-lamp" in capsys.readouterr().out
    )


def test_search_filters_by_district_and_date(spark, tmp_path, capsys):
    fields = ("service_request_id", "description", "district", "opened_date")
    rows = [
        ("SR-early", "Lamp out", 3, "2024-01-05"),
        ("SR-near", "Lamp bent", 3, "2024-02-05"),
        ("SR-far", "Lamp dim", 5, "2024-02-05"),
    ]
    requests = [dict(zip(fields, row)) for row in rows]
    warehouse_dir = str(tmp_path / "warehouse")
    drop_dir = write_files(tmp_path / "drop", {"requests/a.json": json.dumps(requests)})
    assert (
        main(["seed", warehouse_dir]) == main(["refresh", warehouse_dir, drop_dir]) == 0
    )
    filters = ["--district", "3", "--date-from", "2024-02-01"]
    assert main(["search", warehouse_dir, "lamp typo", "--any-word", *filters]) == 0
    assert set(re.findall(r"SR-\w+", capsys.readouterr().out)) == {"SR-near"}
