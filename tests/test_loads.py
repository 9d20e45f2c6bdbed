"""Tests for the layered load and its variants, using small synthetic datasets."""

import json
from dataclasses import replace
from datetime import date
from itertools import islice, permutations

import pytest
from pyspark.sql.functions import col

from recordflow import schemas
from recordflow.operators import quality, reconciliation, staging
from recordflow.operators.landing import profile_fields
from recordflow.operators.quality import DataQualityError, ForeignKey
from recordflow.plans import imports, layers, merges, screening
from recordflow.plans.dimensions import insert_missing_members, seed_dimensions
from recordflow.registry import DATASETS, EVICTIONS, REQUESTS, Registry, UnknownDataset
from tests.support import (
    at,
    crash_before_writing,
    create_df,
    create_landing_df,
    collect_tuples,
    write_files,
)

NOTICES_CSV = '''case_number,address,filing_date,reason,district
M1,1 Main St,2024-01-15,Nuisance,3
M1,"  1 Main St ",2024-01-15,Nuisance,3
M1,1 Main St,01/15/2024,Nuisance,03
M1,1 Main St,2024-01-15,Breach,3
M2,2 Oak Ave,,,
,3 Pine St,2024-02-01,Breach,5
,4 Pine St,2024-02-02,Breach,5
M3,"5 Elm St, ""B""",2024-03-01,"Owner
move-in",11
'''


def make_notice(case_number, **fields):
    return {"case_number": case_number, "district": "3"} | fields


@pytest.fixture
def seeded(warehouse):
    with warehouse.run() as run:
        seed_dimensions(run)
    return warehouse


def append_eviction_fact(warehouse, case_number, reason, ingested_at):
    fact = (
        700_000,
        case_number,
        None,
        None,
        reason,
        3,
        "sup-01",
        "by hand",
        ingested_at,
    )
    warehouse.core(EVICTIONS).append(
        create_df(warehouse.spark, schemas.EVICTION_FACTS, [fact])
    )


def count_rows_per_layer(warehouse, spec=EVICTIONS):
    layer_tables = (
        warehouse.landing,
        warehouse.staging,
        warehouse.core,
        warehouse.quarantine,
    )
    return [table(spec).count() for table in layer_tables]


def test_load_defaults_to_dry_run_and_is_idempotent_in_core(warehouse, tmp_path):
    input_dir = write_files(
        tmp_path / "drop", {"evictions/a.csv": NOTICES_CSV + "M4,,2024,,\nM5,,,,99\n"}
    )
    report_df = layers.load_dataset(warehouse, "evictions", input_dir, seed=True)
    assert collect_tuples(report_df, "source_file", "record_count", "status") == [
        ("a.csv", 10, "prepared")
    ]
    assert [path.name for path in (tmp_path / "warehouse").iterdir()] == ["audit"]

    layers.load_dataset(
        warehouse, "evictions", input_dir, dry_run=False, seed=True, at=at(1)
    )
    assert count_rows_per_layer(warehouse) == [10, 7, 4, 2]
    facts_df = warehouse.core(EVICTIONS).read()
    assert collect_tuples(facts_df, *EVICTIONS.fields, "source", "ingested_at") == [
        ("", "3 Pine St", date(2024, 2, 1), "Breach", 5, "staging", at(1)),
        ("M1", "1 Main St", date(2024, 1, 15), "Nuisance", 3, "staging", at(1)),
        ("M2", "2 Oak Ave", None, "", None, "staging", at(1)),
        (
            "M3",
            '5 Elm St, "B"',
            date(2024, 3, 1),
            "Owner\nmove-in",
            11,
            "staging",
            at(1),
        ),
    ]
    assert collect_tuples(
        warehouse.quarantine(EVICTIONS).read(), "stage", "row_number", "reasons"
    ) == [
        ("core", 10, "orphan_district"),
        ("staging", 9, "bad_date"),
    ]
    checks_df = warehouse.audit_log().read().filter("stage = 'checks'")
    assert collect_tuples(checks_df, "status", "detail") == [
        ("failed", "null_keys=0 orphan_rows=1")
    ]

    layers.load_dataset(warehouse, "evictions", input_dir, dry_run=False, at=at(2))
    assert count_rows_per_layer(warehouse) == [20, 7, 4, 3]
    assert collect_tuples(warehouse.core(EVICTIONS).read()) == collect_tuples(facts_df)


def test_missing_input_directory_loads_nothing(warehouse, tmp_path):
    assert (
        collect_tuples(
            layers.load_dataset(warehouse, "evictions", str(tmp_path), dry_run=False)
        )
        == []
    )
    assert count_rows_per_layer(warehouse) == [0, 0, 0, 0]


def test_registry_file_configures_a_new_dataset(warehouse, tmp_path):
    entry = {
        "raw_dir": "in",
        "file_format": "json",
        "landing_table": "l",
        "staging_table": "s",
        "core_table": "c",
        "fields": {"lot": "text", "block": "trimmed", "floors": "integer"},
        "source_names": {"lot": "Lot", "block": "Block No.", "floors": "Floors (max)"},
        "business_key": ["block", "lot"],
    }
    records = [
        {"Lot": "01", "Block No.": " 7", "Floors (max)": floors}
        for floors in (3, 4, "x")
    ]
    lines = "\n".join(map(json.dumps, [*records, {"Lot": "02"}, 5]))
    write_files(
        tmp_path, {"registry.json": json.dumps({"zoning": entry}), "in/a.jsonl": lines}
    )
    registry = Registry(tmp_path / "registry.json")
    layers.load_dataset(
        warehouse, "zoning", str(tmp_path), dry_run=False, registry=registry
    )
    assert collect_tuples(warehouse.core(registry["zoning"]).read())[0][:3] == (
        "01",
        "7",
        3,
    )
    assert count_rows_per_layer(warehouse, registry["zoning"]) == [4, 2, 1, 2]
    with pytest.raises(UnknownDataset):
        layers.load_dataset(warehouse, "evictions", str(tmp_path), registry=registry)


@pytest.mark.parametrize(
    "change",
    [
        {"file_format": "xml"},
        {"business_key": ("nothing",)},
        {"business_key": ()},
        {"fields": dict(EVICTIONS.fields, rent="money")},
        {"fields": dict(EVICTIONS.fields, source_file="text")},
    ],
)
def test_invalid_registry_entry_is_rejected(change):
    with pytest.raises(ValueError, match="evictions"):
        replace(EVICTIONS, **change)


def test_seeding_preserves_existing_dimension_members(spark, warehouse):
    districts = warehouse.dimension("districts")
    districts.append(create_df(spark, schemas.DISTRICTS, [(3, "Old Town", 10, None)]))
    for _ in range(2):
        with warehouse.run() as run:
            seed_dimensions(run)
    assert collect_tuples(districts.read(), "district", "name") == [
        (district, "Old Town" if district == 3 else f"District {district}")
        for district in range(1, 12)
    ]
    assert warehouse.dimension("supervisors").count() == 2


def test_strict_staging_fails_on_unparseable_value(spark, seeded):
    records = [
        {"district": "keyless records do not count"},
        make_notice("A"),
        make_notice("B", district="3.0"),
    ]
    with pytest.raises(
        DataQualityError, match="record 3 of a: bad_district"
    ), seeded.run() as run:
        layers.load_landed_records(
            run, EVICTIONS, create_landing_df(spark, ("a", at(1), records)), strict=True
        )
    assert count_rows_per_layer(seeded) == [0, 0, 0, 0]
    assert seeded.audit_log().read().filter("status = 'failed'").count() == 1


def test_strict_core_fails_only_on_orphans_that_would_be_inserted(spark, seeded):
    with seeded.run() as run:
        records = [make_notice("A"), make_notice("A", district="99")]
        layers.load_landed_records(
            run, EVICTIONS, create_landing_df(spark, ("a", at(1), records)), strict=True
        )
    with pytest.raises(
        DataQualityError, match="record 2 of b: orphan_district"
    ), seeded.run() as run:
        records = [make_notice("B"), make_notice("C", district="99")]
        layers.load_landed_records(
            run, EVICTIONS, create_landing_df(spark, ("b", at(2), records)), strict=True
        )
    assert collect_tuples(seeded.core(EVICTIONS).read(), "case_number") == [("A",)]


def test_batched_load_resumes_after_interruption(spark, seeded):
    landing_df = create_landing_df(
        spark,
        (
            "late",
            at(2),
            [make_notice("A", reason="second"), make_notice("B", reason="only")],
        ),
        (
            "early",
            at(1),
            [make_notice("A", reason="first"), make_notice("C", reason="only")],
        ),
    )
    stored_rows = []
    for max_steps, expected_counts in [(1, [2, 0]), (3, [4, 2]), (None, [4, 3])]:
        with seeded.run() as run:
            list(
                islice(
                    layers.load_in_batches(run, EVICTIONS, landing_df, steps=2),
                    max_steps,
                )
            )
        assert count_rows_per_layer(seeded)[1:3] == expected_counts
        previous_rows, stored_rows = stored_rows, collect_tuples(
            seeded.core(EVICTIONS).read(), "case_number", "reason", "eviction_id"
        )
        assert set(previous_rows) <= set(stored_rows)
    assert [row[:2] for row in stored_rows] == [
        ("A", "first"),
        ("B", "only"),
        ("C", "only"),
    ]
    assert len({row[2] for row in stored_rows}) == 3


def get_rows_read_per_step(warehouse, landing_df, max_steps=None):
    with warehouse.run() as run:
        list(
            islice(
                layers.load_in_batches(run, EVICTIONS, landing_df, steps=2), max_steps
            )
        )
    return [entry["rows_read"] for entry in run.entries]


def test_restart_skips_completed_steps(spark, seeded):
    early_load = (
        "early",
        at(1),
        [make_notice("A"), make_notice("A"), make_notice(None), "[]"],
    )
    late_load = (
        "late",
        at(2),
        [make_notice("B", filing_date="soon"), make_notice("C")],
    )
    landing_df = create_landing_df(spark, early_load, late_load)
    assert get_rows_read_per_step(seeded, landing_df, 1) == [4]
    with crash_before_writing("quarantine/evictions"):
        get_rows_read_per_step(seeded, landing_df)
    assert get_rows_read_per_step(seeded, landing_df, 3) == [0, 2, 1]
    assert get_rows_read_per_step(seeded, landing_df.repartition(3)) == [0, 0, 0, 1]
    assert get_rows_read_per_step(seeded, landing_df) == [0, 0, 0, 0]
    assert count_rows_per_layer(seeded)[1:] == [2, 2, 1]


def test_completed_steps_rerun_when_backlog_or_dimension_changes(spark, seeded):
    assert get_rows_read_per_step(seeded, create_landing_df(spark)) == [0, 0]
    get_rows_read_per_step(
        seeded, create_landing_df(spark, ("a", at(1), [make_notice("A")])), 1
    )
    landing_df = create_landing_df(
        spark, ("a", at(1), [make_notice("B", district="99")])
    )
    get_rows_read_per_step(seeded, landing_df)
    assert collect_tuples(seeded.core(EVICTIONS).read(), "case_number") == [("A",)]
    seeded.dimension("districts").append(create_df(spark, schemas.DISTRICTS, [(99,)]))
    assert get_rows_read_per_step(seeded, landing_df) == [0, 0, 2, 0]
    assert collect_tuples(seeded.core(EVICTIONS).read(), "case_number") == [
        ("A",),
        ("B",),
    ]


def test_requests_without_an_id_are_keyed_by_content_hash(spark, warehouse):
    base_record = {"address": "1 Oak Street", "opened_date": " ", "description": "Hole"}
    records = [
        base_record | {"service_request_id": " ", "agency_notes": "first"},
        base_record | {"address": "1 oak st.", "agency_notes": "second"},
        base_record | {"service_request_id": " SR-1", "district": 99},
        base_record | {"description": None, "category": "Hole"},
        "[]",
    ]
    with warehouse.run() as run:
        layers.load_landed_records(
            run, REQUESTS, create_landing_df(spark, ("a", at(1), records))
        )
    facts_df = warehouse.core(REQUESTS).read()
    assert collect_tuples(
        facts_df, "row_number", "key_kind", "service_request_id", "agency_notes"
    ) == [
        (1, "hash", None, "first"),
        (3, "id", "SR-1", None),
        (4, "hash", None, None),
    ]
    assert collect_tuples(warehouse.quarantine(REQUESTS).read(), "reasons", "data") == [
        ("not_an_object", "[]")
    ]


def test_corrections_update_older_facts_and_preserve_surrogate_keys(spark, seeded):
    append_eviction_fact(seeded, "A", "stored", at(5))
    columns = ("case_number", "reason", "supervisor_id", col("eviction_id") > 700_000)

    def upsert_and_collect(*loads):
        with seeded.run() as run:
            merges.apply_corrections(run, EVICTIONS, create_landing_df(spark, *loads))
        counts = run.entries[0]["rows_inserted"], run.entries[0]["rows_updated"]
        return counts, collect_tuples(seeded.core(EVICTIONS).read(), *columns)

    assert upsert_and_collect(("a", at(5), [make_notice("A", reason="stale")])) == (
        (0, 0),
        [("A", "stored", "sup-01", False)],
    )
    later_load = (
        "b",
        at(6),
        [
            make_notice("A"),
            make_notice("A", district="99"),
            make_notice("B", reason="new"),
        ],
    )
    expected_rows = [("A", None, "sup-01", False), ("B", "new", None, True)]
    assert upsert_and_collect(later_load) == ((1, 1), expected_rows)
    assert upsert_and_collect(later_load) == ((0, 0), expected_rows)
    assert upsert_and_collect(
        ("c", at(7), [make_notice("A"), make_notice("B", reason="newer")])
    )[0] == (0, 1)


@pytest.mark.parametrize("order", list(permutations(range(2))))
def test_merge_keeps_latest_permit_regardless_of_load_order(spark, warehouse, order):
    spec = DATASETS["permits_current"]
    loads = [
        (
            "a",
            at(1),
            [
                {"permit_number": "P", "status": "filed", "units": 4},
                {"status": "keyless"},
            ],
        ),
        ("b", at(2), [{"permit_number": " P ", "status": "issued", "units": "many"}]),
    ]
    with warehouse.run() as run:
        for load_index in (*order, order[0]):
            merges.merge_latest(run, spec, create_landing_df(spark, loads[load_index]))
    assert collect_tuples(
        warehouse.core(spec).read(), "permit_number", "status", "units"
    ) == [("P", "issued", None)]


def test_latest_wins_load_fails_on_orphans_or_quarantines_them(spark, seeded):
    spec = replace(EVICTIONS, winner="latest")
    landing_df = create_landing_df(
        spark, ("a", at(1), [make_notice("A"), make_notice("B", district="99")])
    )
    with pytest.raises(DataQualityError, match="record 2 of a: orphan_district"):
        with seeded.run() as run:
            layers.load_landed_records(run, spec, landing_df, strict=True)
    assert seeded.core(spec).count() == 0
    with seeded.run() as run:
        layers.load_landed_records(run, spec, landing_df)
    assert collect_tuples(seeded.core(spec).read(), "case_number") == [("A",)]
    quarantined_df = seeded.quarantine(spec).read()
    assert collect_tuples(quarantined_df, "row_number", "reasons") == [
        (2, "orphan_district")
    ]


def test_imported_facts_are_quarantined_until_their_supervisor_exists(spark, seeded):
    def create_facts_df(*rows):
        fact_rows = [
            (eviction_id, case_number, None, None, None, 3, supervisor_id)
            for eviction_id, case_number, supervisor_id in rows
        ]
        return create_df(spark, schemas.EVICTION_FACTS, fact_rows)

    initial_df = create_facts_df(
        (5, "A", "sup-01"), (6, "B", "new"), (7, None, None), (8, None, "")
    )
    with pytest.raises(DataQualityError, match="eviction_id 6: orphan_supervisor"):
        with seeded.run() as run:
            imports.import_facts(run, EVICTIONS, initial_df, strict=True)
    assert imports.get_import_outcomes(seeded, EVICTIONS).isEmpty()

    with seeded.run() as run:
        imports.import_facts(run, EVICTIONS, initial_df)
        imports.import_facts(
            run,
            EVICTIONS,
            initial_df.union(create_facts_df((1, "A", None), (9, "B", None))),
        )
        insert_missing_members(
            run, "supervisors", create_df(spark, schemas.SUPERVISORS, [("new",)])
        )
        for _ in range(2):
            imports.retry_quarantined_facts(run, EVICTIONS)
    counts = [
        (entry["rows_inserted"], entry["rows_set_aside"]) for entry in run.entries
    ]
    assert counts == [(2, 2), (0, 2), (1, 3), (0, 3)]
    outcomes_df = imports.get_import_outcomes(seeded, EVICTIONS)
    assert collect_tuples(outcomes_df, "eviction_id", "outcome", "open_reasons") == [
        (1, "held", "repeated_case"),
        (5, "imported", ""),
        (6, "released", ""),
        (7, "imported", ""),
        (8, "held", "orphan_supervisor"),
        (9, "held", "repeated_case"),
    ]


def test_validation_reports_all_violations_and_loses_no_records(spark, seeded):
    records = [
        make_notice("A"),
        make_notice(" ", filing_date="x", district="0"),
        {"district": " "},
        "{cut",
    ]
    landing_df = create_landing_df(spark, ("a", at(1), records))
    for _ in range(2):
        with seeded.run() as run:
            screening.validate_landing(run, EVICTIONS, landing_df)
    rejected_df = seeded.quarantine(EVICTIONS).read()
    assert collect_tuples(rejected_df, "row_number", "reasons") == [
        (2, "bad_date,blank_key,orphan_district"),
        (3, "bad_district,null_key"),
        (4, "null_key"),
    ]
    valid_df = screening.get_validated_landing_table(seeded, EVICTIONS).read()
    assert sorted(
        collect_tuples(valid_df, "data") + collect_tuples(rejected_df, "data")
    ) == collect_tuples(landing_df, "data")
    assert {entry["detail"]: entry["rows_set_aside"] for entry in run.entries}[
        "null_key"
    ] == 2


def test_deliveries_load_atomically(spark, seeded):
    landing_df = create_landing_df(
        spark,
        (
            "bad",
            at(1),
            [make_notice("A"), make_notice("B", filing_date="2024"), make_notice("X")],
        ),
        ("orphan", at(2), [make_notice("A"), make_notice("C", district="99")]),
        ("good", at(3), [make_notice("A"), {"filing_date": "keyless"}]),
        ("good", at(4), [make_notice("A")]),
    )
    with seeded.run() as run:
        results_df = screening.load_deliveries_atomically(run, EVICTIONS, landing_df)
    assert collect_tuples(
        results_df, "landed_at", "status", "facts_inserted", "offender.row_number"
    ) == [
        (at(1), "staging_failed", 0, 2),
        (at(2), "core_failed", 0, 2),
        (at(3), "loaded", 1, None),
        (at(4), "loaded", 0, None),
    ]
    assert collect_tuples(seeded.staging(EVICTIONS).read(), "case_number") == [
        ("A",),
        ("C",),
    ]
    assert collect_tuples(
        seeded.core(EVICTIONS).read(), "case_number", "source_file"
    ) == [("A", "good")]


def test_case_mismatched_record_recovery_is_idempotent(spark, warehouse):
    records = [
        {"case_number": "A"},
        {"Case_Number": "A"},
        {"CASE_NUMBER": "lost", "Case_Number": "B"},
        {"case_number": None, "Case_Number": "not taken"},
    ]
    landing_df = create_landing_df(spark, ("a", at(1), records), ("a", at(2), records))
    with warehouse.run() as run:
        layers.load_staging(run, EVICTIONS, landing_df)
        recovered_df = screening.recover_case_mismatched_records(
            run, EVICTIONS, landing_df
        )
        screening.recover_case_mismatched_records(run, EVICTIONS, landing_df)
    assert collect_tuples(
        recovered_df, "case_number", "landed_rows", "already_staged"
    ) == [
        ("A", 2, True),
        ("B", 2, False),
    ]
    assert warehouse.staging(EVICTIONS).count() == 2


def test_only_identical_loads_are_flagged_as_replays(spark, warehouse):
    landing_df = create_landing_df(
        spark,
        ("b", at(1), ["x", "y"]),
        ("c", at(1), ["x", "y"]),
        ("a", at(2), ["x", "y"]),
        ("b", at(3), ["y", "x"]),
        ("d", at(4), ["x"]),
    )
    with warehouse.run() as run:
        loads_df = screening.compact_landing(run, EVICTIONS, landing_df)
    assert collect_tuples(
        loads_df.filter("is_replay"), "source_file", "first_file"
    ) == [("a", "b"), ("c", "b")]
    assert screening.get_compacted_landing_table(warehouse, EVICTIONS).count() == 5


def test_reconciliation_assigns_one_outcome_per_record(spark, seeded):
    append_eviction_fact(seeded, "S", "", at(1))
    records = [
        {},
        make_notice("A", district="x"),
        make_notice("A", district="99"),
        make_notice("A"),
        make_notice("A"),
    ]
    landing_df = create_landing_df(
        spark,
        ("a", at(2), [*records, make_notice("A", reason="later"), make_notice("S")]),
    )
    parsed_df = staging.parse_and_validate_records(landing_df, EVICTIONS)
    stored_df = seeded.core(EVICTIONS).read()
    outcomes_df = reconciliation.count_outcomes_per_file(
        parsed_df, stored_df, EVICTIONS, seeded.parents(EVICTIONS)
    )
    assert collect_tuples(outcomes_df) == [("a", 7, 1, 1, 1, 1, 1, 1, 1)]
    versions_df = staging.deduplicate_versions(
        staging.select_accepted(parsed_df), EVICTIONS
    )
    corrections_df = reconciliation.find_unapplied_corrections(
        versions_df, stored_df, EVICTIONS
    )
    assert collect_tuples(corrections_df.drop("row_hash")) == [
        ("reason", "S", "", None)
    ]


def test_profile_distinguishes_strings_from_nested_values(spark):
    records = [
        '{"a":3}',
        '{"a":"3"}',
        '{"a":"[]"}',
        '{"a":[]}',
        '{"a":1,"a":null}',
        '{"a":"","A":"\\""}',
        "7",
    ]
    assert collect_tuples(
        profile_fields(create_landing_df(spark, ("f", at(1), records)), "source_file")
    ) == [
        ("f", "A", 1, 0, 0, 0, 1),
        ("f", "a", 6, 1, 1, 1, 3),
    ]


def test_constraint_checks_count_violating_rows(spark):
    df = create_df(
        spark,
        {"a": "string", "b": "int"},
        [("x", 1), ("x", 1), ("x", None), (None, 2), (None, 2), ("", 3)],
    )
    checks = {
        "key": quality.check_primary_key(df, "a", "b"),
        "unique": quality.unique(df, "a"),
        "filled": quality.check_not_null(df, "a"),
        "empty": quality.unique(df.limit(0), "a"),
    }
    assert collect_tuples(quality.constraint_report(checks)) == [
        ("empty", 0, 0),
        ("filled", 6, 2),
        ("key", 6, 4),
        ("unique", 6, 2),
    ]
    tables = {"child": df, "parent": create_df(spark, {"a": "string"}, [("X",)])}
    missing_df = quality.find_missing_parents(
        tables, [ForeignKey("child", "a", "parent")]
    )
    assert collect_tuples(missing_df, "missing_value", "row_count") == [
        ("", 1),
        ("x", 3),
    ]
