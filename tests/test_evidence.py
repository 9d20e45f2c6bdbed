"""Test manifests, the evidence store and meeting-minutes parsing on synthetic documents."""

import hashlib
from datetime import date

import pytest

from recordflow import schemas
from recordflow.operators import evidence, minutes
from recordflow.operators.quality import DataQualityError
from recordflow.plans import layers
from recordflow.plans.evidence import (
    EvidenceStore,
    record_manifest,
    extract_minutes_records,
)
from recordflow.registry import DATASETS
from tests.support import create_df, collect_tuples

DOCUMENT_SCHEMA = {"name": "string", "content": "binary"}

MINUTES_TEXT = """Action: before any item
File 1: Before any meeting
\tMEETING 2024-03-05:  Land: and Homes \r
Action: between meeting and item
file 2: First
ACTION: Amended
File of papers: no item
  action:\u00a0Put to a VOTE
Ayes: Ana Alder,Bo Birch
Noes:
File 2:
Meeting 2024-02-30: Undated
Action: after the meeting line
File 9A: Last"""


@pytest.fixture
def vote_files(spark):
    return create_df(spark, schemas.VOTE_FILES, [("2",)])


@pytest.fixture
def lines(spark):
    rows = [
        ("m", line_no, line) for line_no, line in enumerate(MINUTES_TEXT.split("\n"), 1)
    ]
    return create_df(
        spark, {"name": "string", "line_no": "bigint", "line": "string"}, rows
    )


def test_manifests_are_immutable_and_compared_by_content(spark, warehouse):
    before_df = create_df(
        spark, DOCUMENT_SCHEMA, [("same", b""), ("edited", b"ab"), ("moved", b"m")]
    )
    after_df = create_df(
        spark, DOCUMENT_SCHEMA, [("same", b""), ("edited", b"ba"), ("to/moved", b"m")]
    )
    with warehouse.run() as run:
        record_manifest(run, "before", before_df)
        with pytest.raises(DataQualityError, match="edited is changed"):
            record_manifest(run, "before", after_df)
        manifests = record_manifest(run, "before", before_df), record_manifest(
            run, "after", after_df
        )
    assert collect_tuples(
        evidence.compare_manifests(*manifests), "doc_path", "status", "byte_length"
    ) == [
        ("edited", "changed", 2),
        ("moved", "missing", None),
        ("same", "unchanged", 0),
        ("to/moved", "new", 1),
    ]


def test_store_deduplicates_content_and_detects_corruption(spark, warehouse):
    store = EvidenceStore(warehouse)
    first_df = create_df(
        spark, DOCUMENT_SCHEMA, [("z", b"\xff"), ("y", b"\xff"), ("e", b"")]
    )
    second_df = create_df(spark, DOCUMENT_SCHEMA, [("a", b"\xff"), ("e", b"new")])
    with warehouse.run() as run:
        inserted_counts = [
            store.archive(run, *snapshot)
            for snapshot in [("1", first_df), ("2", second_df), ("2", second_df)]
        ]
    assert inserted_counts == [2, 1, 0]
    corrupt_row = (hashlib.sha256(b"true").hexdigest(), 4, "3", "d", b"fake")
    store.contents.append(create_df(spark, store.contents.schema, [corrupt_row]))
    assert collect_tuples(
        store.verified_index(), "first_snapshot", "first_path", "sightings", "verified"
    ) == [
        ("1", "e", 1, True),
        ("1", "y", 3, True),
        ("2", "e", 1, True),
        ("3", "d", 0, False),
    ]


@pytest.mark.parametrize("block_lines", [2, 1000])
def test_agenda_items_include_meeting_and_last_action(lines, vote_files, block_lines):
    items_df = minutes.build_agenda_items(minutes.parse_item_lines(lines, block_lines))
    items_df = minutes.with_known_file(items_df, vote_files)
    meeting = (date(2024, 3, 5), "Land: and Homes")
    assert collect_tuples(items_df.drop("doc_path", "title", "absent", "excused")) == [
        (2, None, None, "1", None, None, None, False),
        (5, *meeting, "2", "put to a vote", ["Ana Alder", "Bo Birch"], [], True),
        (11, *meeting, "2", None, None, None, True),
        (14, None, "Undated", "9A", None, None, None, False),
    ]


def test_extracted_agenda_items_can_be_loaded_as_dataset(warehouse, lines, vote_files):
    with warehouse.run() as run:
        items_df = extract_minutes_records(run, lines, vote_files)
    layers.load_dataset(warehouse, "minutes", run.entries[0]["detail"], dry_run=False)
    spec = DATASETS["minutes"]
    assert collect_tuples(warehouse.core(spec).read(), *spec.fields) == collect_tuples(
        items_df, *spec.fields
    )
