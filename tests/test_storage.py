"""Tests for table storage, published exports and the shared checkpoint directory."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from recordflow import paths
from recordflow.execution import run_concurrently, materialize, scratch_scope
from recordflow.schemas import EVICTION_REPORT
from recordflow.sources import tables
from recordflow.plans.merges import merge_aggregates
from tests.support import at, create_df, collect_tuples

SCHEMA = {"key": "string", "amount": "bigint"}


@pytest.fixture
def table(warehouse):
    return warehouse.table("amounts", SCHEMA, key=["key"])


def create_failing_df(spark, column):
    """Return a DataFrame that raises an error when its last row is evaluated."""
    value = when(col("id") < 3, "lost").otherwise(raise_error("made-up failure"))
    return spark.range(4, numPartitions=2).select(value.alias(column))


def test_append_upsert_and_replace(spark, table):
    assert collect_tuples(table.read()) == [] and table.count() == 0
    assert table.append(create_df(spark, SCHEMA, [("a", 1), ("b", 2)]))["rows"] == 2
    snapshot_df = table.read()
    table.upsert(create_df(spark, SCHEMA, [("b", 20), ("c", 30)]))
    table.append(create_df(spark, SCHEMA, [("d", 4)]))
    table.upsert(create_df(spark, SCHEMA, [("c", None)]))
    assert collect_tuples(table.read()) == [("a", 1), ("b", 20), ("c", None), ("d", 4)]
    table.replace(table.read().filter("amount > 1"))
    assert collect_tuples(table.read()) == [("b", 20), ("d", 4)]
    assert collect_tuples(snapshot_df) == [("a", 1), ("b", 2)]


@pytest.mark.parametrize("write", ["append", "upsert", "replace"])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.append(create_df(spark, SCHEMA, [("a", 1)]))
    with pytest.raises(Exception, match="made-up failure"):
        getattr(table, write)(create_failing_df(spark, "key"), "batch")
    assert collect_tuples(table.read()) == [("a", 1)]
    table.append(create_df(spark, SCHEMA, [("b", 2)]), "batch")
    assert collect_tuples(table.read()) == [("a", 1), ("b", 2)]


def test_tagged_writes_are_idempotent(spark, table):
    for tag in ("one", "two", "one"):
        increments_df = create_df(spark, SCHEMA, [("a", 1), ("a", 2), (tag, 5)])
        merge_aggregates(table, increments_df, {"amount": F.sum}, tag)
    assert collect_tuples(table.read()) == [("a", 6), ("one", 5), ("two", 5)]
    assert collect_tuples(table.read_tag("two")) == [("a", 6), ("two", 5)]
    with pytest.raises(ValueError, match="tag"):
        table.append(table.read(), "../elsewhere")


def test_repeated_upserts_trigger_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "_MAX_PENDING_CHANGES", 3)
    for amount in range(4):
        table.upsert(create_df(spark, SCHEMA, [("a", amount), (str(amount), 0)]))
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 1
    assert collect_tuples(table.read()) == [
        ("0", 0),
        ("1", 0),
        ("2", 0),
        ("3", 0),
        ("a", 3),
    ]


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_published_export_round_trips(spark, warehouse, file_format):
    rng = random.Random(3)
    fragments = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "é🚧",
        "\ufeff",
        "\x00",
        "null",
        "\\N",
    ]
    texts = [
        None,
        "",
        *fragments,
        *("".join(rng.choices(fragments, k=k % 4 + 1)) for k in range(600)),
    ]
    rows = [(text, text, date(1200, 2, 3), text, i) for i, text in enumerate(texts)]
    rows += [(None,) * 5, ("case_number", "address", None, "x" * 100_000, None)]
    view_df = create_df(spark, EVICTION_REPORT, rows)
    publication = warehouse.publication("report", EVICTION_REPORT, file_format)
    assert publication.publish(view_df, "report", enabled=True) == len(rows)
    assert collect_tuples(publication.read()) == collect_tuples(view_df)


def test_only_completed_exports_are_visible_and_logged(spark, warehouse):
    publication = warehouse.publication("amounts", SCHEMA)
    view_df = create_df(spark, SCHEMA, [("a", 1), ("b", 2)])
    assert publication.publish(view_df, "v") is None
    assert (
        not paths.exists(spark, warehouse.root)
        and collect_tuples(publication.read()) == []
    )

    publication.publish(view_df.limit(0), "v", enabled=True, exported_at=at(1))
    assert collect_tuples(publication.read()) == []
    publication.publish(view_df, "v", enabled=True, exported_at=at(2))
    with pytest.raises(Exception, match="made-up failure"):
        publication.publish(create_failing_df(spark, "key"), "v", enabled=True)
    assert collect_tuples(publication.read()) == collect_tuples(view_df)
    assert collect_tuples(publication.versions().drop("folder")) == [
        (1, at(1), "v", 0),
        (2, at(2), "v", 2),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    [materialized_file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert paths.qualify_path(spark, materialized_file).startswith(
        paths.qualify_path(spark, checkpoint_dir)
    )


def test_scratch_scope_deletes_only_its_own_intermediate_results(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_df = run_concurrently(spark, lambda: materialize(outer_df))[0]
        assert inner_df.count() == 3
    assert not any(paths.exists(spark, file) for file in inner_df.inputFiles())
    assert outer_df.count() == materialize(outer_df).count() == 3
