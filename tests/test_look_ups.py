"""Tests that id lookups and key probes are correct and scan only a small part of a large table."""

from pathlib import Path

import pytest

from recordflow import paths, schemas
from recordflow.operators.keys import (
    MAX_PUSHDOWN_KEYS,
    fetch_by_values,
    lookup_write_options,
)
from recordflow.plans import layers
from recordflow.plans.cases import CaseIndex
from recordflow.plans.corpus import import_corpus, search_table
from recordflow.plans.key_index import KeyIndex
from recordflow.registry import DATASETS, REQUESTS
from tests.support import (
    NO_BROADCAST_CONF,
    at,
    count_buckets_scanned,
    create_df,
    create_landing_df,
    get_physical_plan,
    count_rows_scanned,
    settings,
    collect_tuples,
)


def test_case_history_includes_late_arriving_deliveries(spark, warehouse):
    index = CaseIndex(warehouse)

    def load_delivery(day, versions, search_rows):
        records = [
            {"service_request_id": case_id, "category": category}
            for case_id, category in versions
        ]
        with warehouse.run() as run:
            layers.load_staging(
                run, REQUESTS, create_landing_df(spark, ("dump", at(day), records))
            )
            import_corpus(
                warehouse, create_df(spark, schemas.REQUEST_CORPUS, search_rows)
            )
            index.update(run)

    load_delivery(
        2,
        [("A", "open"), ("a", "other"), ("A", "done")],
        [(1, "A"), (2, ""), (3, None)],
    )
    warehouse.staging(REQUESTS).compact()
    load_delivery(
        1, [("A", "late"), ("A", "done"), ("B", "unseen")], [(9, "A"), (4, "A ")]
    )

    schema = {"emb_id": "bigint", "case_id": "string"}
    lookup_df = create_df(
        spark, schema, [(1, "B"), (1, None), (2, None), (3, None), (77, None)]
    )
    columns = "case_id", "version_no", "category", "search_rows", "latest_emb_id"
    assert collect_tuples(index.history(lookup_df), *columns) == [
        ("", 0, None, 1, 2),
        ("A", 1, "late", 2, 9),
        ("A", 2, "open", 2, 9),
        ("A", 3, "done", 2, 9),
        ("B", 1, "unseen", 0, None),
    ]
    linked_df = index.link(create_df(spark, {"emb_id": "bigint"}, [(9,), (4,), (3,)]))
    assert collect_tuples(linked_df, "emb_id", "linked", "category") == [
        (3, False, None),
        (4, False, None),
        (9, True, "late"),
    ]


def test_small_id_lookup_scans_few_pages(spark, warehouse):
    case_id_expr = "if(id % 3 = 0, 'busy', 'SR-' || abs(hash(id))) AS case_id"
    corpus_df = spark.range(300_000).selectExpr(
        "id AS emb_id", case_id_expr, "string(id) AS text"
    )
    index = CaseIndex(warehouse)
    corpus_table = search_table(warehouse)
    import_corpus(warehouse, corpus_df.repartition(4))
    with warehouse.run() as run:
        index.update(run)
    lookup_df = corpus_df.filter("emb_id % 30000 = 1")
    for table, column in ((corpus_table, "emb_id"), (index.search_rows, "case_id")):
        result_df = fetch_by_values(table.read(), column, lookup_df)
        assert collect_tuples(result_df, "emb_id", "case_id") == collect_tuples(
            lookup_df, "emb_id", "case_id"
        )
        assert count_rows_scanned(result_df, table.path) < 300_000 / 6
    large_lookup_df = spark.range(2 * MAX_PUSHDOWN_KEYS).toDF("emb_id")
    assert (
        fetch_by_values(corpus_table.read(), "emb_id", large_lookup_df).count()
        == 2 * MAX_PUSHDOWN_KEYS
    )


@pytest.mark.parametrize("key, is_skipped", [(["id"], True), ([], False)])
def test_skipping_row_groups_for_absent_ids_requires_bloom_filters(
    spark, warehouse, key, is_skipped
):
    table = warehouse.table(
        "even", {"id": "bigint"}, options=lookup_write_options(*key)
    )
    table.append(spark.range(0, 600_000, 2, 1))
    result_df = fetch_by_values(table.read(), "id", spark.range(1, 600_000, 2000))
    assert (count_rows_scanned(result_df, table.path) == 0) == is_skipped


def test_key_probe_prunes_buckets_or_joins_without_shuffling_the_index(
    spark, warehouse
):
    table = warehouse.table("it's [odd] 100%", {"key": "string"}, key=["key"])

    def create_keys_df(*bounds):
        return spark.range(*bounds).selectExpr("md5(string(id)) AS key", "id")

    table.append(create_keys_df(100_000))
    KeyIndex(table, 16).catch_up()
    table.append(create_keys_df(100_000, 100_002))
    index = KeyIndex.of(table)

    small_probe_df = index.absent(create_keys_df(99_999, 100_003))
    assert collect_tuples(small_probe_df, "id") == [(100_002,)]
    assert 1 <= count_buckets_scanned(small_probe_df, "key-buckets-16") <= 4
    assert count_rows_scanned(small_probe_df, "key-buckets-16") < 5000

    with settings(spark, NO_BROADCAST_CONF):
        large_probe_df = index.absent(create_keys_df(90_000, 110_000))
        assert (
            large_probe_df.count() == 9998
            and get_physical_plan(large_probe_df).count("Exchange") == 1
        )
        assert (
            "Bucketed: true" in get_physical_plan(large_probe_df)
            and count_buckets_scanned(large_probe_df, "key-buckets-16") == 16
        )
    assert list(Path(table.path, "key-buckets-16").glob("*.parquet"))
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


def test_key_index_does_not_change_which_rows_are_inserted(spark, warehouse):
    spec = DATASETS["crime"]
    for table in (warehouse.staging(spec), warehouse.core(spec)):
        KeyIndex(table, 4).catch_up()
    deliveries = [("1", "23", "old")], [
        ("1", "23", "old"),
        ("1", "23", "new"),
        ("12", "3", "own"),
    ]
    with warehouse.run() as run:
        for day, rows in enumerate(deliveries, 1):
            records = [dict(zip([*spec.business_key, "address"], row)) for row in rows]
            layers.load_landed_records(
                run, spec, create_landing_df(spark, ("export", at(day), records))
            )
    assert [entry["rows_inserted"] for entry in run.entries] == [1, 1, 2, 1]
    assert collect_tuples(warehouse.core(spec).read(), "address") == [
        ("old",),
        ("own",),
    ]


def test_key_index_bucket_count_grows_with_table_size(spark, warehouse):
    table = warehouse.table("growing", {"id": "bigint"}, key=["id"])
    table.append(spark.range(200))
    KeyIndex(table, 2).catch_up()
    assert KeyIndex.of(table, keys_per_bucket=100).buckets == 2

    table.append(spark.range(200, 700))
    new_keys_df = KeyIndex.of(table, keys_per_bucket=100).absent(
        spark.range(0, 1000, 350)
    )
    assert (
        collect_tuples(new_keys_df) == [(700,)]
        and 1 <= count_buckets_scanned(new_keys_df, "key-buckets-8") <= 3
    )
    assert KeyIndex.of(table).buckets == 8


def test_compacted_key_index_has_one_file_per_bucket_and_supports_appends(
    spark, warehouse
):
    def simulate_crash(*_):
        raise RuntimeError("made-up crash")

    table = warehouse.table("merged", {"id": "bigint"}, key=["id"])
    index = KeyIndex(table, 2)
    batch_df = spark.range(0, 500, 50)
    for start in (0, 100, 200):
        table.append(spark.range(start, start + 100))
        index.catch_up()
    assert len(index.absent(batch_df).inputFiles()) == 6
    for _ in range(2):
        index.compact()
    dir_names = [
        Path(file).parent.name
        for file in KeyIndex.of(table).absent(batch_df).inputFiles()
    ]
    assert dir_names == ["key-buckets-2-merged-1"] * 2

    table.append(spark.range(300, 400))
    assert collect_tuples(index.absent(batch_df)) == [(400,), (450,)]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up"
    ):
        patch.setattr(paths, "touch", simulate_crash)
        index.compact()
    table.append(spark.range(400, 401))
    index.compact()
    assert collect_tuples(index.absent(batch_df)) == [(450,)]


def test_compacted_case_index_scans_one_page_for_a_case_spanning_deliveries(
    spark, warehouse
):
    index = CaseIndex(warehouse)
    lookup_df = create_df(spark, {"case_id": "string"}, [("SR-2500",)])

    def look_up_case():
        result_df = fetch_by_values(index.search_rows.read(), "case_id", lookup_df)
        return collect_tuples(result_df, "emb_id"), count_rows_scanned(
            result_df, index.search_rows.path
        )

    with warehouse.run() as run:
        for start in (0, 5000, 10_000):
            ids_df = spark.range(start, start + 5000).toDF("emb_id")
            case_id_expr = "'SR-' || emb_id % 5000 AS case_id"
            import_corpus(
                warehouse,
                ids_df.selectExpr("*", case_id_expr, "string(emb_id) AS text"),
            )
            index.update(run)
        rows_before, scanned_before = look_up_case()
        index.compact(run)
        index.update(run)
    rows_after, scanned_after = look_up_case()
    assert rows_before == rows_after == [(2500,), (7500,), (12_500,)]
    assert scanned_after <= 1024 < scanned_before
