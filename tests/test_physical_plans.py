"""Tests for the physical plan properties that determine behaviour at scale."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import isnull

from recordflow.operators.encoders import hashing_encoder
from recordflow.operators.grouping import deduplicate_wide_rows
from recordflow.operators.keys import anti_join_stored, join_stored_rows
from recordflow.plans import layers
from recordflow.plans.corpus import embed_requests
from recordflow.plans.evidence import EvidenceStore
from recordflow.plans.vector_index import VectorIndex
from recordflow.plans.word_index import WordIndex
from recordflow.queries import accountability, dimensions, duplicates, search
from recordflow.registry import REQUESTS
from recordflow.sources.csv_files import scan_csv, read_csv_files
from recordflow.sources.files import FileSet
from recordflow.sources.inputs import Inputs
from recordflow.sources.json_files import read_json_files
from tests.support import (
    NO_BROADCAST_CONF,
    at,
    create_df,
    create_landing_df,
    get_physical_plan,
    settings,
    collect_tuples,
    write_files,
)


@pytest.fixture
def exchanges(spark, monkeypatch):
    """Disable broadcast joins and record the keys and columns of each write's hash exchanges."""
    recorded_exchanges = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer, *args, **kwargs):
        execution = writer._df._jdf.queryExecution()
        plan = spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
        pattern = r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((.*), \d+\)"
        for columns, keys in re.findall(pattern, plan):
            recorded_exchanges.append(
                tuple(set(re.findall(r"(\w+)#", names)) for names in (keys, columns))
            )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    with settings(spark, NO_BROADCAST_CONF):
        yield recorded_exchanges


@pytest.mark.parametrize(
    "query",
    [
        accountability.platform_contradictions,
        accountability.address_activity,
        dimensions.supervisor_term_outcomes,
        duplicates.near_duplicates,
        duplicates.fuzzy_key_pairs,
        duplicates.garbled_id_candidates,
        search.hybrid_search_filtered,
    ],
    ids=lambda query: query.__name__,
)
def test_queries_use_only_equi_joins_and_no_row_wise_python_udfs(
    spark, data_dir, query
):
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython",
        get_physical_plan(query(spark, data_dir)),
    )


def test_keyword_search_shuffles_only_top_k_hits_per_partition(spark, data_dir):
    plan = get_physical_plan(search.text_topk(spark, data_dir))
    assert re.search(r"WindowGroupLimit .*, 200, Partial", plan)
    assert "ReadSchema: struct<emb_id:bigint,text:string>" in plan


def test_dataset_filter_is_pushed_down_to_archive_scan(spark, data_dir):
    assert "EqualTo(dataset,permits)" in get_physical_plan(
        accountability.permit_delay_quantiles(spark, data_dir)
    )


def test_small_csv_files_are_neither_shuffled_nor_sent_to_python(spark, tmp_path):
    plan = get_physical_plan(
        scan_csv(FileSet(spark, write_files(tmp_path, {"a.csv": "x\n1\n"})))
    )
    assert not re.search("Exchange|Join|Python|MapInArrow", plan)
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize("read", [read_csv_files, read_json_files])
def test_records_are_never_shuffled_by_file_name_alone(
    spark, tmp_path, exchanges, read
):
    input_dir = write_files(
        tmp_path, {"large.json": "[{},\n" * 50 + "{}]", "small.json": "[{}]"}
    )
    read(FileSet(spark, input_dir, whole_file_bytes=100))
    shuffle_keys = [
        keys for keys, columns in exchanges if columns & {"piece", "values", "data"}
    ]
    assert shuffle_keys and all(keys - {"name", "source_file"} for keys in shuffle_keys)


def test_initial_load_shuffles_once_per_layer_and_later_loads_deduplicate_on_keys_only(
    spark, warehouse, exchanges
):
    landing_df = create_landing_df(
        spark, ("a", at(1), [{"service_request_id": "1", "description": "lamp"}])
    )
    documents_df = create_df(
        spark, {"name": "string", "content": "binary"}, [("a", b"minutes")]
    )
    with warehouse.run() as run:
        layers.load_landed_records(run, REQUESTS, landing_df)
        assert [keys for keys, _ in exchanges] == [
            {"row_hash"},
            {"key_kind", "case_id"},
        ]
        exchanges.clear()
        for _ in range(2):
            layers.load_landed_records(run, REQUESTS, landing_df)
            embed_requests(run, warehouse.core(REQUESTS).read(), hashing_encoder(2))
            EvidenceStore(warehouse).archive(run, "now", documents_df)
    payload_columns = {"data", "description", "text", "content"}
    assert {
        frozenset(keys) for keys, columns in exchanges if columns & payload_columns
    } == {frozenset(["_place"])}


def test_deduplication_compares_only_archive_rows_with_duplicate_keys(spark, data_dir):
    plan = get_physical_plan(
        deduplicate_wide_rows(
            Inputs(spark, data_dir)["archive_landing"], ["source_file"]
        )
    )
    unique_plan, duplicates_plan = plan.split("HashAggregate", 1)
    assert (
        "LeftAnti" in unique_plan
        and "hashpartitioning" not in unique_plan
        and "LeftSemi" in duplicates_plan
    )


def test_large_file_is_never_read_whole(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"large.csv": "x\n" + "1\n" * 500, "small.csv": "x\n1\n"}
    )
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "100"}):
        assert (
            read_csv_files(
                FileSet(spark, input_dir, whole_file_bytes=100)
            ).records.count()
            == 501
        )


def test_small_batch_join_does_not_shuffle_large_table(spark):
    stored_df = spark.range(3_000_000)
    batch_df = create_df(spark, {"id": "bigint"}, [(-1,), (7,)])
    new_df = anti_join_stored(batch_df, stored_df, ["id"])
    joined_df = join_stored_rows(batch_df, stored_df, ["id"])
    for df in (new_df, joined_df):
        assert re.search(
            r"BroadcastHashJoin .*LeftSemi.*\n.*Range", get_physical_plan(df)
        )
    assert collect_tuples(new_df) == [(-1,)]
    assert collect_tuples(joined_df, "id", isnull("stored")) == [(-1, True), (7, False)]


def test_index_searches_push_down_terms_and_prune_list_partitions(spark, warehouse):
    schema = {"emb_id": "bigint", "text": "string", "embedding": "array<float>"}
    corpus_df = create_df(
        spark, schema, [(1, "dark lamp", [1.0, 0.0]), (2, "pipe", [0.0, 1.0])]
    )
    query_df = corpus_df.filter("emb_id = 1").toDF(
        "query_id", "query_text", "embedding"
    )
    inverted_index = WordIndex(warehouse)
    vector_index = VectorIndex(warehouse, 2)
    with warehouse.run() as run:
        inverted_index.add(run, corpus_df)
        vector_index.add(run, corpus_df)
    assert "In(term, [dark,lamp])" in get_physical_plan(inverted_index.search(query_df))
    nearest_df = vector_index.search(query_df, probes=1, min_vectors=1)
    assert re.search(
        r"PartitionFilters: \[[^\]]*list_id", get_physical_plan(nearest_df)
    )

    # Corrupt the other list's files so that the search fails unless that partition is pruned.
    [(other_list_id,)] = collect_tuples(
        vector_index.lists.read().filter("emb_id = 2"), "list_id"
    )
    for file in Path(vector_index.lists.path).glob(
        f"*/list_id={other_list_id}/*.parquet"
    ):
        file.write_bytes(b"damaged")
    assert collect_tuples(
        vector_index.search(query_df, probes=1, min_vectors=1), "emb_id"
    ) == [(1,)]


def test_inverted_index_files_are_range_partitioned_by_term(spark, warehouse):
    corpus_df = spark.range(0, 2000, 1, 4).selectExpr(
        "id AS emb_id", "'common w' || id % 500 AS text"
    )
    inverted_index = WordIndex(warehouse)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        with warehouse.run() as run:
            inverted_index.add(run, corpus_df)
    files = Path(inverted_index.postings.path).glob("*/*.parquet")
    term_ranges = [
        pq.read_metadata(file).row_group(0).column(0).statistics for file in files
    ]
    files_per_term = {
        term: sum(r.min <= term <= r.max for r in term_ranges)
        for term in ("common", "w250")
    }
    assert (
        len(term_ranges) == 8
        and files_per_term["common"] >= 3
        and 1 <= files_per_term["w250"] <= 2
    )
