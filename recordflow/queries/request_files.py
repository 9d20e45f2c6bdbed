"""End-to-end queries that load service-request JSON dumps for deduplication and search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, isnotnull, lit, zeroifnull

from recordflow.execution import materialize
from recordflow.operators.encoders import hashing_encoder
from recordflow.operators.grouping import look_up
from recordflow.operators.numbering import number_rows
from recordflow.operators.requests import search_text
from recordflow.operators.staging import with_core_key
from recordflow.paths import new_scratch_folder
from recordflow.plans import corpus, layers, search
from recordflow.plans.refresh import refresh_requests
from recordflow.plans.warehouse import Warehouse
from recordflow.plans.word_index import WordIndex
from recordflow.queries.duplicates import NEAR_DUPLICATE_RULE
from recordflow.registry import REQUESTS
from recordflow.schemas import EMBEDDING_DIMENSION
from recordflow.sources.file_archive import unpack_files
from recordflow.sources.inputs import Inputs
from recordflow.sources.json_files import JSON_FILE_PATTERN

_SOURCE_POSITION_COLUMNS = ["source_file", "row_number"]


def requests_files_to_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and embed the request dumps, and assign a duplicate tier to each fact.

    ``request_no`` numbers facts from 1 by source file and row; ``duplicate_of`` references it.
    """
    warehouse = _build_embedded_warehouse(Inputs(spark, data_dir))
    with warehouse.run() as run:
        corpus.mark_duplicates(
            run, corpus.search_table(warehouse).read(), NEAR_DUPLICATE_RULE
        )
    facts = warehouse.core(REQUESTS).read()
    marked_facts = materialize(
        corpus.with_duplicate_marks(warehouse, facts).join(
            _assign_request_numbers(warehouse), _SOURCE_POSITION_COLUMNS
        )
    )
    originals = marked_facts.selectExpr(
        "emb_id AS original", "request_no AS duplicate_of"
    ).dropna()
    return look_up(marked_facts, originals, ["original"], "request_no").select(
        *_SOURCE_POSITION_COLUMNS,
        *("request_no", "service_request_id", "address", "opened_date", "text"),
        *("encoder", "embedding", "tier", "duplicate_of"),
    )


def requests_files_to_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, embed and index the request dumps, then run the search queries against the indexes."""
    inputs = Inputs(spark, data_dir)
    encoder = hashing_encoder(EMBEDDING_DIMENSION)
    warehouse = _build_embedded_warehouse(inputs)
    with warehouse.run() as run:
        search.update_indexes(run, encoder)
    hits = search.search(warehouse, inputs["search_queries"], encoder)
    return hits.join(
        _assign_request_numbers(warehouse), _SOURCE_POSITION_COLUMNS
    ).select(
        *("query_id", "request_no", "text", "embedding", "query_embedding"),
        *("bm25", "cos", "score", "hit_rank"),
    )


def requests_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a warehouse with three batches of dumps and report each fact's load and index status.

    The last file to arrive forms the third batch. The rest alternate between the first two
    batches in arrival order.
    """
    inputs = Inputs(spark, data_dir)
    encoder = hashing_encoder(EMBEDDING_DIMENSION)
    warehouse = Warehouse.fresh(spark, "refresh")
    drop_folder = new_scratch_folder(spark, "drop")
    files = inputs.files_in(REQUESTS.raw_dir)
    run_timestamps = []
    for batch in _split_into_deliveries(files):
        unpack_files(files.join(batch, "file_path", "left_semi"), drop_folder)
        with warehouse.run() as run:
            refresh_requests(run, drop_folder, encoder)
        run_timestamps.append(run.at)

    staged = with_core_key(warehouse.staging(REQUESTS).read(), REQUESTS)
    version_counts = staged.groupBy(*REQUESTS.core_key).agg(
        count("*").alias("versions")
    )
    token_counts = (
        WordIndex(warehouse)
        .postings.read()
        .groupBy("emb_id")
        .agg(F.sum("tf").alias("tokens"))
    )
    embedded = (
        corpus.search_table(warehouse).read().join(token_counts, "emb_id", "left")
    )
    return (
        warehouse.core(REQUESTS)
        .read()
        .join(version_counts, list(REQUESTS.core_key))
        .join(
            embedded.select(*_SOURCE_POSITION_COLUMNS, "emb_id", "tokens"),
            _SOURCE_POSITION_COLUMNS,
            "left",
        )
        .select(
            *_SOURCE_POSITION_COLUMNS,
            array_position(lit(run_timestamps), col("landed_at"))
            .cast("int")
            .alias("delivery"),
            "service_request_id",
            search_text().alias("text"),
            "versions",
            isnotnull("emb_id").alias("embedded"),
            zeroifnull("tokens").alias("indexed_tokens"),
            "emb_id",
        )
    )


def _split_into_deliveries(files: DataFrame) -> list[DataFrame]:
    json_files = files.filter(
        col("file_path").rlike(rf"^{REQUESTS.raw_dir}/{JSON_FILE_PATTERN}\z")
    )
    sort_columns = ["modified_at", "file_path"]
    numbered, file_count = number_rows(
        json_files.select(*sort_columns), [col(name) for name in sort_columns]
    )
    batch_expr = f"if(number = {file_count - 1}, 2, number % 2) AS delivery"
    numbered = materialize(numbered.selectExpr("row.file_path", batch_expr))
    return [numbered.filter(col("delivery") == batch_id) for batch_id in range(3)]


def _build_embedded_warehouse(inputs: Inputs) -> Warehouse:
    warehouse = Warehouse.fresh(inputs.spark, "request-files")
    drop_folder = inputs.drop_folder(REQUESTS.raw_dir)
    layers.load_dataset(warehouse, REQUESTS.name, drop_folder, dry_run=False)
    with warehouse.run() as run:
        facts = warehouse.core(REQUESTS).read()
        corpus.embed_requests(run, facts, hashing_encoder(EMBEDDING_DIMENSION))
    return warehouse


def _assign_request_numbers(warehouse: Warehouse) -> DataFrame:
    source_positions = warehouse.core(REQUESTS).read().select(*_SOURCE_POSITION_COLUMNS)
    numbered, _ = number_rows(
        source_positions, [col(name) for name in _SOURCE_POSITION_COLUMNS]
    )
    return numbered.selectExpr("row.*", "number + 1 AS request_no")
