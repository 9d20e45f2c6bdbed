"""Command-line interface to load, validate, publish and search a warehouse, or run named queries."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recordflow.execution import create_literal_df, materialize_and_count
from recordflow.operators.encoders import hashing_encoder
from recordflow.operators.evictions import REPORT_VIEW, select_report_columns
from recordflow.operators.hybrid_search import Blend
from recordflow.operators.near_duplicates import NearRule
from recordflow.operators.quality import DataQualityError
from recordflow.operators.search_filters import FILTERS
from recordflow.plans import corpus, layers
from recordflow.plans import search as indexed_search
from recordflow.plans.cases import CaseIndex
from recordflow.plans.dimensions import seed_dimensions
from recordflow.plans.evidence import MerkleProofStore
from recordflow.plans.key_index import DEFAULT_BUCKETS, KeyIndex
from recordflow.plans.refresh import compact_indexes, refresh_requests
from recordflow.plans.sql_views import register_views
from recordflow.plans.vector_index import VectorIndex
from recordflow.plans.warehouse import Warehouse
from recordflow.queries import (
    accountability,
    archives,
    dimensions,
    duplicates,
    evictions,
    evidence,
    files,
    request_files,
    search,
)
from recordflow.registry import DatasetSpec, Registry, UnknownDataset
from recordflow.schemas import EMBEDDING_DIMENSION, EVICTION_REPORT, SEARCH_QUERIES
from recordflow.session import build_session
from recordflow.sources.files import FileSet
from recordflow.streaming.facts import load_new_records
from recordflow.streaming.landing import land_new_files

_QUERY_MODULES = (
    files,
    evictions,
    archives,
    dimensions,
    duplicates,
    search,
    request_files,
    accountability,
    evidence,
)
_MAX_DISPLAY_ROWS = 100


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("recordflow").setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except (DataQualityError, UnknownDataset) as error:
        print(f"error: {error.args[0]}", file=sys.stderr)
        return 1


def _seed(options: argparse.Namespace) -> None:
    """Insert any missing seed rows for districts and supervisors."""
    with _warehouse(options).run() as run:
        seed_dimensions(run)


def _land(options: argparse.Namespace) -> int:
    """Count the records in a dataset's files and, with --write, load them into landing."""
    warehouse = _warehouse(options)
    spec = _spec(options)
    with warehouse.run() as run:
        dataset_files = layers.get_dataset_files(
            warehouse.spark, spec, options.drop_folder
        )
        return _show_file_report(
            layers.land_files(run, spec, dataset_files, dry_run=not options.write)
        )


def _stage(options: argparse.Namespace) -> None:
    """Parse landed records into typed columns and write each new version to staging."""
    with _warehouse(options).run() as run:
        layers.load_staging(run, _spec(options), strict=options.strict)


def _core(options: argparse.Namespace) -> None:
    """Update the dataset's fact table."""
    with _warehouse(options).run() as run:
        layers.update_core(run, _spec(options), strict=options.strict)


def _check(options: argparse.Namespace) -> int:
    """Check staging for null keys and unknown dimension members."""
    with _warehouse(options).run() as run:
        return 0 if layers.check_staging(run, _spec(options)) else 1


def _load(options: argparse.Namespace) -> int:
    """Seed, land, stage, load core and validate in one run. Dry run unless --write is set."""
    report_df = layers.load_dataset(
        _warehouse(options),
        options.dataset,
        options.drop_folder,
        dry_run=not options.write,
        seed=True,
        strict=options.strict,
        registry=Registry(options.registry),
    )
    return _show_file_report(report_df)


def _catch_up(options: argparse.Namespace) -> None:
    """Seed the dimensions, then load files added since the last catch-up through to core."""
    warehouse = _warehouse(options)
    spec = _spec(options)
    _seed(options)
    land_new_files(warehouse, spec, options.drop_folder)
    load_new_records(warehouse, spec)


def _refresh(options: argparse.Namespace) -> None:
    """Ingest new service request dumps and update the search indexes."""
    spec = Registry(options.registry)["requests"]
    encoder = hashing_encoder(options.dimension)
    with _warehouse(options).run() as run:
        refresh_requests(run, options.drop_folder, encoder, spec, options.buckets)


def _index_keys(options: argparse.Namespace) -> None:
    """Compact a dataset's keys into one file per bucket so later loads avoid a full key scan."""
    warehouse = _warehouse(options)
    spec = _spec(options)
    for table in (warehouse.staging(spec), warehouse.core(spec)):
        existing_index = KeyIndex.of(table)
        KeyIndex(
            table, max(options.buckets, existing_index.buckets if existing_index else 0)
        ).compact()


def _publish(options: argparse.Namespace) -> None:
    """Overwrite the published CSV export of the eviction report. No-op without --write."""
    warehouse = _warehouse(options)
    publication = warehouse.publication(REPORT_VIEW, EVICTION_REPORT)
    report_df = select_report_columns(
        warehouse.core(Registry(options.registry)["evictions"]).read()
    )
    row_count = publication.publish(report_df, REPORT_VIEW, enabled=options.write)
    print(
        "Nothing published."
        if row_count is None
        else f"{row_count} rows in {publication.current_folder()}"
    )


def _embed(options: argparse.Namespace) -> None:
    """Embed service requests with new texts and add them to the search table."""
    warehouse = _warehouse(options)
    with warehouse.run() as run:
        facts_df = warehouse.core(Registry(options.registry)["requests"]).read()
        corpus.embed_requests(run, facts_df, hashing_encoder(options.dimension))


def _dedup(options: argparse.Namespace) -> None:
    """Flag near-duplicates and malformed ids in the search table. No rows are deleted."""
    warehouse = _warehouse(options)
    with warehouse.run() as run:
        search_df = corpus.search_table(warehouse).read()
        flagged_df = corpus.mark_duplicates(run, search_df, NearRule(options.dimension))
        if options.withdraw:
            indexed_search.withdraw(
                run, flagged_df.filter("tier != 'kept'"), options.dimension
            )


def _index(options: argparse.Namespace) -> None:
    """Index new rows of the search table and split oversized vector lists."""
    with _warehouse(options).run() as run:
        indexed_search.update_indexes(
            run, hashing_encoder(options.dimension), regrow=True
        )


def _merge_lists(options: argparse.Namespace) -> None:
    """Merge vector lists left undersized by withdrawals into neighbouring lists."""
    warehouse = _warehouse(options)
    with warehouse.run() as run:
        index = VectorIndex(warehouse, options.dimension)
        print(f"{index.merge_short_lists(run, options.min_list_size)} lists closed.")


def _reorganise(options: argparse.Namespace) -> None:
    """Split oversized lists in the vector index and compact the other indexes."""
    warehouse = _warehouse(options)
    with warehouse.run() as run:
        VectorIndex(warehouse, options.dimension).reorganise(run, options.max_list_size)
        compact_indexes(run, Registry(options.registry)["requests"])


def _search(options: argparse.Namespace) -> None:
    """Run a hybrid keyword and vector search over the indexed service requests."""
    warehouse = _warehouse(options)
    filters = {name: getattr(options, name) for name in FILTERS}
    query_row = {"query_id": 1, "query_text": options.text} | filters
    hits_df = indexed_search.search(
        warehouse,
        create_literal_df(warehouse.spark, [query_row], SEARCH_QUERIES),
        hashing_encoder(options.dimension),
        Blend(k=options.top),
        options.probes,
        options.bm25,
        filtered=any(value is not None for value in filters.values()),
        any_word=options.any_word,
    )
    display_df = hits_df.select(
        "hit_rank", "emb_id", "case_id", "bm25", "cos", "score", "text"
    )
    display_df.orderBy("hit_rank").show(options.top, truncate=80)


def _cases(options: argparse.Namespace) -> None:
    """Show the version history of cases by case id or, with --hits, by search hit id."""
    warehouse = _warehouse(options)
    ids_df = create_literal_df(
        warehouse.spark, [{"id": raw_id} for raw_id in options.ids], {"id": "string"}
    )
    ids_df = ids_df.selectExpr(
        "try_cast(id AS bigint) emb_id" if options.hits else "id case_id"
    )
    index = CaseIndex(warehouse, Registry(options.registry)["requests"])
    _write_or_show(
        index.history(ids_df).orderBy("case_id", "version_no"), options.output
    )


def _seal(options: argparse.Namespace) -> None:
    """Seal a folder of source documents as a named snapshot and print its Merkle root."""
    warehouse = _warehouse(options)
    with warehouse.run() as run:
        documents_df = FileSet(warehouse.spark, options.folder).contents()
        print(
            MerkleProofStore(warehouse).seal(run, options.snapshot, documents_df)
            or "No documents."
        )


def _verify(options: argparse.Namespace) -> int:
    """List the documents in a folder that fail verification against a sealed snapshot."""
    warehouse = _warehouse(options)
    documents_df = FileSet(warehouse.spark, options.folder).contents()
    failed_df = (
        MerkleProofStore(warehouse)
        .verify(options.snapshot, documents_df)
        .filter("NOT verified")
    )
    failed_df, failed_count = materialize_and_count(failed_df)
    _write_or_show(failed_df.orderBy("doc_path"), options.output)
    return 1 if failed_count else 0


def _prove_absent(options: argparse.Namespace) -> int:
    """Prove that the given paths are absent from a sealed snapshot. Fails if any is present."""
    warehouse = _warehouse(options)
    path_rows = [{"doc_path": path} for path in set(options.paths)]
    paths_df = create_literal_df(warehouse.spark, path_rows, {"doc_path": "string"})
    proofs_df = MerkleProofStore(warehouse).prove_absent(options.snapshot, paths_df)
    proofs_df, verified_count = materialize_and_count(proofs_df, col("verified"))
    _write_or_show(proofs_df.orderBy("doc_path"), options.output)
    return 0 if verified_count == len(path_rows) else 1


def _sql(options: argparse.Namespace) -> None:
    """Run a SQL statement against the warehouse. Use SHOW VIEWS to list its tables."""
    warehouse = _warehouse(options)
    register_views(warehouse, Registry(options.registry))
    _write_or_show(warehouse.spark.sql(options.statement), options.output)


def _query(options: argparse.Namespace) -> None:
    """Run a named query against a folder of input tables."""
    query = get_named_queries()[options.name]
    _write_or_show(
        query(build_session(options.master), options.data_dir), options.output
    )


def _list(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, function in get_named_queries().items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def _warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(options.master), options.warehouse)


def _spec(options: argparse.Namespace) -> DatasetSpec:
    return Registry(options.registry)[options.dataset]


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=80)


def _show_file_report(report_df: DataFrame) -> int:
    """Show the file report with failures first. Return 1 if any file failed, otherwise 0."""
    display_df = report_df.select("source_file", "record_count", "status", "problem")
    display_df.orderBy("status", "source_file").show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0 if report_df.filter("status = 'failed'").isEmpty() else 1


def _build_parser() -> argparse.ArgumentParser:
    argument_specs = {
        "warehouse": {"help": "the warehouse's root folder"},
        "dataset": {"help": "a dataset of the registry, such as evictions"},
        "drop_folder": {"help": "the folder that holds each dataset's folder of files"},
        "statement": {"help": "a Spark SQL statement"},
        "text": {"help": "the words to search for"},
        "ids": {"nargs": "+", "help": "request ids"},
        "snapshot": {"help": "the snapshot's name, of letters, digits, _ and -"},
        "paths": {"nargs": "+", "help": "paths of documents within the snapshot"},
        "folder": {"help": "a folder of source documents"},
        "name": {
            "choices": list(get_named_queries()),
            "metavar": "name",
            "help": "see the list command",
        },
        "data_dir": {"help": "the folder of input tables"},
        "--write": {"action": "store_true", "help": "really write"},
        "--strict": {
            "action": "store_true",
            "help": "fail on a bad record instead of quarantining it",
        },
        "--dimension": {
            "type": int,
            "default": EMBEDDING_DIMENSION,
            "help": "numbers per vector",
        },
        "--top": {"type": int, "default": Blend.k, "help": "number of hits"},
        "--probes": {"type": int, "help": "number of vector lists to search"},
        "--bm25": {
            "action": "store_true",
            "help": "rank keywords by BM25, not by closeness",
        },
        "--any-word": {
            "action": "store_true",
            "help": "rank by BM25, and let words be missing",
        },
        "--district": {"type": int, "help": "only requests in this district"},
        "--category": {"help": "only requests of exactly this category"},
        "--date-from": {
            "type": date.fromisoformat,
            "help": "only requests opened from this day",
        },
        "--date-to": {
            "type": date.fromisoformat,
            "help": "only requests opened up to this day",
        },
        "--buckets": {
            "type": int,
            "default": DEFAULT_BUCKETS,
            "help": "buckets per key index",
        },
        "--max-list-size": {"type": int, "help": "most distinct vectors in one list"},
        "--min-list-size": {"type": int, "help": "fewest vectors in one list"},
        "--withdraw": {
            "action": "store_true",
            "help": "also take the duplicates out of searches",
        },
        "--hits": {"action": "store_true", "help": "the ids are those of search hits"},
        "--output": {"help": "a new folder for the whole result, as Parquet"},
    }
    ranking_flags = ["--top", "--probes", "--bm25", "--any-word"]
    filter_flags = ["--district", "--category", "--date-from", "--date-to"]
    commands = {
        _seed: ["warehouse"],
        _land: ["warehouse", "dataset", "drop_folder", "--write"],
        _stage: ["warehouse", "dataset", "--strict"],
        _core: ["warehouse", "dataset", "--strict"],
        _check: ["warehouse", "dataset"],
        _load: ["warehouse", "dataset", "drop_folder", "--write", "--strict"],
        _catch_up: ["warehouse", "dataset", "drop_folder"],
        _refresh: ["warehouse", "drop_folder", "--dimension", "--buckets"],
        _index_keys: ["warehouse", "dataset", "--buckets"],
        _publish: ["warehouse", "--write"],
        _embed: ["warehouse", "--dimension"],
        _dedup: ["warehouse", "--dimension", "--withdraw"],
        _index: ["warehouse", "--dimension"],
        _merge_lists: ["warehouse", "--dimension", "--min-list-size"],
        _reorganise: ["warehouse", "--dimension", "--max-list-size"],
        _search: ["warehouse", "text", "--dimension", *ranking_flags, *filter_flags],
        _cases: ["warehouse", "ids", "--hits", "--output"],
        _seal: ["warehouse", "snapshot", "folder"],
        _verify: ["warehouse", "snapshot", "folder", "--output"],
        _prove_absent: ["warehouse", "snapshot", "paths", "--output"],
        _sql: ["warehouse", "statement", "--output"],
        _query: ["name", "data_dir", "--output"],
        _list: [],
    }
    parser = argparse.ArgumentParser(prog="recordflow", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--registry", help="a dataset registry file to use instead of the built-in one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, argument_names in commands.items():
        name = command.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in argument_names:
            subparser.add_argument(argument, **argument_specs[argument])
    return parser
