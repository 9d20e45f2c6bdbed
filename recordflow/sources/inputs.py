"""Read input tables from a folder, where each is stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recordflow import paths, schemas
from recordflow.execution import repartition_small_scan
from recordflow.sources.file_archive import unpack_files

INPUT_SCHEMAS = {
    "raw_files": schemas.RAW_FILES,
    "eviction_landing": schemas.LANDED_RECORDS,
    "eviction_facts": schemas.EVICTION_FACTS,
    "archive_landing": schemas.ARCHIVE_LANDING,
    "request_corpus": schemas.REQUEST_CORPUS,
    "search_queries": schemas.SEARCH_QUERIES,
    "districts": schemas.DISTRICTS,
    "supervisors": schemas.SUPERVISORS,
    "supervisor_terms": schemas.SUPERVISOR_TERMS,
    "vote_files": schemas.VOTE_FILES,
    "vote_records": schemas.VOTE_RECORDS,
    "campaign_positions": schemas.CAMPAIGN_POSITIONS,
    "flashpoint_rules": schemas.FLASHPOINT_RULES,
    "golden_cases": schemas.GOLDEN_CASES,
}


class Inputs(Mapping[str, DataFrame]):
    """Mapping of input table names to DataFrames, e.g. ``inputs["districts"]``.

    Tables that are expensive to parse have accessor methods that repartition them across all cores.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def __getitem__(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(schemas.to_ddl(INPUT_SCHEMAS[name]))
        return reader.parquet(f"{paths.escape_glob(self.folder)}/{name}.parquet")

    def __iter__(self) -> Iterator[str]:
        return iter(INPUT_SCHEMAS)

    def __len__(self) -> int:
        return len(INPUT_SCHEMAS)

    def eviction_landing(self) -> DataFrame:
        """Return the landed eviction records."""
        return repartition_small_scan(
            self["eviction_landing"], "source_file", "row_number"
        )

    def archive(self, dataset: str | None = None) -> DataFrame:
        """Return the landed JSON records, optionally filtered to one dataset."""
        archive_df = repartition_small_scan(
            self["archive_landing"], "source_file", "row_number"
        )
        return archive_df.filter(col("dataset") == dataset) if dataset else archive_df

    def corpus(self) -> DataFrame:
        """Return the search corpus of service requests."""
        return repartition_small_scan(self["request_corpus"], "emb_id")

    def vote_records(self) -> DataFrame:
        """Return the tabulated vote records."""
        return repartition_small_scan(self["vote_records"], *schemas.VOTE_RECORDS)

    def files_in(self, subfolder: str) -> DataFrame:
        """Return the ``raw_files`` rows at any depth under ``subfolder``."""
        return self["raw_files"].filter(col("file_path").startswith(f"{subfolder}/"))

    def drop_folder(self, subfolder: str) -> str:
        """Extract a subfolder of ``raw_files`` into a new drop folder and return its root path."""
        root = paths.new_scratch_folder(self.spark, "drop")
        unpack_files(self.files_in(subfolder), root)
        return root
