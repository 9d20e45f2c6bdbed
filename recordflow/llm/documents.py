"""Document readers and row-level helpers that preserve arbitrary extra columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    shiftrightunsigned,
    struct,
)

from recordflow import paths
from recordflow.operators.keys import with_nullable_fields
from recordflow.operators.numbering import row_hash
from recordflow.schemas import Schema, to_ddl

DOCUMENTS_SCHEMA: Schema = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
LABELS_SCHEMA: Schema = {"doc_id": "bigint", "toxic": "bigint"}
EMBEDDINGS_SCHEMA: Schema = {
    "vec_id": "bigint",
    "embedding": "array<float>",
    "label": "bigint",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return _read_table(spark, data_dir, "documents", DOCUMENTS_SCHEMA)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table, which has a 0/1 ``toxic`` label for a subset of documents."""
    return _read_table(spark, data_dir, "labels", LABELS_SCHEMA)


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``embeddings`` table, which has vectors and their class ``label``."""
    return _read_table(spark, data_dir, "embeddings", EMBEDDINGS_SCHEMA)


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: Schema
) -> DataFrame:
    path = f"{paths.escape_glob(str(data_dir))}/{name}.parquet"
    return spark.read.schema(to_ddl(schema)).parquet(path)


def null_to_empty(text: Column | str = "text") -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id`` as a bigint, ``text`` with nulls as ``''``, and any extra columns."""
    return docs.select(
        col("doc_id").cast("bigint"), null_to_empty().alias("text"), *extra_columns
    )


def storage_order_key(docs: DataFrame) -> Column:
    """Return a sort key that restores the original row order of a table written by Spark.

    Spark may read files in a different order than it wrote them. DataFrames that are not backed
    by files keep their current order.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return monotonically_increasing_id()
    part_number = regexp_extract(metadata["file_name"], r"^part-(\d+)", 1).try_cast(
        "bigint"
    )
    return struct(
        part_number, metadata["file_block_start"], monotonically_increasing_id()
    )


def unpack_row_struct(df: DataFrame, added_columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and add ``added_columns``, overwriting fields of the same name.

    Operators nest their input in this struct to avoid name collisions with their own columns.
    """
    row = col("row")
    for name, column in added_columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def select_one_row_per_key(
    docs: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Return one full row of ``docs`` for each key in the single-column ``keys_df``.

    ``key`` should be a struct that includes the id. This makes the join null-safe on its fields
    and spreads duplicates across tasks.
    """
    keyed_df = with_nullable_fields(
        docs.select(key.alias("key"), struct("*").alias("row")), "key"
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(row_hash(col("row")))
    )
    return (
        keyed_df.join(keys_df.toDF("key"), "key", "left_semi")
        .withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
    )


def balanced_sample(
    df: DataFrame, group_col: str, group_sizes: Mapping, limit: int
) -> DataFrame:
    """Sample up to ``limit`` rows, roughly evenly across groups, using the hash column ``draw``.

    ``group_sizes`` maps each group to its row count and is expected to be small. Groups smaller
    than their quota are included in full.
    """
    size_map = create_map(
        *(lit(value) for entry in group_sizes.items() for value in entry)
    )
    rank = (
        shiftrightunsigned("draw", 11)
        / 2**53
        * (size_map[col(group_col)] if group_sizes else 0)
    )
    return df.filter(rank < limit / max(len(group_sizes), 1)).orderBy(rank).limit(limit)
