"""Checksum source documents and check whether the findings that cite them are verifiable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, octet_length, sha2, when

from recordflow.operators.grouping import look_up


def hash_documents(documents: DataFrame) -> DataFrame:
    """Return ``(doc_path, byte_length, sha256, content)`` for each ``(name, content)`` row."""
    return documents.select(
        col("name").alias("doc_path"),
        octet_length("content").cast("bigint").alias("byte_length"),
        sha2("content", 256).alias("sha256"),
        "content",
    )


def compare_manifests(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Label each path in either manifest as ``new``, ``missing``, ``unchanged`` or ``changed``."""
    previous_hashes = previous.selectExpr("doc_path", "sha256 AS previous_sha256")
    status = (
        when(isnull("previous_sha256"), "new")
        .when(isnull("sha256"), "missing")
        .when(col("sha256") == col("previous_sha256"), "unchanged")
        .otherwise("changed")
    )
    return current.join(previous_hashes, "doc_path", "full").select(
        "doc_path", status.alias("status"), "byte_length", "sha256", "previous_sha256"
    )


def with_source_verification(
    findings: DataFrame, manifest_diff: DataFrame, row_id: str
) -> DataFrame:
    """Add each ``source_file``'s status and last known hash, and whether it is ``verifiable``."""
    documents = manifest_diff.selectExpr(
        "doc_path AS source_file",
        "status AS doc_status",
        "coalesce(sha256, previous_sha256) AS sha256",
    )
    with_status = look_up(findings, documents, ["source_file"], row_id).fillna(
        {"doc_status": "unknown"}
    )
    return with_status.withColumn(
        "verifiable", col("doc_status").isin("unchanged", "new")
    )
