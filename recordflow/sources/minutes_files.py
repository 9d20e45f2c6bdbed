"""Read plain-text meeting minutes as one record per agenda item."""

from __future__ import annotations

from pyspark.sql.functions import col, concat, lit, struct

from recordflow.execution import materialize
from recordflow.functions.json_fields import to_compact_json
from recordflow.operators import minutes
from recordflow.operators.evidence import hash_documents
from recordflow.operators.grouping import look_up
from recordflow.operators.landing import with_fingerprints
from recordflow.sources.files import FileSet
from recordflow.sources.parsed import ParsedFiles

_ITEM_FIELDS = (
    "file_no",
    "meeting_date",
    "committee",
    "title",
    "action_taken",
    "line_no",
)


def read_minutes_files(files: FileSet, folder_name: str) -> ParsedFiles:
    """Parse each agenda item into a JSON record with its document's ``file_path`` and ``sha256``.

    ``file_path`` is prefixed with ``folder_name``, and ``row_number`` is the item's line number.
    Documents are never rejected.
    """
    hashes = materialize(hash_documents(files.contents()).select("doc_path", "sha256"))
    items = minutes.build_agenda_items(minutes.parse_item_lines(files.lines()))
    file_path = concat(lit(f"{folder_name}/"), "doc_path").alias("file_path")
    records = look_up(items, hashes, ["doc_path"], "line_no").select(
        col("doc_path").alias("source_file"),
        col("line_no").alias("row_number"),
        to_compact_json(struct(*_ITEM_FIELDS, file_path, "sha256")).alias("data"),
    )
    records = materialize(with_fingerprints(records).drop("normalized"))
    counts = records.groupBy("source_file").count()
    report = files.listing().toDF("source_file").join(counts, "source_file", "left")
    columns = (
        "source_file",
        "zeroifnull(count) AS record_count",
        "string(NULL) AS problem",
    )
    return ParsedFiles(report.selectExpr(*columns), records)
