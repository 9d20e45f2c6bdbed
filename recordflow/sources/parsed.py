"""The result type that file readers return to the landing job."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame


class ParsedFiles(NamedTuple):
    """The result of parsing a set of files.

    Attributes:
        report: ``(source_file, record_count, problem)`` per file. A file with a problem yields no
            records and has a null count.
        records: ``(source_file, row_number, data, row_hash)`` per record. Incomplete when the
            reader is called with ``counts_only``.
        rejects: ``(source_file, row_number, data, reasons)`` per invalid record in an otherwise
            valid file, for formats that support record-level rejects.
    """

    report: DataFrame
    records: DataFrame
    rejects: DataFrame | None = None
