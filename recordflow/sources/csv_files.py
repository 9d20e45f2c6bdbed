"""CSV reader that parses each file against its own header.

Spark's CSV reader applies one file's columns to all files, cannot distinguish records with too few
fields from those with too many, and reads each file in a single task in multiline mode. This
module parses records with Spark's regex functions instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    isnull,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from recordflow.execution import with_columns_no_pushdown, materialize
from recordflow.functions.hashes import fingerprint_layout, flat_fingerprint
from recordflow.functions.json_fields import to_compact_json
from recordflow.operators.grouping import look_up, with_running_totals
from recordflow.sources.files import MAX_WHOLE_FILE_BYTES, FileSet
from recordflow.sources.parsed import ParsedFiles
from recordflow.sources.pieces import (
    OVERSIZED_RECORD_ERROR,
    concat_fragments,
    with_quote_state,
)

CSV_FILE_PATTERN = r"(?i)[^/]*\.csv"

# A quote opens a quoted field only at the start of a field. Anywhere else it is a literal.
_QUOTED_BODY_PATTERN = r'(?:[^"]+|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_BODY_PATTERN}"?)?+(?:[^,\r\n]+|\r(?!\n|\z))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)\r?(?:\n|\z)"
_UNCLOSED_QUOTE_PATTERN = (
    rf'^(?:(?:"{_QUOTED_BODY_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_BODY_PATTERN}\z'
)


def scan_csv(files: FileSet) -> DataFrame:
    """Return every record as ``(source_file, row_number, values)``. The header is row 0.

    Each row also includes file-level metadata: the ``header``, its fingerprint (``layout``), the
    record count (``records``) and the validation error, if any (``problem``).
    """
    scan_df = _scan_small_files(files.small_texts())
    return (
        scan_df.unionByName(_scan_large_files(files))
        if files.has_large_files()
        else scan_df
    )


def read_csv_files(files: FileSet, *, counts_only: bool = False) -> ParsedFiles:
    """Validate each file and serialise the records of valid files as JSON with a row hash."""
    is_header = col("row_number") == 0
    row_filter = is_header if counts_only else is_header | isnull("problem")
    padded_values = expr(
        "concat(values, array_repeat('', size(header) - size(values)))"
    )
    record_columns = {
        "data": to_compact_json(map_from_arrays("header", "values")),
        "row_hash": flat_fingerprint(col("layout"), col("values")),
    }
    parsed_df = materialize(
        scan_csv(files)
        .filter(row_filter)
        .withColumn("values", padded_values)
        .withColumns(
            {name: when(~is_header, column) for name, column in record_columns.items()}
        )
        .drop("header", "layout", "values")
    )
    headers_df = parsed_df.filter(is_header)
    report_df = (
        files.listing().toDF("source_file").join(headers_df, "source_file", "left")
    )
    record_count = when(isnull("problem"), zeroifnull("records")).alias("record_count")
    return ParsedFiles(
        report=report_df.select("source_file", record_count, "problem"),
        records=parsed_df.filter(~is_header).select(
            "source_file", "row_number", *record_columns
        ),
    )


def detect_header_drift(files: FileSet, expected_columns: Sequence[str]) -> DataFrame:
    """Report how each file's header differs from the expected columns.

    Name lists are comma-separated. A header field with an unclosed quote is ignored.
    """
    header = coalesce("header", array())
    expected = lit(list(expected_columns))
    header_lower = transform(header, lambda name: lower(name))
    expected_lower = lit([name.lower() for name in expected_columns])
    missing = F.filter(
        expected, lambda name: ~array_contains(header_lower, lower(name))
    )
    extra = F.filter(header, lambda name: ~array_contains(expected_lower, lower(name)))
    return (
        files.listing()
        .join(_read_headers(files), "name", "left")
        .select(
            col("name").alias("source_file"),
            array_join(missing, ",").alias("missing_names"),
            array_join(array_except(expected, concat(header, missing)), ",").alias(
                "miscased_names"
            ),
            array_join(extra, ",").alias("extra_names"),
            (
                array_intersect(header, expected) != array_intersect(expected, header)
            ).alias("reordered"),
            (size(array_distinct(header)) < size(header)).alias("repeated"),
        )
    )


def _scan_small_files(texts_df: DataFrame) -> DataFrame:
    """Parse small files. Each fits in one row, so header extraction and validation need no join."""
    raw_records = array_remove(regexp_extract_all("text", lit(_RECORD_PATTERN), 1), "")
    parsed_df = with_columns_no_pushdown(
        with_columns_no_pushdown(texts_df, {"text": raw_records}).filter(
            "size(text) > 0"
        ),
        {
            "text": transform("text", _split_fields),
            "unclosed": _has_unclosed_quote(element_at("text", -1)),
            "overlong": lit(False),
        },
    )
    max_field_count = array_max(transform("text", lambda values: size(values)))
    file_stats_df = parsed_df.withColumns(
        {
            "header": col("text")[0],
            "records": size("text") - 1,
            "widest": max_field_count,
        }
    )
    return (
        file_stats_df.select(*_file_metadata_columns(), "text")
        .selectExpr("* EXCEPT (text)", "posexplode(text) AS (row_number, values)")
        .withColumn("row_number", col("row_number").cast("bigint"))
    )


def _scan_large_files(files: FileSet) -> DataFrame:
    record = col("record")
    records_df = materialize(
        _assemble_records_from_lines(files.large_pieces("\n")).select(
            "name",
            col("position").alias("row_number"),
            _split_fields(record).alias("values"),
            _has_unclosed_quote(record).alias("unclosed"),
        )
    )
    file_stats_df = records_df.groupBy("name").agg(
        expr("flatten(collect_list(values) FILTER (WHERE row_number = 0)) AS header"),
        F.max("row_number").alias("records"),
        F.max(array_size("values")).alias("widest"),
        bool_or("unclosed").alias("unclosed"),
        bool_or(isnull("values")).alias("overlong"),
    )
    values_df = records_df.selectExpr("name AS source_file", "row_number", "values")
    file_metadata_df = materialize(file_stats_df.select(*_file_metadata_columns()))
    return look_up(values_df, file_metadata_df, ["source_file"], "row_number")


def _file_metadata_columns() -> list[Column]:
    validation_error = (
        when(col("overlong"), OVERSIZED_RECORD_ERROR)
        .when(col("unclosed"), "unclosed quote")
        .when(size(array_distinct("header")) < size("header"), "repeated header name")
        .when(col("widest") > size("header"), "record longer than the header")
    )
    return [
        col("name").alias("source_file"),
        col("header"),
        fingerprint_layout("header").alias("layout"),
        col("records").cast("bigint"),
        validation_error.alias("problem"),
    ]


def _read_headers(files: FileSet) -> DataFrame:
    """Return ``(name, header)`` for each file that has a header."""
    first_record = regexp_extract("text", rf"^(?:\r?\n)*+{_RECORD_PATTERN}", 1).alias(
        "record"
    )
    headers_df = files.small_texts().select("name", first_record).filter("record != ''")
    if files.has_large_files():
        headers_df = headers_df.union(_read_large_file_headers(files))
    record = col("record")
    num_complete = size(_split_fields(record)) - _has_unclosed_quote(record).cast("int")
    return headers_df.select(
        "name", F.slice(_split_fields(record), 1, num_complete).alias("header")
    )


def _read_large_file_headers(files: FileSet) -> DataFrame:
    """Read each file's first split, then expand the byte range until all headers are complete."""
    end_offset = 1
    while True:
        records_df = _assemble_records_from_lines(files.large_pieces("\n", end_offset))
        headers_df = materialize(
            records_df.filter("position = 0").select("name", "record")
        )
        complete_headers_df = headers_df.filter(~_has_unclosed_quote(col("record")))
        partially_read_df = files.large_files().filter(col("size") > end_offset)
        if partially_read_df.join(complete_headers_df, "name", "left_anti").isEmpty():
            return headers_df
        end_offset = max(16 * end_offset, MAX_WHOLE_FILE_BYTES)


def _has_unclosed_quote(text: Column) -> Column:
    return text.contains('"') & text.rlike(_UNCLOSED_QUOTE_PATTERN)


def _split_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        quoted_pattern = rf'(?s)^"({_QUOTED_BODY_PATTERN})"?(.*)'
        unescaped = replace(
            regexp_extract(field, quoted_pattern, 1), lit('""'), lit('"')
        )
        unquoted = concat(unescaped, regexp_extract(field, quoted_pattern, 2))
        return when(field.startswith('"'), unquoted).otherwise(field)

    field_pattern = lit(rf',((?:"{_QUOTED_BODY_PATTERN}"?)?+[^,]*+)')
    fields = transform(
        regexp_extract_all(concat(lit(","), record), field_pattern), unquote
    )
    return when(record.contains('"'), fields).otherwise(split(record, ","))


def _assemble_records_from_lines(lines_df: DataFrame) -> DataFrame:
    """Reassemble the lines of large files into ``(name, position, record)`` rows."""
    line = col("piece")
    lines_df = with_quote_state(
        lines_df, _has_unclosed_quote(line), _has_unclosed_quote(concat(lit('"'), line))
    )
    lines_df = lines_df.filter(col("starts_quoted") | ~line.isin("", "\r"))
    lines_df = lines_df.withColumn("position", expr("int(NOT starts_quoted)"))
    lines_df = materialize(
        with_running_totals(lines_df, "name", "split", "seq", sums=["position"])
    )

    # An unclosed quote extends to the end of the file, so drop the lines after the one it opens on.
    record_key = ["name", "position"]
    line_order = struct("split", "seq")
    fragments_df = lines_df.filter("starts_quoted OR ends_quoted")
    is_inside_quotes = col("starts_quoted") & line.rlike(rf"^{_QUOTED_BODY_PATTERN}\z")
    record_ends_df = materialize(
        fragments_df.filter(~is_inside_quotes)
        .groupBy(*record_key)
        .agg(F.max(line_order).alias("end"))
    )
    multiline_df = concat_fragments(
        look_up(fragments_df, record_ends_df, record_key, "split").filter(
            line_order <= col("end")
        ),
        "\n",
    )
    single_line_df = lines_df.filter("NOT starts_quoted AND NOT ends_quoted")
    return multiline_df.union(
        single_line_df.select("name", "position", "piece")
    ).select(
        "name",
        (col("position") - 1).alias("position"),
        regexp_replace("record", r"\r\z", "").alias("record"),
    )
