"""Read bulk JSON dumps: ``.jsonl`` files (one record per line) and ``.json`` files (one array)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    btrim,
    col,
    concat,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    when,
    zeroifnull,
)

from recordflow.execution import with_columns_no_pushdown, materialize, observe_metrics
from recordflow.functions.hashes import record_fingerprint
from recordflow.functions.json_canonical import JSON_WHITESPACE, normalized_json
from recordflow.functions.json_fields import STRING_BODY_PATTERN
from recordflow.operators.grouping import look_up, with_running_totals
from recordflow.sources.files import FileSet
from recordflow.sources.parsed import ParsedFiles
from recordflow.sources.pieces import (
    OVERSIZED_RECORD_ERROR,
    concat_fragments,
    with_quote_state,
)

JSON_FILE_PATTERN = r"[^/]*\.jsonl?"

_INVALID_ARRAY_ERROR = "not a valid JSON array"
# A small array is split by regex within a single row, unless its elements nest deeper than this.
_ROW_DEPTH = 8


def read_json_files(
    files: FileSet, *, counts_only: bool = False, arrays: bool = True
) -> ParsedFiles:
    """Read and fingerprint the JSON objects in the files, preserving their original text.

    Non-object records are rejected but keep their row numbers. A ``.json`` file that is not a
    single valid array yields no records. If ``arrays`` is false, every file is read line by line.
    """
    lines = (files.ending_in(".jsonl") if arrays else files).lines(skip_blank=True)
    raw_df = lines.selectExpr(
        "name", "line_no AS row_number", "line AS data", "false AS in_array"
    )
    if arrays:
        raw_df = _union_by_name(
            raw_df, _extract_array_elements(files.ending_in(".json"))
        )
    records, metrics = _validate_json_records(raw_df, counts_only)
    if metrics["uncut"]:
        fragments = records.filter("uncut IS NOT NULL").selectExpr(
            "source_file AS name",
            "octet_length(uncut) AS size",
            "0 AS split",
            "posexplode(split(uncut, ',')) AS (seq, piece)",
        )
        records = records.union(
            _validate_json_records(_reassemble_elements(fragments), counts_only)[0]
        )
    records = records.drop("uncut")
    parsed_df = records.filter("row_number IS NOT NULL").drop("problem")
    if metrics["uncut"] or metrics["spoiling"]:
        invalid_files = (
            records.filter("problem IS NOT NULL").select("source_file").distinct()
        )
        parsed_df = look_up(
            parsed_df,
            materialize(invalid_files),
            ["source_file"],
            "row_number",
            "left_anti",
        )

    summaries = records.groupBy("source_file").agg(
        count_if(isnull("reasons")).alias("objects"), F.max("problem").alias("problem")
    )
    is_empty_file = isnull("objects") & col("source_file").endswith(".json") & arrays
    file_error = when(is_empty_file, _INVALID_ARRAY_ERROR).otherwise(col("problem"))
    report = files.listing().toDF("source_file").join(summaries, "source_file", "left")
    return ParsedFiles(
        report=report.select(
            "source_file",
            when(file_error.isNull(), zeroifnull("objects")).alias("record_count"),
            file_error.alias("problem"),
        ),
        records=parsed_df.filter("reasons IS NULL").drop("reasons"),
        rejects=parsed_df.filter("reasons IS NOT NULL").drop("row_hash"),
    )


def _union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)


def _validate_json_records(
    raw_df: DataFrame, counts_only: bool
) -> tuple[DataFrame, dict]:
    """Materialize the records with fingerprints, reject ``reasons`` and any file-level ``problem``.

    Also returns two metrics: ``uncut`` counts the files that still need splitting, and
    ``spoiling`` counts the elements that invalidate their array.
    """
    missing_columns = {
        name: lit(None).cast("string")
        for name in {"problem", "uncut"} - {*raw_df.columns}
    }
    raw_df = raw_df.withColumns(
        missing_columns | {"data": btrim("data", lit(JSON_WHITESPACE))}
    )
    normalized = col("normalized")
    is_invalid_element = col("in_array") & isnotnull("row_number") & normalized.isNull()
    error = when(isnull("data"), OVERSIZED_RECORD_ERROR).otherwise(_INVALID_ARRAY_ERROR)
    records, observation = observe_metrics(
        raw_df.withColumn("normalized", normalized_json("data")).select(
            col("name").alias("source_file"),
            "row_number",
            when(lit(not counts_only), col("data")).alias("data"),
            when(lit(not counts_only), record_fingerprint(normalized)).alias(
                "row_hash"
            ),
            when(normalized.isNull(), "invalid_json")
            .when(~normalized.startswith("{"), "not_an_object")
            .alias("reasons"),
            when(is_invalid_element, error).otherwise(col("problem")).alias("problem"),
            "uncut",
        ),
        uncut=count("uncut"),
        spoiling=expr("count(problem, row_number)"),
    )
    return materialize(records), observation.get


def _extract_array_elements(files: FileSet) -> DataFrame:
    """Return ``(name, row_number, data)`` for each element of the array files, not yet validated.

    A file also gets a row with a null ``row_number`` if it has no elements, has a ``problem``, or
    is a small file that the depth-limited regex cannot split (its text is returned in ``uncut``).
    """
    content_pattern = rf'[^"\[\]{{}}]++|"{STRING_BODY_PATTERN}"'
    nested_pattern = "(?!)"
    for _ in range(_ROW_DEPTH):
        nested_pattern = rf"[\[{{](?:{content_pattern}|{nested_pattern})*+[\]}}]"
    element_pattern = (
        rf'\G,((?:[^"\[\]{{}},]++|"{STRING_BODY_PATTERN}"|{nested_pattern})*+)'
    )

    text = btrim("text", lit(JSON_WHITESPACE))
    is_bracketed = text.startswith("[") & text.endswith("]")
    array_body = when(is_bracketed, substring(text, 2, length(text) - 2))
    texts = with_columns_no_pushdown(files.small_texts(), {"text": array_body})
    matches = regexp_extract_all(concat(lit(","), "text"), lit(element_pattern), 1)
    is_fully_split = array_join("elements", ",") == col("text")
    is_empty = btrim("text", lit(JSON_WHITESPACE)) == ""
    elements = (
        with_columns_no_pushdown(texts, {"elements": matches})
        .select(
            "name",
            when(isnull("text"), _INVALID_ARRAY_ERROR).alias("problem"),
            when(~is_fully_split, expr("'[' || text || ']'")).alias("uncut"),
            when(is_fully_split & ~is_empty, col("elements")).alias("elements"),
        )
        .selectExpr("* EXCEPT (elements)", "posexplode_outer(elements) AS (at, data)")
        .selectExpr("* EXCEPT (at)", "at + 1L AS row_number", "true AS in_array")
    )
    if not files.has_large_files():
        return elements
    large_file_elements = _union_by_name(
        _reassemble_elements(files.large_pieces(",")), files.large_files().drop("size")
    )
    return _union_by_name(elements, large_file_elements)


def _reassemble_elements(fragments: DataFrame) -> DataFrame:
    """Reassemble the top-level elements of arrays that were split at every comma."""
    fragments = materialize(_with_element_ends(fragments))

    # Exclude non-array files first, since all their fragments could merge into a single element.
    # The size check detects a trailing comma, which leaves no fragment, and allows a 3-byte BOM.
    is_single_array = expr(r"""min_by(piece RLIKE r'^\s*\[', struct(split, seq))
        AND max_by(ends_array AND piece RLIKE r'\]\s*\z', struct(split, seq))
        AND count_if(ends_array) = 1
        AND max(size) + 1 - sum(octet_length(piece) + 1) IN (0, 3)""")
    invalid_files = materialize(
        fragments.groupBy("name").agg(is_single_array.alias("ok")).filter("NOT ok")
    )

    fragments = look_up(fragments, invalid_files, ["name"], "split", "left_anti")
    fragments = fragments.withColumn("ended", col("ends_element"))
    fragments = with_running_totals(fragments, "name", "split", "seq", sums=["ended"])
    fragments = fragments.withColumn("position", expr("ended - ends_element + 1"))
    elements = concat_fragments(fragments, ",", is_last=bool_or("ends_array"))

    text = btrim("record", lit(JSON_WHITESPACE))
    is_first = col("position") == 1
    is_last = col("is_last")
    prefix_length = is_first.cast("int")
    suffix_length = is_last.cast("int")
    unbracketed = substr(
        text, prefix_length + 1, length(text) - prefix_length - suffix_length
    )
    is_empty_array = is_first & is_last & text.rlike(rf"^\[[{JSON_WHITESPACE}]*\]\z")
    elements = elements.filter(~is_empty_array.eqNullSafe(True))
    elements = elements.select("name", "position", unbracketed, lit(True))
    return _union_by_name(
        elements.toDF("name", "row_number", "data", "in_array"),
        invalid_files.select("name", lit(_INVALID_ARRAY_ERROR).alias("problem")),
    )


def _with_element_ends(fragments: DataFrame) -> DataFrame:
    """Flag fragments that end a top-level element or the array, using quote state and depth."""
    quote_count = regexp_count(regexp_replace("piece", r"\\.", ""), lit('"'))
    fragments = with_quote_state(fragments, quote_count % 2 == 1, quote_count % 2 == 0)

    with_opening_quote = expr("""if(starts_quoted, '"' || piece, piece)""")
    unquoted = regexp_replace(with_opening_quote, f'"{STRING_BODY_PATTERN}"?', "")
    depth_delta = regexp_count(unquoted, lit(r"[\[{]")) - regexp_count(
        unquoted, lit(r"[\]}]")
    )
    fragments = fragments.withColumn("depth", depth_delta)
    return with_running_totals(
        fragments, "name", "split", "seq", sums=["depth"]
    ).selectExpr(
        "* EXCEPT (starts_quoted, ends_quoted, depth)",
        "int(NOT ends_quoted AND depth <= 1) AS ends_element",
        "NOT ends_quoted AND depth <= 0 AS ends_array",
    )
