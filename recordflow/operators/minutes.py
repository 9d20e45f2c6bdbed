"""Parse agenda items from meeting minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    expr,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    struct,
)

from recordflow.execution import with_columns_no_pushdown, materialize
from recordflow.functions.text import strip_whitespace
from recordflow.functions.values import parse_iso_date
from recordflow.operators.grouping import look_up, with_running_totals

ROLL_CALL_KEYWORDS = ("ayes", "noes", "absent", "excused")

# Matches "Meeting DATE: NAME", "File NUMBER: TITLE", "Action: WORDS", and roll call lines
# such as "Ayes: NAME, NAME".
_KEYWORD_LINE_PATTERN = (
    rf"(?is)^(?:(meeting|file) ([^ :]+)|(action|{'|'.join(ROLL_CALL_KEYWORDS)})):(.*)"
)

# Maximum number of a document's lines in one window partition.
_BLOCK_LINES = 100_000

_ITEM_KEY = ["doc_path", "line_no"]


def parse_item_lines(lines_df: DataFrame, block_lines: int = _BLOCK_LINES) -> DataFrame:
    """Parse the keyword lines that belong to an agenda item from ``(name, line_no, line)`` rows.

    Each output row has ``keyword``, ``value``, ``rest``, its own line number (``at``), its item's
    line number (``line_no``) and the preceding ``meeting``. An item ends at the next item or meeting.
    """
    line = col("line")
    stripped_df = with_columns_no_pushdown(
        lines_df.filter(line.contains(":")), {"line": strip_whitespace(line)}
    )
    keyword_lines_df = stripped_df.filter(line.rlike(_KEYWORD_LINE_PATTERN)).select(
        col("name").alias("doc_path"),
        col("line_no").alias("at"),
        lower(regexp_replace(line, _KEYWORD_LINE_PATTERN, "$1$3")).alias("keyword"),
        regexp_extract(line, _KEYWORD_LINE_PATTERN, 2).alias("value"),
        strip_whitespace(regexp_extract(line, _KEYWORD_LINE_PATTERN, 4)).alias("rest"),
    )
    headings_df = materialize(keyword_lines_df).selectExpr(
        "*",
        f"at DIV {block_lines} AS block",
        "if(keyword = 'meeting', struct(at, value, rest), NULL) AS meeting",
        "if(keyword = 'file', at, NULL) AS line_no",
    )
    forward_filled_df = with_running_totals(
        headings_df, "doc_path", "block", "at", maxima=["meeting", "line_no"]
    )
    return forward_filled_df.filter("line_no > coalesce(meeting.at, 0)").drop("block")


def build_agenda_items(item_lines_df: DataFrame) -> DataFrame:
    """Return one row per agenda item, with its meeting, last action and roll call."""
    items_df = item_lines_df.groupBy(*_ITEM_KEY, "meeting").agg(
        expr("max(value) FILTER (WHERE keyword = 'file') AS file_no"),
        expr("max(rest) FILTER (WHERE keyword = 'file') AS title"),
        *(
            expr(f"max_by(rest, at) FILTER (WHERE keyword = '{keyword}') AS {keyword}")
            for keyword in ("action", *ROLL_CALL_KEYWORDS)
        ),
    )
    return items_df.select(
        "doc_path",
        col("line_no").cast("int"),
        parse_iso_date("meeting.value").alias("meeting_date"),
        col("meeting.rest").alias("committee"),
        "file_no",
        "title",
        lower("action").alias("action_taken"),
        *(
            array_remove(split(keyword, r"\s*,\s*"), "").alias(keyword)
            for keyword in ROLL_CALL_KEYWORDS
        ),
    )


def with_known_file(items_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Add a ``known_file`` flag for whether an item's ``file_no`` matches a legislative file."""
    known_files_df = files_df.selectExpr("file_no", "true AS known_file")
    joined_df = look_up(
        items_df.withColumn("_place", struct(*_ITEM_KEY)),
        known_files_df,
        ["file_no"],
        "_place",
    )
    return joined_df.fillna({"known_file": False}).select(
        *items_df.columns, "known_file"
    )


def verify_roll_calls(
    votes_df: DataFrame, items_df: DataFrame, documents_df: DataFrame
) -> DataFrame:
    """Check each roll call in the resolved votes against its cited minutes, matched by ``name``.

    ``finding`` is the first of these that applies:

    - ``confirmed``: the file is on the meeting agenda for the vote date;
    - ``undated``: the file is on an agenda with no parseable date, which could be the vote date;
    - ``other_date``: the file is only on agendas for other dates;
    - ``not_found``: the document does not list the file;
    - ``document_missing``: the cited document does not exist.
    """
    citation_key = ["source_file", "file_no"]
    agenda_df = items_df.selectExpr(
        "doc_path AS source_file", "file_no", "meeting_date AS vote_date"
    )
    agenda_df = materialize(agenda_df.distinct())
    date_fallback_df = agenda_df.groupBy(*citation_key).agg(
        expr("if(bool_or(vote_date IS NULL), 'undated', 'other_date') AS elsewhere")
    )
    existing_docs_df = documents_df.selectExpr(
        "name AS source_file", "'not_found' AS unlisted"
    )
    roll_calls_df = votes_df.groupBy(*citation_key, "vote_date").agg(
        count("*").alias("votes")
    )
    finding_expr = (
        "coalesce(on_the_day, elsewhere, unlisted, 'document_missing') AS finding"
    )
    return (
        look_up(roll_calls_df, existing_docs_df, ["source_file"], "file_no")
        .join(
            agenda_df.selectExpr("*", "'confirmed' AS on_the_day"),
            [*citation_key, "vote_date"],
            "left",
        )
        .join(date_fallback_df, citation_key, "left")
        .selectExpr(*citation_key, "vote_date", "votes", finding_expr)
    )
