"""Normalize voting records to one schema and compute supervisor and committee metrics."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_or,
    col,
    count,
    count_if,
    create_map,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    lower,
    median,
    struct,
    trim,
    try_element_at,
    when,
    year,
)

from recordflow.execution import with_columns_no_pushdown
from recordflow.functions.text import trim_to_null
from recordflow.functions.values import parse_date
from recordflow.operators import history
from recordflow.operators.grouping import first_per_key, look_up

# Maps the vote labels used in minutes to their canonical values.
VOTE_ALIASES = {
    "aye": "aye",
    "yes": "aye",
    "y": "aye",
    "no": "no",
    "nay": "no",
    "n": "no",
    "absent": "absent",
    "excused": "excused",
}
VOTE_DATE_FORMATS = ("yyyy-M-d", "M/d/yyyy")
VOTE_KEY = ["file_no", "supervisor_id", "vote_date"]

STANCES = ("support", "oppose", "neutral")


def parse_vote_records(records: DataFrame, supervisors: DataFrame) -> DataFrame:
    """Add a ``read`` struct of parsed values and the rejection ``reasons`` (``''`` if valid).

    A voter is resolved if the name or id matches exactly one supervisor, case-insensitively.
    """
    aliases = explode(array_distinct(array(lower("supervisor_id"), lower("full_name"))))
    voter_lookup = (
        supervisors.select("supervisor_id", aliases.alias("spelling"))
        .groupBy("spelling")
        .agg(when(count("*") == 1, F.min("supervisor_id")).alias("supervisor_id"))
    )
    vote_map = create_map(*map(lit, chain.from_iterable(VOTE_ALIASES.items())))
    parsed_fields = struct(
        trim_to_null("file_no").alias("file_no"),
        "supervisor_id",
        parse_date("vote_date", VOTE_DATE_FORMATS, allow_time=False).alias("vote_date"),
        try_element_at(vote_map, lower(trim("vote"))).alias("vote"),
    )
    joined = records.withColumn("spelling", lower(trim("voter"))).join(
        voter_lookup, "spelling", "left"
    )
    return with_columns_no_pushdown(joined, {"read": parsed_fields}).selectExpr(
        *records.columns,
        "read",
        """concat_ws(',',
            if(read.vote_date IS NULL, 'bad_date', NULL),
            if(read.vote IS NULL, 'bad_vote', NULL),
            if(read.file_no IS NULL, 'missing_file', NULL),
            if(read.supervisor_id IS NULL, 'unknown_voter', NULL)) AS reasons""",
    )


def deduplicate_votes(parsed_records: DataFrame, files: DataFrame) -> DataFrame:
    """Return the latest valid vote per file, supervisor and date, with the file's metadata."""
    valid_records = parsed_records.filter("reasons = ''").selectExpr(
        "read.*", "source_file", "-unix_micros(recorded_at) AS staleness"
    )
    votes = first_per_key(valid_records, VOTE_KEY, ["staleness", "vote", "source_file"])
    file_metadata = files.select(
        "file_no", "committee", _normalize_label("subject"), "introduced_date"
    )
    return look_up(votes, file_metadata, ["file_no"], "vote_date").select(
        *VOTE_KEY, "vote", "committee", "subject", "introduced_date", "source_file"
    )


def normalize_votes(
    records: DataFrame, supervisors: DataFrame, files: DataFrame
) -> DataFrame:
    """Parse tabulated vote records, drop the invalid ones and deduplicate the rest."""
    return deduplicate_votes(parse_vote_records(records, supervisors), files)


def build_seat_history(records: DataFrame, supervisors: DataFrame) -> DataFrame:
    """Build each supervisor's district validity intervals from the seats in the voting records."""
    seats = parse_vote_records(records, supervisors).select(
        "read.supervisor_id", "read.vote_date", "district"
    )
    return history.build_intervals(
        seats.dropna(), "supervisor_id", "district", "vote_date"
    )


def behavior_measures() -> list[Column]:
    """Return aggregations over normalized votes: counts, absence rate and mean days to vote."""
    vote = col("vote")
    has_valid_wait = vote.isin("aye", "no") & (
        col("introduced_date") <= col("vote_date")
    )
    return [
        count("*").alias("roll_calls"),
        count_if(vote == "aye").alias("ayes"),
        count_if(vote == "no").alias("noes"),
        count_if(vote == "absent").alias("absences"),
        count_if(vote == "excused").alias("excused"),
        (count_if(vote == "absent") / count("*")).alias("absence_rate"),
        avg(when(has_valid_wait, datediff("vote_date", "introduced_date"))).alias(
            "mean_days_to_vote"
        ),
    ]


def compute_yearly_behavior(votes: DataFrame) -> DataFrame:
    """Aggregate the voting behaviour measures by supervisor and year."""
    return votes.groupBy("supervisor_id", year("vote_date").alias("vote_year")).agg(
        *behavior_measures()
    )


def compute_committee_waits(votes: DataFrame, files: DataFrame) -> DataFrame:
    """Aggregate the days from introduction to first vote by committee and year of introduction.

    Spark's exact median keeps one counter per distinct value, so its memory use depends on the
    number of distinct wait times rather than on the number of files in a committee.
    """
    first_votes = votes.groupBy("file_no").agg(F.min("vote_date").alias("first_vote"))
    wait_days = datediff("first_vote", "introduced_date")
    return (
        files.filter("introduced_date IS NOT NULL")
        .fillna({"committee": ""})
        .join(first_votes, "file_no", "left")
        .groupBy("committee", year("introduced_date").alias("introduced_year"))
        .agg(
            count("*").alias("file_count"),
            count_if(wait_days.isNull()).alias("unvoted"),
            count_if(wait_days < 0).alias("misdated"),
            median(when(wait_days >= 0, wait_days)).alias("median_wait"),
            F.max(when(wait_days >= 0, wait_days)).alias("max_wait"),
        )
    )


def build_legislation_history(
    files: DataFrame, items: DataFrame, votes: DataFrame
) -> DataFrame:
    """Summarize each file's hearings, from the dated agenda items, and its latest roll call tally.

    Items are pre-aggregated by hearing and votes by date, so a file with many rows causes no skew.
    """
    last_item = struct(
        "meeting_date", "doc_path", "line_no", "committee", "action_taken"
    )
    is_deferral = col("action_taken").isin("continued", "tabled")
    hearing_summary = (
        items.filter("meeting_date IS NOT NULL")
        .groupBy("file_no", "meeting_date", "committee")
        .agg(bool_or(is_deferral).alias("deferred"), F.max(last_item).alias("item"))
        .groupBy("file_no")
        .agg(
            count("*").alias("hearings"),
            count_if("deferred").alias("deferrals"),
            F.max("item").alias("item"),
        )
    )
    tally_columns = ("ayes", "noes", "absences", "excused")
    vote_summary = (
        votes.groupBy("file_no", "vote_date")
        .agg(*behavior_measures())
        .groupBy("file_no")
        .agg(
            count("*").alias("roll_calls"),
            F.max(struct("vote_date", *tally_columns)).alias("call"),
        )
    )
    elapsed_days = datediff(
        greatest("item.meeting_date", "call.vote_date"), "introduced_date"
    )
    return (
        files.join(hearing_summary, "file_no", "left")
        .join(vote_summary, "file_no", "left")
        .select(
            "file_no",
            "hearings",
            "deferrals",
            col("item.meeting_date").alias("last_heard"),
            col("item.committee").alias("last_committee"),
            col("item.action_taken").alias("last_action"),
            "roll_calls",
            col("call.vote_date").alias("last_vote_date"),
            *(f"call.{name}" for name in tally_columns),
            when(elapsed_days >= 0, elapsed_days).alias("days_in_process"),
        )
        .fillna(0, ["hearings", "deferrals", "roll_calls", *tally_columns])
    )


def with_prior_stance(votes: DataFrame, positions: DataFrame) -> DataFrame:
    """Add the latest prior ``stance`` on the subject, and whether the vote ``contradicts`` it.

    A position takes effect the day after it was stated. Conflicting positions stated on the same
    day give a null stance.
    """
    join_keys = ["supervisor_id", "subject"]
    daily_stances = (
        positions.select(
            "supervisor_id",
            _normalize_label("subject"),
            _normalize_label("stance"),
            "stated_date",
        )
        .dropna()
        .filter(col("stance").isin(*STANCES))
        .groupBy(*join_keys, "stated_date")
        .agg(when(F.min("stance") == F.max("stance"), F.min("stance")).alias("stance"))
    )
    intervals = history.close_intervals(
        daily_stances.withColumn("valid_from", date_add("stated_date", 1)), join_keys
    )
    return history.as_of_join(votes, intervals, join_keys, "vote_date").selectExpr(
        *votes.columns,
        "stance",
        "stated_date",
        "vote <=> CASE stance WHEN 'support' THEN 'no' WHEN 'oppose' THEN 'aye' END AS contradicts",
    )


def _normalize_label(column: str) -> Column:
    return lower(trim_to_null(column)).alias(column)
