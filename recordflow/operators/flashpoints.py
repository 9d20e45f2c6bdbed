"""Detect flashpoints: subjects on which a supervisor's votes, promises and outcomes conflict.

Evidence comes in three independent tiers: legislative behaviour, contradicted campaign positions,
and outcomes in the supervisor's district. Each evidence record is one vote or one district-month,
and is counted in a ``*_receipts`` column.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from recordflow.execution import run_concurrently
from recordflow.operators import history, outcomes
from recordflow.operators.outcomes import DISTRICT_MONTH_KEY, SwingRule
from recordflow.operators.votes import behavior_measures
from recordflow.schemas import Schema

PAIR_KEY = ["supervisor_id", "subject"]

# Measures computed per supervisor and subject.
MEASURES_SCHEMA: Schema = {
    "roll_calls": "bigint",
    "ayes": "bigint",
    "noes": "bigint",
    "absences": "bigint",
    "excused": "bigint",
    "absence_rate": "double",
    "mean_days_to_vote": "double",
    "votes_under_promise": "bigint",
    "contradictions": "bigint",
    "bad_months": "bigint",
}
COUNT_MEASURES = [
    name for name, sql_type in MEASURES_SCHEMA.items() if sql_type == "bigint"
]


def bad_months(
    evictions: DataFrame,
    offences: DataFrame,
    permits: DataFrame,
    districts: DataFrame,
    officeholders: DataFrame,
    rule: SwingRule = SwingRule(),
) -> DataFrame:
    """Return each adverse district-month with its subject and the supervisor at month start."""
    detectors = {
        "tenants": lambda: outcomes.detect_eviction_swings(evictions, rule).filter(
            "direction = 'surge'"
        ),
        "public safety": lambda: outcomes.detect_crime_spikes(
            offences, districts, rule
        ),
        "housing": lambda: outcomes.detect_housing_shortfalls(permits, districts, rule),
    }
    flagged = zip(
        detectors, run_concurrently(districts.sparkSession, *detectors.values())
    )
    labelled = (
        df.select(*DISTRICT_MONTH_KEY, lit(subject).alias("subject"))
        for subject, df in flagged
    )
    adverse_months = reduce(DataFrame.union, labelled)
    attributed = history.with_officeholder(
        adverse_months, officeholders, "month_start"
    ).filter("holder_id IS NOT NULL")
    return attributed.withColumnRenamed("holder_id", "supervisor_id")


def compute_pair_measures(
    votes_with_stance: DataFrame, adverse_months: DataFrame
) -> DataFrame:
    """Aggregate votes and adverse months into measures per supervisor and subject."""
    vote_measures = (
        votes_with_stance.filter("subject IS NOT NULL")
        .groupBy(*PAIR_KEY)
        .agg(
            *behavior_measures(),
            expr(
                "count_if(stance != 'neutral' AND vote IN ('aye', 'no')) AS votes_under_promise"
            ),
            count_if("contradicts").alias("contradictions"),
        )
    )
    outcome_measures = adverse_months.groupBy(*PAIR_KEY).agg(
        count("*").alias("bad_months")
    )
    return vote_measures.join(outcome_measures, PAIR_KEY, "full").fillna(
        0, COUNT_MEASURES
    )


def detect_flashpoints(
    measures: DataFrame, absence_threshold: float = 0.1, min_tiers: int = 2
) -> DataFrame:
    """Return the supervisor-subject pairs with evidence in at least ``min_tiers`` tiers.

    Absences count as evidence only if their share of roll calls is strictly greater than
    ``absence_threshold``.
    """
    numerator, denominator = Fraction(str(absence_threshold)).as_integer_ratio()
    evidence_counts = measures.selectExpr(
        *PAIR_KEY,
        f"if(absences * {denominator} > roll_calls * {numerator}, absences, 0) AS absence_receipts",
        "contradictions AS contradiction_receipts",
        "bad_months AS outcome_receipts",
    )
    tier_count_sql = " + ".join(
        f"int({name} > 0)" for name in evidence_counts.columns if name not in PAIR_KEY
    )
    return evidence_counts.withColumn("tiers", expr(tier_count_sql)).filter(
        col("tiers") >= min_tiers
    )


def collect_flashpoint_evidence(
    flashpoints: DataFrame, votes_with_stance: DataFrame, adverse_months: DataFrame
) -> DataFrame:
    """Return the votes and district-months that support each flashpoint, labelled by ``kind``."""
    kind = when(col("contradicts"), "contradiction").when(
        col("vote") == "absent", "absence"
    )
    votes = votes_with_stance.select(
        *PAIR_KEY, kind.alias("kind"), "file_no", "vote_date", "source_file"
    )
    evidence = votes.filter("kind IS NOT NULL").unionByName(
        adverse_months.withColumn("kind", lit("outcome")), allowMissingColumns=True
    )
    matched = evidence.join(flashpoints, PAIR_KEY).filter(
        "kind != 'absence' OR absence_receipts > 0"
    )
    return matched.select(*evidence.columns)
