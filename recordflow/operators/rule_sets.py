"""User-defined flashpoint rules, stored in a table and grouped into independently evaluated sets.

A rule counts the evidence (``receipts``) for one signal per supervisor and subject, and fires if
the count reaches ``min_receipts``. It can be restricted to a subject and an inclusive date range.

- ``absence``: an unexcused absence from a roll call.
- ``contradiction``: a vote against the campaign position in effect.
- ``delay``: an aye or no vote cast more than ``threshold`` days after the file was introduced.
- ``eviction_surge``, ``crime_spike``: a district-month above ``threshold`` times its baseline.
- ``housing_shortfall``: a district-month whose baseline is above ``threshold`` times its new homes.

A month is dated by its first day and attributed to the district's officeholder on that day.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    lit,
    lower,
    nanvl,
    size,
    when,
)

from recordflow.execution import run_concurrently
from recordflow.functions.text import trim_to_null
from recordflow.operators import history, outcomes
from recordflow.operators.flashpoints import PAIR_KEY
from recordflow.operators.grouping import look_up

# Signals for which all evidence counts, regardless of the threshold.
VOTE_SIGNALS = ("absence", "contradiction")
# Maps each district outcome signal to its subject.
OUTCOME_SUBJECTS = {
    "eviction_surge": "tenants",
    "crime_spike": "public safety",
    "housing_shortfall": "housing",
}

_FINDING_KEY = ["rule_set", *PAIR_KEY]


def validate_rules(rules: DataFrame) -> DataFrame:
    """Trim and lower-case signals and subjects, and list any validation errors in ``reasons``."""
    signal = col("signal")
    threshold = nanvl("threshold", lit(None))
    is_known = signal.isin("delay", *VOTE_SIGNALS, *OUTCOME_SUBJECTS)
    is_in_range = when(signal == "delay", threshold >= 0).when(
        signal.isin(*OUTCOME_SUBJECTS), threshold > 0
    )
    checks = {
        "bad_min_receipts": col("min_receipts") > 0,
        "bad_threshold": is_in_range.otherwise(True),
        "reversed_dates": expr("(date_from > date_to) IS NOT TRUE"),
        "unknown_signal": is_known,
    }
    errors = (
        when(~is_valid.eqNullSafe(True), reason) for reason, is_valid in checks.items()
    )
    normalized_cols = {
        name: lower(trim_to_null(name)) for name in ("signal", "subject")
    }
    return rules.withColumns(normalized_cols).withColumn(
        "reasons", concat_ws(",", *errors)
    )


def count_vote_evidence(votes_with_stance: DataFrame) -> DataFrame:
    """Count evidence as ``receipts`` per supervisor, subject, ``signal``, ``day`` and ``level``.

    Evidence exceeds a threshold when ``level > threshold * unit``.
    """
    return (
        votes_with_stance.filter("subject IS NOT NULL")
        .selectExpr(
            *PAIR_KEY,
            "vote_date AS day",
            """stack(3,
                'absence', vote = 'absent', 0,
                'contradiction', contradicts, 0,
                'delay', vote IN ('aye', 'no') AND vote_date > introduced_date,
                    datediff(vote_date, introduced_date)) AS (signal, applies, level)""",
        )
        .filter("applies")
        .groupBy(*PAIR_KEY, "signal", "day", "level")
        .agg(lit(1).alias("unit"), count("*").alias("receipts"))
    )


def count_outcome_evidence(
    evictions: DataFrame,
    offences: DataFrame,
    permits: DataFrame,
    districts: DataFrame,
    officeholders: DataFrame,
    baseline_months: int = 6,
) -> DataFrame:
    """Like :func:`count_vote_evidence`, comparing each district-month to its trailing baseline."""

    def compare_to_baseline(
        signal: str, monthly_df: DataFrame, level_col: str, unit_col: str
    ) -> DataFrame:
        monthly_df = monthly_df.toDF(*outcomes.DISTRICT_MONTH_KEY, "amount")
        totals = outcomes.with_trailing_total(monthly_df, "amount", baseline_months)
        return totals.withColumn("now", col("amount") * baseline_months).select(
            "district",
            lit(OUTCOME_SUBJECTS[signal]).alias("subject"),
            lit(signal).alias("signal"),
            col("month_start").alias("day"),
            col(level_col).alias("level"),
            col(unit_col).alias("unit"),
            lit(1).alias("receipts"),
        )

    monthly_incidents = outcomes.count_monthly_incidents(offences).join(
        districts, "district", "left_semi"
    )
    monthly_completions = outcomes.sum_monthly_completions(permits).join(
        districts, "district", "left_semi"
    )
    signal_dfs = run_concurrently(
        districts.sparkSession,
        partial(
            compare_to_baseline,
            "eviction_surge",
            outcomes.count_monthly_evictions(evictions),
            "now",
            "before",
        ),
        partial(compare_to_baseline, "crime_spike", monthly_incidents, "now", "before"),
        partial(
            compare_to_baseline,
            "housing_shortfall",
            monthly_completions,
            "before",
            "now",
        ),
    )
    evidence = history.with_officeholder(
        reduce(DataFrame.union, signal_dfs), officeholders, "day"
    ).drop("district")
    return evidence.filter("holder_id IS NOT NULL").withColumnRenamed(
        "holder_id", "supervisor_id"
    )


def evaluate_rules(
    rules: DataFrame, evidence: DataFrame, min_tiers: int = 2
) -> DataFrame:
    """Return one row per valid rule and each supervisor and subject it fires for.

    ``rules`` must come from :func:`validate_rules`. ``tiers`` counts the distinct tiers that fire
    per rule set, supervisor and subject, and a flashpoint requires at least ``min_tiers``.
    Duplicate rules therefore add no weight.
    """
    valid_rules = rules.filter("reasons = ''").withColumnRenamed(
        "subject", "only_subject"
    )
    passes_threshold = col("signal").isin(*VOTE_SIGNALS) | expr(
        "level > threshold * unit"
    )
    return (
        look_up(evidence, valid_rules, ["signal"], "day", "inner")
        .filter(passes_threshold)
        .filter("subject = coalesce(only_subject, subject)")
        .filter("day BETWEEN coalesce(date_from, day) AND coalesce(date_to, day)")
        .groupBy(*_FINDING_KEY, "rule_id", "signal", "tier", "min_receipts")
        .agg(
            F.sum("receipts").alias("receipts"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .filter("receipts >= min_receipts")
        .drop("min_receipts")
        .withColumn(
            "tiers", size(collect_set("tier").over(Window.partitionBy(*_FINDING_KEY)))
        )
        .withColumn("is_flashpoint", col("tiers") >= min_tiers)
    )


def evaluate_claims(
    claims: DataFrame, findings: DataFrame, rules: DataFrame, supervisors: DataFrame
) -> DataFrame:
    """Add a ``verdict`` to each claim that a rule set does or does not raise a flashpoint.

    An incorrect claim is ``missed`` if its flashpoint is not raised, and ``unexpected`` otherwise.
    Claims with an ``unknown_rule_set`` or ``unknown_supervisor`` are never ``confirmed``, so a
    typo cannot be mistaken for the absence of a flashpoint.
    """
    distinct_findings = findings.select(
        *_FINDING_KEY, "tiers", "is_flashpoint"
    ).distinct()
    known_rule_sets = rules.selectExpr("rule_set", "true AS has_set").distinct()
    known_supervisors = supervisors.selectExpr(
        "supervisor_id", "true AS has_supervisor"
    ).distinct()
    return (
        claims.withColumn("subject", lower(trim_to_null("subject")))
        .join(distinct_findings, _FINDING_KEY, "left")
        .join(known_rule_sets, "rule_set", "left")
        .join(known_supervisors, "supervisor_id", "left")
        .fillna({"tiers": 0, "is_flashpoint": False})
        .selectExpr(
            *claims.columns,
            "tiers",
            """CASE WHEN has_set IS NULL THEN 'unknown_rule_set'
                    WHEN has_supervisor IS NULL THEN 'unknown_supervisor'
                    WHEN claimed = is_flashpoint THEN 'confirmed'
                    WHEN claimed THEN 'missed' ELSE 'unexpected' END AS verdict""",
        )
    )
