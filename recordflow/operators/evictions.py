"""Views and measures over the eviction fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    greatest,
    least,
    lit,
    when,
    year,
    zeroifnull,
)

from recordflow.execution import materialize
from recordflow.functions.json_fields import extract_json_fields
from recordflow.operators import history
from recordflow.schemas import EVICTION_REPORT

REPORT_VIEW = "v_evictions_report"


def select_report_columns(facts: DataFrame) -> DataFrame:
    """Select the fact columns used in reports."""
    return facts.select(*EVICTION_REPORT)


def enrich_with_dimensions(
    facts: DataFrame, districts: DataFrame, supervisors: DataFrame
) -> DataFrame:
    """Add district and supervisor attributes, which are null for null or unmatched join keys."""
    renter_percent = extract_json_fields("demographics", ["renter_percent"])[
        "renter_percent"
    ].try_cast("double")
    district_attributes = districts.select(
        "district",
        col("name").alias("district_name"),
        "population",
        renter_percent.alias("renter_percent"),
    )
    supervisor_attributes = supervisors.selectExpr(
        "supervisor_id", "full_name AS supervisor_name", "party"
    )
    return facts.join(district_attributes, "district", "left").join(
        supervisor_attributes, "supervisor_id", "left"
    )


def compute_term_coverage(facts: DataFrame, terms: DataFrame) -> DataFrame:
    """Count the filings covered by zero, one or multiple terms, per district and year."""
    daily_counts = _count_daily_filings(facts).filter("district IS NOT NULL")
    with_terms = history.as_of_join(
        daily_counts,
        history.build_district_timeline(terms),
        ["district"],
        "filing_date",
    )
    term_count = zeroifnull("terms")
    problem_date = when(term_count != 1, col("filing_date"))
    return with_terms.groupBy("district", year("filing_date").alias("filing_year")).agg(
        _sum_filings_where(term_count == 0).alias("uncovered"),
        _sum_filings_where(term_count == 1).alias("covered_once"),
        _sum_filings_where(term_count > 1).alias("overlapped"),
        F.min(problem_date).alias("first_problem_date"),
        F.max(problem_date).alias("last_problem_date"),
    )


def compare_term_eviction_rates(
    facts: DataFrame, terms: DataFrame, prior_days: int = 365
) -> DataFrame:
    """Compare the district's daily eviction rate during each term with the preceding period.

    Only days between the first and last recorded filing are counted, so the rate is not
    understated for a term that began before the data starts.
    """
    daily_counts = materialize(_count_daily_filings(facts))
    period = daily_counts.selectExpr(
        "struct(min(filing_date) AS first, max(filing_date) + 1 AS end)"
    )

    def count_observed_days(start: Column | str, end: str) -> Column:
        days = datediff(least(end, "period.end"), greatest(start, "period.first"))
        return greatest(days, lit(0))

    prior_start = date_sub("valid_from", prior_days)
    observed_terms = (
        terms.withColumn("period", period.scalar())
        .filter("district IS NOT NULL AND period.first IS NOT NULL")
        .select(
            *terms.columns,
            count_observed_days("valid_from", "valid_to").alias("term_days"),
            count_observed_days(prior_start, "valid_from").alias("prior_days"),
        )
        .filter("term_days > 0")
    )
    is_prior = (col("filing_date") >= prior_start) & (
        col("filing_date") < col("valid_from")
    )
    is_in_term = history.interval_covers("filing_date")
    filings = daily_counts.withColumnRenamed("district", "filed_in")
    return (
        observed_terms.join(
            filings,
            (col("district") == col("filed_in")) & (is_prior | is_in_term),
            "left",
        )
        .groupBy(*observed_terms.columns)
        .agg(
            _sum_filings_where(is_in_term).alias("evictions"),
            _sum_filings_where(is_prior).alias("prior_evictions"),
        )
        .selectExpr(
            "supervisor_id",
            "valid_from",
            "district",
            "term_days",
            "evictions",
            "prior_days",
            "prior_evictions",
            "try_divide(evictions * prior_days, prior_evictions * term_days) AS rate_ratio",
        )
    )


def _count_daily_filings(facts: DataFrame) -> DataFrame:
    dated_facts = facts.filter("filing_date IS NOT NULL")
    return dated_facts.groupBy("district", "filing_date").agg(count("*").alias("filed"))


def _sum_filings_where(condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col("filed"))))
