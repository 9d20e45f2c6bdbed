"""District outcome metrics: monthly counts, surge and drop detection, and address activity."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    isnull,
    struct,
    trunc,
    when,
    year,
    zeroifnull,
)

from recordflow.execution import materialize
from recordflow.functions.text import normalize_address
from recordflow.functions.values import per_10k
from recordflow.operators import history
from recordflow.operators.grouping import rank_by_count

DISTRICT_MONTH_KEY = ["district", "month_start"]


@dataclass(frozen=True)
class SwingRule:
    """Flag a month that differs from the mean of the prior ``months`` by more than a factor of ``ratio``."""

    months: int = 6
    ratio: float = 1.5


def count_monthly_evictions(evictions_df: DataFrame) -> DataFrame:
    """Count the ``evictions`` filed per district and month."""
    return _group_by_district_month(evictions_df, "filing_date").agg(
        count("*").alias("evictions")
    )


def count_monthly_requests(requests_df: DataFrame) -> DataFrame:
    """Count the service ``requests`` opened per district and month."""
    return _group_by_district_month(requests_df, "opened_date").agg(
        count("*").alias("requests")
    )


def count_monthly_incidents(offences_df: DataFrame) -> DataFrame:
    """Count distinct crime ``incidents`` per district and month. An incident can have several offences."""
    return _group_by_district_month(offences_df, "incident_date").agg(
        count_distinct("incident_number").alias("incidents")
    )


def sum_monthly_completions(permits_df: DataFrame) -> DataFrame:
    """Sum the housing units added per district and month as ``completed_units``."""
    positive_units_df = permits_df.filter("units > 0")
    return _group_by_district_month(positive_units_df, "completed_date").agg(
        F.sum("units").alias("completed_units")
    )


def with_trailing_total(monthly_df: DataFrame, measure: str, months: int) -> DataFrame:
    """Return each district-month's measure and its total over the prior ``months`` as ``before``.

    Missing months count as 0. Months without a full lookback window or a positive trailing total
    are dropped. Each row is exploded to the months it contributes to, so no date spine is needed.
    """
    monthly_df = materialize(monthly_df)
    date_range_df = monthly_df.selectExpr(
        "struct(min(month_start) AS first, max(month_start) AS last)"
    )
    return (
        monthly_df.selectExpr("*", f"explode(sequence(0, {months})) AS age")
        .groupBy("district", add_months("month_start", "age").alias("month_start"))
        .agg(
            expr(f"sum(if(age = 0, {measure}, 0)) AS {measure}"),
            expr(f"sum(if(age > 0, {measure}, 0)) AS before"),
        )
        .withColumn("span", date_range_df.scalar())
        .filter(f"month_start BETWEEN add_months(span.first, {months}) AND span.last")
        .filter("before > 0")
        .drop("span")
    )


def detect_swings(
    monthly_df: DataFrame, measure: str, rule: SwingRule = SwingRule()
) -> DataFrame:
    """Return the district-months that ``surge`` above or ``drop`` below a positive ``baseline``.

    Comparisons use integer arithmetic, so a count exactly on a threshold is not flagged.
    """
    totals_df = with_trailing_total(monthly_df, measure, rule.months)
    numerator, denominator = Fraction(str(rule.ratio)).as_integer_ratio()
    current = col(measure) * rule.months
    trailing = col("before")
    is_surge = current * denominator > trailing * numerator
    is_drop = current * numerator < trailing * denominator
    direction = when(is_surge, "surge").when(is_drop, "drop")
    baseline = (trailing / rule.months).alias("baseline")
    flagged_df = totals_df.filter(is_surge | is_drop)
    return flagged_df.select(
        *DISTRICT_MONTH_KEY, measure, baseline, direction.alias("direction")
    )


def detect_eviction_swings(
    evictions_df: DataFrame, rule: SwingRule = SwingRule()
) -> DataFrame:
    """Return the district-months in which evictions surge or drop."""
    return detect_swings(count_monthly_evictions(evictions_df), "evictions", rule)


def detect_crime_spikes(
    offences_df: DataFrame, districts_df: DataFrame, rule: SwingRule = SwingRule()
) -> DataFrame:
    """Return the months in which a known district's incident count surges."""
    monthly_df = count_monthly_incidents(offences_df).join(
        districts_df, "district", "left_semi"
    )
    return (
        detect_swings(monthly_df, "incidents", rule)
        .filter("direction = 'surge'")
        .drop("direction")
    )


def find_top_categories(offences_df: DataFrame) -> DataFrame:
    """Return each district-month's ``top_category`` by offence count, breaking ties alphabetically."""
    counts_df = _group_by_district_month(
        offences_df.filter("category IS NOT NULL"), "incident_date", "category"
    ).count()
    top_category = F.min(struct(-col("count"), "category"))["category"]
    return counts_df.groupBy(*DISTRICT_MONTH_KEY).agg(
        top_category.alias("top_category")
    )


def detect_housing_shortfalls(
    permits_df: DataFrame, districts_df: DataFrame, rule: SwingRule = SwingRule()
) -> DataFrame:
    """Return the months in which a known district's completed housing units drop."""
    monthly_df = sum_monthly_completions(permits_df).join(
        districts_df, "district", "left_semi"
    )
    return (
        detect_swings(monthly_df, "completed_units", rule)
        .filter("direction = 'drop'")
        .drop("direction")
    )


def compute_permit_delays(permits_df: DataFrame, districts_df: DataFrame) -> DataFrame:
    """Compute permit counts and days-to-issue percentiles per known district and filing year.

    Delays are whole days, so exact percentiles need only one counter per distinct delay.
    """

    def delay_percentile(percent: int) -> Column:
        return expr(
            f"percentile_disc({percent / 100}) WITHIN GROUP (ORDER BY delay)"
        ).cast("int")

    delay_days = datediff("issued_date", "filed_date")
    return (
        permits_df.filter("filed_date IS NOT NULL")
        .join(districts_df, "district", "left_semi")
        .withColumn("delay", when(delay_days >= 0, delay_days))
        .groupBy("district", year("filed_date").alias("filed_year"))
        .agg(
            count_if(isnull("issued_date")).alias("waiting"),
            count("delay").alias("issued"),
            *(
                delay_percentile(percent).alias(f"p{percent}_days")
                for percent in (50, 90, 99)
            ),
        )
    )


def compute_housing_backlog(
    permits_df: DataFrame, districts_df: DataFrame
) -> DataFrame:
    """Compute the units awaiting a permit, under way and completed at the end of each district-month.

    Each permit event moves its units from one stage to the next. The deltas are pre-aggregated by
    month, so the running totals process one row per month. An event dated before its predecessor
    takes the predecessor's date, and a missing issue date falls back to the completion date.
    """
    stages = ["units_awaiting_permit", "units_under_way", "units_completed"]
    transitions_df = (
        permits_df.filter("units > 0 AND filed_date IS NOT NULL")
        .join(districts_df, "district", "left_semi")
        .withColumn("issued", coalesce("issued_date", "completed_date"))
        .selectExpr(
            "district",
            f"""stack(3,
                filed_date, units, 0L, 0L,
                nvl2(issued, greatest(filed_date, issued), NULL), -units, units, 0L,
                nvl2(completed_date, greatest(filed_date, issued, completed_date), NULL),
                    0L, -units, units
            ) AS (day, {", ".join(stages)})""",
        )
    )
    deltas_df = materialize(
        _group_by_district_month(transitions_df, "day").agg(*map(_sum_or_zero, stages))
    )
    cumulative_window = Window.partitionBy("district").orderBy("month_start")
    return _fill_missing_months(districts_df, deltas_df).select(
        *DISTRICT_MONTH_KEY,
        *(
            zeroifnull(F.sum(stage).over(cumulative_window)).alias(stage)
            for stage in stages
        ),
    )


def build_dashboard(
    evictions_df: DataFrame,
    requests_df: DataFrame,
    offences_df: DataFrame,
    permits_df: DataFrame,
    districts_df: DataFrame,
    officeholders_df: DataFrame,
) -> DataFrame:
    """Return the counts and supervisor for every known district and every month in the data's range."""
    measures = ["evictions", "requests", "crime_incidents", "completed_units"]
    counts_df = _union_all(
        count_monthly_evictions(evictions_df),
        count_monthly_requests(requests_df),
        count_monthly_incidents(offences_df).withColumnRenamed(
            "incidents", "crime_incidents"
        ),
        sum_monthly_completions(permits_df),
    )
    counts_df = counts_df.groupBy(*DISTRICT_MONTH_KEY).agg(*map(_sum_or_zero, measures))
    counts_df = materialize(counts_df.join(districts_df, "district", "left_semi"))
    filled_df = _fill_missing_months(districts_df, counts_df).fillna(0, measures)
    return history.with_officeholder(filled_df, officeholders_df, "month_start").select(
        *DISTRICT_MONTH_KEY,
        col("holder_id").alias("supervisor_id"),
        *measures,
        per_10k("evictions", "population").alias("evictions_per_10k"),
    )


def summarise_address_activity(
    evictions_df: DataFrame, requests_df: DataFrame, offences_df: DataFrame
) -> DataFrame:
    """Return activity counts for each address with an eviction, ranked by evictions within its district."""
    address_key = ["district", "address"]

    def count_by_address(df: DataFrame, count_expr: Column) -> DataFrame:
        return df.groupBy(*address_key).agg(count_expr)

    counts_df = _union_all(
        count_by_address(
            evictions_df.withColumn("address", normalize_address("address")),
            expr("count(*) AS evictions"),
        ),
        count_by_address(requests_df, expr("count(*) AS requests")),
        count_by_address(
            offences_df, expr("count(DISTINCT incident_number) AS crime_incidents")
        ),
    )
    totals_df = counts_df.groupBy(*address_key).agg(
        *map(_sum_or_zero, ["evictions", "requests", "crime_incidents"])
    )
    addresses_df = materialize(totals_df.filter("evictions > 0")).dropna(
        subset=address_key
    )
    ranked_df = rank_by_count(addresses_df, "district", "evictions", "district_rank")
    return ranked_df.select(*addresses_df.columns, col("district_rank").cast("int"))


def _fill_missing_months(districts_df: DataFrame, monthly_df: DataFrame) -> DataFrame:
    """Left join ``monthly_df`` onto a grid of every district and every month in its date range."""
    months_df = monthly_df.selectExpr(
        "sequence(min(month_start), max(month_start), INTERVAL 1 MONTH)"
    )
    grid_df = districts_df.withColumn("months", months_df.scalar()).withColumn(
        "month_start", explode("months")
    )
    return grid_df.drop("months").join(monthly_df, DISTRICT_MONTH_KEY, "left")


def _group_by_district_month(
    df: DataFrame, date_col: str, *extra_keys: str
) -> GroupedData:
    valid_df = df.dropna(subset=["district", date_col])
    return valid_df.groupBy(
        "district", trunc(date_col, "month").alias("month_start"), *extra_keys
    )


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _sum_or_zero(measure: str) -> Column:
    return zeroifnull(F.sum(measure)).alias(measure)
