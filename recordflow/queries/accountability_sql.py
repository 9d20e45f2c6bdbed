"""DuckDB SQL reference implementations of the queries in ``queries.accountability``."""

from recordflow.queries.archives_sql import OFFENCE_CTE, PERMIT_CTE, REQUEST_CTES
from recordflow.queries.common_sql import IS_KNOWN_DISTRICT, as_address
from recordflow.queries.dimensions_sql import PARSED_VOTES_CTE, district_holder_sql

VOTE_CTES = f"""
{PARSED_VOTES_CTE},
votes AS (
    SELECT file_no, supervisor_id, vote_date, vote, committee,
           nullif(lower(trim(subject, ' ')), '') AS subject, introduced_date, source_file
    FROM read_records LEFT JOIN vote_files USING (file_no)
    WHERE file_no IS NOT NULL AND supervisor_id IS NOT NULL AND vote_date IS NOT NULL
      AND vote IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_no, supervisor_id, vote_date
                               ORDER BY recorded_at DESC, vote, source_file) = 1),
positions AS (
    SELECT supervisor_id, lower(trim(subject, ' ')) AS subject, stated_date,
           string_agg(DISTINCT lower(trim(stance, ' '))) AS stance
    FROM campaign_positions p WHERE lower(trim(p.stance, ' ')) IN ('support', 'oppose', 'neutral')
    GROUP BY ALL),
contradictions AS (
    SELECT v.*, stance, stated_date FROM votes v ASOF JOIN positions p
      ON p.supervisor_id = v.supervisor_id AND p.subject = v.subject AND vote_date > stated_date
    WHERE stance = CASE vote WHEN 'no' THEN 'support' WHEN 'aye' THEN 'oppose' END)"""


def _monthly_totals_sql(
    table: str, date_column: str, agg_expr: str, where: str = "district IS NOT NULL"
) -> str:
    return f"""
    SELECT district, date_trunc('month', {date_column})::DATE AS month_start, {agg_expr}::BIGINT AS amount
    FROM {table} WHERE {date_column} IS NOT NULL AND {where} GROUP BY ALL"""


def _month_spine_sql(monthly_table: str) -> str:
    return f"""unnest((SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)
        FROM {monthly_table}))::DATE AS month_start"""


def _baseline_deviations_sql(monthly_table: str) -> str:
    return f"""(
    SELECT *, total / 6 AS baseline,
           CASE WHEN 4 * amount > total THEN 'surge' WHEN 9 * amount < total THEN 'drop'
           END AS direction
    FROM (SELECT district, month_start, coalesce(m.amount, 0) AS amount,
                 sum(m.amount) OVER earlier AS total
          FROM (SELECT DISTINCT district, {_month_spine_sql(monthly_table)} FROM {monthly_table})
          LEFT JOIN {monthly_table} m USING (district, month_start)
          WINDOW earlier AS (PARTITION BY district ORDER BY month_start
                             ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
          QUALIFY count(*) OVER earlier = 6 AND total > 0))"""


_OUTCOME_CTES = f"""
{REQUEST_CTES}, {OFFENCE_CTE}, {PERMIT_CTE},
eviction_months AS ({_monthly_totals_sql("eviction_facts", "filing_date", "count(*)")}),
request_months AS ({_monthly_totals_sql("request_facts", "opened_date", "count(*)")}),
crime_months AS (
    {_monthly_totals_sql("offences", "incident_date", "count(DISTINCT incident_number)", IS_KNOWN_DISTRICT)}),
housing_months AS (
    {_monthly_totals_sql("permits", "completed_date", "sum(units)", "units > 0 AND " + IS_KNOWN_DISTRICT)})"""

_MEASURE_CTES = f"""
{VOTE_CTES}, {_OUTCOME_CTES},
bad_months AS (
    SELECT district, month_start, 'tenants' AS subject
    FROM {_baseline_deviations_sql("eviction_months")} WHERE direction = 'surge'
    UNION ALL SELECT district, month_start, 'public safety'
    FROM {_baseline_deviations_sql("crime_months")} WHERE direction = 'surge'
    UNION ALL SELECT district, month_start, 'housing'
    FROM {_baseline_deviations_sql("housing_months")} WHERE direction = 'drop'),
measures AS (
    SELECT supervisor_id, subject, count(vote) AS roll_calls,
           count(*) FILTER (vote = 'absent') AS absences,
           count(*) FILTER (vote IN ('aye', 'no')) AS cast_votes,
           avg(days) FILTER (vote IN ('aye', 'no') AND days >= 0) AS mean_days,
           count(stance) AS contradictions, count(month_start) AS bad_months
    FROM (SELECT supervisor_id, subject, vote, vote_date - introduced_date AS days FROM votes
          UNION ALL BY NAME SELECT supervisor_id, subject, stance FROM contradictions
          UNION ALL BY NAME
          SELECT {district_holder_sql("b.district", "b.month_start")} AS supervisor_id, subject, month_start
          FROM bad_months b)
    WHERE supervisor_id IS NOT NULL AND subject IS NOT NULL GROUP BY ALL)"""

DEDUPLICATED_VOTES = f"WITH {VOTE_CTES} SELECT * FROM votes"

YEARLY_BEHAVIOR = f"""
WITH {VOTE_CTES}
SELECT supervisor_id, year(vote_date)::INT AS vote_year, count(*) AS roll_calls,
       count(*) FILTER (vote = 'aye') AS ayes, count(*) FILTER (vote = 'no') AS noes,
       count(*) FILTER (vote = 'absent') AS absences, count(*) FILTER (vote = 'excused') AS excused,
       absences / roll_calls AS absence_rate,
       avg(vote_date - introduced_date)
           FILTER (vote IN ('aye', 'no') AND introduced_date <= vote_date) AS mean_days_to_vote
FROM votes GROUP BY supervisor_id, vote_year
"""

COMMITTEE_WAIT_TIMES = f"""
WITH {VOTE_CTES}
SELECT coalesce(committee, '') AS committee, year(introduced_date)::INT AS introduced_year,
       count(*) AS file_count, count(*) FILTER (wait IS NULL) AS unvoted,
       count(*) FILTER (wait < 0) AS misdated,
       median(wait) FILTER (wait >= 0)::DOUBLE AS median_wait,
       max(wait) FILTER (wait >= 0)::INT AS max_wait
FROM (SELECT *, (SELECT min(vote_date) FROM votes v WHERE v.file_no = f.file_no)
                - introduced_date AS wait
      FROM vote_files f WHERE introduced_date IS NOT NULL)
GROUP BY ALL
"""

CONTRADICTING_VOTES = f"""
WITH {VOTE_CTES}
SELECT supervisor_id, file_no, vote_date, subject, vote, stance, stated_date FROM contradictions
"""

EVICTION_ANOMALIES = f"""
WITH {_OUTCOME_CTES}
SELECT district, month_start, amount AS evictions, baseline, direction
FROM {_baseline_deviations_sql("eviction_months")} WHERE direction IS NOT NULL
"""

CRIME_SPIKES = f"""
WITH {_OUTCOME_CTES}
SELECT district, month_start, amount AS incidents, baseline,
       (SELECT category FROM offences o
        WHERE o.district = s.district AND date_trunc('month', incident_date) = month_start
          AND category IS NOT NULL
        GROUP BY category ORDER BY count(*) DESC, category LIMIT 1) AS top_category
FROM {_baseline_deviations_sql("crime_months")} s WHERE direction = 'surge'
"""

HOUSING_SHORTFALLS = f"""
WITH {_OUTCOME_CTES}
SELECT district, month_start, amount AS completed_units, baseline
FROM {_baseline_deviations_sql("housing_months")} WHERE direction = 'drop'
"""

PERMIT_DELAYS = f"""
WITH {PERMIT_CTE}
SELECT district, year(filed_date)::INT AS filed_year,
       count(*) FILTER (issued_date IS NULL) AS waiting, count(delay) AS issued,
       quantile_disc(delay, 0.5) AS p50_days, quantile_disc(delay, 0.9) AS p90_days,
       quantile_disc(delay, 0.99) AS p99_days
FROM (SELECT *, if(issued_date >= filed_date, issued_date - filed_date, NULL)::INT AS delay
      FROM permits WHERE filed_date IS NOT NULL AND {IS_KNOWN_DISTRICT})
GROUP BY ALL
"""

HOUSING_BACKLOG = f"""
WITH {PERMIT_CTE},
projects AS (FROM permits WHERE units > 0 AND filed_date IS NOT NULL AND {IS_KNOWN_DISTRICT}),
dates AS (
    SELECT date_trunc('month', unnest(
        [filed_date, greatest(filed_date, issued_date, completed_date)])) AS month_start
    FROM projects),
states AS (
    SELECT g.district, month_start, units, last_day(month_start) AS month_end,
           CASE WHEN (coalesce(issued_date, completed_date) <= month_end) IS NOT TRUE THEN 1
                WHEN completed_date <= month_end THEN 3 ELSE 2 END AS stage
    FROM (SELECT district, {_month_spine_sql("dates")} FROM districts) g
    LEFT JOIN projects p ON p.district = g.district AND filed_date <= last_day(month_start))
SELECT district, month_start,
       coalesce(sum(units) FILTER (stage = 1), 0)::BIGINT AS units_awaiting_permit,
       coalesce(sum(units) FILTER (stage = 2), 0)::BIGINT AS units_under_way,
       coalesce(sum(units) FILTER (stage = 3), 0)::BIGINT AS units_completed
FROM states GROUP BY ALL
"""

ADDRESS_ACTIVITY = f"""
WITH {_OUTCOME_CTES},
addresses AS (
    SELECT district, {as_address("f.address")} AS address, count(*) AS evictions
    FROM eviction_facts f GROUP BY ALL)
SELECT *,
       (SELECT count(*) FROM request_facts r
        WHERE r.district = a.district AND r.address = a.address) AS requests,
       (SELECT count(DISTINCT incident_number) FROM offences o
        WHERE o.district = a.district AND o.address = a.address) AS crime_incidents,
       rank() OVER (PARTITION BY district ORDER BY evictions DESC)::INT AS district_rank
FROM addresses a WHERE district IS NOT NULL AND address IS NOT NULL
"""

DISTRICT_MONTHS = f"""
WITH {_OUTCOME_CTES},
counted AS (
    FROM (FROM eviction_months UNION FROM request_months UNION FROM crime_months
          UNION FROM housing_months) WHERE {IS_KNOWN_DISTRICT}),
grid AS (SELECT district, population, {_month_spine_sql("counted")} FROM districts)
SELECT district, month_start, {district_holder_sql("grid.district", "grid.month_start")} AS supervisor_id,
       coalesce(e.amount, 0) AS evictions, coalesce(r.amount, 0) AS requests,
       coalesce(c.amount, 0) AS crime_incidents, coalesce(h.amount, 0) AS completed_units,
       if(population > 0, 10000 * evictions / population, NULL) AS evictions_per_10k
FROM grid
LEFT JOIN eviction_months e USING (district, month_start)
LEFT JOIN request_months r USING (district, month_start)
LEFT JOIN crime_months c USING (district, month_start)
LEFT JOIN housing_months h USING (district, month_start)
"""

FLASHPOINTS = f"""
WITH {_MEASURE_CTES}
SELECT supervisor_id, subject, if(10 * absences > roll_calls, absences, 0) AS absence_receipts,
       contradictions AS contradiction_receipts, bad_months AS outcome_receipts,
       (sign(absence_receipts) + sign(contradictions) + sign(bad_months))::INT AS tiers
FROM measures WHERE tiers >= 2
"""

DEFAULT_RULE_FINDINGS = f"""
WITH {_MEASURE_CTES},
findings AS (
    SELECT supervisor_id, subject, 'frequent_absence' AS rule_name, 1 AS tier, absences AS receipts
    FROM measures WHERE 10 * absences > roll_calls
    UNION ALL SELECT supervisor_id, subject, 'slow_votes', 1, cast_votes
    FROM measures WHERE cast_votes >= 5 AND mean_days > 90
    UNION ALL SELECT supervisor_id, subject, 'broken_promise', 2, contradictions
    FROM measures WHERE contradictions > 0
    UNION ALL SELECT supervisor_id, subject,
        CASE subject WHEN 'tenants' THEN 'eviction_surge' WHEN 'housing' THEN 'housing_shortfall'
                     ELSE 'crime_spike' END, 3, bad_months
    FROM measures WHERE bad_months > 0)
SELECT *, count(DISTINCT tier) OVER (PARTITION BY supervisor_id, subject)::INT AS tiers,
       tiers >= 2 AS is_flashpoint
FROM findings
"""

RULE_SET_FINDINGS = f"""
WITH {VOTE_CTES}, {_OUTCOME_CTES},
rules AS (
    SELECT * REPLACE (lower(trim(signal, ' ')) AS signal,
                      nullif(lower(trim(subject, ' ')), '') AS subject)
    FROM flashpoint_rules WHERE min_receipts > 0),
months AS (
    SELECT *, 'eviction_surge' AS signal, 'tenants' AS subject FROM {_baseline_deviations_sql("eviction_months")}
    UNION ALL SELECT *, 'crime_spike', 'public safety' FROM {_baseline_deviations_sql("crime_months")}
    UNION ALL SELECT *, 'housing_shortfall', 'housing' FROM {_baseline_deviations_sql("housing_months")}),
evidence AS (
    SELECT supervisor_id, subject, vote_date AS dated, vote_date - introduced_date AS waited,
           if(vote = 'absent', 'absence', 'delay') AS signal
    FROM votes WHERE vote != 'excused'
    UNION ALL BY NAME
    SELECT supervisor_id, subject, vote_date AS dated, 'contradiction' AS signal FROM contradictions
    UNION ALL BY NAME
    SELECT {district_holder_sql("m.district", "m.month_start")} AS supervisor_id, subject, signal,
           month_start AS dated, amount, total
    FROM months m),
fired AS (
    SELECT rule_set, supervisor_id, e.subject, rule_id, signal, tier, count(*) AS receipts,
           min(dated) AS first_day, max(dated) AS last_day
    FROM evidence e JOIN rules r USING (signal)
    WHERE supervisor_id IS NOT NULL AND e.subject = coalesce(r.subject, e.subject)
      AND (dated < date_from OR dated > date_to) IS NOT TRUE
      AND CASE WHEN signal IN ('absence', 'contradiction') THEN true
               WHEN signal = 'delay' THEN threshold >= 0 AND waited > threshold
               WHEN threshold <= 0 THEN false
               WHEN signal = 'housing_shortfall' THEN total > 6 * amount * threshold
               ELSE 6 * amount > total * threshold END
    GROUP BY ALL HAVING count(*) >= min(min_receipts))
SELECT *, count(DISTINCT tier) OVER (PARTITION BY rule_set, supervisor_id, subject)::INT AS tiers,
       tiers >= 2 AS is_flashpoint
FROM fired
"""

CLAIM_VERDICTS = f"""
WITH findings AS MATERIALIZED ({RULE_SET_FINDINGS}),
claims AS (
    SELECT * REPLACE (nullif(lower(trim(subject, ' ')), '') AS subject) FROM golden_cases)
SELECT *, CASE WHEN rule_set NOT IN (SELECT rule_set FROM flashpoint_rules) THEN 'unknown_rule_set'
               WHEN supervisor_id NOT IN (SELECT supervisor_id FROM supervisors)
                   THEN 'unknown_supervisor'
               WHEN claimed AND tiers < 2 THEN 'missed'
               WHEN NOT claimed AND tiers >= 2 THEN 'unexpected' ELSE 'confirmed' END AS verdict
FROM (SELECT c.*, count(DISTINCT tier)::INT AS tiers
      FROM claims c LEFT JOIN findings USING (rule_set, supervisor_id, subject) GROUP BY ALL)
"""
