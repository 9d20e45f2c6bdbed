"""DuckDB SQL equivalents of the queries in ``queries.dimensions``."""

from recordflow.queries.common_sql import field


def district_holder_sql(district_expr: str, date_expr: str) -> str:
    """Return a scalar subquery for the ID of a district's supervisor as of a given date."""
    return f"""(
        SELECT t.supervisor_id FROM supervisor_terms t SEMI JOIN supervisors USING (supervisor_id)
        WHERE t.district = {district_expr} AND t.valid_from <= {date_expr}
          AND coalesce({date_expr} < t.valid_to, true)
        ORDER BY t.valid_from DESC, t.supervisor_id LIMIT 1)"""


def _missing_parents_sql(child: str, column: str, parent: str) -> str:
    return f"""
    SELECT '{child}' AS child_table, '{column}' AS child_column, {column}::TEXT AS missing_value,
           count(*) AS row_count
    FROM {child} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL GROUP BY ALL"""


SEEDED_MEMBERS = """
SELECT 'district' AS dimension, district::TEXT AS member_key, name, district, false AS inserted
FROM districts
UNION ALL
SELECT 'district', n::TEXT, 'District ' || n, n, true
FROM range(1, 12) seeds(n) WHERE n NOT IN (SELECT district FROM districts)
UNION ALL
SELECT 'supervisor', supervisor_id, full_name, district, false FROM supervisors
UNION ALL
SELECT 'supervisor', 'sup-0' || n, 'TBD Supervisor ' || n, n, true
FROM range(1, 3) seeds(n) WHERE 'sup-0' || n NOT IN (SELECT supervisor_id FROM supervisors)
"""

ENRICHED_EVICTIONS = f"""
SELECT eviction_id, case_number, filing_date, f.district, d.name AS district_name, population,
       try_cast({field("renter_percent", "demographics")} AS DOUBLE) AS renter_percent,
       f.supervisor_id, full_name AS supervisor_name, party
FROM eviction_facts f
LEFT JOIN districts d ON d.district = f.district
LEFT JOIN supervisors s ON s.supervisor_id = f.supervisor_id
"""

BACKFILLED_SUPERVISORS = f"""
SELECT eviction_id, holder_id, coalesce(entered, holder_id) AS supervisor_id,
       coalesce(entered <> holder_id, false) AS conflict
FROM (SELECT eviction_id, supervisor_id AS entered,
             {district_holder_sql("f.district", "f.filing_date")} AS holder_id
      FROM eviction_facts f)
"""

PARSED_VOTES_CTE = r"""
read_records AS (
    SELECT nullif(trim(file_no, ' '), '') AS file_no, district, source_file, recorded_at,
           (SELECT min(supervisor_id) FROM supervisors
            WHERE lower(trim(voter, ' ')) IN (lower(supervisor_id), lower(full_name))
            HAVING count(*) = 1) AS supervisor_id,
           if(r.vote_date SIMILAR TO ' *(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}) *',
              try_strptime(trim(r.vote_date), ['%Y-%m-%d', '%m/%d/%Y']), NULL)::DATE AS vote_date,
           CASE WHEN lower(trim(r.vote, ' ')) IN ('aye', 'yes', 'y') THEN 'aye'
                WHEN lower(trim(r.vote, ' ')) IN ('no', 'nay', 'n') THEN 'no'
                WHEN lower(trim(r.vote, ' ')) IN ('absent', 'excused') THEN lower(trim(r.vote, ' '))
           END AS vote
    FROM vote_records r)"""

_OBSERVED_TERM_CTES = f"""
{PARSED_VOTES_CTE},
seats AS (
    SELECT supervisor_id, vote_date, district FROM read_records
    WHERE supervisor_id IS NOT NULL AND vote_date IS NOT NULL AND district IS NOT NULL
    GROUP BY supervisor_id, vote_date, district
    QUALIFY row_number() OVER (
        PARTITION BY supervisor_id, vote_date ORDER BY count(*) DESC, district) = 1),
observed AS (
    SELECT supervisor_id, vote_date AS valid_from,
           lead(vote_date) OVER (PARTITION BY supervisor_id ORDER BY vote_date) AS valid_to,
           district
    FROM (FROM seats QUALIFY district IS DISTINCT FROM
          lag(district) OVER (PARTITION BY supervisor_id ORDER BY vote_date)))"""

OBSERVED_TERMS = f"""
WITH {_OBSERVED_TERM_CTES}
SELECT *, (SELECT count(*) FROM seats s
           WHERE s.supervisor_id = o.supervisor_id AND vote_date >= valid_from
             AND coalesce(vote_date < valid_to, true)) AS observed_days
FROM observed o
"""

MERGED_TERMS = f"""
WITH {_OBSERVED_TERM_CTES},
last_terms AS (
    FROM supervisor_terms QUALIFY valid_from = max(valid_from) OVER (PARTITION BY supervisor_id)),
added AS (
    SELECT o.* FROM observed o LEFT JOIN last_terms l ON l.supervisor_id = o.supervisor_id
    WHERE l.supervisor_id IS NULL
       OR o.valid_from > l.valid_from AND coalesce(o.valid_from >= l.valid_to, true)
    QUALIFY row_number() OVER (PARTITION BY o.supervisor_id ORDER BY o.valid_from) > 1
         OR l.valid_to IS NOT NULL OR l.district IS DISTINCT FROM o.district),
closed AS (
    SELECT l.supervisor_id, l.valid_from, min(a.valid_from) AS valid_to, l.district
    FROM last_terms l JOIN added a USING (supervisor_id) WHERE l.valid_to IS NULL GROUP BY ALL)
SELECT supervisor_id, valid_from, valid_to, district, 'unchanged' AS outcome
FROM supervisor_terms ANTI JOIN closed USING (supervisor_id, valid_from)
UNION ALL SELECT *, 'closed' FROM closed
UNION ALL SELECT *, 'inserted' FROM added
"""

TERM_COVERAGE = """
SELECT district, year(filing_date)::INT AS filing_year,
       count(*) FILTER (terms = 0) AS uncovered,
       count(*) FILTER (terms = 1) AS covered_once,
       count(*) FILTER (terms > 1) AS overlapped,
       min(filing_date) FILTER (terms <> 1) AS first_problem_date,
       max(filing_date) FILTER (terms <> 1) AS last_problem_date
FROM (SELECT *, (SELECT count(*) FROM supervisor_terms t
                 WHERE t.district = f.district AND valid_from <= filing_date
                   AND coalesce(filing_date < valid_to, true)) AS terms
      FROM eviction_facts f WHERE district IS NOT NULL AND filing_date IS NOT NULL)
GROUP BY ALL
"""

TERM_OUTCOMES = """
WITH calendar AS (
    SELECT unnest(generate_series(min(filing_date), max(filing_date), INTERVAL 1 DAY))::DATE AS day
    FROM eviction_facts),
days AS (
    SELECT t.*, day >= valid_from AND coalesce(day < valid_to, true) AS during,
           day BETWEEN valid_from - 365 AND valid_from - 1 AS earlier,
           (SELECT count(*) FROM eviction_facts f
            WHERE f.district = t.district AND filing_date = day) AS filed
    FROM supervisor_terms t JOIN calendar ON day >= valid_from - 365 WHERE district IS NOT NULL)
SELECT supervisor_id, valid_from, district,
       count(*) FILTER (during)::INT AS term_days,
       sum(if(during, filed, 0))::BIGINT AS evictions,
       count(*) FILTER (earlier)::INT AS prior_days,
       sum(if(earlier, filed, 0))::BIGINT AS prior_evictions,
       (evictions / term_days) / (nullif(prior_evictions, 0) / prior_days) AS rate_ratio
FROM days GROUP BY supervisor_id, valid_from, district HAVING term_days > 0
"""

MISSING_PARENTS = f"""
{_missing_parents_sql("eviction_facts", "district", "districts")}
UNION ALL {_missing_parents_sql("supervisor_terms", "district", "districts")}
UNION ALL {_missing_parents_sql("vote_records", "district", "districts")}
UNION ALL {_missing_parents_sql("eviction_facts", "supervisor_id", "supervisors")}
UNION ALL {_missing_parents_sql("supervisor_terms", "supervisor_id", "supervisors")}
UNION ALL {_missing_parents_sql("campaign_positions", "supervisor_id", "supervisors")}
UNION ALL {_missing_parents_sql("vote_records", "file_no", "vote_files")}
"""

CONSTRAINT_VIOLATIONS = """
SELECT 'facts_key' AS constraint_name, count(*) AS checked_rows,
       count(*) - count(DISTINCT eviction_id) AS violations FROM eviction_facts
UNION ALL SELECT 'corpus_key', count(*), count(*) - count(DISTINCT emb_id) FROM request_corpus
UNION ALL SELECT 'terms_key', count(*), count(*) - count(DISTINCT (supervisor_id, valid_from))
    FILTER (supervisor_id IS NOT NULL AND valid_from IS NOT NULL) FROM supervisor_terms
UNION ALL SELECT 'votes_key', count(*), count(*) - count(DISTINCT (file_no, voter, vote_date))
    FILTER (file_no IS NOT NULL AND voter IS NOT NULL AND vote_date IS NOT NULL) FROM vote_records
UNION ALL SELECT 'facts_case_unique', count(*), count(case_number) - count(DISTINCT case_number)
    FROM eviction_facts
UNION ALL SELECT 'corpus_text_unique', count(*), count(text) - count(DISTINCT text)
    FROM request_corpus
UNION ALL SELECT 'supervisor_name_filled', count(*), count(*) - count(full_name) FROM supervisors
UNION ALL SELECT 'corpus_text_filled', count(*), count(*) - count(text) FROM request_corpus
UNION ALL SELECT 'corpus_vector_length', count(*), count(*) FILTER (len(embedding) <> 64)
    FROM request_corpus
"""

IMPORT_OUTCOMES = """
WITH judged AS (
    SELECT *,
           district NOT BETWEEN 1 AND 11 AS unseeded_district,
           supervisor_id NOT IN ('sup-01', 'sup-02') AS unseeded_supervisor,
           if(case_number IS NOT NULL
              AND eviction_id > min(eviction_id) OVER (PARTITION BY case_number),
              'repeated_case', NULL) AS repeated
    FROM eviction_facts),
reasons AS (
    SELECT *,
           concat_ws(',', if(unseeded_district, 'orphan_district', NULL),
                     if(unseeded_supervisor, 'orphan_supervisor', NULL), repeated) AS first_reasons,
           concat_ws(',',
               if(unseeded_district AND district NOT IN (SELECT district FROM districts),
                  'orphan_district', NULL),
               if(unseeded_supervisor
                  AND supervisor_id NOT IN (SELECT supervisor_id FROM supervisors),
                  'orphan_supervisor', NULL),
               repeated) AS open_reasons
    FROM judged)
SELECT eviction_id, case_number, address, filing_date, reason, district, supervisor_id,
       CASE WHEN open_reasons != '' THEN 'held' WHEN first_reasons != '' THEN 'released'
            ELSE 'imported' END AS outcome,
       first_reasons, open_reasons
FROM reasons
"""
