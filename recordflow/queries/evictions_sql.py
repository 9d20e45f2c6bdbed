"""DuckDB SQL equivalents of the queries in ``queries.evictions``, excluding generated IDs."""

from recordflow.queries.common_sql import (
    IS_JSON_OBJECT,
    IS_KNOWN_DISTRICT,
    LANDING_ORDER,
    LATEST_FIRST,
    IS_NOT_ORPHAN,
    as_date,
    as_integer,
    as_utc,
    field,
)

_FIELDS = "case_number, address, filing_date, reason, district"


def _typed_records_sql(landing_table: str) -> str:
    return f"""
    SELECT *, bad_date OR bad_district AS unreadable,
           md5(to_json({{'address': address, 'case_number': case_number, 'district': district,
                        'filing_date': filing_date, 'reason': reason}})::VARCHAR) AS row_hash
    FROM (SELECT source_file, row_number, ingested_at, data,
                 {field("case_number")} AS case_number,
                 trim({field("address")}, ' ') AS address,
                 {as_date(field("filing_date"))} AS filing_date,
                 trim({field("reason")}, ' ') AS reason,
                 {as_integer(field("district"))} AS district,
                 filing_date IS NULL AND coalesce({field("filing_date")}, '') <> '' AS bad_date,
                 district IS NULL AND coalesce({field("district")}, '') <> '' AS bad_district
          FROM {landing_table})"""


_LAYER_CTES = f"""
typed AS ({_typed_records_sql("eviction_landing")}),
readable AS (FROM typed WHERE case_number IS NOT NULL AND NOT unreadable),
staged AS (
    FROM readable QUALIFY row_number() OVER (PARTITION BY row_hash ORDER BY {LANDING_ORDER}) = 1),
inserted AS (
    FROM staged ANTI JOIN eviction_facts USING (case_number) WHERE {IS_NOT_ORPHAN}
    QUALIFY row_number() OVER (PARTITION BY case_number ORDER BY {LANDING_ORDER}) = 1)"""

STAGED_VERSIONS = f"WITH {_LAYER_CTES} SELECT row_hash, {_FIELDS}, source_file, row_number FROM staged"

NEW_FACTS = (
    f"WITH {_LAYER_CTES} SELECT {_FIELDS}, source_file, row_number FROM inserted"
)

FACTS_AFTER_INSERT = f"""
WITH {_LAYER_CTES}
SELECT {_FIELDS}, supervisor_id, source, false AS inserted FROM eviction_facts
UNION ALL SELECT {_FIELDS}, NULL, 'staging', true FROM inserted
"""

FACTS_AFTER_UPSERT = f"""
WITH {_LAYER_CTES},
latest AS (
    FROM readable WHERE {IS_NOT_ORPHAN}
    QUALIFY row_number() OVER (PARTITION BY case_number ORDER BY {LATEST_FIRST}) = 1),
changes AS (
    SELECT l.*, f.supervisor_id, if(f.eviction_id IS NULL, 'inserted', 'updated') AS outcome
    FROM latest l LEFT JOIN eviction_facts f USING (case_number)
    WHERE f.eviction_id IS NULL OR l.ingested_at > f.ingested_at AND (
        l.address IS DISTINCT FROM f.address OR l.filing_date IS DISTINCT FROM f.filing_date
        OR l.reason IS DISTINCT FROM f.reason OR l.district IS DISTINCT FROM f.district))
SELECT {_FIELDS}, supervisor_id, outcome FROM changes
UNION ALL
SELECT {_FIELDS}, supervisor_id, 'unchanged'
FROM eviction_facts ANTI JOIN changes USING (case_number)
"""

STAGING_CHECKS = f"""
WITH {_LAYER_CTES}
SELECT count(*) AS staged_rows,
       count(*) FILTER (case_number IS NULL) AS null_case_numbers,
       count(*) FILTER (NOT {IS_NOT_ORPHAN}) AS missing_district_refs,
       (SELECT count(*) FROM typed WHERE case_number IS NULL) AS dropped_null_keys,
       count(*) FILTER (case_number IS NULL OR NOT {IS_NOT_ORPHAN}) = 0 AS passed
FROM staged
"""

DELIVERY_LOAD_RESULTS = f"""
WITH {_LAYER_CTES},
loads AS (
    SELECT *, CASE WHEN bad_values > 0 THEN 'staging_failed' WHEN orphans > 0 THEN 'core_failed'
                   ELSE 'loaded' END AS status
    FROM (SELECT source_file, ingested_at, count(*) AS landed_rows,
                 count(case_number) FILTER (unreadable) AS bad_values,
                 count(case_number) FILTER (NOT unreadable AND NOT {IS_NOT_ORPHAN}) AS orphans
          FROM typed GROUP BY source_file, ingested_at)),
firsts AS (
    SELECT source_file, ingested_at, case_number
    FROM readable JOIN loads USING (source_file, ingested_at) WHERE status = 'loaded'
    QUALIFY row_number() OVER (PARTITION BY case_number ORDER BY {LANDING_ORDER}) = 1)
SELECT source_file, {as_utc("ingested_at")} AS ingested_at, landed_rows, bad_values, orphans,
       status, count(case_number) AS facts_inserted
FROM loads LEFT JOIN firsts USING (source_file, ingested_at) GROUP BY ALL
"""

QUARANTINED_RECORDS = f"""
WITH {_LAYER_CTES}
FROM (SELECT source_file, row_number, {as_utc("ingested_at")} AS ingested_at,
             concat_ws(',', if(bad_date, 'bad_date', NULL), if(bad_district, 'bad_district', NULL),
                       if(trim(case_number, ' ') = '', 'blank_key', NULL),
                       if(case_number IS NULL, 'null_key', NULL),
                       if(NOT {IS_NOT_ORPHAN}, 'orphan_district', NULL)) AS reasons,
             data
      FROM typed)
WHERE reasons <> ''
"""

RECOVERED_VERSIONS = f"""
WITH {_LAYER_CTES},
lowered AS (
    SELECT {LANDING_ORDER}, json_group_object(name, value)::VARCHAR AS data
    FROM (SELECT {LANDING_ORDER}, lower(key) AS name, arg_max_null(value, id) AS value
          FROM (FROM eviction_landing WHERE {IS_JSON_OBJECT}), json_each(data)
          WHERE NOT list_contains(json_keys(data), 'case_number') GROUP BY ALL)
    GROUP BY ALL)
SELECT row_hash, {_FIELDS}, count(*) AS landed_rows,
       row_hash IN (SELECT row_hash FROM staged) AS already_staged
FROM ({_typed_records_sql("lowered")}) WHERE case_number IS NOT NULL AND NOT unreadable
GROUP BY row_hash, {_FIELDS}
"""

REPLAYED_LOADS = f"""
SELECT source_file, ingested_at, landed_rows,
       first(source_file) OVER equal_loads AS first_file,
       first(ingested_at) OVER equal_loads AS first_ingested_at,
       row_number() OVER equal_loads > 1 AS is_replay
FROM (SELECT source_file, {as_utc("ingested_at")} AS ingested_at, count(*) AS landed_rows,
             list((row_number, data) ORDER BY row_number) AS content
      FROM eviction_landing GROUP BY ALL)
WINDOW equal_loads AS (PARTITION BY content ORDER BY ingested_at, source_file)
"""

RECORD_OUTCOMES_PER_FILE = f"""
WITH {_LAYER_CTES},
fates AS (
    SELECT source_file, CASE
        WHEN case_number IS NULL THEN 'null_key'
        WHEN unreadable THEN 'unreadable'
        WHEN is_staged IS NULL THEN 'repeated'
        WHEN NOT {IS_KNOWN_DISTRICT} THEN 'orphaned'
        WHEN case_number IN (SELECT case_number FROM eviction_facts) THEN 'already_stored'
        WHEN is_inserted IS NULL THEN 'superseded'
        ELSE 'inserted' END AS fate
    FROM typed
    LEFT JOIN (SELECT {LANDING_ORDER}, true AS is_staged FROM staged) USING ({LANDING_ORDER})
    LEFT JOIN (SELECT {LANDING_ORDER}, true AS is_inserted FROM inserted) USING ({LANDING_ORDER}))
SELECT source_file, count(*) AS landed,
       count(*) FILTER (fate = 'null_key') AS null_key,
       count(*) FILTER (fate = 'unreadable') AS unreadable,
       count(*) FILTER (fate = 'repeated') AS repeated,
       count(*) FILTER (fate = 'orphaned') AS orphaned,
       count(*) FILTER (fate = 'already_stored') AS already_stored,
       count(*) FILTER (fate = 'superseded') AS superseded,
       count(*) FILTER (fate = 'inserted') AS inserted
FROM fates GROUP BY source_file
"""

UNAPPLIED_CORRECTIONS = f"""
WITH {_LAYER_CTES}
FROM (SELECT row_hash, unnest(['address', 'filing_date', 'reason', 'district']) AS field_name,
             case_number,
             unnest([f.address, f.filing_date::TEXT, f.reason, f.district::TEXT]) AS stored_value,
             unnest([s.address, s.filing_date::TEXT, s.reason, s.district::TEXT]) AS staged_value
      FROM staged s JOIN eviction_facts f USING (case_number))
WHERE stored_value IS DISTINCT FROM staged_value
"""

FACTS_WITH_VERSION_COUNTS = f"""
WITH {_LAYER_CTES}
SELECT *, (SELECT count(*) FROM staged s WHERE s.case_number = f.case_number) AS staged_versions
FROM (SELECT {_FIELDS} FROM eviction_facts UNION ALL SELECT {_FIELDS} FROM inserted) f
"""
