"""DuckDB SQL reference implementations of the queries in ``queries.archives``.

Hash columns whose format is implementation-defined are omitted.
"""

from recordflow.queries.common_sql import (
    IS_JSON_OBJECT,
    LANDING_ORDER,
    LATEST_FIRST,
    IS_NOT_ORPHAN,
    as_address,
    as_date,
    as_integer,
    as_utc,
    field,
)


def _clean_field(name: str) -> str:
    return f"nullif(trim({field(name)}, ' '), '')"


def _is_parseable(name: str, parser) -> str:
    return f"(coalesce({field(name)}, '') = '' OR {parser(field(name))} IS NOT NULL)"


_REQUEST_FIELDS = """service_request_id, opened_date, category, subcategory, description, address,
    agency_notes, district"""

REQUEST_CTES = f"""
typed_requests AS (
    SELECT {LANDING_ORDER},
           {_clean_field("service_request_id")} AS service_request_id,
           {as_date(_clean_field("opened_date"))} AS opened_date,
           {_clean_field("category")} AS category,
           {_clean_field("subcategory")} AS subcategory,
           {_clean_field("description")} AS description,
           {as_address(field("address"))} AS address,
           {_clean_field("agency_notes")} AS agency_notes,
           {as_integer(_clean_field("district"))} AS district
    FROM archive_landing
    WHERE dataset = 'requests' AND {IS_JSON_OBJECT}
      AND ({_clean_field("opened_date")} IS NULL OR opened_date IS NOT NULL)
      AND ({_clean_field("district")} IS NULL OR district IS NOT NULL)),
request_facts AS (
    FROM typed_requests WHERE service_request_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY service_request_id ORDER BY {LANDING_ORDER}) = 1
    UNION ALL
    FROM typed_requests WHERE service_request_id IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY address, opened_date, category, description ORDER BY {LANDING_ORDER}) = 1)"""

OFFENCE_CTE = f"""
offences AS (
    SELECT {_clean_field("incident_number")} AS incident_number,
           {_clean_field("incident_code")} AS incident_code,
           {as_date(field("incident_date"))} AS incident_date,
           {_clean_field("category")} AS category,
           {_clean_field("resolution")} AS resolution,
           {as_address(field("address"))} AS address,
           {as_integer(field("district"))} AS district,
           count(*) OVER (PARTITION BY incident_number, incident_code) AS deliveries
    FROM archive_landing
    WHERE dataset = 'crime' AND incident_number IS NOT NULL AND incident_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY incident_number, incident_code ORDER BY {LATEST_FIRST}) = 1)"""

PERMIT_CTE = f"""
permits AS (
    SELECT {_clean_field("permit_number")} AS permit_number,
           {_clean_field("permit_type")} AS permit_type,
           {_clean_field("status")} AS status,
           {as_date(field("filed_date"))} AS filed_date,
           {as_date(field("issued_date"))} AS issued_date,
           {as_date(field("completed_date"))} AS completed_date,
           {as_integer(field("units"))}::INTEGER AS units,
           {as_integer(field("district"))} AS district
    FROM archive_landing WHERE dataset = 'permits' AND permit_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY permit_number ORDER BY {LATEST_FIRST}) = 1)"""

STAGED_REQUESTS = f"""
WITH {REQUEST_CTES}
SELECT {as_utc("ingested_at")} AS landed_at, source_file, row_number, {_REQUEST_FIELDS}
FROM typed_requests
QUALIFY row_number() OVER (PARTITION BY {_REQUEST_FIELDS} ORDER BY {LANDING_ORDER}) = 1
"""

REQUEST_FACTS = f"""
WITH {REQUEST_CTES}
SELECT if(service_request_id IS NULL, 'hash', 'id') AS key_kind, {_REQUEST_FIELDS}, source_file
FROM request_facts
"""

REQUEST_COUNTS = f"""
WITH {REQUEST_CTES}
SELECT district, date_trunc('month', opened_date)::DATE AS month_start,
       coalesce(category, '') AS category, count(*) AS requests,
       count(*) FILTER ({as_utc("ingested_at")}::DATE - opened_date > 30) AS late_requests
FROM request_facts WHERE district IS NOT NULL AND opened_date IS NOT NULL GROUP BY ALL
"""

CURRENT_OFFENCES = f"WITH {OFFENCE_CTE} SELECT * FROM offences"

CURRENT_PERMITS = f"WITH {PERMIT_CTE} SELECT * FROM permits"

FIRST_CRIME_AND_PERMIT_RECORDS = f"""
WITH records AS (
    SELECT *, {field("incident_number")} AS record_key, {field("incident_code")} AS sub_key,
           {as_date(field("incident_date"))} AS event_date
    FROM archive_landing WHERE dataset = 'crime' AND {_is_parseable("incident_date", as_date)}
    UNION ALL
    SELECT *, {field("permit_number")}, '', {as_date(field("filed_date"))}
    FROM archive_landing
    WHERE dataset = 'permits' AND {_is_parseable("filed_date", as_date)}
      AND {_is_parseable("issued_date", as_date)} AND {_is_parseable("completed_date", as_date)}),
located AS (
    SELECT *, trim({field("address")}, ' ') AS address, {as_integer(field("district"))} AS district
    FROM records WHERE {_is_parseable("district", as_integer)})
SELECT dataset, record_key, sub_key, event_date, address, district
FROM located WHERE record_key IS NOT NULL AND sub_key IS NOT NULL AND {IS_NOT_ORPHAN}
QUALIFY row_number() OVER (PARTITION BY dataset, record_key, sub_key ORDER BY {LANDING_ORDER}) = 1
"""

# Eviction records are flat, so sorting the top-level keys is enough to canonicalise them.
DUPLICATE_EVICTION_RECORDS = f"""
SELECT md5(canonical) AS content_md5, canonical, count(*) AS landed_rows,
       count(DISTINCT source_file) AS source_files
FROM (SELECT source_file, if({IS_JSON_OBJECT}, concat('{{', members, '}}'), json(data)::TEXT) canonical
      FROM (SELECT *, (SELECT string_agg(to_json(key) || ':' || value, ',' ORDER BY key)
                       FROM json_each(data)) AS members
            FROM eviction_landing WHERE json_valid(data)))
GROUP BY canonical HAVING count(*) > 1
"""

FIELD_PROFILE_WITH_EXACT_COUNTS = f"""
SELECT dataset, key AS field_name, count(*) AS present_rows,
       count(*) FILTER (type = 'NULL') AS null_rows,
       count(*) FILTER (type = 'VARCHAR' AND trim(value ->> '$', ' ') = '') AS blank_rows,
       count(*) FILTER (type IN ('OBJECT', 'ARRAY')) AS nested_rows,
       count(DISTINCT value ->> '$') FILTER (type NOT IN ('OBJECT', 'ARRAY')) AS distinct_values
FROM (FROM archive_landing WHERE {IS_JSON_OBJECT}),
     json_each(data)
GROUP BY ALL
"""

ROWS_PER_YEARLY_POLL = f"""
SELECT year(arrived)::INT AS poll_year, count(*) AS landed_rows,
       (sum(count(*)) OVER (ORDER BY year(arrived)))::BIGINT AS total_rows,
       max(arrived) AS last_seen
FROM (SELECT DISTINCT *, {as_utc("ingested_at")} AS arrived
      FROM archive_landing WHERE dataset = 'requests')
GROUP BY year(arrived)
"""

REQUESTS_LANDED_PER_YEAR = f"""
SELECT year({as_utc("ingested_at")})::INT AS landing_year, count(*) AS landed_rows,
       count(DISTINCT source_file) AS source_files, max({as_utc("ingested_at")}) AS last_seen
FROM (SELECT DISTINCT * FROM archive_landing WHERE dataset = 'requests') GROUP BY ALL
"""
