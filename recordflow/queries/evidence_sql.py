"""DuckDB SQL reference implementations of the queries in ``queries.evidence``."""

from recordflow.queries.accountability_sql import VOTE_CTES
from recordflow.queries.common_sql import as_iso_date, strip_whitespace

_DOCUMENT_CTES = """
papers AS (
    SELECT file_path, file_text, split_part(file_path, '/', 2) AS snapshot,
           regexp_replace(file_path, '^evidence/[^/]*/', '') AS doc_path,
           sha256(file_text) AS sha256, strlen(file_text) AS byte_length
    FROM raw_files WHERE regexp_matches(file_path, '^evidence/(previous|current)/')),
manifest AS (
    SELECT doc_path,
           CASE WHEN p.sha256 IS NULL THEN 'new' WHEN c.sha256 IS NULL THEN 'missing'
                WHEN c.sha256 = p.sha256 THEN 'unchanged' ELSE 'changed' END AS status,
           c.byte_length, c.sha256, p.sha256 AS previous_sha256
    FROM (FROM papers WHERE snapshot = 'current') c
    FULL JOIN (FROM papers WHERE snapshot = 'previous') p USING (doc_path))"""

_AGENDA_ITEM_CTES = f"""
{_DOCUMENT_CTES},
lines AS (
    SELECT doc_path, line_no, {strip_whitespace("raw_line")} AS line,
           CASE WHEN regexp_matches(line, '(?i)^meeting [^ :]+:') THEN 'meeting'
                WHEN regexp_matches(line, '(?i)^file [^ :]+:') THEN 'file'
                WHEN line ILIKE 'action:%' THEN 'action' END AS keyword,
           split_part(split_part(line, ':', 1), ' ', 2) AS value,
           {strip_whitespace("line[strpos(line, ':') + 1:]")} AS rest
    FROM (SELECT doc_path, unnest(parts) AS raw_line, generate_subscripts(parts, 1)::INT AS line_no
          FROM (SELECT file_path AS doc_path, string_split(file_text, chr(10)) AS parts
                FROM papers))),
sections AS (
    SELECT *, count(*) FILTER (keyword IN ('meeting', 'file'))
              OVER (PARTITION BY doc_path ORDER BY line_no) AS section
    FROM lines),
all_items AS (
    SELECT i.doc_path AS file_path, i.line_no, {as_iso_date("m.value")} AS meeting_date,
           m.rest AS committee, i.value AS file_no,
           (SELECT lower(arg_max(a.rest, a.line_no)) FROM sections a
            WHERE a.doc_path = i.doc_path AND a.section = i.section AND a.keyword = 'action'
           ) AS action_taken,
           i.value IN (SELECT file_no FROM vote_files) AS known_file
    FROM (FROM sections WHERE keyword = 'file') i
    ASOF LEFT JOIN (FROM lines WHERE keyword = 'meeting') m
      ON m.doc_path = i.doc_path AND i.line_no > m.line_no),
items AS (
    SELECT doc_path, all_items.* EXCLUDE (file_path)
    FROM all_items JOIN papers USING (file_path) WHERE snapshot = 'current')"""

MANIFEST_CHANGES = f"WITH {_DOCUMENT_CTES} SELECT * FROM manifest"

STORED_CONTENTS = f"""
WITH {_DOCUMENT_CTES}
SELECT sha256, byte_length, max(snapshot) AS first_snapshot,
       first(file_path ORDER BY snapshot DESC, file_path) AS first_path,
       count(*) AS sightings, true AS verified
FROM papers GROUP BY sha256, byte_length
"""

CONTRADICTIONS_WITH_EVIDENCE = f"""
WITH {VOTE_CTES}, {_DOCUMENT_CTES}
SELECT supervisor_id, file_no, vote_date, source_file, coalesce(status, 'unknown') AS doc_status,
       coalesce(sha256, previous_sha256) AS sha256, doc_status IN ('unchanged', 'new') AS verifiable
FROM contradictions LEFT JOIN manifest ON doc_path = source_file
"""

AGENDA_ITEMS = f"WITH {_AGENDA_ITEM_CTES} SELECT * FROM items"

TRACED_ROLL_CALLS = f"""
WITH {VOTE_CTES}, {_AGENDA_ITEM_CTES}
SELECT *, coalesce((SELECT CASE WHEN bool_or(meeting_date = vote_date) THEN 'confirmed'
                                WHEN bool_or(meeting_date IS NULL) THEN 'undated'
                                WHEN count(*) > 0 THEN 'other_date' END
                    FROM items WHERE doc_path = source_file AND items.file_no = r.file_no),
                   if(source_file IN (SELECT doc_path FROM papers WHERE snapshot = 'current'),
                      'not_found', 'document_missing')) AS finding
FROM (SELECT source_file, file_no, vote_date, count(*) AS votes FROM votes GROUP BY ALL) r
"""

FILE_AUDIT_TRAILS = f"""
WITH {VOTE_CTES}, {_AGENDA_ITEM_CTES},
heard AS (
    SELECT file_no, count(DISTINCT (meeting_date, committee)) AS hearings,
           count(DISTINCT (meeting_date, committee))
               FILTER (action_taken IN ('continued', 'tabled')) AS deferrals,
           max(meeting_date) AS last_heard,
           last(committee ORDER BY meeting_date, doc_path, line_no) AS last_committee,
           last(action_taken ORDER BY meeting_date, doc_path, line_no) AS last_action
    FROM items WHERE meeting_date IS NOT NULL GROUP BY file_no),
voted AS (
    SELECT file_no, count(DISTINCT vote_date) AS roll_calls, max(vote_date) AS last_vote_date,
           count(*) FILTER (is_last AND vote = 'aye') AS ayes,
           count(*) FILTER (is_last AND vote = 'no') AS noes,
           count(*) FILTER (is_last AND vote = 'absent') AS absences,
           count(*) FILTER (is_last AND vote = 'excused') AS excused
    FROM (SELECT *, vote_date = max(vote_date) OVER (PARTITION BY file_no) AS is_last FROM votes)
    GROUP BY file_no)
SELECT file_no, coalesce(hearings, 0) AS hearings, coalesce(deferrals, 0) AS deferrals,
       last_heard, last_committee, last_action, coalesce(roll_calls, 0) AS roll_calls,
       last_vote_date, coalesce(ayes, 0) AS ayes, coalesce(noes, 0) AS noes,
       coalesce(absences, 0) AS absences, coalesce(excused, 0) AS excused,
       if(greatest(last_heard, last_vote_date) >= introduced_date,
          greatest(last_heard, last_vote_date) - introduced_date, NULL)::INT AS days_in_process
FROM vote_files LEFT JOIN heard USING (file_no) LEFT JOIN voted USING (file_no)
"""

HEARING_FACTS = f"""
WITH {_AGENDA_ITEM_CTES}
SELECT file_no, meeting_date, committee, action_taken, file_path, line_no, sha256,
       count(*) OVER hearing AS landed_rows,
       bool_or(snapshot = 'current') OVER hearing AS still_listed
FROM all_items JOIN papers USING (file_path)
WHERE meeting_date IS NOT NULL AND known_file
WINDOW hearing AS (PARTITION BY file_no, meeting_date, committee)
QUALIFY row_number() OVER (hearing ORDER BY snapshot DESC, file_path, line_no) = 1
"""

NEIGHBOURS_OF_MISSING_MINUTES = f"""
WITH {_DOCUMENT_CTES},
sealed AS (
    SELECT doc_path, sha256, row_number() OVER (ORDER BY doc_path) - 1 AS leaf_no
    FROM papers WHERE snapshot = 'current'),
missing AS (
    SELECT source_file AS doc_path FROM vote_records EXCEPT SELECT doc_path FROM sealed)
SELECT m.doc_path, b.doc_path AS before_doc_path, b.sha256 AS before_sha256,
       b.leaf_no AS before_leaf_no, a.doc_path AS after_doc_path, a.sha256 AS after_sha256,
       a.leaf_no AS after_leaf_no, (SELECT count(*) FROM sealed) AS leaf_count
FROM missing m
ASOF LEFT JOIN sealed b ON m.doc_path > b.doc_path
ASOF LEFT JOIN sealed a ON m.doc_path < a.doc_path
"""
