"""Brute-force DuckDB SQL equivalents of the queries in ``queries.duplicates``."""

from recordflow.queries.common_sql import (
    as_integer,
    as_iso_date,
    collapse_whitespace,
    cosine_similarity,
    field,
    is_valid_vector,
)

CORPUS_CTE = f"""
corpus AS MATERIALIZED (
    SELECT emb_id, case_id, text, {collapse_whitespace("lower(text)")} AS content,
           if({is_valid_vector("embedding")}, embedding, NULL) AS vector,
           {field("address", "meta")} AS address,
           {field("category", "meta")} AS category,
           {field("source_file", "meta")} AS source_file,
           {as_integer(field("district", "meta"))} AS district,
           {as_iso_date(field("opened_date", "meta"))} AS opened_date
    FROM request_corpus)"""


def _near_duplicate_pairs_sql(table: str) -> str:
    return f"""
    SELECT a.emb_id, b.emb_id AS duplicate_of, b.opened_date AS original_date,
           {cosine_similarity("a.vector", "b.vector")} AS cos
    FROM {table} a JOIN {table} b
      ON a.address = b.address AND a.opened_date - b.opened_date BETWEEN 0 AND 3
    WHERE trim(a.address, ' ') <> '' AND (b.opened_date, b.emb_id) < (a.opened_date, a.emb_id)
      AND cos > 0.98"""


def _near_duplicate_matches_sql(table: str) -> str:
    return f"""
    FROM ({_near_duplicate_pairs_sql(table)})
    QUALIFY row_number() OVER (PARTITION BY emb_id ORDER BY original_date, duplicate_of) = 1"""


# DuckDB computes edit distance over bytes, which equals the character distance for ASCII IDs.
def _fuzzy_pairs_sql(table: str, max_dist: int = 1) -> str:
    return f"""
    SELECT a.emb_id AS emb_id_a, b.emb_id AS emb_id_b,
           a.case_id AS case_id_a, b.case_id AS case_id_b
    FROM {table} a JOIN {table} b USING (address, opened_date)
    WHERE a.emb_id < b.emb_id AND levenshtein(a.case_id, b.case_id) BETWEEN 1 AND {max_dist}
      AND '' NOT IN (trim(address, ' '), trim(a.case_id, ' '), trim(b.case_id, ' '))"""


TIER_CTES = f"""
exact_marks AS (
    SELECT emb_id, min(emb_id) OVER (PARTITION BY content) AS duplicate_of
    FROM corpus QUALIFY duplicate_of < emb_id),
after_exact AS (FROM corpus ANTI JOIN exact_marks USING (emb_id)),
near_marks AS ({_near_duplicate_matches_sql("after_exact")}),
after_near AS (FROM after_exact ANTI JOIN near_marks USING (emb_id)),
fuzzy_marks AS (
    SELECT emb_id_b AS emb_id, min(emb_id_a) AS duplicate_of
    FROM ({_fuzzy_pairs_sql("after_near")}) GROUP BY ALL),
tiers AS (
    SELECT emb_id, 'exact' AS tier, duplicate_of FROM exact_marks
    UNION ALL SELECT emb_id, 'near', duplicate_of FROM near_marks
    UNION ALL SELECT emb_id, 'fuzzy', duplicate_of FROM fuzzy_marks
    UNION ALL SELECT emb_id, 'kept', NULL FROM after_near ANTI JOIN fuzzy_marks USING (emb_id))"""

DISTINCT_CONTENTS = f"""
WITH {CORPUS_CTE}
SELECT emb_id, case_id, text, count(*) OVER same AS copies, sha256(content) AS content_hash
FROM corpus WINDOW same AS (PARTITION BY content) QUALIFY emb_id = min(emb_id) OVER same
"""

NEAR_DUPLICATE_MATCHES = f"WITH {CORPUS_CTE} SELECT emb_id, duplicate_of, cos FROM ({_near_duplicate_matches_sql('corpus')})"

REQUESTS_WITH_NEAR_DUPLICATE_MATCHES = f"""
SELECT emb_id, duplicate_of, cos FROM request_corpus LEFT JOIN ({NEAR_DUPLICATE_MATCHES}) USING (emb_id)
"""

ONE_EDIT_PAIRS = f"WITH {CORPUS_CTE} {_fuzzy_pairs_sql('corpus')}"

THREE_EDIT_PAIRS = f"""
WITH {CORPUS_CTE}
SELECT *, levenshtein(case_id_a, case_id_b)::INT AS distance FROM ({_fuzzy_pairs_sql("corpus", 3)})
"""

ONE_EDIT_PAIRS_WITH_COSINE = f"""
WITH {CORPUS_CTE}
SELECT p.*, {cosine_similarity("a.vector", "b.vector")} AS cos, cos > 0.98 AS confirmed
FROM ({_fuzzy_pairs_sql("corpus")}) p
JOIN corpus a ON a.emb_id = emb_id_a JOIN corpus b ON b.emb_id = emb_id_b
"""

ID_REPAIRS = r"""
WITH ids AS (
    SELECT case_id, count(*) AS row_count, case_id SIMILAR TO 'SR-\d{9}' AS sound
    FROM request_corpus WHERE case_id IS NOT NULL GROUP BY case_id)
SELECT g.case_id AS garbled_id, g.row_count, count(s.case_id) AS candidates,
       if(candidates = 1, min(s.case_id), NULL) AS repaired_id
FROM (FROM ids WHERE NOT sound) g
LEFT JOIN (FROM ids WHERE sound) s ON levenshtein(g.case_id, s.case_id) = 1
GROUP BY g.case_id, g.row_count
"""

CLOSEST_VALID_IDS = r"""
WITH ids AS (
    SELECT DISTINCT case_id, case_id SIMILAR TO 'SR-\d{9}' AS sound FROM request_corpus),
closest AS (
    SELECT g.case_id AS garbled_id, s.case_id, levenshtein(g.case_id, s.case_id)::INT AS distance
    FROM (FROM ids WHERE NOT sound) g
    LEFT JOIN (FROM ids WHERE sound) s ON levenshtein(g.case_id, s.case_id) <= 2
    QUALIFY rank() OVER (PARTITION BY garbled_id ORDER BY distance) = 1)
SELECT garbled_id, distance, count(case_id) AS candidates,
       if(candidates = 1, min(case_id), NULL) AS repaired_id
FROM closest GROUP BY garbled_id, distance
"""

DUPLICATE_TIERS = f"WITH {CORPUS_CTE}, {TIER_CTES} SELECT * FROM tiers"

ROWS_PER_TIER = f"""
WITH {CORPUS_CTE}, {TIER_CTES}
SELECT if(grouping(file) = 1, 'all', 'file') AS scope, coalesce(file, '') AS source_file,
       count(*) AS input_rows,
       count(*) FILTER (tier = 'exact') AS exact_rows, count(*) FILTER (tier = 'near') AS near_rows,
       count(*) FILTER (tier = 'fuzzy') AS fuzzy_rows, count(*) FILTER (tier = 'kept') AS kept_rows
FROM (SELECT tier, coalesce(source_file, '') AS file FROM tiers JOIN corpus USING (emb_id))
GROUP BY ROLLUP (file)
"""

DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE {CORPUS_CTE},
pairs(a, b) AS MATERIALIZED (
    SELECT a.emb_id, b.emb_id FROM corpus a JOIN corpus b USING (content)
    UNION SELECT emb_id, duplicate_of FROM ({_near_duplicate_pairs_sql("corpus")})
    UNION SELECT emb_id_a, emb_id_b FROM ({_fuzzy_pairs_sql("corpus")})),
reached(emb_id, other) AS (
    SELECT emb_id, emb_id FROM corpus
    UNION
    SELECT emb_id, b FROM reached JOIN (FROM pairs UNION SELECT b, a FROM pairs) ON a = other)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT emb_id, min(other) AS cluster_id FROM reached GROUP BY emb_id)
"""

CHAIN_ROOTS = f"""
WITH RECURSIVE {CORPUS_CTE},
marks AS MATERIALIZED ({_near_duplicate_matches_sql("corpus")}),
chains(emb_id, root_id, hops, root_date) AS (
    SELECT emb_id, duplicate_of, 1, original_date FROM marks
    UNION ALL
    SELECT c.emb_id, m.duplicate_of, hops + 1, m.original_date
    FROM chains c JOIN marks m ON m.emb_id = c.root_id)
SELECT emb_id, root_id, hops, (opened_date - root_date)::INT AS days_after_root
FROM chains JOIN corpus USING (emb_id) WHERE root_id NOT IN (SELECT emb_id FROM marks)
"""
