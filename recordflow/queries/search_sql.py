"""Exact, brute-force DuckDB SQL reference implementations of the queries in ``queries.search``."""

from recordflow.queries.archives_sql import REQUEST_CTES, STAGED_REQUESTS
from recordflow.queries.common_sql import (
    LANDING_ORDER,
    collapse_whitespace,
    cosine_similarity,
    is_valid_vector,
)
from recordflow.queries.duplicates_sql import (
    CORPUS_CTE,
    DISTINCT_CONTENTS,
    DUPLICATE_TIERS,
    TIER_CTES,
)

_TOKEN_PATTERN = r"'[\p{L}\p{N}]+'"

_SEARCH_CTES = f"""
{CORPUS_CTE},
texts AS (SELECT emb_id, regexp_extract_all(lower(text), {_TOKEN_PATTERN}) AS words FROM request_corpus),
tokens AS (
    SELECT emb_id, unnest(words) AS term, generate_subscripts(words, 1)::INT AS place FROM texts),
query_terms AS (
    SELECT query_id, unnest(terms) AS term, len(terms) AS needed
    FROM (SELECT query_id, list_distinct(regexp_extract_all(lower(query_text), {_TOKEN_PATTERN})) AS terms
          FROM search_queries)),
found AS (FROM tokens JOIN query_terms USING (term)),
matches AS (
    SELECT query_id, emb_id FROM found
    GROUP BY query_id, emb_id, needed HAVING count(DISTINCT term) = needed),
spans AS (
    SELECT query_id, emb_id, span_start, max(next_place) AS span_end
    FROM (SELECT query_id, emb_id, a.needed, a.place AS span_start, min(b.place) AS next_place
          FROM (FROM found SEMI JOIN matches USING (query_id, emb_id)) a
          JOIN found b USING (query_id, emb_id) WHERE b.place >= a.place
          GROUP BY query_id, emb_id, a.needed, a.place, b.term)
    GROUP BY query_id, emb_id, span_start, needed HAVING count(*) = needed),
covers AS (
    SELECT query_id, emb_id, span_end - span_start + 1 - count(*) AS other_words
    FROM (SELECT query_id, emb_id, max(span_start) AS span_start, span_end FROM spans GROUP BY ALL)
    JOIN found USING (query_id, emb_id) WHERE place BETWEEN span_start AND span_end
    GROUP BY query_id, emb_id, span_start, span_end),
density_scores AS (
    SELECT query_id, emb_id, sum(0.1::DOUBLE / (1 + other_words)) AS score
    FROM covers GROUP BY ALL),
any_word_scores AS (
    SELECT query_id, emb_id,
           sum(ln(1 + ((SELECT count(*) FROM texts) - df + 0.5) / (df + 0.5)) * 2.2 * tf / (
               tf + 1.2 * (0.25 + 0.75 * len(words) / (SELECT avg(len(words)) FROM texts)))
           ) AS score
    FROM (SELECT query_id, emb_id, term, count(*) AS tf FROM found GROUP BY ALL)
    JOIN texts USING (emb_id)
    JOIN (SELECT term, count(DISTINCT emb_id) AS df FROM tokens GROUP BY term) USING (term)
    GROUP BY query_id, emb_id),
bm25_scores AS (FROM any_word_scores SEMI JOIN matches USING (query_id, emb_id)),
vector_scores AS (
    SELECT query_id, emb_id, {cosine_similarity("embedding", "vector")} AS score
    FROM (FROM search_queries WHERE {is_valid_vector("embedding")}) JOIN corpus ON vector IS NOT NULL)"""


def _top_k_sql(scores: str, k: int) -> str:
    return f"""(
    SELECT *, row_number() OVER (
        PARTITION BY query_id ORDER BY round(score, 9) DESC, emb_id)::INT AS hit_rank
    FROM {scores} QUALIFY hit_rank <= {k})"""


def _filtered_scores_sql(scores: str) -> str:
    return f"""(
    SELECT query_id, emb_id, score
    FROM {scores} JOIN search_queries q USING (query_id) JOIN corpus c USING (emb_id)
    WHERE (q.district IS NULL OR c.district = q.district)
      AND (q.category IS NULL OR c.category = q.category)
      AND (date_from IS NULL OR opened_date >= date_from)
      AND (date_to IS NULL OR opened_date <= date_to))"""


def _hybrid_ranking_sql(keyword_scores: str, vector_scores: str) -> str:
    merged_scores = f"""(
    WITH t AS {_top_k_sql(keyword_scores, 200)}, v AS {_top_k_sql(vector_scores, 200)}
    SELECT query_id, emb_id, coalesce(t.score, 0) AS bm25, coalesce(v.score, 0) AS cos,
           0.6 * bm25 + 0.4 * cos AS score
    FROM t FULL JOIN v USING (query_id, emb_id))"""
    return _top_k_sql(merged_scores, 50)


POSTINGS = f"""
WITH {_SEARCH_CTES}
SELECT term, emb_id, count(*)::INT AS tf, list(place ORDER BY place) AS positions
FROM tokens GROUP BY ALL
"""

TERM_STATISTICS = f"""
WITH {_SEARCH_CTES}
SELECT term, count(DISTINCT emb_id) AS doc_count, count(*) AS occurrences,
       min(emb_id) AS first_emb_id
FROM tokens GROUP BY term
"""

KEYWORD_MATCHES = f"""
WITH {_SEARCH_CTES} SELECT query_id, emb_id, case_id FROM matches JOIN corpus USING (emb_id)
"""

COVER_DENSITY_HITS = (
    f"WITH {_SEARCH_CTES} SELECT * FROM {_top_k_sql('density_scores', 200)}"
)

BM25_HITS = f"WITH {_SEARCH_CTES} SELECT * FROM {_top_k_sql('bm25_scores', 200)}"

FILTERED_BM25_HITS = f"WITH {_SEARCH_CTES} SELECT * FROM {_top_k_sql(_filtered_scores_sql('bm25_scores'), 200)}"

ANY_WORD_BM25_HITS = (
    f"WITH {_SEARCH_CTES} SELECT * FROM {_top_k_sql('any_word_scores', 200)}"
)

BM25_HITS_BEFORE_AND_AFTER_PRUNING = f"""
WITH kept AS MATERIALIZED (FROM request_corpus SEMI JOIN ({DISTINCT_CONTENTS}) USING (emb_id))
SELECT 'loaded' AS index_state, * FROM ({BM25_HITS})
UNION ALL
SELECT 'pruned', * FROM ({BM25_HITS.replace("request_corpus", "kept")})
"""

MATCHED_SPANS = f"""
WITH {_SEARCH_CTES}
SELECT query_id, emb_id, min(place) AS first_position, max(place) AS last_position
FROM found JOIN matches USING (query_id, emb_id) GROUP BY ALL
"""

INDEXED_VECTOR_IDS = (
    f"SELECT emb_id FROM request_corpus WHERE {is_valid_vector('embedding')}"
)

DISTINCT_CONTENT_VECTOR_IDS = f"""
SELECT emb_id FROM ({INDEXED_VECTOR_IDS}) SEMI JOIN ({DISTINCT_CONTENTS}) USING (emb_id)
"""

NEAREST_VECTORS = f"""
WITH {_SEARCH_CTES}
SELECT query_id, emb_id, score AS cos, hit_rank FROM {_top_k_sql("vector_scores", 200)}
"""

FILTERED_NEAREST_VECTORS = f"""
WITH {_SEARCH_CTES}
SELECT query_id, emb_id, score AS cos, hit_rank FROM {_top_k_sql(_filtered_scores_sql("vector_scores"), 200)}
"""

HYBRID_HITS = f"WITH {_SEARCH_CTES} SELECT * FROM {_hybrid_ranking_sql('density_scores', 'vector_scores')}"

HYBRID_HITS_WITHOUT_DUPLICATES = f"""
WITH kept AS MATERIALIZED (
    FROM request_corpus SEMI JOIN (FROM ({DUPLICATE_TIERS}) WHERE tier = 'kept') USING (emb_id))
SELECT * FROM ({HYBRID_HITS.replace("request_corpus", "kept")})
"""

HYBRID_BM25_HITS = f"WITH {_SEARCH_CTES} SELECT * FROM {_hybrid_ranking_sql('bm25_scores', 'vector_scores')}"

FILTERED_HYBRID_HITS = f"""
WITH {_SEARCH_CTES}
SELECT * FROM {_hybrid_ranking_sql(_filtered_scores_sql("density_scores"), _filtered_scores_sql("vector_scores"))}
"""

HITS_WITH_CASES = f"""
WITH {_SEARCH_CTES}, {REQUEST_CTES}
SELECT query_id, emb_id, hit_rank, score, case_id, service_request_id IS NOT NULL AS linked,
       opened_date, category, address, district
FROM {_hybrid_ranking_sql("density_scores", "vector_scores")} JOIN request_corpus USING (emb_id)
LEFT JOIN request_facts ON service_request_id = case_id
"""

_CASE_HISTORY_CTES = f"""
WITH cases AS (
    SELECT case_id, count(*) AS search_rows, max(emb_id) AS latest_emb_id
    FROM request_corpus WHERE case_id IS NOT NULL GROUP BY case_id
    HAVING bool_or(emb_id IN (SELECT emb_id FROM ({HYBRID_HITS})))),
versions AS (
    SELECT * RENAME (service_request_id AS case_id), row_number() OVER (
        PARTITION BY service_request_id ORDER BY landed_at, source_file, row_number) AS version_no
    FROM ({STAGED_REQUESTS}))
SELECT * REPLACE (coalesce(version_no, 0)::INT AS version_no)
FROM cases LEFT JOIN versions USING (case_id)
"""

CASE_HISTORIES = f"""
SELECT case_id, version_no, landed_at, source_file, row_number, opened_date, category, subcategory,
       description, address, agency_notes, district, search_rows, latest_emb_id
FROM ({_CASE_HISTORY_CTES})
"""

MATCHES_PER_DISTRICT = f"""
WITH {_SEARCH_CTES}, {TIER_CTES}
SELECT query_id, district, count(*) AS matches, count(*) FILTER (tier = 'kept') AS kept_matches,
       if(population > 0, 10000 * kept_matches / population, NULL) AS kept_per_10k
FROM matches JOIN corpus USING (emb_id) JOIN tiers USING (emb_id) JOIN districts USING (district)
GROUP BY query_id, district, population
"""

NEW_SEARCH_TEXTS = f"""
WITH {CORPUS_CTE}, {REQUEST_CTES}
SELECT text, service_request_id AS case_id,
       to_json({{'source_file': source_file, 'district': district, 'opened_date': opened_date,
                'category': category}})::VARCHAR AS meta
FROM (SELECT *, concat(category, ' | ', subcategory, ' | ', description, ' | ', address, ' | ',
                       agency_notes) AS text, {collapse_whitespace("lower(text)")} AS content
      FROM request_facts)
ANTI JOIN corpus USING (content)
QUALIFY row_number() OVER (PARTITION BY content ORDER BY {LANDING_ORDER}) = 1
"""
