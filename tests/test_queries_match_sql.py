"""Check that every query expressible in SQL matches its DuckDB reference on the sample tables."""

import pytest

from recordflow.queries import (
    accountability,
    accountability_sql,
    archives,
    archives_sql,
    dimensions,
    dimensions_sql,
    duplicates,
    duplicates_sql,
    evictions,
    evictions_sql,
    evidence,
    evidence_sql,
    search,
    search_sql,
)
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL = {
    evictions.evictions_staging_load: evictions_sql.STAGED_VERSIONS,
    evictions.evictions_core_load: evictions_sql.FACTS_AFTER_INSERT,
    evictions.evictions_core_upsert: evictions_sql.FACTS_AFTER_UPSERT,
    evictions.evictions_quality_checks: evictions_sql.STAGING_CHECKS,
    evictions.evictions_strict_load: evictions_sql.DELIVERY_LOAD_RESULTS,
    evictions.evictions_quarantine: evictions_sql.QUARANTINED_RECORDS,
    evictions.evictions_header_recovery: evictions_sql.RECOVERED_VERSIONS,
    evictions.landing_replay_compaction: evictions_sql.REPLAYED_LOADS,
    evictions.layer_reconciliation: evictions_sql.RECORD_OUTCOMES_PER_FILE,
    evictions.evictions_unapplied_corrections: evictions_sql.UNAPPLIED_CORRECTIONS,
    evictions.evictions_stream_core: evictions_sql.NEW_FACTS,
    evictions.evictions_keyed_load: evictions_sql.NEW_FACTS,
    evictions.evictions_resume_after_stop: evictions_sql.FACTS_WITH_VERSION_COUNTS,
    archives.requests_cursor_ingest: archives_sql.ROWS_PER_YEARLY_POLL,
    archives.requests_offset_ingest: archives_sql.REQUESTS_LANDED_PER_YEAR,
    archives.canonical_json_sql: archives_sql.DUPLICATE_EVICTION_RECORDS,
    archives.requests_staging_load: archives_sql.STAGED_REQUESTS,
    archives.requests_core_load: archives_sql.REQUEST_FACTS,
    archives.registry_dataset_load: archives_sql.FIRST_CRIME_AND_PERMIT_RECORDS,
    archives.crime_archive_dedup: archives_sql.CURRENT_OFFENCES,
    archives.permits_latest_merge: archives_sql.CURRENT_PERMITS,
    archives.requests_stream_district_counts: archives_sql.REQUEST_COUNTS,
    dimensions.seed_dimensions: dimensions_sql.SEEDED_MEMBERS,
    dimensions.evictions_fact_import: dimensions_sql.IMPORT_OUTCOMES,
    dimensions.evictions_star_enrich: dimensions_sql.ENRICHED_EVICTIONS,
    dimensions.evictions_supervisor_backfill: dimensions_sql.BACKFILLED_SUPERVISORS,
    dimensions.supervisor_history_build: dimensions_sql.OBSERVED_TERMS,
    dimensions.supervisor_history_merge: dimensions_sql.MERGED_TERMS,
    dimensions.term_coverage_check: dimensions_sql.TERM_COVERAGE,
    dimensions.supervisor_term_outcomes: dimensions_sql.TERM_OUTCOMES,
    dimensions.foreign_key_check: dimensions_sql.MISSING_PARENTS,
    dimensions.constraint_report: dimensions_sql.CONSTRAINT_VIOLATIONS,
    duplicates.content_dedup: duplicates_sql.DISTINCT_CONTENTS,
    duplicates.near_duplicates: duplicates_sql.REQUESTS_WITH_NEAR_DUPLICATE_MATCHES,
    duplicates.near_duplicates_stream: duplicates_sql.NEAR_DUPLICATE_MATCHES,
    duplicates.fuzzy_key_pairs: duplicates_sql.ONE_EDIT_PAIRS,
    duplicates.fuzzy_key_pairs_wide: duplicates_sql.THREE_EDIT_PAIRS,
    duplicates.garbled_id_nearest: duplicates_sql.CLOSEST_VALID_IDS,
    duplicates.fuzzy_pair_similarity: duplicates_sql.ONE_EDIT_PAIRS_WITH_COSINE,
    duplicates.garbled_id_candidates: duplicates_sql.ID_REPAIRS,
    duplicates.requests_dedup_tiers: duplicates_sql.DUPLICATE_TIERS,
    duplicates.dedup_metrics: duplicates_sql.ROWS_PER_TIER,
    duplicates.duplicate_clusters: duplicates_sql.DUPLICATE_CLUSTERS,
    duplicates.duplicate_chain_roots: duplicates_sql.CHAIN_ROOTS,
    search.requests_embedding_load: search_sql.NEW_SEARCH_TEXTS,
    search.text_postings: search_sql.POSTINGS,
    search.text_index_stream: search_sql.TERM_STATISTICS,
    search.fulltext_match: search_sql.KEYWORD_MATCHES,
    search.fulltext_match_indexed: search_sql.MATCHED_SPANS,
    search.word_index_upkeep: search_sql.BM25_HITS_BEFORE_AND_AFTER_PRUNING,
    search.text_topk: search_sql.COVER_DENSITY_HITS,
    search.bm25_topk: search_sql.BM25_HITS,
    search.bm25_filtered_topk: search_sql.FILTERED_BM25_HITS,
    search.bm25_any_word_topk: search_sql.ANY_WORD_BM25_HITS,
    search.vector_topk: search_sql.NEAREST_VECTORS,
    search.hybrid_search: search_sql.HYBRID_HITS,
    search.hybrid_search_bm25: search_sql.HYBRID_BM25_HITS,
    search.hybrid_search_filtered: search_sql.FILTERED_HYBRID_HITS,
    search.hits_to_cases: search_sql.HITS_WITH_CASES,
    search.case_history_lookup: search_sql.CASE_HISTORIES,
    search.case_history_compacted: search_sql.CASE_HISTORIES,
    search.search_district_counts: search_sql.MATCHES_PER_DISTRICT,
    accountability.votes_normalize: accountability_sql.DEDUPLICATED_VOTES,
    accountability.legislative_behavior: accountability_sql.YEARLY_BEHAVIOR,
    accountability.committee_delays: accountability_sql.COMMITTEE_WAIT_TIMES,
    accountability.platform_contradictions: accountability_sql.CONTRADICTING_VOTES,
    accountability.eviction_surges: accountability_sql.EVICTION_ANOMALIES,
    accountability.crime_spikes: accountability_sql.CRIME_SPIKES,
    accountability.housing_shortfalls: accountability_sql.HOUSING_SHORTFALLS,
    accountability.permit_delay_quantiles: accountability_sql.PERMIT_DELAYS,
    accountability.housing_backlog: accountability_sql.HOUSING_BACKLOG,
    accountability.address_activity: accountability_sql.ADDRESS_ACTIVITY,
    accountability.district_dashboard: accountability_sql.DISTRICT_MONTHS,
    accountability.flashpoints: accountability_sql.FLASHPOINTS,
    accountability.flashpoint_rule_engine: accountability_sql.DEFAULT_RULE_FINDINGS,
    accountability.rule_set_findings: accountability_sql.RULE_SET_FINDINGS,
    accountability.golden_case_verdicts: accountability_sql.CLAIM_VERDICTS,
    evidence.evidence_manifest: evidence_sql.MANIFEST_CHANGES,
    evidence.evidence_store_load: evidence_sql.STORED_CONTENTS,
    evidence.contradiction_receipts: evidence_sql.CONTRADICTIONS_WITH_EVIDENCE,
    evidence.minutes_tabulation: evidence_sql.AGENDA_ITEMS,
    evidence.roll_call_provenance: evidence_sql.TRACED_ROLL_CALLS,
    evidence.legislation_trail: evidence_sql.FILE_AUDIT_TRAILS,
    evidence.minutes_files_to_core: evidence_sql.HEARING_FACTS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(data_dir, results, query):
    expected = run_sql(data_dir, REFERENCE_SQL[query])
    assert expected, "An empty result would prove nothing"
    assert_same_rows(results[query].result(), expected)
