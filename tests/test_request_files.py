"""End-to-end deduplication and search tests on request dumps, checked against brute force."""

from collections import defaultdict

import numpy as np
import pytest

from recordflow import schemas
from recordflow.operators.hybrid_search import hybrid_search
from recordflow.queries import request_files
from tests.plain_python import edit_distance
from tests.support import create_df, read_input_rows, collect_dicts


@pytest.fixture(scope="module")
def facts(spark, data_dir):
    rows = collect_dicts(request_files.requests_files_to_dedup(spark, data_dir))
    return sorted(rows, key=lambda row: (row["source_file"], row["row_number"]))


def test_dedup_tiers_match_brute_force(facts):
    assert [row["request_no"] for row in facts] == list(range(1, len(facts) + 1))
    expected_duplicates = {}
    first_by_content = {}
    rows_by_address = defaultdict(list)
    for row in facts:
        first_row = first_by_content.setdefault(
            " ".join(row["text"].lower().split()), row
        )
        assert (
            (row["embedding"] is None)
            == (row["encoder"] is None)
            == (first_row is not row)
        )
        if first_row is not row:
            expected_duplicates[row["request_no"]] = "exact", first_row["request_no"]
        elif row["address"] and row["opened_date"]:
            rows_by_address[row["address"]].append(row)

    def is_near_duplicate(earlier, later):
        days_apart = (later["opened_date"] - earlier["opened_date"]).days
        return (
            days_apart <= 3 and np.dot(earlier["embedding"], later["embedding"]) > 0.98
        )

    def is_fuzzy_duplicate(earlier, later):
        ids = earlier["service_request_id"], later["service_request_id"]
        return (
            earlier["opened_date"] == later["opened_date"]
            and all(ids)
            and edit_distance(*ids) == 1
        )

    for rows in rows_by_address.values():
        for tier, is_duplicate in (
            ("near", is_near_duplicate),
            ("fuzzy", is_fuzzy_duplicate),
        ):
            rows = [row for row in rows if row["request_no"] not in expected_duplicates]
            rows.sort(key=lambda row: row["opened_date"])
            for i, row in enumerate(rows):
                if original := next(
                    (earlier for earlier in rows[:i] if is_duplicate(earlier, row)),
                    None,
                ):
                    expected_duplicates[row["request_no"]] = (
                        tier,
                        original["request_no"],
                    )
    assert [(row["tier"], row["duplicate_of"]) for row in facts] == [
        expected_duplicates.get(row["request_no"], ("kept", None)) for row in facts
    ]


def test_indexed_search_has_high_recall_against_exact_search(spark, data_dir, facts):
    hits = collect_dicts(request_files.requests_files_to_search(spark, data_dir))
    corpus_rows = [
        (r["request_no"], None, r["text"], r["embedding"])
        for r in facts
        if r["encoder"]
    ]
    query_embeddings = {hit["query_id"]: hit["query_embedding"] for hit in hits}
    query_rows = [
        (row["query_id"], row["query_text"], query_embeddings[row["query_id"]])
        for row in read_input_rows(data_dir, "search_queries")
        if any(map(str.isalnum, row["query_text"] or ""))
    ]
    corpus_df = create_df(spark, schemas.REQUEST_CORPUS, corpus_rows)
    queries_df = create_df(spark, schemas.SEARCH_QUERIES, query_rows)
    exact_hits = collect_dicts(hybrid_search(corpus_df, queries_df, dimension=64))

    assert sorted(hit["query_id"] for hit in hits) == sorted(
        hit["query_id"] for hit in exact_hits
    )
    retrieved = {(hit["query_id"], hit["request_no"], hit["bm25"]) for hit in hits}
    assert (
        np.mean(
            [
                (hit["query_id"], hit["emb_id"], hit["bm25"]) in retrieved
                for hit in exact_hits
            ]
        )
        >= 0.9
    )
