"""Test the deduplication tiers against brute force on data skewed to one address and a few days."""

import json
import random
import re
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest

from recordflow import schemas
from recordflow.operators import duplicates, fuzzy_keys, near_duplicates
from recordflow.operators.near_duplicates import (
    NearRule,
    find_earliest_matches,
    build_match_links,
)
from recordflow.operators.prefix_bounds import compute_bounding_prefixes
from recordflow.plans.corpus import search_table
from recordflow.streaming.corpus import (
    mark_new_near_duplicates,
    get_near_duplicate_matches_table,
)
from tests.plain_python import find_connected_components, edit_distance
from tests.support import (
    assert_same_rows,
    create_df,
    collect_dicts,
    settings,
    collect_tuples,
)

EMBEDDING_DIM = 6
ADDRESS_DATE_SCHEMA = {"emb_id": "bigint", "address": "string", "opened_date": "date"}
# Span the Unix epoch to cover both negative and positive day numbers.
OPENED_DATES = [date(1969, 12, 27) + timedelta(days) for days in range(11)]


@pytest.fixture(scope="module")
def crowd():
    """Generate requests clustered by topic: identical, near-identical, borderline and unrelated."""
    rng = random.Random(11)
    np_rng = np.random.default_rng(11)
    topics = np_rng.normal(size=(5, EMBEDDING_DIM))
    rows = []
    for emb_id in rng.sample(range(5000), 900):
        vector = topics[rng.choice([0, 0, 0, 1, 2, 3, 4])]
        vector = vector + np_rng.normal(size=EMBEDDING_DIM) * rng.choice(
            [0, 0.02, 0.12, 0.3, 0.5, 3]
        )
        vector = (vector * rng.choice([1, 1, 4])).astype(np.float32).tolist()
        invalid_vectors = [
            None,
            [0.0] * EMBEDDING_DIM,
            vector[:3],
            [*vector[1:], float("nan")],
            [*vector[1:], None],
        ]
        address = rng.choice(
            ["1 BUSY ST"] * 12 + ["2 QUIET ST", "1 BUSY ST ", " ", None]
        )
        rows.append(
            (
                emb_id,
                address,
                rng.choice([*OPENED_DATES, None]),
                rng.choice([vector] * 60 + invalid_vectors),
            )
        )
    return rows


@pytest.fixture(scope="module")
def matching_pairs(crowd):
    """Return all ``(earlier id, later id, cosine)`` matches by brute force, earliest rows first."""
    valid_rows = sorted(
        (day, emb_id, address, np.array(vector) / np.linalg.norm(vector))
        for emb_id, address, day, vector in crowd
        if day and address and address.strip() and vector and None not in vector
        if len(vector) == EMBEDDING_DIM and any(vector) and np.isfinite(vector).all()
    )
    return [
        (a[1], b[1], float(a[3] @ b[3]))
        for a, b in combinations(valid_rows, 2)
        if a[2] == b[2] and (b[0] - a[0]).days <= 3 and a[3] @ b[3] > 0.98
    ]


@pytest.fixture(scope="module")
def expected_marks(matching_pairs):
    earliest_matches = {
        later: (later, earlier, cos) for earlier, later, cos in reversed(matching_pairs)
    }
    return [
        dict(zip(("emb_id", "duplicate_of", "cos"), match))
        for match in earliest_matches.values()
    ]


def create_corpus_df(spark, rows):
    """Build a search-table DataFrame from ``(emb_id, case_id, text, embedding, address, day)`` rows."""
    corpus_rows = [
        (
            *row[:4],
            json.dumps({"address": row[4], "opened_date": row[5] and str(row[5])}),
        )
        for row in rows
    ]
    return create_df(spark, schemas.REQUEST_CORPUS, corpus_rows)


@pytest.mark.parametrize("shard_rows", [7, 120, 4096])
def test_near_duplicates_match_brute_force_for_any_shard_size(
    spark, crowd, matching_pairs, expected_marks, shard_rows
):
    requests_df = create_df(
        spark, ADDRESS_DATE_SCHEMA | {"embedding": "array<float>"}, crowd
    )
    rule = NearRule(EMBEDDING_DIM, shard_rows=shard_rows)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert_same_rows(
            collect_dicts(find_earliest_matches(requests_df, rule)), expected_marks
        )
        edges = collect_tuples(build_match_links(requests_df, rule))
    assert find_connected_components(edges) == find_connected_components(
        pair[:2] for pair in matching_pairs
    )


def test_rows_sharing_a_pivot_are_compared_when_they_do_not_match_the_leader(spark):
    """Use three clusters that are close to one direction but too far apart to match each other."""
    centers = [
        [1.0, *(0.14 * np.array([np.cos(angle), np.sin(angle)])), 0, 0]
        for angle in (0, 2.1, 4.2)
    ]
    rows = [
        (n, "A", OPENED_DATES[n % 2], [*centers[n % 3], n * 1e-6]) for n in range(90)
    ]
    requests_df = create_df(
        spark, ADDRESS_DATE_SCHEMA | {"embedding": "array<float>"}, rows
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(near_duplicates, "_PIVOT_COUNTS", (1,))
        matches_df = find_earliest_matches(
            requests_df, NearRule(EMBEDDING_DIM, shard_rows=5)
        )
    earliest_ids = {0: 0, 1: 4, 2: 2}
    expected = [
        (n, earliest_ids[n % 3]) for n in range(90) if n not in earliest_ids.values()
    ]
    assert collect_tuples(matches_df, "emb_id", "duplicate_of") == expected


def test_dense_regions_are_split_recursively_by_local_pivots(spark, monkeypatch):
    rng = np.random.default_rng(3)
    topics = np.vstack([np.eye(EMBEDDING_DIM), -np.eye(EMBEDDING_DIM)])
    points = np.repeat(topics, 60, axis=0) + 0.12 * rng.normal(
        size=(720, EMBEDDING_DIM)
    )
    rows = [(n, "A", OPENED_DATES[0], point) for n, point in enumerate(points.tolist())]
    requests_df = create_df(
        spark, ADDRESS_DATE_SCHEMA | {"embedding": "array<float>"}, rows
    )
    rule = NearRule(EMBEDDING_DIM, days=0, shard_rows=40)
    monkeypatch.setattr(near_duplicates, "_PIVOT_COUNTS", (4,))

    tiles_df, _ = near_duplicates._build_tiles(requests_df, rule)
    assert any(tile.count("/") > 1 for (tile,) in collect_tuples(tiles_df, "tile"))
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    match_mask = np.tril(unit_vectors @ unit_vectors.T > 0.98, -1)
    expected = [(n, row.argmax()) for n, row in enumerate(match_mask) if row.any()]
    assert (
        collect_tuples(
            find_earliest_matches(requests_df, rule), "emb_id", "duplicate_of"
        )
        == expected
    )


def test_vectors_from_different_encoders_never_match(spark):
    rows = [
        (n, "A", OPENED_DATES[0], [1.0] * EMBEDDING_DIM, encoder)
        for n, encoder in enumerate("aba")
    ]
    requests_df = create_df(
        spark,
        ADDRESS_DATE_SCHEMA | {"embedding": "array<float>", "encoder": "string"},
        rows,
    )
    assert collect_tuples(
        find_earliest_matches(requests_df, NearRule(EMBEDDING_DIM)), "emb_id"
    ) == [(2,)]


def test_late_arriving_rows_update_streaming_matches(
    spark, warehouse, crowd, expected_marks
):
    rows = sorted(
        (emb_id, None, "", vector, address, day)
        for emb_id, address, day, vector in crowd
    )
    for batch in (rows[:200], rows[200:210], rows[210:], []):
        search_table(warehouse).append(create_corpus_df(spark, batch))
        mark_new_near_duplicates(warehouse, NearRule(EMBEDDING_DIM))
    assert_same_rows(
        collect_dicts(get_near_duplicate_matches_table(warehouse).read()),
        expected_marks,
    )
    assert warehouse.audit_log().read().filter("rows_updated > 0").count()


def test_tiers_apply_in_order_and_clusters_are_transitive(spark):
    base = [1.0, 0, 0, 0, 0, 0]
    similar = [1.0, 0, 0, 0, 0, -0.1]
    borderline = [49.0, 9, 3, 0, 0, 3]
    corpus_df = create_corpus_df(
        spark,
        [
            (1, "SR-1001", "Hole", base, "A", OPENED_DATES[0]),
            (2, None, " hole\n", similar, "B", OPENED_DATES[0]),
            (3, "SR-7", "Three days on", similar, "A", OPENED_DATES[3]),
            (4, None, "Six days on", similar, "A", OPENED_DATES[6]),
            (5, None, "Ten days on", similar, "A", OPENED_DATES[10]),
            (
                6,
                "SR-1O01",
                "A cosine of exactly 0.98",
                borderline,
                "A",
                OPENED_DATES[0],
            ),
            (7, None, "Near only an exact copy", similar, "B", OPENED_DATES[1]),
            (8, "SR-8", "One edit only from a near copy", None, "A", OPENED_DATES[3]),
        ],
    )
    rule = NearRule(EMBEDDING_DIM)
    assert collect_tuples(
        duplicates.classify_duplicates(corpus_df, rule),
        "emb_id",
        "tier",
        "duplicate_of",
    ) == [
        (2, "exact", 1),
        (3, "near", 1),
        (4, "near", 3),
        (6, "fuzzy", 1),
    ]
    assert collect_tuples(duplicates.cluster_duplicates(corpus_df, rule)) == [
        (5, 5, 1) if emb_id == 5 else (emb_id, 1, 7) for emb_id in range(1, 9)
    ]
    assert collect_tuples(duplicates.resolve_chain_roots(corpus_df, rule)) == [
        (3, 1, 1, 3),
        (4, 1, 2, 6),
        (7, 2, 1, 1),
    ]


def test_one_edit_pairs_match_brute_force(spark):
    rng = random.Random(9)
    rows = [
        (
            emb_id,
            rng.choice(["A", "A", "A", "B", "", None]),
            rng.choice([OPENED_DATES[0], OPENED_DATES[0], OPENED_DATES[1], None]),
            (
                "".join(rng.choices("aA1é🚧 ", k=rng.randrange(5)))
                if emb_id % 20
                else None
            ),
        )
        for emb_id in range(500)
    ]
    valid_rows = [
        row for row in rows if row[1] and row[2] and row[3] and row[3].strip(" ")
    ]
    pairs = [
        (a[0], b[0], a[3], b[3])
        for a, b in combinations(valid_rows, 2)
        if a[1:3] == b[1:3] and edit_distance(a[3], b[3]) == 1
    ]
    requests_df = create_df(spark, ADDRESS_DATE_SCHEMA | {"case_id": "string"}, rows)
    assert collect_tuples(fuzzy_keys.find_one_edit_pairs(requests_df)) == pairs

    symmetric_pairs = [pair[:2] for pair in pairs] + [pair[1::-1] for pair in pairs]
    assert dict(collect_tuples(fuzzy_keys.find_min_partners(requests_df))) == dict(
        sorted(symmetric_pairs, reverse=True)
    )
    assert find_connected_components(
        collect_tuples(fuzzy_keys.build_pair_links(requests_df))
    ) == find_connected_components(symmetric_pairs)


def test_id_repair_candidates_match_brute_force(spark):
    rng = random.Random(6)
    ids = [f"R-{rng.randrange(300):03d}" for _ in range(120)] + [
        "",
        "R-001\n",
        "R-00١",
        "x" * 50,
    ]
    for valid_id in ids[:100]:
        position = rng.randrange(6)
        num_removed = rng.randrange(3)
        ids.append(
            valid_id[:position]
            + rng.choice(["", "O", "r", "7", "🚧"])
            + valid_id[position + num_removed :]
        )
    valid_ids = {case_id for case_id in ids if re.fullmatch("R-[0-9]{3}", case_id)}
    expected = []
    for case_id in sorted(set(ids) - valid_ids):
        candidates = [
            candidate
            for candidate in valid_ids
            if edit_distance(case_id, candidate) == 1
        ]
        expected.append(
            (
                case_id,
                ids.count(case_id),
                len(candidates),
                candidates[0] if len(candidates) == 1 else None,
            )
        )
    requests_df = create_df(spark, {"case_id": "string"}, zip([*ids, None]))
    assert (
        collect_tuples(fuzzy_keys.find_repair_candidates(requests_df, "R-###"))
        == expected
    )


def test_prefix_bounds_prune_most_pairs_without_false_negatives(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=64) + 0.35 * rng.normal(size=(5000, 64))
    vectors[-200:] = vectors[:200] + rng.uniform(0.15, 0.3, (200, 1)) * rng.normal(
        size=(200, 64)
    )
    vectors = vectors.astype(np.float32).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cos = unit_vectors @ unit_vectors.T
    prefixes = compute_bounding_prefixes(unit_vectors, 0.98, 256)
    upper_bounds = prefixes @ prefixes.T
    assert (upper_bounds >= cos - 1e-9).all() and prefixes.shape[1] <= 41
    assert np.triu(upper_bounds > 0.98, 1).sum() < 5000**2 / 2 / 1000

    match_mask = np.triu(cos > 0.98, 1)
    expected = [
        (later, match_mask[:, later].argmax())
        for later in np.flatnonzero(match_mask.any(0))
    ]
    rows = [
        (emb_id, "1 BUSY ST", OPENED_DATES[0], vector)
        for emb_id, vector in enumerate(vectors.tolist())
    ]
    requests_df = create_df(
        spark, ADDRESS_DATE_SCHEMA | {"embedding": "array<float>"}, rows
    )
    matches_df = find_earliest_matches(requests_df, NearRule(64))
    assert (
        collect_tuples(matches_df, "emb_id", "duplicate_of") == expected
        and 20 < len(expected) < 180
    )
