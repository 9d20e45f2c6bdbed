"""Test edit-distance joins against a brute-force comparison of all pairs."""

import random
from itertools import combinations, product

import pytest

from recordflow.operators.edit_join import generate_candidate_pairs, find_similar_pairs
from tests.plain_python import edit_distance
from tests.support import NO_BROADCAST_CONF, create_df, settings, collect_tuples

ID_SCHEMA = {"place": "int", "id": "string"}


def generate_ids(count, seed):
    rng = random.Random(seed)
    prefixes = ["SR-", "SR-", "SR-", "sr-", "RS-", "S", ""]
    suffixes = (
        "".join(rng.choices("01é日🙂", k=rng.randrange(8))) for _ in range(count)
    )
    return sorted(
        {(rng.randrange(2), rng.choice(prefixes) + suffix) for suffix in suffixes}
    )


@pytest.mark.parametrize("max_dist, crowd", [(2, 1000), (3, 1)])
def test_self_join_matches_brute_force(spark, max_dist, crowd):
    ids = generate_ids(350, seed=max_dist)
    expected = [
        (
            left_place,
            *sorted([left_id, right_id], key=lambda text: (len(text), text)),
            distance,
        )
        for (left_place, left_id), (right_place, right_id) in combinations(ids, 2)
        if left_place == right_place
        and (distance := edit_distance(left_id, right_id)) <= max_dist
    ]
    ids_df = create_df(spark, ID_SCHEMA, [*ids, *ids[:9], (0, None), (None, "SR-0")])
    pairs_df = find_similar_pairs(ids_df, None, "id", max_dist, ["place"], crowd)
    assert collect_tuples(pairs_df) == sorted(expected)


def test_two_table_join_matches_brute_force_without_broadcast(spark):
    id_sets = [{text for _, text in generate_ids(150, seed)} for seed in (4, 5)]
    expected = [(*pair, edit_distance(*pair)) for pair in product(*id_sets)]
    left_df, right_df = (
        create_df(spark, {"id": "string"}, zip(ids)) for ids in id_sets
    )
    with settings(spark, NO_BROADCAST_CONF):
        actual = collect_tuples(find_similar_pairs(left_df, right_df, "id", 2, crowd=4))
    assert actual == sorted(pair for pair in expected if pair[2] <= 2)


def test_common_prefix_does_not_cause_candidate_explosion(spark):
    ids_df = spark.range(5000).selectExpr(
        "printf('SR-%09d', pmod(xxhash64(id), 1000000000)) AS id"
    )
    assert generate_candidate_pairs(ids_df, None, "id", 2).count() < 5000**2 / 50
