"""Tests for data quality checks on synthetic tables, with hand-computed expected results."""

from recordflow import schemas
from recordflow.operators import quality
from recordflow.plans import layers
from recordflow.queries.evictions import evictions_quality_checks
from recordflow.registry import EVICTIONS
from tests.support import at, create_df, create_landing_df, collect_tuples


def test_null_key_count_excludes_empty_strings(spark, warehouse):
    rows = [(None, 1), (None, 7), ("", 1), (" ", None), ("M1", 7), ("M2", 7)]
    staged_df = create_df(spark, {"case_number": "string", "district": "bigint"}, rows)
    warehouse.staging(EVICTIONS).append(staged_df)
    warehouse.dimension("districts").append(
        create_df(spark, schemas.DISTRICTS, [(1, "North")])
    )
    assert collect_tuples(layers.compute_staging_checks(warehouse, EVICTIONS)) == [
        (6, 2, 3)
    ]
    with warehouse.run() as run:
        assert not layers.check_staging(run, EVICTIONS)


def test_unknown_district_is_counted_once_per_staged_row(spark, tmp_path):
    cases = [
        ("A", "1"),
        ("B", "9"),
        ("B", "9"),
        ("C", "9"),
        ("", ""),
        (None, "9"),
        (None, "1"),
    ]
    records = [{"case_number": case, "district": district} for case, district in cases]
    create_landing_df(spark, ("a.csv", at(1), records)).write.parquet(
        f"{tmp_path}/eviction_landing.parquet"
    )
    for known_districts, expected in (
        ([1], (4, 0, 2, 2, False)),
        ([1, 9], (4, 0, 0, 2, True)),
    ):
        districts_df = create_df(spark, schemas.DISTRICTS, zip(known_districts))
        districts_df.write.parquet(f"{tmp_path}/districts.parquet", "overwrite")
        assert collect_tuples(evictions_quality_checks(spark, str(tmp_path))) == [
            expected
        ]


def test_vector_length_check_flags_only_length_mismatches(spark):
    vectors = zip([None, [], [0.0, 0.0], [1.0, None], [1.0], [1.0, 2.0, 3.0]])
    vectors_df = create_df(spark, {"embedding": "array<float>"}, vectors)
    assert collect_tuples(quality.check_vector_length(vectors_df, "embedding", 2)) == [
        (6, 3)
    ]
