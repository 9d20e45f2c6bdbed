"""Edge-case tests for supervisor history, votes, district outcomes and flashpoint rules."""

import json
from dataclasses import replace
from datetime import date

import pytest

from recordflow import schemas
from recordflow.operators import evictions, flashpoints, history, outcomes, votes
from recordflow.operators.quality import DataQualityError
from recordflow.operators.rulebook import GoldenCase, Rulebook
from recordflow.plans import accountability, dimensions
from recordflow.registry import EVICTIONS
from tests.support import at, create_df, collect_tuples

# Fictional supervisors used as test data.
SUPERVISORS = [("a", "Ana Alder"), ("b", "Bo Birch"), ("c", "Bo Birch")]


def day(day_of_month, month=1):
    return date(2024, month, day_of_month)


def test_supervisor_backfill_handles_handovers_overlaps_and_vacancies(spark, warehouse):
    terms = [
        ("a", day(2), day(4), 1),
        ("c", day(4), day(9), 1),
        ("b", day(4), day(5), 1),
        ("a", day(6), day(7), 1),
        ("b", day(8), day(8), 1),
        ("unknown", day(8), None, 1),
    ]
    terms = create_df(spark, schemas.SUPERVISOR_TERMS, terms)
    timeline_df = history.build_officeholder_timeline(
        terms, create_df(spark, schemas.SUPERVISORS, SUPERVISORS)
    )
    facts = [
        (number, str(number), None, day(number), None, 1) for number in range(1, 10)
    ]
    facts += [
        (10, "undated", None, None, None, 1),
        (11, "entered", None, day(2), None, 1, "c"),
    ]
    table = warehouse.core(EVICTIONS)
    table.append(create_df(spark, schemas.EVICTION_FACTS, facts))
    with warehouse.run() as run:
        assert [
            dimensions.backfill_supervisors(run, timeline_df) for _ in range(2)
        ] == [7, 0]
    supervisor_ids = [
        row[1] for row in collect_tuples(table.read(), "eviction_id", "supervisor_id")
    ]
    assert supervisor_ids == [None, "a", "a", "b", "c", "a", "c", "c", None, None, "c"]
    assert collect_tuples(evictions.compute_term_coverage(table.read(), terms)) == [
        (1, 2024, 1, 6, 3, day(1), day(8))
    ]


def test_intervals_use_most_frequent_value_per_day(spark):
    observations = [(1, 5), (2, 5), (2, 9), (4, 7), (4, 7), (4, 5), (20, 7), (21, 5)]
    observations_df = create_df(
        spark,
        {"who": "string", "day": "date", "seat": "int"},
        [("a", day(n), seat) for n, seat in observations],
    )
    assert collect_tuples(
        history.build_intervals(observations_df, "who", "seat", "day")
    ) == [
        ("a", day(1), day(4), 5, 2),
        ("a", day(4), day(21), 7, 2),
        ("a", day(21), None, 5, 1),
    ]


def test_history_merge_is_idempotent_and_rejects_duplicate_keys(spark, warehouse):
    table = warehouse.dimension("supervisor_terms")
    table.append(
        create_df(
            spark, table.schema, [("a", day(1), None, 1), ("b", day(1), day(5), 2)]
        )
    )
    observed = [
        ("a", day(2), day(6), 1),
        ("a", day(6), None, 3),
        ("b", day(3), day(5), 4),
        ("b", day(5), None, 2),
        ("c", day(7), None, 1),
    ]
    observed = create_df(spark, table.schema, observed)
    with warehouse.run() as run:
        first_run_df, rerun_df = (
            dimensions.merge_supervisor_history(run, observed) for _ in range(2)
        )
    assert collect_tuples(first_run_df) == [
        ("a", day(1), day(6), 1, "closed"),
        ("a", day(6), None, 3, "inserted"),
        ("b", day(1), day(5), 2, "unchanged"),
        ("b", day(5), None, 2, "inserted"),
        ("c", day(7), None, 1, "inserted"),
    ]
    assert collect_tuples(rerun_df) == [
        (*row[:4], "unchanged") for row in collect_tuples(first_run_df)
    ]
    duplicate_keys_df = create_df(
        spark, table.schema, [("d", day(1), None, 1), ("d", day(1), None, 2)]
    )
    with pytest.raises(DataQualityError), warehouse.run() as run:
        dimensions.merge_supervisor_history(run, duplicate_keys_df)
    assert table.count() == 5


def test_votes_are_deduplicated_or_quarantined_with_reasons(spark, warehouse):
    records = [
        ("1", "A", 1, "2024-01-05", "Yes", "m1", at(6)),
        (" 1 ", " ana ALDER ", 1, "1/5/2024", "nay", "m2", at(7)),
        ("1", "a", 1, "01/05/2024", " Excused", "m3", at(7)),
        ("2", "b", 2, "2024-01-05", "N", "m1", at(6)),
        ("1", "Bo Birch", 2, "2024-01-05", "Aye", "m1", at(6)),
        (" ", "a", 1, "20240105", "Present", "m1", at(6)),
    ]
    with warehouse.run() as run:
        votes_df = accountability.load_votes(
            run,
            create_df(spark, schemas.VOTE_RECORDS, records),
            create_df(spark, schemas.SUPERVISORS, SUPERVISORS),
            create_df(
                spark, schemas.VOTE_FILES, [("1", None, "Land", " Housing ", day(1))]
            ),
        )
    assert collect_tuples(votes_df) == [
        ("1", "a", day(5), "excused", "Land", "housing", day(1), "m3"),
        ("2", "b", day(5), "no", None, None, None, "m1"),
    ]
    assert collect_tuples(warehouse.derived("quarantine/votes"), "reasons") == [
        ("bad_date,bad_vote,missing_file",),
        ("unknown_voter",),
    ]


@pytest.fixture
def cast_votes(spark):
    stances = [
        (2, " Support"),
        (2, "support"),
        (4, "neutral"),
        (6, "support"),
        (6, "oppose"),
        (8, "support"),
        (9, "maybe"),
    ]
    positions_df = create_df(
        spark,
        schemas.CAMPAIGN_POSITIONS,
        [("a", "HOUSING", stance, day(n)) for n, stance in stances],
    )
    schema = dict.fromkeys(
        ["supervisor_id", "subject", "file_no", "source_file", "vote"], "string"
    )
    vote_rows = [
        ("a", "housing", str(n), "m", "no" if n < 11 else "absent", day(n))
        for n in range(2, 12)
    ]
    schema |= {"vote_date": "date", "introduced_date": "date"}
    return votes.with_prior_stance(create_df(spark, schema, vote_rows), positions_df)


@pytest.fixture
def bad_months(spark):
    schema = {
        "district": "bigint",
        "month_start": "date",
        "subject": "string",
        "supervisor_id": "string",
    }
    return create_df(
        spark, schema, [(1, day(1), "housing", "a"), (1, day(1), "tenants", "a")]
    )


def test_contradictions_use_only_latest_prior_stance(cast_votes):
    assert collect_tuples(
        cast_votes.filter("contradicts"), "vote_date", "stated_date"
    ) == [
        (day(3), day(2)),
        (day(4), day(2)),
        (day(9), day(8)),
        (day(10), day(8)),
    ]
    assert cast_votes.count() == 10


@pytest.mark.parametrize(("absence_share", "absences"), [(0.1, 0), (0.09, 1)])
def test_flashpoints_are_stored_with_supporting_evidence(
    warehouse, cast_votes, bad_months, absence_share, absences
):
    with warehouse.run() as run:
        flashpoints_df = accountability.store_flashpoints(
            run, cast_votes, bad_months, absence_share=absence_share
        )
    assert collect_tuples(flashpoints_df) == [
        ("a", "housing", absences, 4, 1, 2 + absences)
    ]
    kinds = collect_tuples(warehouse.derived("marts/flashpoint_receipts"), "kind")
    assert kinds == [("absence",)] * absences + [("contradiction",)] * 4 + [
        ("outcome",)
    ]


def test_custom_rules_must_pass_golden_cases(
    warehouse, cast_votes, bad_months, tmp_path
):
    rules = [
        {
            "name": "turncoat",
            "tier": 2,
            "when": "contradictions = votes_under_promise AND noes > 0",
            "receipts": "contradictions",
        },
        {
            "name": "bad_run",
            "tier": 3,
            "when": "bad_months > 0",
            "receipts": "bad_months",
        },
    ]
    passing_case = {
        "name": "a",
        "supervisor_id": "a",
        "subject": "housing",
        "fires": ["turncoat", "bad_run"],
        "flashpoint": True,
    }
    (tmp_path / "rules.json").write_text(
        json.dumps({"rules": rules, "golden_cases": [passing_case]})
    )
    rulebook = Rulebook.load(tmp_path / "rules.json")
    with warehouse.run() as run:
        assert collect_tuples(
            accountability.apply_rulebook(run, rulebook, cast_votes, bad_months)
        ) == [
            ("a", "housing", "bad_run", 3, 1, 2, True),
            ("a", "housing", "turncoat", 2, 4, 2, True),
            ("a", "tenants", "bad_run", 3, 1, 1, False),
        ]
    failing_case = GoldenCase(
        "never sat", "housing", ["bad_run"], False, supervisor_id="nobody"
    )
    with pytest.raises(DataQualityError, match="never sat"), warehouse.run() as run:
        accountability.apply_rulebook(
            run, replace(rulebook, golden_cases=[failing_case]), cast_votes, bad_months
        )


def test_built_in_golden_cases_detect_rule_change(cast_votes, bad_months):
    measures_df = flashpoints.compute_pair_measures(cast_votes, bad_months)
    rulebook = Rulebook.load()
    assert set(collect_tuples(rulebook.validate(measures_df), "passed")) == {(True,)}
    assert (False,) in collect_tuples(
        replace(rulebook, min_tiers=1).validate(measures_df), "passed"
    )


def test_swings_use_strict_thresholds_and_zero_fill_missing_months(spark):
    july_counts = {1: 9, 2: 10, 3: 4, 4: 3, 5: None}
    counts = [
        (district, day(1, month), 6)
        for district in july_counts
        for month in range(1, 7)
    ]
    counts += [
        (district, day(1, 7), count) for district, count in july_counts.items() if count
    ]
    counts += [(6, day(1, 7), 50), (7, day(1, 6), 60)]
    monthly_df = create_df(
        spark, {"district": "bigint", "month_start": "date", "n": "bigint"}, counts
    )
    assert collect_tuples(outcomes.detect_swings(monthly_df, "n")) == [
        (2, day(1, 7), 10, 6.0, "surge"),
        (4, day(1, 7), 3, 6.0, "drop"),
        (5, day(1, 7), 0, 6.0, "drop"),
        (7, day(1, 7), 0, 10.0, "drop"),
    ]
