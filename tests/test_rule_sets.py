"""Tests for flashpoint rule validation and evaluation, with hand-computed expected results."""

from datetime import date

import pytest

from recordflow import schemas
from recordflow.operators import rule_sets
from tests.support import NO_BROADCAST_CONF, create_df, settings, collect_tuples

VOTE_SCHEMA = {
    "supervisor_id": "string",
    "subject": "string",
    "vote": "string",
    "contradicts": "boolean",
    "introduced_date": "date",
    "vote_date": "date",
}


def day(day_of_month: int) -> date:
    return date(2024, 1, day_of_month)


RULES = [
    (1, "a", 1, " Absence", "Housing ", -1.0, 2),
    (2, "a", 2, "contradiction", None, None, 1, day(12), day(12)),
    (3, "b", 1, "delay", None, 10.0, 1),
    (4, "b", 1, "delay", None, 10.0, 1),
    (5, "b", 2, "contradiction", None, None, 1, day(13)),
    (6, "b", 2, "absence", None, None, 3),
    (7, "c", 1, "donation", None, None, 0),
    (8, "c", 1, "delay", None, float("nan"), None),
    (9, "c", 3, "crime_spike", None, 0.0, 1, day(2), day(1)),
]


@pytest.fixture(scope="module")
def rules(spark):
    return rule_sets.validate_rules(create_df(spark, schemas.FLASHPOINT_RULES, RULES))


@pytest.fixture(scope="module")
def receipts(spark):
    votes = [
        ("ann", "housing", "absent", False, day(1), day(20)),
        ("ann", "housing", "absent", False, day(1), day(20)),
        ("ann", "housing", "excused", False, day(1), day(21)),
        ("ann", "housing", "aye", False, day(1), day(11)),
        ("ann", "housing", "no", True, day(1), day(12)),
        ("ann", "parks", "absent", False, None, day(3)),
        ("ann", "parks", "absent", False, None, day(4)),
        ("bo", None, "no", True, day(1), day(12)),
        ("bo", "housing", "aye", False, None, day(30)),
    ]
    return rule_sets.count_vote_evidence(create_df(spark, VOTE_SCHEMA, votes))


def test_invalid_rules_report_all_failure_reasons(rules):
    assert collect_tuples(rules.filter("reasons != ''"), "rule_id", "reasons") == [
        (7, "bad_min_receipts,unknown_signal"),
        (8, "bad_min_receipts,bad_threshold"),
        (9, "bad_threshold,reversed_dates"),
    ]


@pytest.mark.parametrize("overrides", [{}, NO_BROADCAST_CONF])
def test_thresholds_are_exclusive_dates_inclusive_and_rule_sets_independent(
    spark, rules, receipts, overrides
):
    with settings(spark, overrides):
        assert collect_tuples(rule_sets.evaluate_rules(rules, receipts)) == [
            ("a", "ann", "housing", 1, "absence", 1, 2, day(20), day(20), 2, True),
            (
                "a",
                "ann",
                "housing",
                2,
                "contradiction",
                2,
                1,
                day(12),
                day(12),
                2,
                True,
            ),
            ("b", "ann", "housing", 3, "delay", 1, 1, day(12), day(12), 1, False),
            ("b", "ann", "housing", 4, "delay", 1, 1, day(12), day(12), 1, False),
        ]


def test_evaluate_claims_returns_expected_verdicts(spark, rules, receipts):
    expected_verdicts = {
        (1, "a", "ann", " HOUSING", True): "confirmed",
        (2, "a", "ann", "housing", False): "unexpected",
        (3, "b", "ann", "housing", True): "missed",
        (4, "c", "bo", "parks", False): "confirmed",
        (5, "z", "ann", "housing", False): "unknown_rule_set",
        (6, "a", "cy", "housing", False): "unknown_supervisor",
    }
    verdicts_df = rule_sets.evaluate_claims(
        create_df(spark, schemas.GOLDEN_CASES, expected_verdicts),
        rule_sets.evaluate_rules(rules, receipts),
        rules,
        create_df(spark, schemas.SUPERVISORS, [("ann",), ("bo",)]),
    )
    assert collect_tuples(verdicts_df, "golden_id", "verdict") == list(
        enumerate(expected_verdicts.values(), 1)
    )
