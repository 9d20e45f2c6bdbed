"""Write normalized votes, flashpoints and their supporting evidence to the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from recordflow.execution import cached, run_concurrently, materialize
from recordflow.operators import flashpoints, rule_sets, votes
from recordflow.operators.quality import DataQualityError
from recordflow.operators.rulebook import Rulebook
from recordflow.plans.warehouse import PipelineRun


def load_votes(
    run: PipelineRun, records: DataFrame, supervisors: DataFrame, files: DataFrame
) -> DataFrame:
    """Overwrite the votes table from the tabulated records, and quarantine the rejected ones."""
    with cached(votes.parse_vote_records(records, supervisors)) as parsed_records:
        rejected_records = parsed_records.filter("reasons != ''").drop("read")
        normalized_votes, _ = run_concurrently(
            run.warehouse.spark,
            lambda: run.rewrite(
                "votes", "core/votes", votes.deduplicate_votes(parsed_records, files)
            ),
            lambda: run.rewrite("votes", "quarantine/votes", rejected_records),
        )
    return normalized_votes


def store_flashpoints(
    run: PipelineRun,
    votes_with_stance: DataFrame,
    adverse_months: DataFrame,
    *,
    absence_share: float = 0.1,
    min_tiers: int = 2,
) -> DataFrame:
    """Overwrite the flashpoints table and its evidence table. Return the flashpoints."""
    votes_with_stance, adverse_months = run_concurrently(
        run.warehouse.spark,
        lambda: materialize(votes_with_stance),
        lambda: materialize(adverse_months),
    )
    measures = flashpoints.compute_pair_measures(votes_with_stance, adverse_months)
    detected = flashpoints.detect_flashpoints(measures, absence_share, min_tiers)
    stored = run.rewrite("flashpoints", "marts/flashpoints", detected)
    evidence = flashpoints.collect_flashpoint_evidence(
        stored, votes_with_stance, adverse_months
    )
    run.rewrite("flashpoints", "marts/flashpoint_receipts", evidence)
    return stored


def apply_rulebook(
    run: PipelineRun,
    rulebook: Rulebook,
    votes_with_stance: DataFrame,
    adverse_months: DataFrame,
) -> DataFrame:
    """Write and return a rulebook's findings. Raise if any of its golden cases fails."""
    measures = materialize(
        flashpoints.compute_pair_measures(votes_with_stance, adverse_months)
    )
    validation = run.rewrite(
        "flashpoints", "audit/golden_cases", rulebook.validate(measures)
    )
    if failed := validation.filter("NOT passed").orderBy("golden_case").first():
        raise DataQualityError(f"The rules fail a golden case: {failed.asDict()}")
    return run.rewrite(
        "flashpoints", "marts/rule_findings", rulebook.findings(measures)
    )


def apply_rule_sets(
    run: PipelineRun, rules: DataFrame, evidence: DataFrame
) -> DataFrame:
    """Write and return the findings of a rules table, and quarantine the invalid rules."""
    validated_rules = rule_sets.validate_rules(rules)
    run.rewrite(
        "flashpoints",
        "quarantine/flashpoint_rules",
        validated_rules.filter("reasons != ''"),
    )
    findings = rule_sets.evaluate_rules(validated_rules, evidence)
    return run.rewrite("flashpoints", "marts/rule_set_findings", findings)
