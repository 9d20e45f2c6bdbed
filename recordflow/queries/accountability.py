"""Queries that compare supervisors' votes and campaign positions with district outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.execution import materialize
from recordflow.operators import history, outcomes, rule_sets, staging, votes
from recordflow.operators.flashpoints import bad_months
from recordflow.operators.rulebook import Rulebook
from recordflow.plans import accountability
from recordflow.queries.workspace import create_warehouse
from recordflow.registry import DATASETS, REQUESTS
from recordflow.sources.inputs import Inputs


def votes_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the raw voting records into one table, joined with legislative file metadata."""
    inputs = Inputs(spark, data_dir)
    with create_warehouse(inputs, "votes").run() as run:
        return accountability.load_votes(
            run, inputs.vote_records(), inputs["supervisors"], inputs["vote_files"]
        )


def legislative_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each supervisor's votes, absences and delays per year."""
    return votes.compute_yearly_behavior(
        get_deduplicated_votes(Inputs(spark, data_dir))
    )


def committee_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time to first vote and the number of files without a vote per committee."""
    inputs = Inputs(spark, data_dir)
    return votes.compute_committee_waits(
        get_deduplicated_votes(inputs), inputs["vote_files"]
    )


def platform_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the votes that contradict the supervisor's latest prior campaign position."""
    contradictions = get_votes_with_stance(Inputs(spark, data_dir)).filter(
        "contradicts"
    )
    return contradictions.select(
        "supervisor_id",
        "file_no",
        "vote_date",
        "subject",
        "vote",
        "stance",
        "stated_date",
    )


def eviction_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag district-months with evictions far above or below the trailing six-month baseline."""
    return outcomes.detect_eviction_swings(Inputs(spark, data_dir)["eviction_facts"])


def crime_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag district-months with a spike in crime incidents, and add the most frequent category."""
    inputs = Inputs(spark, data_dir)
    offences = materialize(_read_offences(inputs, "incident_date", "category"))
    spikes = outcomes.detect_crime_spikes(offences, inputs["districts"])
    return spikes.join(
        outcomes.find_top_categories(offences), outcomes.DISTRICT_MONTH_KEY, "left"
    )


def housing_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag district-months with completed units far below the trailing six-month baseline."""
    inputs = Inputs(spark, data_dir)
    permits = _read_permits(inputs, "completed_date", "units")
    return outcomes.detect_housing_shortfalls(permits, inputs["districts"])


def permit_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of the days from permit filing to issuance per district and year."""
    inputs = Inputs(spark, data_dir)
    permits = _read_permits(inputs, "filed_date", "issued_date")
    return outcomes.compute_permit_delays(permits, inputs["districts"])


def housing_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the housing units awaiting a permit, under way and completed per district and month."""
    inputs = Inputs(spark, data_dir)
    permits = _read_permits(
        inputs, "filed_date", "issued_date", "completed_date", "units"
    )
    return outcomes.compute_housing_backlog(permits, inputs["districts"])


def address_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank addresses by evictions within each district, with service request and crime counts."""
    inputs = Inputs(spark, data_dir)
    return outcomes.summarise_address_activity(
        inputs["eviction_facts"],
        _read_requests(inputs, "address"),
        _read_offences(inputs, "address"),
    )


def district_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly metrics for every district, with the supervisor in office."""
    inputs = Inputs(spark, data_dir)
    dashboard = outcomes.build_dashboard(
        inputs["eviction_facts"],
        _read_requests(inputs, "opened_date"),
        _read_offences(inputs, "incident_date"),
        _read_permits(inputs, "completed_date", "units"),
        inputs["districts"],
        _get_district_holders(inputs),
    )
    warehouse = create_warehouse(inputs, "dashboard")
    publication = warehouse.publication(
        "district_dashboard", dict(dashboard.dtypes), "parquet"
    )
    publication.publish(dashboard, "district_dashboard", enabled=True)
    return publication.read()


def flashpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each supervisor and subject with evidence from at least two independent tiers."""
    inputs = Inputs(spark, data_dir)
    with create_warehouse(inputs, "flashpoints").run() as run:
        return accountability.store_flashpoints(
            run, get_votes_with_stance(inputs), _get_adverse_months(inputs)
        )


def flashpoint_rule_engine(
    spark: SparkSession, data_dir: str, rules_file: str | None = None
) -> DataFrame:
    """Validate a rules file against its golden cases, and list triggered rules per supervisor."""
    inputs = Inputs(spark, data_dir)
    rulebook = Rulebook.load(rules_file)
    with create_warehouse(inputs, "rules").run() as run:
        return accountability.apply_rulebook(
            run, rulebook, get_votes_with_stance(inputs), _get_adverse_months(inputs)
        )


def rule_set_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every rule set in the rules table, and list triggered rules per supervisor."""
    inputs = Inputs(spark, data_dir)
    vote_evidence = rule_sets.count_vote_evidence(get_votes_with_stance(inputs))
    evidence = vote_evidence.unionByName(
        rule_sets.count_outcome_evidence(*_read_district_records(inputs))
    )
    with create_warehouse(inputs, "rule_sets").run() as run:
        return accountability.apply_rule_sets(run, inputs["flashpoint_rules"], evidence)


def golden_case_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the user-supplied golden cases with the actual findings of each rule set."""
    inputs = Inputs(spark, data_dir)
    findings = rule_set_findings(spark, data_dir)
    return rule_sets.evaluate_claims(
        inputs["golden_cases"],
        findings,
        inputs["flashpoint_rules"],
        inputs["supervisors"],
    )


def get_deduplicated_votes(inputs: Inputs) -> DataFrame:
    """Return one normalised vote per legislative file, supervisor and date."""
    return votes.normalize_votes(
        inputs.vote_records(), inputs["supervisors"], inputs["vote_files"]
    )


def get_votes_with_stance(inputs: Inputs) -> DataFrame:
    """Return the deduplicated votes, each joined with the latest prior campaign position."""
    return votes.with_prior_stance(
        get_deduplicated_votes(inputs), inputs["campaign_positions"]
    )


def _read_requests(inputs: Inputs, *fields: str) -> DataFrame:
    return staging.get_first_state(
        inputs.archive("requests"), REQUESTS, "district", *fields
    )


def _read_offences(inputs: Inputs, *fields: str) -> DataFrame:
    spec = DATASETS["crime_current"]
    return staging.get_current_state(inputs.archive("crime"), spec, "district", *fields)


def _read_permits(inputs: Inputs, *fields: str) -> DataFrame:
    spec = DATASETS["permits_current"]
    return staging.get_current_state(
        inputs.archive("permits"), spec, "district", *fields
    )


def _get_district_holders(inputs: Inputs) -> DataFrame:
    return history.build_officeholder_timeline(
        inputs["supervisor_terms"], inputs["supervisors"]
    )


def _get_adverse_months(inputs: Inputs) -> DataFrame:
    return bad_months(*_read_district_records(inputs))


def _read_district_records(inputs: Inputs) -> tuple[DataFrame, ...]:
    return (
        inputs["eviction_facts"],
        _read_offences(inputs, "incident_date"),
        _read_permits(inputs, "completed_date", "units"),
        inputs["districts"],
        _get_district_holders(inputs),
    )
