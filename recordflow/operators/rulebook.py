"""User-defined flashpoint rules, stored in a JSON file with golden test cases.

A rule's ``when`` and ``receipts`` are Spark SQL expressions over ``supervisor_id``, ``subject``
and the columns of ``flashpoints.MEASURES_SCHEMA``. All rules are evaluated in one pass.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    expr,
    inline,
    lit,
    size,
    struct,
)

from recordflow.execution import create_literal_df
from recordflow.operators.flashpoints import COUNT_MEASURES, MEASURES_SCHEMA, PAIR_KEY

_EXPECTATIONS_SCHEMA = {
    "golden_case": "string",
    "supervisor_id": "string",
    "subject": "string",
    "expected_rules": "array<string>",
    "expected_flashpoint": "boolean",
}


@dataclass(frozen=True)
class Rule:
    """A rule with SQL expressions for its condition (``when``) and evidence count (``receipts``)."""

    name: str
    tier: int
    when: str
    receipts: str


@dataclass(frozen=True)
class GoldenCase:
    """A test case listing the rules expected to fire for a subject and the flashpoint result.

    A case either provides synthetic ``measures``, or names a ``supervisor_id`` and is checked
    against that supervisor's actual measures.
    """

    name: str
    subject: str
    fires: Sequence[str]
    flashpoint: bool
    measures: Mapping[str, float] | None = None
    supervisor_id: str | None = None

    def __post_init__(self) -> None:
        if (self.measures is None) == (self.supervisor_id is None):
            raise ValueError(
                f"Golden case {self.name!r} needs either measures or a supervisor_id"
            )
        if unknown := set(self.measures or ()) - set(MEASURES_SCHEMA):
            raise ValueError(
                f"Golden case {self.name!r} has unknown measures {sorted(unknown)}"
            )


@dataclass(frozen=True)
class Rulebook:
    """A set of rules, their golden cases, and the number of tiers required for a flashpoint."""

    rules: Sequence[Rule]
    min_tiers: int = 2
    golden_cases: Sequence[GoldenCase] = ()

    def __post_init__(self) -> None:
        if not self.rules or len({rule.name for rule in self.rules}) < len(self.rules):
            raise ValueError("A rulebook needs rules, each with a name of its own")

    @classmethod
    def load(cls, path: str | Path | None = None) -> Rulebook:
        """Load a rules file, defaulting to the one bundled with the library."""
        source = (
            Path(path)
            if path
            else resources.files("recordflow") / "flashpoint_rules.json"
        )
        config = json.loads(source.read_text(encoding="utf-8"))
        rules = [Rule(**rule) for rule in config.pop("rules")]
        cases = [GoldenCase(**case) for case in config.pop("golden_cases", [])]
        return cls(rules=rules, golden_cases=cases, **config)

    def findings(self, measures: DataFrame) -> DataFrame:
        """Return one row per supervisor, subject and fired rule, with an ``is_flashpoint`` flag."""
        return self._evaluate(measures).select(
            *PAIR_KEY, inline("fired"), "tiers", "is_flashpoint"
        )

    def validate(self, measures: DataFrame) -> DataFrame:
        """Return each golden case's expected and actual results, and whether it ``passed``."""
        rows = [
            {
                "golden_case": case.name,
                "supervisor_id": case.supervisor_id,
                "subject": case.subject,
                "expected_rules": sorted(case.fires),
                "expected_flashpoint": case.flashpoint,
                **(case.measures or {}),
            }
            for case in self.golden_cases
        ]
        cases = create_literal_df(
            measures.sparkSession, rows, _EXPECTATIONS_SCHEMA | MEASURES_SCHEMA
        )
        supervisor_cases = (
            cases.filter("supervisor_id IS NOT NULL")
            .drop(*MEASURES_SCHEMA)
            .join(measures, PAIR_KEY, "left")
        )
        cases = (
            cases.filter("supervisor_id IS NULL")
            .unionByName(supervisor_cases)
            .fillna(0, COUNT_MEASURES)
        )
        return self._evaluate(cases).selectExpr(
            *_EXPECTATIONS_SCHEMA,
            "sort_array(fired.rule_name) AS fired_rules",
            "is_flashpoint",
            "fired_rules = expected_rules AND is_flashpoint = expected_flashpoint AS passed",
        )

    def _evaluate(self, measures: DataFrame) -> DataFrame:
        rule_results = [
            F.when(
                expr(rule.when),
                struct(
                    lit(rule.name).alias("rule_name"),
                    lit(rule.tier).alias("tier"),
                    expr(rule.receipts).cast("bigint").alias("receipts"),
                ),
            )
            for rule in self.rules
        ]
        return (
            measures.withColumn("fired", array_compact(array(*rule_results)))
            .withColumn("tiers", size(array_distinct("fired.tier")))
            .withColumn("is_flashpoint", col("tiers") >= self.min_tiers)
        )
