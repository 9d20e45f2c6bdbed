"""Dataset registry: the per-dataset configuration that drives the generic load jobs."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from importlib import resources
from pathlib import Path

from recordflow.functions.values import DATE_FORMATS
from recordflow.schemas import LINEAGE, Schema

# Supported field types and the SQL type each is parsed to.
FIELD_TYPES = {
    "text": "string",
    "trimmed": "string",
    "address": "string",
    "date": "date",
    "integer": "bigint",
}

# Columns added by the load, which cannot be used as dataset field names.
_RESERVED_NAMES = {
    *LINEAGE,
    *("data", "ingested_at", "row_hash", "source", "case_id", "key_kind", "commit"),
    *("reasons", "verdict", "orphans", "stored"),
}

_ALLOWED_VALUES = {
    "file_format": ("csv", "json", "json_lines", "minutes"),
    "winner": ("first", "latest"),
    "on_missing_key": ("drop", "set_aside", "set_aside_null"),
    "on_unreadable": ("set_aside", "null"),
}


class UnknownDataset(KeyError):
    """Raised when a dataset name is not in the registry."""


@dataclass(frozen=True)
class DatasetSpec:
    """Configuration of a dataset's source files, tables, fields and keys.

    Attributes:
        raw_dir: The dataset's subfolder within the drop folder.
        file_format: ``csv``; ``json`` for arrays in ``.json`` and JSON Lines in ``.jsonl`` files;
            ``json_lines`` for JSON Lines with either extension, as Spark writes them; or
            ``minutes`` for text documents at any depth, parsed into one record per agenda item.
        fields: Column names mapped to field types: ``text`` (unchanged), ``trimmed`` (surrounding
            spaces removed), ``address`` (normalised), ``date`` or ``integer``.
        business_key: The fields that uniquely identify a fact row.
        winner: Whether deduplication keeps the ``first`` or ``latest`` record for each key.
        source_names: Field names mapped to their names in the source files, where they differ.
        fallback_key: The fields that identify a fact row when its single-field business key is
            null. If set, facts are keyed by ``(key_kind, case_id)`` and every record has a key.
        foreign_keys: Fields or core columns mapped to the dimension table they reference.
        surrogate_key: The name of the fact table's generated ID column.
        core_columns: Additional fact table columns, which the load leaves null.
        date_formats: The accepted date patterns, composed of ``yyyy``, ``M`` and ``d``.
        blank_is_null: Trim spaces from every field before parsing, and treat ``''`` as null.
        on_missing_key: ``drop`` to discard records with a null key field, ``set_aside_null`` to
            quarantine them, or ``set_aside`` to also quarantine those with a blank key field.
        on_unreadable: ``set_aside`` to quarantine records with an unparseable date or integer,
            or ``null`` to keep them and set the value to null.
    """

    name: str
    raw_dir: str
    file_format: str
    landing_table: str
    staging_table: str
    core_table: str
    fields: Mapping[str, str]
    business_key: tuple[str, ...]
    winner: str = "first"
    source_names: Mapping[str, str] = field(default_factory=dict)
    fallback_key: tuple[str, ...] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    surrogate_key: str | None = None
    core_columns: Mapping[str, str] = field(default_factory=dict)
    date_formats: tuple[str, ...] = DATE_FORMATS
    blank_is_null: bool = False
    on_missing_key: str = "drop"
    on_unreadable: str = "set_aside"

    def __post_init__(self) -> None:
        for setting, choices in _ALLOWED_VALUES.items():
            if getattr(self, setting) not in choices:
                raise ValueError(f"{self.name}: {setting} must be one of {choices}")
        if unknown_types := set(self.fields.values()) - set(FIELD_TYPES):
            raise ValueError(
                f"{self.name}: unknown field types {sorted(unknown_types)}"
            )
        for name in self.fields:
            if name in _RESERVED_NAMES or not re.fullmatch("[a-z][a-z0-9_]*", name):
                raise ValueError(
                    f"{self.name}: map {name!r} to another name with source_names"
                )
        referenced_fields = {*self.business_key, *self.source_names, *self.fallback_key}
        referenced_fields |= set(self.foreign_keys) - set(self.core_columns)
        if undeclared_fields := referenced_fields - set(self.fields):
            raise ValueError(
                f"{self.name}: undeclared fields {sorted(undeclared_fields)}"
            )
        if not self.business_key or (self.fallback_key and len(self.business_key) > 1):
            raise ValueError(
                f"{self.name}: needs a business key, of one field if it has a fallback"
            )

    def source_name(self, name: str) -> str:
        """Return a field's name in the source files."""
        return self.source_names.get(name, name)

    @property
    def core_key(self) -> tuple[str, ...]:
        """The unique key columns of the fact table."""
        return ("key_kind", "case_id") if self.fallback_key else self.business_key

    @property
    def field_schema(self) -> Schema:
        """The schema of the dataset's parsed fields."""
        return {
            name: FIELD_TYPES[field_type] for name, field_type in self.fields.items()
        }

    @property
    def staging_schema(self) -> Schema:
        """The schema of the staging table."""
        return (
            {"row_hash": "string"}
            | self.field_schema
            | LINEAGE
            | {"ingested_at": "timestamp"}
        )

    @property
    def core_schema(self) -> Schema:
        """The schema of the fact table."""
        key_columns = {self.surrogate_key: "bigint"} if self.surrogate_key else {}
        if self.fallback_key:
            key_columns |= {"case_id": "string", "key_kind": "string"}
        lineage_columns = {"source": "string", "ingested_at": "timestamp"} | LINEAGE
        return (
            key_columns | self.field_schema | dict(self.core_columns) | lineage_columns
        )


class Registry(Mapping[str, DatasetSpec]):
    """Dataset specs loaded from a JSON file, by default the one bundled with the library."""

    def __init__(self, path: str | Path | None = None):
        registry_file = (
            Path(path) if path else resources.files("recordflow") / "datasets.json"
        )
        entries = json.loads(registry_file.read_text(encoding="utf-8"))
        self._specs = {name: _spec(name, entry) for name, entry in entries.items()}

    def __getitem__(self, name: str) -> DatasetSpec:
        if name not in self._specs:
            raise UnknownDataset(
                f"{name!r} is not registered; known: {', '.join(self._specs)}"
            )
        return self._specs[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._specs)

    def __len__(self) -> int:
        return len(self._specs)


def _spec(name: str, entry: Mapping) -> DatasetSpec:
    settings = {
        setting: tuple(value) if isinstance(value, list) else value
        for setting, value in entry.items()
    }
    return DatasetSpec(name=name, **settings)


DATASETS = Registry()
EVICTIONS = DATASETS["evictions"]
REQUESTS = DATASETS["requests"]
