"""A persistent catalog of declared and discovered exact dependencies and their validation status."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rulesift.dependency import MAX_LHS, Dependency
from rulesift.operators.scoring import broken_candidates
from rulesift.plans.discovery import build_dependency_table
from rulesift.plans.search import SearchContext
from rulesift.sources.tables import repartition_small_input
from rulesift.sources.versioned import UpsertTable

_ENTRY_SCHEMA = "rule_id long, status string"

type _Entries = dict[Dependency, tuple[int | None, str]]


class RuleCatalog:
    """A table's rules, with one ``lhs, rhs, rule_id, status`` entry per LHS set and RHS column.

    A declared entry is 'unchecked' until a check marks it 'confirmed' or 'refuted'. A discovered
    entry has no rule id and stays 'new' for as long as it holds. Only changed entries are written,
    so each operation is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str]) -> None:
        self.table = UpsertTable(
            spark, path, key="lhs array<string>, rhs string", values=_ENTRY_SCHEMA
        )
        self.columns = list(columns)

    def read(self) -> DataFrame:
        return self.table.read()

    def declare(self, rules: Mapping[int, Dependency]) -> None:
        """Register declared rules, deduplicating equivalent rules under their lowest id."""
        existing = self._entries()
        entries = dict(existing)
        for rule_id, rule in rules.items():
            dependency = rule.in_order(self.columns)
            current_id, status = entries.get(dependency, (None, "unchecked"))
            if current_id is None or rule_id < current_id:
                entries[dependency] = (
                    rule_id,
                    "confirmed" if status == "new" else status,
                )
        self._upsert(existing, entries)

    def check(
        self, df: DataFrame, search_columns: Sequence[str], max_lhs: int = MAX_LHS
    ) -> None:
        """Revalidate all entries on ``df`` and add the minimal dependencies of ``search_columns``."""
        existing = self._entries()
        violated_ids = broken_candidates(repartition_small_input(df), list(existing))
        with SearchContext(df, search_columns, max_lhs) as search:
            entries = {
                dependency.in_order(self.columns): (None, "new")
                for dependency in search.hard()
            }
        for cand_id, (dependency, (rule_id, _)) in enumerate(existing.items()):
            valid_status = "new" if rule_id is None else "confirmed"
            entries[dependency] = (
                rule_id,
                "refuted" if cand_id in violated_ids else valid_status,
            )
        self._upsert(existing, entries)

    def _entries(self) -> _Entries:
        rows = self.read().collect()
        return {
            Dependency(lhs, rhs): (rule_id, status)
            for lhs, rhs, rule_id, status in rows
        }

    def _upsert(self, existing: _Entries, entries: _Entries) -> None:
        changed = {
            dependency: entry
            for dependency, entry in entries.items()
            if existing.get(dependency) != entry
        }
        if changed:
            updates_df = build_dependency_table(
                self.table.spark, changed, _ENTRY_SCHEMA
            ).coalesce(1)
            self.table.append(updates_df, len(self.table.versions))
