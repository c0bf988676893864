"""Impute missing values from exact rules, iterating to a fixed point."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulesift.dependency import Candidates, get_candidate_columns, index_candidates
from rulesift.functions.text import quoted
from rulesift.operators.columns import as_text
from rulesift.operators.contingency import expand_candidates, get_group_key
from rulesift.operators.repair import apply_changes, resolve_repair_conflicts
from rulesift.operators.rules import departures
from rulesift.sources.scratch import materialize, materialize_as_parquet


def _find_fillable_groups(observations: DataFrame) -> DataFrame:
    """Find groups with a missing RHS and exactly one other RHS value (``expected_value``)."""
    return (
        observations.distinct()
        .groupBy(*get_group_key(observations))
        .agg(
            F.count("*").alias("n_values"),
            F.min("rhs_value").alias("least"),
            F.max("rhs_value").alias("expected_value"),
        )
        .where("n_values = 2 AND least = ''")
    )


def fill_missing(df: DataFrame, rules: Candidates, row_id: str = "row_id") -> DataFrame:
    """Return a change log of imputed cells: ``<row_id>, col_name, new_value, rule_id, round_no``.

    If a group's non-missing RHS values all agree, that value fills its missing ones. Conflicts are
    resolved by the lowest rule id. A filled cell can complete the LHS of another rule, so this
    repeats until a pass fills nothing. Each pass sees the table as of the start of that pass.

    Complete rows never change, so they are reduced to distinct observations once. Each pass scans
    only the incomplete rows, using only the rules whose columns changed in the previous pass.
    """
    active_rules = rules_by_id = index_candidates(rules)
    targets = sorted({rule.rhs for rule in rules_by_id.values()})
    has_missing = F.expr(
        " OR ".join(["false", *(f"{quoted(name)} = ''" for name in targets)])
    )
    table = as_text(df, get_candidate_columns(rules_by_id), carry=[row_id])
    complete_df = table.where(~has_missing)
    complete_observations = materialize_as_parquet(
        expand_candidates(complete_df, rules_by_id, filled_lhs=True).distinct(),
        "evidence",
    )
    incomplete_df = materialize_as_parquet(table.where(has_missing), "gapped")

    change_log = None
    for round_no in count(1):
        observations = complete_observations.where(
            F.col("cand_id").isin(list(active_rules))
        )
        fillable_groups = _find_fillable_groups(
            observations.union(
                expand_candidates(incomplete_df, active_rules, filled_lhs=True)
            )
        )
        fillable_cells = departures(
            incomplete_df, active_rules, fillable_groups, row_id
        )
        changes = materialize(
            resolve_repair_conflicts(fillable_cells, active_rules, row_id).drop(
                "old_value"
            )
        )
        entries = changes.withColumn("round_no", F.lit(round_no))
        change_log = entries if change_log is None else change_log.union(entries)

        changed_columns = {
            row.col_name for row in changes.select("col_name").distinct().collect()
        }
        active_rules = {
            rule_id: rule
            for rule_id, rule in rules_by_id.items()
            if changed_columns & set(rule.columns)
        }
        if not active_rules:
            return change_log
        incomplete_df = materialize_as_parquet(
            apply_changes(incomplete_df, changes, sorted(changed_columns), row_id),
            "gapped",
        )
