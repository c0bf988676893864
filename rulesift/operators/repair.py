"""Single-pass cell repairs.

A change log has ``<row_id>, col_name, new_value`` and at most one row per cell. Changes are
proposed and applied in separate steps, so that a log can be reviewed or stored in between.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulesift.dependency import DELTA, Candidates, index_candidates
from rulesift.functions.edits import bounded_edit_distance
from rulesift.functions.text import quoted
from rulesift.operators.contingency import compute_group_majorities, pair_counts
from rulesift.operators.rules import departures
from rulesift.operators.skew import sparse_join


def apply_changes(
    df: DataFrame, changes: DataFrame, columns: Iterable[str], row_id: str = "row_id"
) -> DataFrame:
    """Apply the change log to ``columns`` of ``df``. Other cells, even nulls, are unchanged."""
    aliases = {
        name: f"_new{index}" for index, name in enumerate(dict.fromkeys(columns))
    }
    if not aliases:
        return df
    changes_by_row = changes.groupBy(row_id).agg(
        *(
            F.max(F.when(F.col("col_name") == name, F.col("new_value"))).alias(alias)
            for name, alias in aliases.items()
        )
    )
    select_exprs = [
        (
            f"coalesce({aliases[name]}, {quoted(name)}) AS {quoted(name)}"
            if name in aliases
            else quoted(name)
        )
        for name in df.columns
    ]
    return sparse_join(df, changes_by_row, row_id, "left").selectExpr(*select_exprs)


def get_rule_rhs(rules: Candidates, id_column: str = "rule_id") -> Column:
    """Look up the RHS column name for the rule id in ``id_column``."""
    rhs_json = json.dumps(
        {rule_id: rule.rhs for rule_id, rule in index_candidates(rules).items()}
    )
    return F.from_json(F.lit(rhs_json), "map<string, string>")[
        F.col(id_column).cast("string")
    ]


def resolve_repair_conflicts(
    violations: DataFrame, rules: Candidates, row_id: str
) -> DataFrame:
    """Convert violations to a change log, keeping the repair with the lowest rule id per cell."""
    selected_repair = F.min(F.struct("rule_id", "found_value", "expected_value")).alias(
        "winner"
    )
    return (
        violations.groupBy(row_id, get_rule_rhs(rules).alias("col_name"))
        .agg(selected_repair)
        .select(
            row_id,
            "col_name",
            F.col("winner.found_value").alias("old_value"),
            F.col("winner.expected_value").alias("new_value"),
            "winner.rule_id",
        )
    )


def majority_repairs(
    df: DataFrame, rules: Candidates, row_id: str = "row_id"
) -> DataFrame:
    """Propose majority-vote repairs as ``<row_id>, col_name, old_value, new_value, rule_id``.

    A replacement value must occur in more than half of its group's rows. Missing values are not
    used as group keys or replacements. All rules are evaluated against the unmodified input.
    """
    rules_by_id = index_candidates(rules)
    expected = (
        compute_group_majorities(pair_counts(df, rules_by_id, filled_lhs=True))
        .where((F.col("n_values") > 1) & (2 * F.col("n_majority") > F.col("n_group")))
        .where(F.col("majority_value") != "")
        .withColumnRenamed("majority_value", "expected_value")
    )
    return resolve_repair_conflicts(
        departures(df, rules_by_id, expected, row_id), rules_by_id, row_id
    )


def spelling_repairs(
    df: DataFrame, rules: Candidates, delta: int = DELTA, row_id: str = "row_id"
) -> DataFrame:
    """Propose repairs for likely misspellings, with the same schema as :func:`majority_repairs`.

    A cell is corrected if it is within ``delta`` edits of its group's most frequent value. Missing
    values are ignored on both the LHS and the RHS.
    """
    rules_by_id = index_candidates(rules)
    non_empty_counts = pair_counts(df, rules_by_id, filled_lhs=True).where(
        F.col("rhs_value") != ""
    )
    violating_groups = compute_group_majorities(non_empty_counts).where(
        F.col("n_values") > 1
    )
    expected = violating_groups.withColumnRenamed("majority_value", "expected_value")
    found = F.col("found_value")
    is_near_match = (found != "") & (
        bounded_edit_distance(found, F.col("expected_value"), delta) <= delta
    )
    return resolve_repair_conflicts(
        departures(df, rules_by_id, expected, row_id).where(is_near_match),
        rules_by_id,
        row_id,
    )
