"""Repair a table to satisfy a set of exact rules while changing few cells.

Finding a minimum repair is NP-hard (Kolahi and Lakshmanan, 2009), so the algorithm is greedy. It
always terminates with every rule satisfied, and it is optimal when rules share no columns.

Columns are repaired by majority vote in topological order, so a later step can't undo an earlier
one. A single change can still cascade into several more. If one LHS cell places a row in all the
groups whose majority it disagrees with, that cell is changed instead, moving the row into existing
groups that it is consistent with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulesift.dependency import (
    Candidates,
    Dependency,
    get_candidate_columns,
    compute_minimal_cover,
    index_candidates,
)
from rulesift.functions.aggregates import most_frequent
from rulesift.functions.text import quoted
from rulesift.operators.cells import column_name_at
from rulesift.operators.columns import as_text, select_columns
from rulesift.operators.contingency import (
    expand_candidates,
    get_group_key,
    compute_group_majorities,
    pair_counts,
    summarize_groups,
)
from rulesift.operators.repair import (
    apply_changes,
    resolve_repair_conflicts,
    get_rule_rhs,
)
from rulesift.operators.rules import departures, violating_rows
from rulesift.operators.scoring import broken_candidates
from rulesift.operators.skew import lookup_join, prefilter_by_keys, sparse_join
from rulesift.plans.components import connected_components
from rulesift.sources.scratch import materialize, materialize_as_parquet
from rulesift.sources.tables import create_local_table

# Majority voting may not converge on cyclic rules. After this many passes the minimum value is used
# instead of the majority; values can then only decrease, which guarantees termination.
MAJORITY_SWEEPS = 3


def _compute_topological_levels(rules: Sequence[Dependency]) -> list[list[str]]:
    """Group the RHS columns into topological levels, breaking a cycle at a single column."""
    remaining = list(dict.fromkeys(rule.rhs for rule in rules))
    levels = []
    while remaining:
        blocked = {
            rule.rhs for rule in rules if any(name in remaining for name in rule.lhs)
        }
        levels.append(
            [name for name in remaining if name not in blocked] or remaining[:1]
        )
        remaining = [name for name in remaining if name not in levels[-1]]
    return levels


def _find_conflicting_rows(
    violations: DataFrame, rules: Sequence[Dependency], row_id: str
) -> DataFrame:
    """Return ``<row_id>, _ties`` for rows that majority voting would change more than once.

    ``_ties`` lists the columns eligible for an LHS repair: those on the LHS of every rule the row
    violates and on the RHS of no rule. Rows with no such column are excluded.
    """
    rhs_columns = {rule.rhs for rule in rules}
    lhs_columns = {name for rule in rules for name in rule.lhs}
    rule_metadata = create_local_table(
        violations.sparkSession,
        [
            (
                rule_id,
                [name for name in rule.lhs if name not in rhs_columns],
                rule.rhs,
                rule.rhs in lhs_columns,
            )
            for rule_id, rule in enumerate(rules)
        ],
        "rule_id long, loose array<string>, rhs string, feeds_on boolean",
    )
    shared_lhs_sql = (
        "reduce(loose, loose[0], (common, each) -> array_intersect(common, each))"
    )
    return (
        violations.join(F.broadcast(rule_metadata), "rule_id")
        .groupBy(row_id)
        .agg(
            F.collect_list("loose").alias("loose"),
            F.expr("bool_or(feeds_on) OR min(rhs) != max(rhs)").alias("costly"),
        )
        .where("costly")
        .select(row_id, F.expr(shared_lhs_sql).alias("_ties"))
        .where("size(_ties) > 0")
    )


def _repair_lhs_values(
    rows: DataFrame, rules: Sequence[Dependency], row_id: str, placeholders: bool
) -> DataFrame:
    """Replace one LHS value in each conflicting row with the value from matching valid rows.

    A matching valid row violates no rule and equals the conflicting row in all other columns of
    the rules that use the replaced column. The repaired row therefore satisfies those rules too.
    """
    lhs_only_columns = [
        name
        for name in get_candidate_columns(rules)
        if all(rule.rhs != name for rule in rules)
    ]
    lookup_rules = []
    for name in lhs_only_columns:
        related_columns = get_candidate_columns(
            [rule for rule in rules if name in rule.lhs]
        )
        lookup_rules.append(
            Dependency([other for other in related_columns if other != name], name)
        )

    violations = materialize(violating_rows(rows, rules, row_id))
    conflicting_rows = sparse_join(
        rows, _find_conflicting_rows(violations, rules, row_id), row_id
    )
    candidates = expand_candidates(conflicting_rows, lookup_rules, [row_id, "_ties"])
    candidates = candidates.withColumn(
        "col_name", get_rule_rhs(lookup_rules, "cand_id")
    )
    candidates = materialize(candidates.where("array_contains(_ties, col_name)"))
    join_key = get_group_key(candidates)
    valid_counts = pair_counts(
        sparse_join(rows, violations.select(row_id), row_id, "left_anti"), lookup_rules
    )
    majorities = compute_group_majorities(
        prefilter_by_keys(valid_counts, candidates, join_key)
    )

    fallback_value = (
        _make_placeholder("rhs_value", row_id) if placeholders else F.lit(None)
    )
    proposed_changes = lookup_join(candidates, majorities, join_key, "left").select(
        row_id,
        (-F.coalesce("n_majority", F.lit(0))).alias("rank"),
        "col_name",
        F.coalesce("majority_value", fallback_value).alias("new_value"),
    )
    best = F.min(F.struct("rank", "col_name", "new_value")).alias("best")
    changes = proposed_changes.where("new_value IS NOT NULL").groupBy(row_id).agg(best)
    return apply_changes(
        rows, changes.select(row_id, "best.*"), lhs_only_columns, row_id
    )


def _make_placeholder(old_value: str, row_id: str) -> Column:
    return F.concat_ws("?", old_value, row_id)


def _with_equivalence_classes(
    rows: DataFrame, rules: Sequence[Dependency], name: str
) -> DataFrame:
    """Add a label column ``name`` shared by rows transitively connected through their LHS groups."""
    first_node, *other_nodes = (
        F.struct(
            F.lit(rule_id).alias("rule"), F.array(*map(quoted, rule.lhs)).alias("group")
        )
        for rule_id, rule in enumerate(rules)
    )
    edges = rows.select(
        first_node.alias("a"), F.explode(F.array(*other_nodes)).alias("b")
    )
    roots = (
        connected_components(edges)
        .select("node", F.to_json("root"))
        .toDF("_node", name)
    )
    return lookup_join(rows.withColumn("_node", first_node), roots, ["_node"]).drop(
        "_node"
    )


def _repair_level(
    rows: DataFrame,
    level_rules: Sequence[Dependency],
    rules: Sequence[Dependency],
    row_id: str,
    by_majority: bool,
) -> DataFrame:
    """Repair violations of ``level_rules``, where no rule's RHS may appear in another's LHS."""
    columns = rows.columns
    voting_rules = []
    for target in dict.fromkeys(rule.rhs for rule in level_rules):
        target_rules = [rule for rule in rules if rule.rhs == target]
        if len(target_rules) > 1:
            class_col = f"_class{len(voting_rules)}"
            rows = materialize_as_parquet(
                _with_equivalence_classes(rows, target_rules, class_col), "classes"
            )
            target_rules = [Dependency(class_col, target)]
        voting_rules += target_rules

    value = F.col("rhs_value")
    expected_value = (
        most_frequent(value, F.col("n_rows")) if by_majority else F.min(value)
    )
    groups = summarize_groups(
        pair_counts(rows, voting_rules), expected_value.alias("expected_value")
    )
    violations = departures(rows, voting_rules, groups.where("n_values > 1"), row_id)
    changes = resolve_repair_conflicts(violations, voting_rules, row_id)
    repaired_df = apply_changes(
        rows, changes, (rule.rhs for rule in voting_rules), row_id
    )
    return materialize_as_parquet(select_columns(repaired_df, columns), "mended")


def minimum_change_repair(
    df: DataFrame, rules: Candidates, row_id: str = "row_id", placeholders: bool = False
) -> DataFrame:
    """Compute a small change log that makes all rules hold.

    Returns ``<row_id>, col_name, old_value, new_value``. As in rule validation, a missing value is
    treated like any other value. Every new value comes from the existing values of its column.

    With ``placeholders``, a conflicting row that matches no valid row is isolated instead, by
    appending ``?`` and the row id to its conflicting LHS value. This shortens the log, and an
    additional ``is_placeholder`` column flags the cells that need review.
    """
    input_rules = [
        rule.in_order(df.columns) for rule in index_candidates(rules).values()
    ]
    minimal_cover = sorted(compute_minimal_cover(input_rules), key=input_rules.index)
    columns = get_candidate_columns(minimal_cover)
    cells = F.expr(f"cast(array({', '.join(map(quoted, columns))}) AS array<string>)")
    # A struct stores the original values column by column, so they compress like the new ones.
    original_values = F.struct(row_id, *map(quoted, columns))
    rows = materialize_as_parquet(
        as_text(df, columns, carry=[row_id]).withColumn("_before", original_values),
        "ruled",
    )
    rows = materialize_as_parquet(
        _repair_lhs_values(rows, minimal_cover, row_id, placeholders), "relocated"
    )

    n_passes = 0
    while violated_rules := {
        minimal_cover[rule_id] for rule_id in broken_candidates(rows, minimal_cover)
    }:
        changed_columns: set[str] = set()
        for level in _compute_topological_levels(minimal_cover):
            affected_rules = (
                rule
                for rule in minimal_cover
                if rule in violated_rules or changed_columns & set(rule.lhs)
            )
            if level_rules := [rule for rule in affected_rules if rule.rhs in level]:
                rows = _repair_level(
                    rows, level_rules, minimal_cover, row_id, n_passes < MAJORITY_SWEEPS
                )
                changed_columns |= {rule.rhs for rule in level_rules}
        n_passes += 1

    old_cells = F.array(*(F.col("_before")[name] for name in columns)).cast(
        "array<string>"
    )
    change_log = (
        rows.withColumn("_before", old_cells)
        .where(F.col("_before") != cells)
        .select(row_id, "_before", F.posexplode(cells).alias("place", "new_value"))
        .select(
            row_id,
            column_name_at(columns).alias("col_name"),
            F.get("_before", "place").alias("old_value"),
            "new_value",
        )
        .where("old_value != new_value")
    )
    if not placeholders:
        return change_log
    return change_log.withColumn(
        "is_placeholder", F.col("new_value") == _make_placeholder("old_value", row_id)
    )
