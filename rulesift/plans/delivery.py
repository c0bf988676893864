"""Validate an incoming file against the dependencies of a trusted table."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulesift.dependency import Dependency, get_candidate_columns
from rulesift.functions.text import names_array, quoted
from rulesift.operators.blocks import (
    Block,
    EncodedTable,
    Side,
    to_list_array,
    can_contain_groups,
)
from rulesift.operators.columns import as_text, trim_fields
from rulesift.operators.lines import malformed_rows
from rulesift.operators.skew import get_broadcast_limit, lookup_join, sparse_join
from rulesift.plans.cleaning import Layout
from rulesift.plans.discovery import discover_hard
from rulesift.sources.scratch import materialize_as_parquet
from rulesift.sources.tables import (
    repartition_small_input,
    write_report,
    write_tables_by_label,
)
from rulesift.sources.tsv import read_with_header

# Rules grouped by LHS: {LHS: {rule id: RHS column}}.
type Claims = Mapping[Side, Mapping[int, str]]

_BYTES_PER_PATTERN = 32
_ROW, _TRUSTED = "_row", "_trusted"


def find_contradictions(
    trusted_df: DataFrame,
    incoming_df: DataFrame,
    rules: Sequence[Dependency],
    row_id: str,
) -> DataFrame:
    """Find incoming rows that match a trusted row on a rule's LHS but differ on its RHS.

    Returns ``<row_id>, rule_id``, where ``row_id`` is an integer column and ``rule_id`` is an index
    into ``rules``. The rules must hold on ``trusted_df``, so that any trusted row can represent
    its group.
    """
    columns = get_candidate_columns(rules)
    trusted_rows = as_text(trusted_df, columns).withColumns(
        {_ROW: F.lit(0), _TRUSTED: F.lit(1)}
    )
    incoming_rows = as_text(
        incoming_df.withColumn(_ROW, F.col(quoted(row_id))), columns, carry=[_ROW]
    )
    combined_df = trusted_rows.unionByName(incoming_rows.withColumn(_TRUSTED, F.lit(0)))
    table = EncodedTable.of(combined_df, columns, carry=[_ROW, _TRUSTED])
    rules_by_lhs = {lhs: {} for lhs in sorted({table.side(rule.lhs) for rule in rules})}
    for rule_id, rule in enumerate(rules):
        rules_by_lhs[table.side(rule.lhs)][rule_id] = rule.rhs
    violations = _find_rare_group_contradictions(table, rules_by_lhs).union(
        _find_common_group_contradictions(table, rules_by_lhs)
    )
    return violations.toDF(row_id, "rule_id")


def _find_rare_group_contradictions(
    table: EncodedTable, rules_by_lhs: Claims
) -> DataFrame:
    """Return ``row, rule_id`` violations in groups whose trusted and incoming rows share a block."""

    def find_block_violations(block: Block) -> Iterator[dict]:
        for lhs, rhs_by_id in rules_by_lhs.items():
            if can_contain_groups(block.codings, block.pivot, lhs):
                groups = block.groups(lhs, drop_alone=True)
                trusted_groups = groups.where(block.cells[_TRUSTED])
                needs_check = (trusted_groups.sizes() > 0)[groups.ids] & (
                    groups.own(block.cells[_TRUSTED]) == 0
                )
                rows = groups.members[needs_check]
                reference_rows = trusted_groups.leaders[groups.ids[needs_check]]
                for rule_id, rhs in rhs_by_id.items():
                    violating_rows = rows[
                        block.cells[rhs][rows] != block.cells[rhs][reference_rows]
                    ]
                    if len(violating_rows):
                        yield {
                            "row": block.cells[_ROW][violating_rows],
                            "rule_id": rule_id,
                        }

    rhs_by_lhs = {
        lhs: list(rhs_by_id.values()) for lhs, rhs_by_id in rules_by_lhs.items()
    }
    return table.map_blocks(
        rhs_by_lhs, find_block_violations, "row long, rule_id int", [_ROW, _TRUSTED]
    )


def _find_common_group_contradictions(
    table: EncodedTable, rules_by_lhs: Claims
) -> DataFrame:
    """Return ``row, rule_id`` violations in groups of common values by joining to trusted groups.

    A *pattern* is a group key together with its RHS values. Trusted patterns are broadcast up to
    the broadcast size limit, and incoming rows that match one of them skip the join.
    """
    spark = table.rows.sparkSession
    codings = table.codings.value
    rhs_by_lhs = {
        lhs: [*rhs_by_id.values()]
        for lhs, rhs_by_id in rules_by_lhs.items()
        if can_contain_groups(codings, None, lhs)
    }

    def extract_trusted_patterns(run: Block) -> Iterator[dict]:
        run = run.where(run.cells[_TRUSTED] == 1)
        for lhs_id, (lhs, rhs_columns) in enumerate(
            rhs_by_lhs.items() if run.n_rows else ()
        ):
            rows = run.groups(lhs).leaders
            yield {
                "side": lhs_id,
                "key": run.keys(lhs, rows),
                "pattern": run.keys([*lhs, *rhs_columns], rows),
                "expected": to_list_array(
                    [run.cells[name][rows] for name in rhs_columns]
                ),
            }

    schema = "side int, key binary, pattern binary, expected array<long>"
    trusted_groups = materialize_as_parquet(
        table.map_runs(
            rhs_by_lhs, extract_trusted_patterns, schema, [_TRUSTED]
        ).distinct(),
        "groups",
    )
    patterns_df = trusted_groups.select("side", "pattern").limit(
        get_broadcast_limit(spark) // _BYTES_PER_PATTERN
    )
    patterns_by_lhs = (
        patterns_df.toArrow().group_by("side").aggregate([("pattern", "list")])
    )
    patterns = (
        pa.concat_arrays([pattern_list.values])
        for pattern_list in patterns_by_lhs["pattern_list"]
    )
    broadcast_patterns = spark.sparkContext.broadcast(
        dict(zip(patterns_by_lhs["side"].to_pylist(), patterns))
    )

    def find_unmatched_rows(run: Block) -> Iterator[dict]:
        run = run.where(run.cells[_TRUSTED] == 0)
        for lhs_id, (lhs, rhs_columns) in enumerate(
            rhs_by_lhs.items() if run.n_rows else ()
        ):
            pattern_groups = run.groups(lhs)
            for name in rhs_columns:
                pattern_groups = pattern_groups.split(*run.dense(name))
            run_patterns = run.keys([*lhs, *rhs_columns], pattern_groups.leaders)
            is_trusted = np.asarray(
                pc.is_in(
                    run_patterns, broadcast_patterns.value.get(lhs_id, run_patterns[:0])
                ),
                dtype=bool,
            )
            if len(rows := pattern_groups.members[~is_trusted[pattern_groups.ids]]):
                yield {
                    "row": run.cells[_ROW][rows],
                    "side": lhs_id,
                    "key": run.keys(lhs, rows),
                    "found": to_list_array(
                        [run.cells[name][rows] for name in rhs_columns]
                    ),
                }

    schema = "row long, side int, key binary, found array<long>"
    unmatched_df = table.map_runs(
        rhs_by_lhs, find_unmatched_rows, schema, [_ROW, _TRUSTED]
    )
    rule_ids = F.from_json(
        F.lit(json.dumps([[*rules_by_lhs[lhs]] for lhs in rhs_by_lhs])),
        "array<array<int>>",
    )
    actual = F.col("found")
    expected = F.col("expected")
    violated_ids = F.filter(
        F.get(rule_ids, "side"), lambda _, i: actual[i] != expected[i]
    )
    joined_df = lookup_join(
        unmatched_df, trusted_groups.drop("pattern"), ["side", "key"], stored=True
    )
    return joined_df.select("row", F.explode(violated_ids))


def screen_delivery(
    reference_df: DataFrame, source: str, layout: Layout, output: str
) -> DataFrame:
    """Validate each data line at ``source`` and return ``line_id, n_broken, suspect_cols``.

    The rules are the minimal exact dependencies among the columns of ``reference_df`` that
    ``layout`` keeps. The tables ``dependencies``, ``malformed`` and ``lines`` are written under
    ``output``. ``lines`` is split into accepted and quarantined lines, and each quarantined line
    lists the rules it violates.
    """
    spark = reference_df.sparkSession
    trusted_df = trim_fields(
        as_text(repartition_small_input(reference_df), layout.columns), skip_first=True
    )
    trusted_df = materialize_as_parquet(as_text(trusted_df, layout.kept()), "trusted")
    findings = write_report(
        discover_hard(trusted_df).coalesce(1), f"{output}/dependencies"
    )
    rules = sorted(Dependency(row.lhs, row.rhs) for row in findings.collect())

    lines, header = read_with_header(spark, source, len(layout.columns))
    write_report(malformed_rows(lines, len(layout.columns)), f"{output}/malformed")
    rows = layout.rows(repartition_small_input(lines), header, carry=lines.columns)
    rows = as_text(rows, layout.kept(), carry=lines.columns)
    rows = materialize_as_parquet(
        rows.withColumn(_ROW, F.monotonically_increasing_id()), "delivered"
    )
    violations = find_contradictions(trusted_df, rows, rules, _ROW).groupBy(_ROW)
    violations = violations.agg(F.sort_array(F.collect_list("rule_id")).alias("broken"))
    rule_structs = F.from_json(
        F.lit(json.dumps([asdict(rule) for rule in rules])),
        "array<struct<lhs: array<string>, rhs: string>>",
    )
    checked_df = sparse_join(
        rows.select(_ROW, *lines.columns), violations, _ROW, "left"
    ).select(
        *lines.columns,
        F.transform("broken", lambda rule_id: F.get(rule_structs, rule_id)).alias(
            "broken"
        ),
    )
    checked_df = checked_df.withColumn(
        "status", F.expr("if(broken IS NULL, 'accepted', 'quarantined')")
    )
    output_paths = write_tables_by_label(
        checked_df, "status", ["accepted", "quarantined"], f"{output}/lines"
    )
    suspect_cols = F.array_intersect(names_array(layout.kept()), F.col("broken.rhs"))
    return spark.read.parquet(*output_paths.values()).select(
        "line_id",
        F.coalesce(F.array_size("broken"), F.lit(0)).cast("long").alias("n_broken"),
        F.coalesce(suspect_cols, F.array()).alias("suspect_cols"),
    )
