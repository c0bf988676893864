"""Lossless decomposition of a wide table into a narrow main table and lookup tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulesift.concurrency import run_concurrently
from rulesift.dependency import MAX_LHS, Dependency, compute_closure
from rulesift.functions.text import quoted
from rulesift.operators.columns import as_text, select_columns
from rulesift.operators.profiling import distinct_counts
from rulesift.operators.scoring import broken_candidates
from rulesift.operators.skew import lookup_join
from rulesift.plans.search import SearchContext
from rulesift.sources.tables import (
    create_local_table,
    repartition_small_input,
    write_report,
)

MAIN = "main"
SKIPPED = "passed_over"

# Reasons why a valid dependency is not extracted into a lookup table.
REASON_KEY_RARELY_REPEATS = "key seldom repeats"
REASON_PARTIAL_KEY = "part of the key nearly suffices"
REASON_NO_SAVINGS = "split saves no cells"

# A dependency holds approximately if at most this fraction of rows violates it.
_APPROX_DEPENDENCY_THRESHOLD = 0.01


@dataclass(frozen=True)
class LookupTable:
    """A table that stores the ``moved`` columns, with one row per distinct ``key``."""

    name: str
    key: tuple[str, ...]
    moved: tuple[str, ...]


def rejoin_tables(
    tables: Mapping[str, DataFrame], lookups: Sequence[LookupTable]
) -> DataFrame:
    """Reconstruct the wide table from the tables returned by :func:`write_decomposition`."""
    wide_df = as_text(tables[MAIN])
    for lookup in lookups:
        lookup_df = tables[lookup.name]
        if lookup.key:
            wide_df = lookup_join(wide_df, lookup_df, lookup.key, stored=True)
        else:
            constants = lookup_df.first() or [""] * len(lookup.moved)
            wide_df = wide_df.withColumns(
                dict(zip(lookup.moved, map(F.lit, constants), strict=True))
            )
    return wide_df


def _has_unique_key(table: DataFrame, key: Sequence[str]) -> bool:
    return (
        table.groupBy(*map(quoted, key))
        .agg(F.count("*").alias("_n"))
        .where("_n > 1")
        .isEmpty()
    )


def write_decomposition(
    df: DataFrame, lookups: Sequence[LookupTable], output: str
) -> dict[str, DataFrame]:
    """Write the lookup tables and the ``MAIN`` table to ``output`` and return them by name.

    A lookup must come after any lookup that provides one of its key columns. Each table is a
    projection of ``df``, with nulls replaced by '' in the lookups, so the join is lossless if every
    lookup has a unique key. This is validated on the written tables; a failure raises ValueError.
    """
    moved_cols = {name for lookup in lookups for name in lookup.moved}
    projections = {
        MAIN: select_columns(
            repartition_small_input(df),
            [name for name in df.columns if name not in moved_cols],
        )
    }
    projections |= {
        lookup.name: as_text(df, [*lookup.key, *lookup.moved]).distinct()
        for lookup in lookups
    }
    writes = (
        partial(write_report, projection, f"{output}/{name}")
        for name, projection in projections.items()
    )
    tables = dict(
        zip(projections, run_concurrently(df.sparkSession, writes), strict=True)
    )
    key_checks = (
        partial(_has_unique_key, tables[lookup.name], lookup.key) for lookup in lookups
    )
    in_join_order = not any(
        set(a.key) & set(b.moved) for a, b in combinations(lookups, 2)
    )
    if not in_join_order or not all(run_concurrently(df.sparkSession, key_checks)):
        raise ValueError(f"joining the tables in {output} does not restore the input")
    return tables


def split_lookup_tables(
    df: DataFrame, dependencies: Sequence[Dependency], output: str
) -> list[Dependency]:
    """Move the RHS of each valid dependency to a lookup table and return the dependencies applied.

    A dependency is also skipped if its RHS has already been moved or is needed as a join key.
    """
    violated_ids = broken_candidates(repartition_small_input(df), dependencies)
    applied: list[Dependency] = []
    for cand_id, dep in enumerate(dependencies):
        used_cols = {name for other in applied for name in other.columns}
        if (
            cand_id not in violated_ids
            and not dep.is_trivial
            and dep.rhs not in used_cols
        ):
            applied.append(dep)
    write_decomposition(
        df,
        [LookupTable(f"lookup_{dep.rhs}", dep.lhs, (dep.rhs,)) for dep in applied],
        output,
    )
    return applied


def propose_lookups(
    columns: Sequence[str],
    n_rows: int,
    dependencies: Iterable[Dependency],
    n_groups: Mapping[tuple[str, ...], int],
    table_key: tuple[str, ...] = (),
) -> list[LookupTable]:
    """Greedily decompose towards Boyce-Codd normal form, picking the split that saves most cells.

    ``n_groups`` maps each LHS to its distinct count. Extracted tables are decomposed recursively.
    Splits that would increase the total cell count, such as those on a nearly unique LHS, are
    skipped.
    """
    deps, remaining_cols = list(dependencies), list(columns)
    lookups: list[LookupTable] = []
    while True:
        savings = {}
        for key, n_keys in n_groups.items():
            if set(key) <= set(remaining_cols):
                dependent_cols = compute_closure(key, deps) - {*key, *table_key}
                moved_cols = tuple(
                    name for name in remaining_cols if name in dependent_cols
                )
                savings[key, moved_cols] = (n_rows - n_keys) * len(
                    moved_cols
                ) - n_keys * len(key)
        if max(savings.values(), default=0) <= 0:
            return lookups
        key, moved_cols = max(savings, key=savings.get)
        child_lookups = propose_lookups(
            [*key, *moved_cols], n_groups[key], deps, n_groups, key
        )
        child_cols = {name for lookup in child_lookups for name in lookup.moved}
        retained_cols = tuple(name for name in moved_cols if name not in child_cols)
        lookups = [
            LookupTable(
                f"lookup_{(retained_cols or moved_cols)[0]}", key, retained_cols
            ),
            *child_lookups,
            *lookups,
        ]
        lookups = [lookup for lookup in lookups if lookup.moved]
        remaining_cols = [name for name in remaining_cols if name not in moved_cols]


class _DecompositionPlan:
    """Tracks discovered dependencies as either accepted for decomposition or skipped."""

    def __init__(self, search: SearchContext, n_values: Mapping[str, int]) -> None:
        self.search = search
        self.varying = [name for name in search.columns if n_values[name] > 1]
        self.accepted: dict[Dependency, int] = {}
        self.reasons: dict[Dependency, str] = {}
        self._sort(search.hard(columns=self.varying, depths=[1]))
        # Columns that determine each other are equivalent, so later steps use only the leftmost.
        self._aliases = {
            dep.rhs
            for dep in self.accepted
            if n_values[dep.rhs] == n_values[dep.lhs[0]]
            and search.columns.index(dep.lhs[0]) < search.columns.index(dep.rhs)
        }

    def _seldom_repeats(self, n_groups: int) -> bool:
        return 2 * n_groups >= self.search.total_weight

    def _sort(self, found: Mapping[Dependency, int]) -> None:
        """Classify new dependencies using all rows, checking the smallest LHS subsets first."""
        high_cardinality = [
            dep for dep, n_groups in found.items() if self._seldom_repeats(n_groups)
        ]
        self.reasons |= dict.fromkeys(high_cardinality, REASON_KEY_RARELY_REPEATS)
        for subset_size in range(max((len(dep.lhs) for dep in found), default=0)):
            partial_deps = {
                dep: [
                    Dependency(subset, dep.rhs)
                    for subset in combinations(dep.lhs, subset_size)
                ]
                for dep in found
                if len(dep.lhs) > 1 and dep not in self.reasons
            }
            if partial_deps:
                violation_counts = self.search.scores(
                    sorted(set().union(*partial_deps.values())), "n_off"
                )
                for dep, candidates in partial_deps.items():
                    if (
                        min(map(violation_counts.get, candidates))
                        <= _APPROX_DEPENDENCY_THRESHOLD * self.search.total_weight
                    ):
                        self.reasons[dep] = REASON_PARTIAL_KEY
        self.accepted |= {
            dep: n_groups for dep, n_groups in found.items() if dep not in self.reasons
        }

    def deepen(self, columns: Collection[str], depth: int) -> None:
        """Search ``columns`` for dependencies with an LHS of size ``depth``.

        Supersets of a nearly unique key get no lookup table but must still be reported as skipped.
        There are many of them, so they are verified in bulk, using only the rows where that key is
        duplicated.
        """
        search_cols = [
            c for c in self.varying if c in columns and c not in self._aliases
        ]
        known = [*self.accepted, *self.reasons]
        self._sort(self.search.hard_in_bulk(known, columns=search_cols, depths=[depth]))

    def lookups(self) -> list[LookupTable]:
        group_counts = {
            dep.lhs: n
            for dep, n in self.accepted.items()
            if not self._aliases & set(dep.lhs)
        }
        return propose_lookups(
            self.varying, self.search.total_weight, self.accepted, group_counts
        )

    def tables(self) -> dict[str, set[str]]:
        """Return the columns of each table derived from the accepted dependencies."""
        lookups = self.lookups()
        main_cols = set(self.varying).difference(*(lookup.moved for lookup in lookups))
        return {MAIN: main_cols} | {
            lookup.name: {*lookup.key, *lookup.moved} for lookup in lookups
        }

    def passed_over(self) -> list[tuple[str, tuple[str, ...], str, str]]:
        """Return the dependencies that remain within a table and whose LHS is not a key of it."""
        valid_deps = [*self.accepted, *self.reasons]
        return [
            (name, dep.lhs, dep.rhs, self.reasons.get(dep, REASON_NO_SAVINGS))
            for name, columns in self.tables().items()
            for dep in valid_deps
            if set(dep.columns) <= columns
            and (name == MAIN or not columns <= compute_closure(dep.lhs, valid_deps))
        ]


def normalize_schema(
    df: DataFrame, columns: Sequence[str], output: str, max_lhs: int = MAX_LHS
) -> DataFrame:
    """Discover the dependencies among ``columns``, decompose ``df`` and write the tables.

    Returns a summary: ``table_name, key_cols, other_cols, n_rows, n_passed_over``. Columns of
    ``df`` not in ``columns`` are treated as row identifiers and stay in the main table. Constant
    columns move to a single-row table. All decisions are based on the full dataset.

    The tables are in Boyce-Codd normal form for LHS sizes up to ``max_lhs``, apart from the
    exceptions in the ``passed_over`` table, which lists each minimal dependency left inside a
    table and the reason it was skipped.
    """
    spark = df.sparkSession
    with SearchContext(df, columns, max_lhs) as search:
        encoded = search.coded() if search.works_on_codes else None
        plan = _DecompositionPlan(
            search, dict(distinct_counts(df, columns, encoded).collect())
        )
        varying_cols = plan.varying
        for depth in search.depths[1:]:
            # Two-column keys affect the whole schema; longer keys only matter within each table.
            scopes, searched = (
                [set(varying_cols)] if depth == 2 else plan.tables().values()
            ), []
            while scopes:
                for scope in scopes:
                    plan.deepen(scope, depth)
                searched += scopes
                scopes = [
                    t
                    for t in plan.tables().values()
                    if not any(t <= s for s in searched)
                ]
    lookups = plan.lookups()
    skipped = plan.passed_over()
    if constant_cols := tuple(name for name in columns if name not in varying_cols):
        lookups.append(LookupTable("constants", (), constant_cols))

    tables = write_decomposition(df, lookups, output)
    skipped_schema = "table_name string, lhs array<string>, rhs string, reason string"
    write_report(
        create_local_table(spark, skipped, skipped_schema).coalesce(1),
        f"{output}/{SKIPPED}",
    )
    keys = {MAIN: [name for name in df.columns if name not in columns]}
    keys |= {lookup.name: lookup.key for lookup in lookups}
    row_counts = run_concurrently(spark, (table.count for table in tables.values()))
    skipped_counts = Counter(name for name, *_ in skipped)
    summary_rows = [
        (
            name,
            keys[name],
            [c for c in table.columns if c not in keys[name]],
            n_rows,
            skipped_counts[name],
        )
        for (name, table), n_rows in zip(tables.items(), row_counts, strict=True)
    ]
    summary_schema = "table_name string, key_cols array<string>, other_cols array<string>, n_rows long"
    return create_local_table(
        spark, summary_rows, f"{summary_schema}, n_passed_over long"
    )
