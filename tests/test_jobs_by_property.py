"""Test jobs with no SQL reference using brute force, error bounds or held-out rows.

Also covers the additional output tables that jobs write.
"""

import math
from collections import Counter
from functools import cache
from itertools import combinations
from operator import itemgetter

import numpy as np
import pandas as pd
import pytest

from rulesift import Dependency
from rulesift.jobs import cleaning, discovery, profiling, quality, register, scoring
from rulesift.jobs.register import CLEANED_FIELDS, FIELDS
from rulesift.operators.sampling import FRACTIONS
from rulesift.plans.enforcement import minimum_change_repair
from tests.tables import (
    reference_fill,
    dependency_holds,
    find_minimal_dependencies,
    count_violating_rows,
    collect_records,
    has_same_rows,
)


class Register:
    """The register tables at one scale factor, loaded as plain Python objects."""

    def __init__(self, spark, data_dir):
        self.arguments = (spark, data_dir)
        self.voters = collect_records(register.read_voters(spark, data_dir))
        self.by_id = {row["row_id"]: row for row in self.voters}
        self.candidates = register.read_candidates(spark, data_dir)
        self.hard_rules = register.read_rules(spark, data_dir, "hard")

    def table(self, name):
        return pd.read_parquet(register.table_path(self.arguments[1], name))

    def counts(self, *columns):
        return Counter(tuple(row[name] for name in columns) for row in self.voters)


@pytest.fixture(scope="module")
def small(spark, data_root):
    return Register(spark, f"{data_root}/sf0.001")


@pytest.fixture(scope="module")
def medium(spark, data_root):
    return Register(spark, f"{data_root}/sf0.01")


def index_by_dependency(df):
    return {Dependency(row.lhs.split(","), row.rhs): row for row in df.collect()}


def test_cleaning_jobs_match_python_reference(medium):
    lines = medium.table("extract_lines").sort_values("line_id")
    header, *raw_rows = (text.split("\t") for text in lines.line_text)
    rows = [tuple(row) for row in raw_rows if row != header and len(row) == len(header)]
    assert has_same_rows(cleaning.scan_tsv(*medium.arguments).select(*header), rows)
    assert has_same_rows(
        cleaning.first_columns(*medium.arguments), [row[:5] for row in rows]
    )
    assert has_same_rows(cleaning.limit_rows(*medium.arguments), rows[:1000])
    trimmed = [tuple(map(str.strip, row)) for row in rows]
    assert has_same_rows(
        cleaning.trim_fields(*medium.arguments).select(*header), trimmed
    )
    cleaned = [(raw[0], *row[1:]) for raw, row in zip(rows, trimmed)]
    assert has_same_rows(cleaning.clean_table(*medium.arguments), cleaned)


def test_sample_sizes_are_within_tolerance(medium):
    sampled_rows = cleaning.sample_rows(*medium.arguments).collect()
    assert len({(row.stage, row.row_id) for row in sampled_rows}) == len(sampled_rows)
    sizes = Counter(row.stage for row in sampled_rows)
    for stage, fraction in enumerate(FRACTIONS, 1):
        expected = fraction * len(medium.voters)
        assert abs(sizes[stage] - expected) <= 5 * math.sqrt(expected) + 5


def test_counterexamples_refute_exactly_the_failing_candidates(small):
    results = scoring.counterexamples(*small.arguments).collect()
    failing_ids = [
        cand_id
        for cand_id, dep in small.candidates.items()
        if not dependency_holds(small.voters, dep)
    ]
    assert sorted(row.cand_id for row in results) == failing_ids
    for cand_id, id_a, id_b, value_a, value_b in results:
        dep, row_a, row_b = (
            small.candidates[cand_id],
            small.by_id[id_a],
            small.by_id[id_b],
        )
        assert id_a < id_b and all(row_a[name] == row_b[name] for name in dep.lhs)
        assert row_a[dep.rhs] == value_a != value_b == row_b[dep.rhs]


def test_approx_distinct_counts_are_within_tolerance(medium):
    estimates = dict(profiling.approx_distinct_counts(*medium.arguments).collect())
    exact = {name: len(medium.counts(name)) for name in FIELDS}
    assert estimates == pytest.approx(exact, rel=0.05)


def test_approx_frequent_values_are_within_tolerance(medium):
    results = profiling.approx_frequent_values(*medium.arguments).collect()
    estimates = {(name, value): estimate for name, value, estimate in results}
    exact = {
        (name, *value): n for name in FIELDS for value, n in medium.counts(name).items()
    }
    half_percent = len(medium.voters) / 200
    assert all(key in estimates for key, n in exact.items() if n >= 2 * half_percent)
    assert all(
        abs(n - exact[key]) <= half_percent <= exact[key]
        for key, n in estimates.items()
    )


def test_approx_dependency_strengths_are_within_tolerance(small):
    results = scoring.approx_dependency_screen(*small.arguments).collect()
    assert len(results) == 45 * 44
    for lhs, rhs, strength in results:
        exact = len(small.counts(lhs)) / len(small.counts(lhs, rhs))
        assert strength == pytest.approx(exact, rel=0.15) and strength <= 1


def test_approx_row_errors_are_within_tolerance(small):
    estimates = dict(scoring.approx_row_error(*small.arguments).collect())
    n_rows = len(small.voters)
    exact = {
        cand_id: count_violating_rows(small.voters, dep) / n_rows
        for cand_id, dep in small.candidates.items()
    }
    assert estimates == pytest.approx(exact, abs=0.02)


def test_approx_group_size_percentiles_are_within_tolerance(medium):
    results = scoring.approx_group_sizes(*medium.arguments).collect()
    assert len(results) == 4 * len(medium.candidates)
    for cand_id, percentile, size in results:
        sizes = np.array(list(medium.counts(*medium.candidates[cand_id].lhs).values()))
        assert size in sizes
        assert (
            100 * (sizes < size).mean() - 0.5
            <= percentile
            <= 100 * (sizes <= size).mean() + 0.5
        )


def test_wide_discovery_matches_sort_based_reference(small):
    codes = np.stack(
        [
            pd.factorize(pd.Series([r[c] for r in small.voters]))[0]
            for c in CLEANED_FIELDS
        ],
        1,
    )
    rhs_by_lhs, expected = {}, set()
    for size in (1, 2, 3):
        for lhs in combinations(range(len(CLEANED_FIELDS)), size):
            changes = np.diff(codes[np.lexsort(codes[:, lhs].T)], axis=0) != 0
            rhs_by_lhs[lhs] = set(
                np.flatnonzero(~changes[~changes[:, lhs].any(1)].any(0))
            )
            implied = set(lhs).union(
                *(rhs_by_lhs.get(subset, ()) for subset in combinations(lhs, size - 1))
            )
            lhs_cols = [CLEANED_FIELDS[i] for i in lhs]
            expected |= {
                Dependency(lhs_cols, CLEANED_FIELDS[rhs])
                for rhs in rhs_by_lhs[lhs] - implied
            }
    assert (
        set(index_by_dependency(discovery.discover_hard_wide(*small.arguments)))
        == expected
    )


def test_minimal_cover_excludes_implied_dependencies(small):
    results = index_by_dependency(discovery.reduce_to_cover(*small.arguments))
    cover = find_minimal_dependencies(
        discovery.COVER_SEARCH_COLUMNS, lambda dep: dependency_holds(small.voters, dep)
    )
    assert set(results) == cover
    for dep in sorted(
        results, key=lambda dep: (-len(dep.lhs), results[dep].lhs, dep.rhs)
    ):
        closure = set(dep.lhs)
        for _ in discovery.COVER_SEARCH_COLUMNS:
            closure |= {
                other.rhs for other in cover - {dep} if set(other.lhs) <= closure
            }
        if dep.rhs in closure:
            cover.remove(dep)
    assert (
        {dep for dep, row in results.items() if row.in_cover} == cover != set(results)
    )


def test_fill_missing_matches_python_reference(small):
    expected = reference_fill([dict(row) for row in small.voters], small.hard_rules)
    assert expected and has_same_rows(
        quality.fill_missing_to_fixpoint(*small.arguments), expected
    )


@pytest.mark.parametrize(
    "job", [quality.repair_by_majority, quality.standardize_spellings]
)
def test_repaired_table_matches_input_with_change_log_applied(
    spark, small, tmp_path, job
):
    voters_df = register.read_voters(*small.arguments)
    expected = {row.row_id: row.asDict() for row in voters_df.collect()}
    for change in job(*small.arguments, str(tmp_path)).collect():
        expected[change.row_id][change.col_name] = change.new_value
    saved_df = spark.read.parquet(str(tmp_path / "voters"))
    assert has_same_rows(saved_df, [tuple(row.values()) for row in expected.values()])


def test_quarantine_separates_clean_and_violating_rows(spark, small, tmp_path):
    reasons_df = quality.quarantine_violating_rows(*small.arguments, str(tmp_path))
    clean, quarantined = (
        collect_records(
            spark.read.parquet(str(tmp_path / "voters" / f"status={status}"))
        )
        for status in ("clean", "quarantined")
    )
    assert {row["row_id"] for row in quarantined} == {
        row.row_id for row in reasons_df.collect()
    }
    assert sorted(clean + quarantined, key=str) == sorted(small.voters, key=str)
    assert all(dependency_holds(clean, rule) for rule in small.hard_rules.values())


def test_new_delivery_violations_match_python_reference(small, tmp_path):
    result_df = quality.screen_new_delivery(*small.arguments, str(tmp_path))

    def to_trimmed_record(cells):
        return dict(zip(FIELDS, [cells[0], *map(str.strip, cells[1:])]))

    lines = small.table("snapshot_lines").sort_values("line_id")
    cells_by_line = {
        line_id: text.split("\t")
        for line_id, text in zip(lines.line_id, lines.line_text)
    }
    rows = {
        line_id: to_trimmed_record(cells)
        for line_id, cells in cells_by_line.items()
        if len(cells) == len(FIELDS)
    }
    violations = {
        line_id: [] for line_id, row in rows.items() if row != rows[min(rows)]
    }
    voters = [to_trimmed_record([row[name] for name in FIELDS]) for row in small.voters]
    for rule in pd.read_parquet(tmp_path / "dependencies").itertuples():
        get_lhs = itemgetter(*rule.lhs)
        rhs_by_lhs = {get_lhs(row): row[rule.rhs] for row in voters}
        for line_id, rhs_cols in violations.items():
            if rhs_by_lhs.get(get_lhs(rows[line_id])) not in (
                None,
                rows[line_id][rule.rhs],
            ):
                rhs_cols.append(rule.rhs)
    expected = [
        (line_id, len(rhs_cols), ",".join(name for name in FIELDS if name in rhs_cols))
        for line_id, rhs_cols in violations.items()
    ]
    assert any(violations.values()) and has_same_rows(result_df, expected)


def test_normalized_tables_join_losslessly(small, tmp_path):
    main, *lookups = quality.normalize_schema(*small.arguments, str(tmp_path)).collect()
    joined_df = pd.read_parquet(tmp_path / main.table_name).fillna("")
    n_cells = joined_df.size
    for lookup in lookups:
        lookup_df = pd.read_parquet(tmp_path / lookup.table_name)
        n_cells += lookup_df.size
        if lookup.key_cols:
            joined_df = joined_df.merge(
                lookup_df, on=lookup.key_cols.split(","), validate="many_to_one"
            )
        else:
            joined_df = joined_df.assign(**lookup_df.iloc[0])
    assert {row["row_id"]: row for row in joined_df.to_dict("records")} == small.by_id
    assert n_cells < 0.7 * joined_df.size


def all_dependencies_hold(rows, dependencies):
    """Return whether every dependency holds, using exact distinct counts over all rows."""
    codes = {
        name: pd.factorize(column)[0] for name, column in pd.DataFrame(rows).items()
    }

    @cache
    def count_groups(columns):
        keys = np.ravel_multi_index(
            [codes[name] for name in columns], [len(rows)] * len(columns)
        )
        return 1 + np.count_nonzero(np.diff(np.sort(keys)))

    return all(
        count_groups(dep.lhs) == count_groups(dep.columns) for dep in dependencies
    )
