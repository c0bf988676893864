"""Tests for dependency inference, the candidate lattice, and the per-task counterexample search."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rulesift.dependency import (
    Dependency,
    generate_candidates,
    compute_closure,
    compute_minimal_cover,
    filter_minimal,
)
from rulesift.plans import witnesses
from rulesift.plans.lattice import Lattice
from tests.tables import dependency_holds, max_dist

COLUMNS = ["a", "b", "c", "d"]
dependency_sets = st.sets(st.sampled_from(generate_candidates(COLUMNS)), max_size=12)
cells = st.sampled_from(["", "a", "b", "ab", "ba", "abc", "é", "éé"])


def test_string_lhs_is_treated_as_single_column():
    assert Dependency("zip", "city") == Dependency(["zip"], "city")


def test_candidate_count_for_five_columns():
    assert len(generate_candidates("abcde")) == 70


def test_filter_minimal_checks_all_lhs_subsets():
    minimal = Dependency("a", "d")
    non_minimal = Dependency(("a", "b", "c"), "d")
    assert filter_minimal([non_minimal, minimal]) == [minimal]


@settings(database=None)
@given(dependency_sets)
def test_minimal_cover_is_complete_and_non_redundant(dependencies):
    cover = compute_minimal_cover(dependencies)
    assert all(dep.rhs in compute_closure(dep.lhs, cover) for dep in dependencies)
    assert not any(dep.rhs in compute_closure(dep.lhs, cover - {dep}) for dep in cover)


@settings(database=None)
@given(dependency_sets, dependency_sets)
def test_frontier_returns_minimal_undecided_candidates(refuted, accepted):
    lattice = Lattice(COLUMNS, [1, 2, 3])
    lattice.close(refuted)
    lattice.close_implied(accepted)
    undecided = [
        dep
        for dep in generate_candidates(COLUMNS)
        if dep not in refuted and not any(rule.implies(dep) for rule in accepted)
    ]
    assert lattice.candidates() == undecided
    assert lattice.frontier() == filter_minimal(undecided)


def get_candidates_after_refutation(rows, delta):
    lattice = Lattice(COLUMNS, [1, 2, 3])
    block = pa.Table.from_pylist(
        rows, pa.schema([(name, pa.string()) for name in COLUMNS])
    )
    refuted = witnesses.refute(
        block, lattice.members, np.arange(4), lattice.undecided, delta
    )
    lattice.undecided &= refuted
    return set(lattice.candidates())


def row_lists(cell_strategy):
    return st.lists(
        st.fixed_dictionaries(dict.fromkeys(COLUMNS, cell_strategy)),
        min_size=1,
        max_size=12,
    )


@settings(database=None, deadline=None)
@given(row_lists(cells))
def test_refutes_exactly_the_violated_candidates(rows):
    violated = {
        dep for dep in generate_candidates(COLUMNS) if not dependency_holds(rows, dep)
    }
    assert get_candidates_after_refutation(rows, 0) == violated


@settings(database=None, deadline=None)
@given(row_lists(cells), st.integers(1, 2))
def test_does_not_refute_candidates_within_delta(rows, delta):
    assert all(
        max_dist(rows, dep) > delta
        for dep in get_candidates_after_refutation(rows, delta)
    )


@settings(database=None, deadline=None)
@given(row_lists(st.sampled_from([None, "x", "y"])))
def test_refutation_ignores_null_values(rows):
    for dep in get_candidates_after_refutation(rows, 0):
        assert not dependency_holds(
            [row for row in rows if all(row[name] for name in dep.columns)], dep
        )
