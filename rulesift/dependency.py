"""Functional dependencies (``lhs -> rhs``) and inference helpers that use only column names."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

# Search defaults: the maximum left-hand side (LHS) size, the score threshold for soft
# dependencies, and the maximum edit distance for delta dependencies.
MAX_LHS = 3
TAU = 0.995
DELTA = 1


@dataclass(frozen=True, order=True)
class Dependency:
    """A functional dependency: the ``lhs`` columns determine the ``rhs`` column."""

    lhs: tuple[str, ...]
    rhs: str

    def __post_init__(self) -> None:
        lhs = (self.lhs,) if isinstance(self.lhs, str) else tuple(self.lhs)
        object.__setattr__(self, "lhs", lhs)

    def __str__(self) -> str:
        return f"{', '.join(self.lhs)} -> {self.rhs}"

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.lhs, self.rhs)

    @property
    def is_trivial(self) -> bool:
        return self.rhs in self.lhs

    def implies(self, other: Dependency) -> bool:
        """Return whether ``other`` has the same RHS and includes all of these LHS columns."""
        return self.rhs == other.rhs and set(self.lhs) <= set(other.lhs)

    def generalizations(self) -> list[Dependency]:
        """Return a dependency with the same RHS for each non-empty proper subset of the LHS."""
        return [
            Dependency(lhs, self.rhs)
            for size in range(1, len(self.lhs))
            for lhs in combinations(self.lhs, size)
        ]

    def in_order(self, columns: Sequence[str]) -> Dependency:
        """Return a copy with the LHS deduplicated and ordered to match ``columns``."""
        return Dependency(tuple(name for name in columns if name in self.lhs), self.rhs)


Candidates = Mapping[int, Dependency] | Iterable[Dependency]


def index_candidates(candidates: Candidates) -> dict[int, Dependency]:
    """Index candidates by ID. Mappings keep their keys; other iterables are numbered from 0."""
    return dict(
        candidates if isinstance(candidates, Mapping) else enumerate(candidates)
    )


def get_candidate_columns(candidates: Candidates) -> list[str]:
    """Return the distinct columns referenced by the candidates, in order of first appearance."""
    names = (
        name
        for candidate in index_candidates(candidates).values()
        for name in candidate.columns
    )
    return list(dict.fromkeys(names))


def generate_candidates(
    columns: Sequence[str], max_lhs: int = MAX_LHS
) -> list[Dependency]:
    """Generate all non-trivial dependencies with up to ``max_lhs`` LHS columns, smallest first."""
    return [
        Dependency(lhs, rhs)
        for size in range(1, max_lhs + 1)
        for lhs in combinations(columns, size)
        for rhs in columns
        if rhs not in lhs
    ]


def filter_minimal(dependencies: Iterable[Dependency]) -> list[Dependency]:
    """Keep dependencies with no generalization in the input. LHS ordering must be consistent."""
    unique_deps = dict.fromkeys(dependencies)
    return [
        dep
        for dep in unique_deps
        if not any(other in unique_deps for other in dep.generalizations())
    ]


def compute_closure(
    columns: Iterable[str], dependencies: Iterable[Dependency]
) -> set[str]:
    """Return the attribute closure of ``columns`` under ``dependencies``."""
    closure, deps = set(columns), list(dependencies)
    while (
        new_columns := {dep.rhs for dep in deps if closure.issuperset(dep.lhs)}
        - closure
    ):
        closure |= new_columns
    return closure


def compute_minimal_cover(dependencies: Iterable[Dependency]) -> set[Dependency]:
    """Return a non-redundant subset that implies all of ``dependencies``.

    Redundant dependencies are removed largest LHS first, then by name, for a deterministic result.
    """
    cover = set(dependencies)
    for candidate in sorted(
        cover, key=lambda dep: (-len(dep.lhs), ",".join(dep.lhs), dep.rhs)
    ):
        if candidate.rhs in compute_closure(candidate.lhs, cover - {candidate}):
            cover.remove(candidate)
    return cover
