"""Track which candidates are still undecided during a search.

The size of this state depends on the number of columns, not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

import numpy as np

from rulesift.dependency import Dependency


class Lattice:
    """Search lattice of all candidate dependencies whose LHS size is in ``depths``.

    ``members[i, c]`` is true if LHS ``i`` contains column ``c``, and ``undecided[i, c]`` is true if
    it is not yet known whether LHS ``i`` determines ``c``. RHS columns come from ``targets``, which
    defaults to all columns.
    """

    def __init__(
        self,
        columns: Sequence[str],
        depths: Iterable[int],
        targets: Sequence[str] | None = None,
    ) -> None:
        targets = columns if targets is None else targets
        self.columns = list(dict.fromkeys([*columns, *targets]))
        self.lefts = [lhs for depth in depths for lhs in combinations(columns, depth)]
        self._place = {name: col_index for col_index, name in enumerate(self.columns)}
        self._row = {lhs: row for row, lhs in enumerate(self.lefts)}
        self.members = np.zeros(
            (len(self.lefts), len(self.columns)), dtype=bool, order="F"
        )
        for row, lhs in enumerate(self.lefts):
            self.members[row, [self._place[name] for name in lhs]] = True
        self.undecided = ~self.members & np.isin(self.columns, list(targets))

    def __len__(self) -> int:
        return int(self.undecided.sum())

    def close(self, candidates: Iterable[Dependency]) -> None:
        """Mark only the given candidates as decided."""
        for dep in candidates:
            self.undecided[self._row[dep.lhs], self._place[dep.rhs]] = False

    def close_implied(self, dependencies: Iterable[Dependency]) -> None:
        """Mark the given dependencies and all candidates they imply as decided."""
        for dep in dependencies:
            if all(name in self._place for name in dep.columns):
                self.undecided[self._supersets(dep.lhs), self._place[dep.rhs]] = False

    def candidates(self) -> list[Dependency]:
        """Return all undecided candidates."""
        pairs = np.argwhere(self.undecided).tolist()
        return [
            Dependency(self.lefts[row], self.columns[col_index])
            for row, col_index in pairs
        ]

    def frontier(self) -> list[Dependency]:
        """Return the undecided candidates that no other undecided candidate would imply."""
        remaining = self.undecided.copy()
        frontier = []
        max_depth = max(map(len, self.lefts), default=0)
        for row in np.flatnonzero(remaining.any(axis=1)):
            col_indices = np.flatnonzero(remaining[row])
            if len(col_indices):
                lhs = self.lefts[row]
                frontier += [
                    Dependency(lhs, self.columns[col_index])
                    for col_index in col_indices
                ]
                if len(lhs) < max_depth:
                    remaining[np.ix_(self._supersets(lhs), col_indices)] = False
        return frontier

    def frontier_rows(self) -> list[int]:
        """Return the row index of each LHS in the :meth:`frontier`."""
        return sorted({self._row[dep.lhs] for dep in self.frontier()})

    def _supersets(self, lhs: Sequence[str]) -> np.ndarray:
        return self.members[:, [self._place[name] for name in lhs]].all(axis=1)
