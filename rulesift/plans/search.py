"""The level-wise search for minimal dependencies."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, partial
from itertools import batched, product
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulesift.dependency import DELTA, MAX_LHS, TAU, Dependency, filter_minimal
from rulesift.functions.text import quoted
from rulesift.operators.blocks import BULK_OBSERVATIONS, ROWS_PER_BLOCK, EncodedTable
from rulesift.operators.columns import (
    WEIGHT_COL,
    as_text,
    resolve_columns,
    deduplicate_with_weights,
)
from rulesift.operators.distances import delta_scores
from rulesift.operators.sampling import FRACTIONS, nested_samples
from rulesift.operators.scoring import soft_scores
from rulesift.operators.shapes import group_shapes, score_shapes
from rulesift.plans.lattice import Lattice
from rulesift.plans.peaks import find_high_peak_dependencies
from rulesift.plans.pivots import verify_by_pivots
from rulesift.plans.screens import (
    BYTES_PER_HASH,
    StoredScreen,
    screen_by_blocks,
    screen_by_small_groups,
)
from rulesift.plans.verification import holding_candidates
from rulesift.sources.scratch import materialize_as_parquet
from rulesift.sources.tables import is_columnar, repartition_small_input

type Judge[Measure] = Callable[[Sequence[Dependency]], dict[Dependency, Measure]]
type Screen = Callable[[Lattice], None]

# Across more columns than this rows seldom repeat, so collapsing would shuffle them for nothing.
WIDEST_COLLAPSE = 24

CANDIDATES_PER_JOB = 8192
CANDIDATES_PER_LATTICE = 4_000_000
SMALLEST_SAMPLE = 4 * ROWS_PER_BLOCK

# Up to this many observations, judging candidates that may turn out not to be minimal costs less
# than waiting for another job.
CHEAP_OBSERVATIONS = 100_000

_FEWEST_GROUPINGS_IN_BULK = 4
_MIN_ROWS_PER_TASK = 10_000


class SearchContext:
    """A table prepared for searching, as a context manager.

    ``rows`` holds the searched columns as text with a ``WEIGHT``. For a narrow search these are the
    distinct rows, cached until exit. Whatever a search reports has been judged on all of them, and
    only candidates and their verdicts leave the cluster. A table without rows has no dependencies.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        max_lhs: int | None = MAX_LHS,
    ) -> None:
        if max_lhs is not None and max_lhs < 1:
            raise ValueError(f"max_lhs must be at least 1, got {max_lhs}")
        self.columns = resolve_columns(df, columns)
        self.depths = range(1, min(max_lhs or len(self.columns), len(self.columns)) + 1)
        if len(self.columns) <= WIDEST_COLLAPSE:
            self.rows = self._cached = deduplicate_with_weights(df, self.columns)
        else:
            cells = as_text(repartition_small_input(df), self.columns)
            self.rows = cells.withColumn(WEIGHT_COL, F.lit(1))
            self._cached = None if is_columnar(cells) else self.rows
        self.total_weight = self.n_rows = 0
        self._samples: list[tuple[DataFrame, int]] | None = None
        self._sampling = Lock()
        self._coded: EncodedTable | None = None
        self._coding = Lock()

    def __enter__(self) -> Self:
        if self._cached is not None:
            self._cached.persist()
        totals = self.rows.selectExpr(f"sum({WEIGHT_COL})", "count(*)").first()
        self.total_weight, self.n_rows = (total or 0 for total in totals)
        # Adaptive execution doesn't merge the partitions of a cached table, however empty they are.
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        self.rows = self.rows.coalesce(max(cores, self.n_rows // _MIN_ROWS_PER_TASK))
        return self

    def __exit__(self, *_: object) -> None:
        if self._cached is not None:
            self._cached.unpersist()

    def hard(
        self, known: Iterable[Dependency] = (), **scope: Sequence
    ) -> dict[Dependency, int]:
        """The minimal exact dependencies and their numbers of groups. See :meth:`walk`."""
        screen = partial(self._screen_exactly, clustered=True)
        return self.walk(
            self.holding, screen, known, per_job=CANDIDATES_PER_LATTICE, **scope
        )

    def hard_in_bulk(
        self, known: Iterable[Dependency] = (), **scope: Sequence
    ) -> dict[Dependency, int]:
        """Like :meth:`hard`, for searches in which thousands of left sides survive the screen."""
        judge = partial(self.holding, in_bulk=True)
        screen = partial(self._screen_exactly, clustered=False)
        return self.walk(judge, screen, known, per_job=CANDIDATES_PER_LATTICE, **scope)

    def hard_by_representatives(self) -> dict[Dependency, int]:
        """All that :meth:`hard` finds, from fewer candidates where columns mirror each other.

        Columns that determine each other group the rows alike, so in longer dependencies the
        leftmost stands for all of them. A constant column is in no longer one that is minimal.
        """
        found = self.hard(depths=[1])
        equivalents: dict[str, list[str]] = {}
        for name in self.columns:
            sources = [
                other for other in self.columns if Dependency(other, name) in found
            ]
            if not any(found[Dependency(other, name)] == 1 for other in sources):
                mirrors = (
                    c
                    for c in sources
                    if c in equivalents and Dependency(name, c) in found
                )
                equivalents.setdefault(next(mirrors, name), []).append(name)
        longer = self.hard_in_bulk(
            found, columns=list(equivalents), depths=self.depths[1:]
        )
        for each, n_groups in longer.items():
            for names in product(*map(equivalents.get, each.lhs)):
                lhs = sorted(names, key=self.columns.index)
                found |= {
                    Dependency(lhs, rhs): n_groups for rhs in equivalents[each.rhs]
                }
        return found

    def soft(
        self, tau: float = TAU, score: str = "p_min", known: Iterable[Dependency] = ()
    ) -> dict[Dependency, float]:
        """The minimal dependencies with ``tau <= score < 1``, and their scores."""
        if not 0 < tau <= 1:
            raise ValueError(f"tau must lie in (0, 1], got {tau}")
        if score == "p_peak":
            return self.walk(
                lambda batch: find_high_peak_dependencies(self.coded(), tau, batch),
                None,
                known,
                all_at_once=True,
            )
        if score != "p_min":
            raise ValueError(f"score must be 'p_min' or 'p_peak', got {score!r}")

        def judge(candidates: Sequence[Dependency]) -> dict[Dependency, float]:
            return {each: p for each, p in self.scores(candidates).items() if p >= tau}

        found = self.walk(judge, self.small_group_screen(tau), known)
        return {each: p_min for each, p_min in found.items() if p_min < 1}

    def delta(
        self, delta: int = DELTA, known: Iterable[Dependency] = ()
    ) -> dict[Dependency, int]:
        """The minimal dependencies that hold up to ``delta`` edits, and their widest distances."""
        if delta < 0:
            raise ValueError(f"delta must not be negative, got {delta}")
        if delta == 0:
            return dict.fromkeys(self.hard(known), 0)
        judge = partial(
            self._on_growing_samples, partial(_filter_within_distance, delta)
        )
        return self.walk(judge, self.block_screen(delta), known)

    def walk[Measure](
        self,
        judge: Judge[Measure],
        screen: Screen | None = None,
        known: Iterable[Dependency] = (),
        *,
        columns: Sequence[str] | None = None,
        targets: Sequence[str] | None = None,
        depths: Sequence[int] | None = None,
        all_at_once: bool = False,
        per_job: int | None = None,
    ) -> dict[Dependency, Measure]:
        """The candidates that ``judge`` accepts while it accepts no subset of their left side.

        ``judge`` takes candidates and returns the accepted ones with a measure of its choice. It
        needn't be monotone: a candidate is tried unless one that implies it was accepted or is
        ``known``. Left sides come from ``columns`` in the sizes ``depths``, right sides from
        ``targets``; each defaults to all. ``all_at_once`` suits a judge whose cost hardly falls
        with fewer right sides: it gets all depths together, and is pruned afterwards. ``per_job``
        is how many candidates the judge gets at a time.
        """
        columns = self.columns if columns is None else columns
        known, found = list(known), {}
        for band in _batch_depths(
            len(columns), self.depths if depths is None else depths
        ):
            lattice = Lattice(columns, band, targets)
            lattice.close_implied([*known, *found])
            if not self.n_rows or not lattice:
                break
            if screen:
                screen(lattice)
            while lattice:
                cheap = all_at_once or len(lattice) * self.n_rows <= CHEAP_OBSERVATIONS
                candidates = lattice.candidates() if cheap else lattice.frontier()
                accepted = {}
                for batch in batched(candidates, per_job or CANDIDATES_PER_JOB):
                    accepted |= judge(batch)
                least = filter_minimal(each for each in candidates if each in accepted)
                found |= {each: accepted[each] for each in least}
                lattice.close(candidates)
                lattice.close_implied(least)
        return found

    def holding(
        self, candidates: Sequence[Dependency], in_bulk: bool = False
    ) -> dict[Dependency, int]:
        """The candidates that hold exactly, and their numbers of groups.

        ``in_bulk`` treats the table as a large one, whatever its size.
        """
        if self.works_on_codes or self._is_bulk(
            len({each.lhs for each in candidates}), in_bulk
        ):
            return verify_by_pivots(self.rows, self.n_rows, candidates, self.coded())
        holding = {}
        for batch in batched(candidates, CANDIDATES_PER_JOB):
            holding |= self._on_growing_samples(holding_candidates, batch)
        return holding

    def coded(self) -> EncodedTable:
        """The rows with the codings of their columns, which are counted only once."""
        with self._coding:
            if self._coded is None:
                cores = self.rows.sparkSession.sparkContext.defaultParallelism
                rows = self.rows.coalesce(max(cores, self.n_rows // ROWS_PER_BLOCK))
                self._coded = EncodedTable.of(rows, self.columns, carry=[WEIGHT_COL])
            return self._coded

    def _is_bulk(self, n_groupings: int, at_any_size: bool = False) -> bool:
        many = at_any_size or n_groupings * self.n_rows > BULK_OBSERVATIONS
        return many and n_groupings >= _FEWEST_GROUPINGS_IN_BULK

    def scores(
        self,
        candidates: Sequence[Dependency],
        measure: str = "p_min",
        sample: float | None = None,
    ) -> dict[Dependency, float]:
        """One column of :func:`~rulesift.operators.scoring.soft_scores`, by candidate."""
        if sample is None:
            scored = self.all_scores(candidates).select("cand_id", measure)
        else:
            scored = soft_scores(self.rows, candidates, sample, WEIGHT_COL).select(
                "cand_id", measure
            )
        return {candidates[number]: value for number, value in scored.collect()}

    def all_scores(self, candidates: Sequence[Dependency]) -> DataFrame:
        """The :func:`~rulesift.operators.scoring.soft_scores` of the candidates on all rows."""
        is_coded = self.works_on_codes and self._coded is not None
        if not is_coded and not self._is_bulk(len(candidates)):
            return soft_scores(self.rows, candidates, weight=WEIGHT_COL)
        weight = WEIGHT_COL if self.total_weight > self.n_rows else None
        return score_shapes(group_shapes(self.coded(), candidates, weight))

    def block_screen(self, delta: int = 0, skip_missing: bool = False) -> Screen:
        """A screen for judges that reject values more than ``delta`` edits apart in a group."""
        n_bytes = (
            self.n_bytes if delta else BYTES_PER_HASH * self.n_rows * len(self.columns)
        )
        screen = partial(screen_by_blocks, self.rows, self.n_rows, n_bytes)
        return partial(screen, delta=delta, skip_missing=skip_missing)

    @cached_property
    def n_bytes(self) -> int:
        """The size of the rows as text, which takes a scan of them all."""
        width = f"octet_length(concat_ws('', array({', '.join(map(quoted, self.columns))})))"
        return self.rows.selectExpr(f"sum({width})").first()[0] or 0

    def _screen_exactly(self, lattice: Lattice, clustered: bool) -> None:
        """Screen for :meth:`holding`. A large and wide table is not read again for that."""
        if self.works_on_codes:
            self._stored_screen(lattice)
        else:
            self.block_screen()(lattice, clustered=clustered and not self._is_large)

    @property
    def works_on_codes(self) -> bool:
        """Whether the table is so large and wide that exact searches start from :meth:`coded`."""
        return self._is_large and len(self.columns) > WIDEST_COLLAPSE

    @property
    def _is_large(self) -> bool:
        return self._is_bulk(math.comb(len(self.columns), 2))

    @cached_property
    def _stored_screen(self) -> Screen:
        return StoredScreen(self.coded(), self.n_rows)

    def small_group_screen(self, tau: float) -> Screen:
        """A screen for judges that reject a group whose majority share is below ``tau``."""
        return partial(screen_by_small_groups, self.rows, self.n_rows, tau=tau)

    def _on_growing_samples(
        self,
        test: Callable[[DataFrame, int, Sequence[Dependency]], dict[Dependency, int]],
        candidates: Sequence[Dependency],
    ) -> dict[Dependency, int]:
        """Put the candidates to ``test`` on each sample, and the survivors on all rows."""
        passing = dict.fromkeys(candidates, 0)
        for rows, n_rows in [*self._stored_samples(), (self.rows, self.n_rows)]:
            if passing and n_rows:
                passing = test(rows, n_rows, list(passing))
        return passing

    def _stored_samples(self) -> list[tuple[DataFrame, int]]:
        """The nested samples that outgrow the screen's blocks, and their sizes, drawn only once."""
        with self._sampling:
            if self._samples is None:
                self._samples = []
                if fractions := [
                    f for f in FRACTIONS if f * self.n_rows > SMALLEST_SAMPLE
                ]:
                    drawn = materialize_as_parquet(
                        nested_samples(self.rows, fractions, stage="_stage"), "samples"
                    )
                    for stage in range(len(fractions)):
                        sample = drawn.where(F.col("_stage") <= stage + 1).drop(
                            "_stage"
                        )
                        self._samples.append((sample, sample.count()))
            return self._samples


def _filter_within_distance(
    delta: int, rows: DataFrame, n_rows: int, candidates: Sequence[Dependency]
) -> dict[Dependency, int]:
    close = delta_scores(rows, candidates, delta).where(F.col("max_dist") <= delta)
    return {candidates[number]: max_dist for number, max_dist in close.collect()}


def _batch_depths(n_columns: int, depths: Sequence[int]) -> Iterator[list[int]]:
    """Runs of depths whose candidates are few enough to be tracked together."""
    band, size = [], 0
    for depth in depths:
        added = math.comb(n_columns, depth) * n_columns
        if band and size + added > CANDIDATES_PER_LATTICE:
            yield band
            band, size = [], 0
        band.append(depth)
        size += added
    if band:
        yield band
