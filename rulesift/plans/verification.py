"""Confirming, on all rows, candidates that are expected to hold exactly.

Two economies apply. Candidates with the same left side are tested as a bundle, at the cost of one.
And a row that is alone in its group can't break anything, so where many left sides share a nearly
unique part, their *anchor*, they are tested on just the rows that repeat it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import batched, combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulesift.dependency import Dependency
from rulesift.functions.text import quoted
from rulesift.operators.contingency import expand_candidates, get_lhs_value_columns
from rulesift.operators.skew import lookup_join
from rulesift.sources.scratch import materialize

# Looking for anchors takes jobs of its own, which only pays beyond this many observations.
ANCHOR_OBSERVATIONS = 1_500_000

_RHS_PER_BUNDLE = 5
_LHS_PER_ANCHOR = 8
_NEAR_UNIQUE_RATIO = 0.8


def holding_candidates(
    rows: DataFrame, n_rows: int, candidates: Sequence[Dependency]
) -> dict[Dependency, int]:
    """The candidates that hold on the ``n_rows`` of ``rows``, each with its number of groups."""
    holding = {}
    for anchor in _filter_nearly_unique(
        rows, n_rows, _find_common_lhs_subsets(n_rows, candidates)
    ):
        anchored = [each for each in candidates if set(anchor) <= set(each.lhs)]
        if anchor not in _find_common_lhs_subsets(n_rows, anchored):
            continue
        sizes = rows.groupBy(*map(quoted, anchor)).agg(F.count("*").alias("_size"))
        repeats = materialize(
            lookup_join(rows, sizes.where("_size > 1"), anchor, "left_semi")
        )
        n_alone = n_rows - repeats.count()
        found = (
            _verify_in_bundles(repeats, anchored)
            if n_alone < n_rows
            else dict.fromkeys(anchored, 0)
        )
        holding |= {each: n_groups + n_alone for each, n_groups in found.items()}
        candidates = [each for each in candidates if not set(anchor) <= set(each.lhs)]
    return holding | _verify_in_bundles(rows, candidates)


def _find_common_lhs_subsets(
    n_rows: int, candidates: Sequence[Dependency]
) -> list[tuple[str, ...]]:
    """Sets of one or two columns that lie in enough left sides to be worth an anchor."""
    lefts = dict.fromkeys(each.lhs for each in candidates)
    uses = Counter(
        part for lhs in lefts for size in (1, 2) for part in combinations(lhs, size)
    )
    enough = max(_LHS_PER_ANCHOR, ANCHOR_OBSERVATIONS / n_rows)
    return [part for part, count in uses.most_common() if count >= enough]


def _filter_nearly_unique(
    rows: DataFrame, n_rows: int, parts: Sequence[tuple[str, ...]]
) -> list[tuple[str, ...]]:
    if not parts:
        return []
    observations = expand_candidates(
        rows, [Dependency(part[1:], part[0]) for part in parts]
    )
    sketch = F.hll_sketch_agg(F.xxhash64("x1", "rhs_value"))
    n_values = dict(
        observations.groupBy("cand_id").agg(F.hll_sketch_estimate(sketch)).collect()
    )
    return [
        part
        for number, part in enumerate(parts)
        if n_values[number] > _NEAR_UNIQUE_RATIO * n_rows
    ]


def _verify_in_bundles(
    rows: DataFrame, candidates: Sequence[Dependency]
) -> dict[Dependency, int]:
    """Test in bundles, and then the members of failed bundles on their own."""
    by_left = defaultdict(list)
    for candidate in candidates:
        by_left[candidate.lhs].append(candidate)
    bundles = [
        part for same in by_left.values() for part in batched(same, _RHS_PER_BUNDLE)
    ]
    holding = _find_valid_bundles(rows, bundles)
    failed = (
        bundle for bundle in bundles if len(bundle) > 1 and bundle[0] not in holding
    )
    return holding | _find_valid_bundles(
        rows, [(each,) for bundle in failed for each in bundle]
    )


def _find_valid_bundles(
    rows: DataFrame, bundles: Sequence[Sequence[Dependency]]
) -> dict[Dependency, int]:
    if not bundles:
        return {}
    depth = max(len(bundle[0].lhs) for bundle in bundles)
    # Left sides are padded to one length by repeating a column; the further right sides follow.
    packed = [
        Dependency(
            (*(first.lhs * depth)[:depth], *(each.rhs for each in others)), first.rhs
        )
        for first, *others in bundles
    ]
    observations = expand_candidates(rows, packed)
    cells = get_lhs_value_columns(observations)
    # Groups are exact. Two different right sides share a hash with a chance of one in 2^64.
    right = F.xxhash64(*cells[depth:], "rhs_value")
    unbroken = (
        observations.groupBy("cand_id", *cells[:depth])
        .agg((F.min(right) == F.max(right)).alias("uniform"))
        .groupBy("cand_id")
        .agg(F.count("*").alias("n_groups"), F.bool_and("uniform").alias("holds"))
        .where("holds")
    )
    return {
        each: row.n_groups
        for row in unbroken.collect()
        for each in bundles[row.cand_id]
    }
