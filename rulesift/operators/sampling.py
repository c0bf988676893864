"""Row limits and sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulesift.functions.text import quoted, text
from rulesift.operators.skew import add_row_numbers
from rulesift.sources.scratch import materialize

# The default seed, and the increasing sample fractions on which candidates are tested first.
SEED = 420
FRACTIONS = (0.0001, 0.001, 0.01, 0.05, 0.1)

_SAMPLE_VALUE_RANGE = 1 << 32


def limit_rows(df: DataFrame, n: int, order_by: str | None = None) -> DataFrame:
    """Return at most ``n`` rows: the lowest by ``order_by``, or arbitrary rows if it is omitted.

    Only the ordering column is ranked. The input is then filtered by the cutoff value, which
    avoids shuffling the rows below the cutoff regardless of how many there are.
    """
    if n < 0:
        raise ValueError(f"the row limit must not be negative, got {n}")
    if order_by is None or n == 0:
        return df.limit(n)
    sort_key = F.col(quoted(order_by))
    sort_keys_df = df.select(F.lit(0).alias("all"), sort_key.alias("place"))
    ranked = add_row_numbers(sort_keys_df, "all", ["place"], "rank")
    cutoff_df = materialize(ranked.where(F.col("rank") == n + 1).select("place"))
    if cutoff_df.isEmpty():
        return df
    cutoff = cutoff_df.scalar()
    is_at_cutoff = sort_key.eqNullSafe(cutoff)
    below_cutoff = df.where((sort_key.isNull() | (sort_key < cutoff)) & ~is_at_cutoff)
    return below_cutoff.union(df.where(is_at_cutoff).limit(n - below_cutoff.count()))


def _generate_sample_value(seed: int, key: str | None) -> Column:
    """Generate an integer in [0, 2^32) per row, randomly or from the MD5 prefix of its key."""
    if key is None:
        return F.floor(F.rand(seed) * _SAMPLE_VALUE_RANGE)
    digest = F.md5(F.concat(F.lit(f"{seed}:"), text(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def nested_samples(
    df: DataFrame,
    fractions: Sequence[float] = FRACTIONS,
    seed: int = SEED,
    key: str | None = None,
    stage: str = "stage",
) -> DataFrame:
    """Draw nested samples in one pass, each a subset of the next, and return the largest.

    The added column ``stage`` is the 1-based index of the first sample containing the row. With
    ``key``, rows with the same key are sampled together, deterministically on any cluster.
    Otherwise rows are sampled independently, reproducibly only for the same partitioning and order.
    """
    if not fractions or list(fractions) != sorted(fractions):
        raise ValueError(f"fractions must be given in ascending order, got {fractions}")
    if fractions[0] < 0 or fractions[-1] > 1:
        raise ValueError(f"fractions must lie between 0 and 1, got {fractions}")
    thresholds = [int(fraction * _SAMPLE_VALUE_RANGE) for fraction in fractions]
    sample_value = F.col("_draw")
    n_skipped_stages = sum(
        (sample_value >= threshold).cast("int") for threshold in thresholds
    )
    sampled = df.withColumn("_draw", _generate_sample_value(seed, key)).where(
        sample_value < thresholds[-1]
    )
    return sampled.withColumn(stage, n_skipped_stages + 1).drop("_draw")


def sample_rows(
    df: DataFrame, fraction: float, seed: int = SEED, key: str | None = None
) -> DataFrame:
    """Return a seeded sample without replacement; see :func:`nested_samples` for ``key``."""
    return nested_samples(df, [fraction], seed, key, stage="_stage").drop("_stage")
