"""Mix sources to target weights using entropy balancing (Hainmueller, 2012) in plain Spark SQL.

Among all sampling rates that give each source its target word count, those closest in relative
entropy to sampling every document once are ``min(max_copies, exp(tilt * size))``, with one dual
variable ``tilt`` per source. Newton's method solves for the tilts, and the rates are then rounded
to integer copy counts. Sources, tilts and size histograms all stay in DataFrames, so this scales
to any number of sources.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulesift.functions.text import quoted
from rulesift.llm.corpus import (
    ASCII_WHITESPACE,
    id_column,
    repeat_rows,
    row_key,
    text_column,
)
from rulesift.operators.skew import fits_broadcast, lookup_join, add_row_numbers
from rulesift.sources.scratch import materialize, materialize_as_parquet
from rulesift.sources.tables import create_local_table

type Weights = Mapping[str | None, float] | Sequence[float]
type Unit = Literal["document", "word"]

# Each source's rates are rounded in independent hash buckets of about this many documents.
DOCS_PER_LANE = 4096

_SOURCES_PER_TASK = 100_000
_TOLERANCE = 1e-7
_MAX_NEWTON_STEPS = 100
_ROUNDING_OFFSETS = [step / 16 for step in range(1, 16)]


def _source_key(source: Column) -> Column:
    """Build a non-null join key that sorts sources by code point, nulls last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = create_local_table(
            sources.sparkSession, rows, "source string, weight double"
        )
        weight_lookup = weights_df.select(
            _source_key(F.col("source")).alias("key"), "weight"
        )
        return sources.join(weight_lookup, "key", "left").fillna({"weight": 0.0})
    ranked = add_row_numbers(
        sources.withColumn("all", F.lit(0)), "all", ["key"], "rank"
    )
    weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
    weight = F.get(
        weight_array, F.pmod(F.col("rank") - 1, F.lit(len(weights))).cast("int")
    )
    return ranked.select(*sources.columns, weight.alias("weight"))


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate ``budget`` by weight, redistributing the excess until no source is over capacity."""
    capacity = F.col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight > capacity
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight if uncapped_weight else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(capacity, F.col("weight") * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _sampling_rate(max_copies: int) -> Column:
    return F.expr(f"""CASE WHEN size = 0 OR target = 0 THEN 0D
                 WHEN target >= {max_copies} * source_size THEN {max_copies}D
                 ELSE least({max_copies}D, exp(tilt * lever)) END""")


def _solve_tilts(
    sources: DataFrame, histogram: DataFrame, max_copies: int, n_partitions: int
) -> DataFrame:
    """Solve for the ``tilt`` at which each source's expected word count equals its target.

    The dual's gradient is the expected word count minus the target, and its Hessian is diagonal;
    one aggregation over ``histogram`` gives both. Newton steps use the log of the word count and
    fall back to bisection when a step would leave the bracket around the root.
    """
    log_ratio = "coalesce(ln(try_divide(target, source_size)), 0D)"
    bounds = (
        f"{log_ratio} / greatest(least_lever, 1), {log_ratio} / greatest(most_lever, 1)"
    )
    fixed_cols = ["key", "source_size", "n_docs", "target"]
    state = sources.selectExpr(
        *fixed_cols,
        f"{log_ratio} / greatest(mean_lever, 1) AS tilt",
        f"least({bounds}) AS low",
        f"greatest({bounds}) AS high",
    )
    can_broadcast = fits_broadcast(state)
    for _ in range(_MAX_NEWTON_STEPS):
        joined = histogram.join(F.broadcast(state) if can_broadcast else state, "key")
        sums = (
            joined.withColumn("rate", _sampling_rate(max_copies))
            .groupBy(*state.columns)
            .agg(
                F.expr("sum(rate * n * size)").alias("words"),
                F.expr(
                    f"sum(if(rate < {max_copies}, rate * n * size * lever, 0))"
                ).alias("slope"),
            )
            .withColumn(
                "solved", F.expr(f"abs(words - target) <= {_TOLERANCE} * target")
            )
        )
        sums = materialize(sums.coalesce(n_partitions))
        if sums.where("NOT solved").isEmpty():
            # Round to single precision to mask run-to-run floating-point noise in the sums.
            return sums.selectExpr(*fixed_cols, "double(float(tilt)) AS tilt")
        updated = sums.withColumns(
            {
                "low": F.expr("if(words < target, tilt, low)"),
                "high": F.expr("if(words > target, tilt, high)"),
                "newton": F.expr(
                    "tilt - ln(try_divide(words, target)) * try_divide(words, slope)"
                ),
            }
        )
        next_tilt = """CASE WHEN solved THEN tilt
                       WHEN newton > low AND newton < high THEN newton
                       ELSE sign(high) * sqrt(low * high) END"""
        state = updated.selectExpr(*fixed_cols, f"{next_tilt} AS tilt", "low", "high")
    raise ArithmeticError(f"the rates did not converge in {_MAX_NEWTON_STEPS} steps")


def _with_copy_counts(doc_rates: DataFrame, seed: int) -> DataFrame:
    """Round each rate up or down by systematic sampling, from the longest document to the shortest.

    Each bucket tries several offsets and picks the one that best matches its expected word count.
    The remaining error is at most half the length of the bucket's longest document.
    """
    row_hash = F.xxhash64("row_key", F.lit(seed))
    bucket_window = Window.partitionBy("key", "lane")
    running_window = bucket_window.orderBy(F.desc("size"), "lot").rowsBetween(
        Window.unboundedPreceding, 0
    )
    # Fixed-point units of 2^-20 keep running sums exact, so no rate is rounded past its ceiling.
    scale = 1 << 20
    bucketed = doc_rates.withColumns(
        {
            "lot": row_hash,
            "lane": F.pmod(row_hash, F.ceil(F.col("n_docs") / DOCS_PER_LANE)),
            "part": F.expr(f"bigint(round((rate - floor(rate)) * {scale}))"),
        }
    ).withColumn("so_far", F.sum("part").over(running_window))

    def extra_copy(offset: Column) -> Column:
        return ((F.col("so_far") + offset) % scale < F.col("part")).cast("int")

    def rounding_error(offset: Column) -> Column:
        row_error = F.col("size") * (extra_copy(offset) * scale - F.col("part"))
        return F.struct(
            F.abs(F.sum(row_error).over(bucket_window)).alias("miss"),
            offset.alias("offset"),
        )

    best_offset = F.least(
        *(rounding_error(F.lit(int(offset * scale))) for offset in _ROUNDING_OFFSETS)
    )["offset"]
    with_offset = bucketed.withColumn("offset", best_offset)
    return with_offset.withColumn(
        "copies", (F.floor("rate") + extra_copy(F.col("offset"))).cast("int")
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_copies: int = 3,
    unit: Unit = "document",
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, source, rate, copies, row_key`` per row.

    Sizes are word counts. ``budget_share`` of all words is allocated to sources by weight, capped
    at ``max_copies`` times each source's size. ``weights`` is either a mapping from source to
    weight (default 0) or a sequence assigned cyclically to sources in code point order, nulls last.

    ``unit="document"`` drops or repeats as few documents as possible by resampling the long ones.
    ``unit="word"`` measures entropy over words, giving a uniform rate within each source.

    Null is treated as a regular source. Null and blank texts have size 0 and get no copies. Rows
    with null or duplicate ids are all counted. Ties are broken by a seeded hash for determinism.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_copies < 1
    ):
        raise ValueError(
            "give weights and a budget of 0 or more, and max_copies of 1 or more"
        )
    source = F.col(quoted(source_col)).cast("string")
    word_counts = docs.select(
        id_column(id_col).alias("doc_id"),
        row_key(id_col, text_col, source_col).alias("row_key"),
        source.alias("source"),
        _source_key(source).alias("key"),
        F.regexp_count(text_column(text_col), F.lit(f"[^{ASCII_WHITESPACE}]+"))
        .cast("long")
        .alias("size"),
    )
    tilt_multiplier = {"document": F.col("size").cast("double"), "word": F.lit(1.0)}[
        unit
    ]
    sizes = materialize_as_parquet(word_counts, "sizes").withColumn(
        "lever", tilt_multiplier
    )
    histogram = materialize_as_parquet(
        sizes.groupBy("key", "size", "lever").agg(F.count("*").alias("n")),
        "size-counts",
    )

    sources = histogram.groupBy("key").agg(
        F.expr("sum(n * size)").alias("source_size"),
        F.sum("n").alias("n_docs"),
        F.min("lever").alias("least_lever"),
        F.max("lever").alias("most_lever"),
        F.expr("sum(n * lever) / sum(n)").alias("mean_lever"),
    )
    n_sources, n_words = sources.agg(F.count("*"), F.sum("source_size")).first()
    n_partitions = max(1, math.ceil(n_sources / _SOURCES_PER_TASK))
    source_weights = materialize(_with_weights(sources, weights).coalesce(n_partitions))
    source_targets = _with_targets(
        source_weights, budget_share * (n_words or 0), max_copies
    )
    source_tilts = _solve_tilts(source_targets, histogram, max_copies, n_partitions)

    doc_rates = lookup_join(sizes, source_tilts, ["key"], stored=True).withColumn(
        "rate", _sampling_rate(max_copies)
    )
    return _with_copy_counts(doc_rates, seed).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "rate",
        "copies",
        "row_key",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_copies: int = 3,
    unit: Unit = "document",
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Resample ``docs`` using the copy counts from :func:`plan_mix`, with columns unchanged."""
    columns = (id_col, text_col, source_col)
    plan = plan_mix(docs, weights, budget_share, max_copies, unit, seed, *columns)
    return repeat_rows(docs, id_col, row_key(*columns), plan, F.sum("copies"))
