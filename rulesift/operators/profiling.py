"""Profile individual columns and adjacent column pairs, and select the columns to keep.

Cells are pre-aggregated by column and value, so a constant column shuffles only one row per task.
Where optional, ``columns`` defaults to all columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulesift.functions.aggregates import most_frequent
from rulesift.functions.text import text_sql
from rulesift.operators.blocks import EncodedTable
from rulesift.operators.cells import aggregate_per_column, column_name_at, unpivot
from rulesift.operators.columns import resolve_columns, require_columns
from rulesift.sources.tables import create_local_table


class ColumnStats(NamedTuple):
    """Counts for one column. ``n_pairs`` counts distinct combinations with its paired column."""

    n_rows: int = 0
    n_distinct: int = 0
    n_missing: int = 0
    n_pairs: int = 0


class ColumnProfile(NamedTuple):
    col_no: int
    col_name: str
    n_rows: int
    n_distinct: int
    n_missing: int
    one_to_one_next: bool | None
    verdict: str


PROFILE_SCHEMA = (
    "col_no int, col_name string, n_rows long, n_distinct long, n_missing long,"
    " one_to_one_next boolean, verdict string"
)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per column index and value, returning ``place, value, n_rows``."""
    return (
        unpivot(df, value=columns)
        .groupBy("place", "value")
        .agg(F.count("*").alias("n_rows"))
    )


def value_frequencies(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count rows per column name and value, returning ``col_name, field_value, n_rows``."""
    col_names = resolve_columns(df, columns)
    return value_counts(df, col_names).select(
        column_name_at(col_names).alias("col_name"),
        F.col("value").alias("field_value"),
        "n_rows",
    )


def sum_per_column(metrics: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum ``metrics`` by ``place`` and label the sums with ``col_name``; absent columns get 0."""
    metric_cols = [name for name in metrics.columns if name != "place"]
    zeros = metrics.sparkSession.range(len(columns), numPartitions=1).select(
        F.col("id").cast("int").alias("place"),
        *(F.lit(0).alias(name) for name in metric_cols),
    )
    sums = (
        metrics.unionByName(zeros)
        .groupBy("place")
        .agg(*(F.sum(m).alias(m) for m in metric_cols))
    )
    return sums.select(column_name_at(columns).alias("col_name"), *metric_cols)


def distinct_counts(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    encoded: EncodedTable | None = None,
) -> DataFrame:
    """Return exact distinct counts as ``col_name, n_distinct``, counting missing as one value.

    Pass an existing ``encoded`` table to reuse its counts and avoid another scan.
    """
    col_names = resolve_columns(df, columns)
    if encoded is not None:
        counts = [(name, encoded.codings.value[name].n_values) for name in col_names]
        return create_local_table(
            df.sparkSession, counts, "col_name string, n_distinct long"
        )
    values = unpivot(df, value=col_names).distinct()
    return sum_per_column(
        values.select("place", F.lit(1).alias("n_distinct")), col_names
    )


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return ``col_name, n_rows, n_missing, missing_share``. Only null and '' count as missing."""
    col_names = resolve_columns(df, columns)
    counts = aggregate_per_column(
        df, col_names, n_rows="count(*)", n_missing="count_if({cell} = '')"
    )
    return counts.withColumn("missing_share", F.try_divide("n_missing", "n_rows"))


def profile_by(df: DataFrame, segment_col: str, columns: Sequence[str]) -> DataFrame:
    """Profile ``columns`` grouped by ``segment_col``.

    The result is ``<segment_col>, col_name, n_rows, n_distinct, n_missing, top_value, n_top``,
    where ``top_value`` is the most frequent non-missing value.
    """
    require_columns(df.columns, [segment_col, *columns])
    value, count = F.col("value"), F.col("count")
    return (
        unpivot(df, carry=[f"{text_sql(segment_col)} AS segment"], value=columns)
        .groupBy("segment", "place", "value")
        .count()
        .groupBy("segment", "place")
        .agg(
            F.sum(count).alias("n_rows"),
            F.count("*").alias("n_distinct"),
            F.sum(F.when(value == "", count).otherwise(0)).alias("n_missing"),
            most_frequent(F.when(value != "", value), count).alias("top_value"),
            F.max(F.when(value != "", count).otherwise(0)).alias("n_top"),
        )
        .withColumn("place", column_name_at(columns))
        .withColumnsRenamed({"place": "col_name", "segment": segment_col})
    )


def unpivot_column_pairs(
    df: DataFrame, pairs: Sequence[tuple[str, str]], carry: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one ``<carry>, place, left_value, right_value`` row per row and column pair."""
    left_cols = [left for left, _ in pairs]
    right_cols = [right for _, right in pairs]
    require_columns(df.columns, left_cols + right_cols)
    return unpivot(df, carry, left_value=left_cols, right_value=right_cols)


def count_column_pair_values(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Count value combinations per column pair as ``place, left_value, right_value, n_rows``."""
    cells = unpivot_column_pairs(df, pairs)
    return cells.groupBy(*cells.columns).agg(F.count("*").alias("n_rows"))


def compute_left_column_stats(
    counts: DataFrame, n_column_pairs: int
) -> list[ColumnStats]:
    """Compute statistics for each pair's left column from :func:`count_column_pair_values`."""
    stats_df = (
        counts.groupBy("place", "left_value")
        .agg(F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_partners"))
        .groupBy("place")
        .agg(
            F.sum("n_rows"),
            F.count("*"),
            F.sum(F.when(F.col("left_value") == "", F.col("n_rows")).otherwise(0)),
            F.sum("n_partners"),
        )
    )
    stats_by_idx = {
        pair_idx: ColumnStats(*metrics) for pair_idx, *metrics in stats_df.collect()
    }
    return [
        stats_by_idx.get(pair_idx, ColumnStats()) for pair_idx in range(n_column_pairs)
    ]


def pair_adjacent_columns(columns: Sequence[str]) -> list[tuple[str, str]]:
    """Pair each column with the next one, and the last column with itself."""
    return [
        (name, next_name or name)
        for name, next_name in zip_longest(columns, columns[1:])
    ]


def one_to_one(
    df: DataFrame, pairs: Sequence[tuple[str, str]] | None = None
) -> DataFrame:
    """Check whether column pairs map one-to-one. Defaults to all adjacent pairs.

    The result is ``left_col, right_col, n_left, n_right, n_pairs, is_one_to_one``. A pair is
    one-to-one when each column's distinct count equals the number of distinct value combinations.
    """
    pairs = pair_adjacent_columns(df.columns)[:-1] if pairs is None else list(pairs)
    right_only_cols = sorted(
        {right for _, right in pairs} - {left for left, _ in pairs}
    )
    all_pairs = [*pairs, *((name, name) for name in right_only_cols)]
    stats = compute_left_column_stats(
        count_column_pair_values(df, all_pairs), len(all_pairs)
    )
    n_distinct = {
        left: col_stats.n_distinct for (left, _), col_stats in zip(all_pairs, stats)
    }
    rows = []
    for (left, right), col_stats in zip(pairs, stats):
        cardinalities = (n_distinct[left], n_distinct[right], col_stats.n_pairs)
        rows.append((left, right, *cardinalities, len(set(cardinalities)) == 1))
    return create_local_table(
        df.sparkSession,
        rows,
        "left_col string, right_col string, n_left long, n_right long, n_pairs long,"
        " is_one_to_one boolean",
    )


def uninformative_columns(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return ``col_name, reason`` for 'constant' and 'key' columns, whose findings are trivial."""
    col_names = resolve_columns(df, columns)
    value_metrics = value_counts(df, col_names).select(
        "place", "n_rows", F.lit(1).alias("n_distinct")
    )
    n_distinct = F.col("n_distinct")
    reason = F.when(n_distinct == 1, "constant").when(
        n_distinct == F.col("n_rows"), "key"
    )
    return (
        sum_per_column(value_metrics, col_names)
        .select("col_name", reason.alias("reason"))
        .dropna()
    )


def profile_columns(
    df: DataFrame, start: int = 0, deny: Sequence[str] = ()
) -> list[ColumnProfile]:
    """Compute the column profiles reported by :func:`profile_table`."""
    require_columns(df.columns, deny)
    col_names = df.columns[start:]
    stats = compute_left_column_stats(
        count_column_pair_values(df, pair_adjacent_columns(col_names)), len(col_names)
    )
    profiles: list[ColumnProfile] = []
    is_redundant = False
    for col_no, (name, col_stats, next_stats) in enumerate(
        zip_longest(col_names, stats, stats[1:]), start
    ):
        if is_redundant:
            verdict = "redundant"
        elif col_stats.n_distinct == 1:
            verdict = "constant"
        elif col_stats.n_distinct == col_stats.n_rows:
            verdict = "key"
        else:
            verdict = "denied" if name in deny else "kept"
        one_to_one_next = (
            next_stats
            and col_stats.n_distinct == col_stats.n_pairs == next_stats.n_distinct
        )
        counts = (col_stats.n_rows, col_stats.n_distinct, col_stats.n_missing)
        profiles.append(ColumnProfile(col_no, name, *counts, one_to_one_next, verdict))
        is_redundant = one_to_one_next and verdict in ("denied", "kept")
    return profiles


def build_profile_report(
    spark: SparkSession, profiles: Sequence[ColumnProfile]
) -> DataFrame:
    return create_local_table(spark, profiles, PROFILE_SCHEMA)


def profile_table(df: DataFrame, start: int = 0, deny: Sequence[str] = ()) -> DataFrame:
    """Compute statistics and a verdict for each column from index ``start`` on, in a single scan.

    Columns are processed left to right and get the first matching verdict: 'redundant' if the
    column maps one-to-one to the previous column and that column is 'denied' or 'kept'; 'constant';
    'key'; 'denied' if it is in ``deny``; otherwise 'kept'. Of three adjacent equivalent columns,
    only the middle one is therefore redundant.
    """
    return build_profile_report(df.sparkSession, profile_columns(df, start, deny))


def redundant_columns(df: DataFrame) -> DataFrame:
    """Return ``col_name, duplicate_of`` for columns made redundant by the previous column."""
    rows = [
        (profile.col_name, df.columns[profile.col_no - 1])
        for profile in profile_columns(df)
        if profile.verdict == "redundant"
    ]
    return create_local_table(
        df.sparkSession, rows, "col_name string, duplicate_of string"
    )
