"""Infer code-to-label mappings and validate rows against a code book."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulesift.functions.text import names_array
from rulesift.operators.cells import column_name_at
from rulesift.operators.columns import as_text
from rulesift.operators.profiling import (
    compute_left_column_stats,
    count_column_pair_values,
    pair_adjacent_columns,
)
from rulesift.operators.skew import lookup_join, add_row_numbers
from rulesift.sources.scratch import materialize
from rulesift.sources.tables import create_local_table


def frequency_mapping(df: DataFrame) -> DataFrame:
    """Infer value mappings between adjacent columns by matching values on frequency rank.

    The result is ``left_col, right_col, freq_rank, left_value, right_value, n_together``. Values
    are ranked by ascending count, then by text. ``n_together`` counts the rows where both values
    co-occur. Column pairs with different cardinalities produce no rows.
    """
    col_names = df.columns
    counts = materialize(count_column_pair_values(df, pair_adjacent_columns(col_names)))
    cardinalities = [
        stats.n_distinct for stats in compute_left_column_stats(counts, len(col_names))
    ]
    matched_indices = [
        i for i in range(len(col_names) - 1) if cardinalities[i] == cardinalities[i + 1]
    ]
    col_idx = F.col("place")

    frequencies = (
        counts.where(
            col_idx.isin(matched_indices) | (col_idx - 1).isin(matched_indices)
        )
        .groupBy("place", F.col("left_value").alias("value"))
        .agg(F.sum("n_rows").alias("frequency"))
    )
    ranked = add_row_numbers(frequencies, "place", ["frequency", "value"], "freq_rank")
    left_ranked = ranked.where(col_idx.isin(matched_indices)).withColumnRenamed(
        "value", "left_value"
    )
    right_ranked = ranked.selectExpr(
        "place - 1 AS place", "freq_rank", "value AS right_value"
    )
    return (
        left_ranked.join(right_ranked, ["place", "freq_rank"])
        .join(counts, ["place", "left_value", "right_value"], "left")
        .select(
            column_name_at(col_names).alias("left_col"),
            column_name_at(col_names[1:]).alias("right_col"),
            "freq_rank",
            "left_value",
            "right_value",
            F.coalesce("n_rows", F.lit(0)).alias("n_together"),
        )
    )


class CodeBook:
    """Lookup of the ``left_col, right_col, left_value, right_value`` entries that apply to a table.

    ``pairs`` holds the distinct column pairs, and ``place`` is an index into it. Entries that
    reference an unknown column are ignored. If a code has several labels, all of them are valid.
    """

    def __init__(self, entries: DataFrame, columns: Sequence[str]) -> None:
        known_cols = names_array(columns)
        valid_entries = entries.where(
            F.array_contains(known_cols, F.col("left_col"))
            & F.array_contains(known_cols, F.col("right_col"))
        )
        self.pairs = sorted(
            map(
                tuple,
                valid_entries.select("left_col", "right_col").distinct().collect(),
            )
        )
        self.columns = sorted({name for pair in self.pairs for name in pair})
        self.places = create_local_table(
            entries.sparkSession,
            [(pair_idx, *pair) for pair_idx, pair in enumerate(self.pairs)],
            "place int, left_col string, right_col string",
        )
        indexed_entries = valid_entries.join(
            F.broadcast(self.places), ["left_col", "right_col"]
        )
        values = as_text(
            indexed_entries, ["left_value", "right_value"], carry=["place"]
        )
        self._listed = materialize(values.distinct())

    def check(self, cells: DataFrame) -> DataFrame:
        """Add a ``violates`` flag: ``place, left_value, right_value`` is not in the code book."""
        return _flag_unmatched(cells, self._listed, "violates")

    def check_codes(self, cells: DataFrame) -> DataFrame:
        """Add an ``unmapped`` flag: ``place, left_value`` is not in the code book."""
        return _flag_unmatched(
            cells, self._listed.drop("right_value").distinct(), "unmapped"
        )


def _flag_unmatched(df: DataFrame, lookup_df: DataFrame, flag_col: str) -> DataFrame:
    flagged_lookup = lookup_df.withColumn(flag_col, F.lit(False))
    return lookup_join(
        df, flagged_lookup, lookup_df.columns, "left", stored=True
    ).fillna({flag_col: True})


def mapping_violations(df: DataFrame, code_book_df: DataFrame) -> DataFrame:
    """Return ``left_col, right_col, n_rows, n_violations, n_unmapped`` per code book column pair.

    A row is a violation if its value pair isn't in the code book, and is unmapped if its left value
    has no entry at all. Rows are pre-aggregated by value pair before the join with the code book.
    """
    code_book = CodeBook(code_book_df, df.columns)
    n_rows = F.col("n_rows")
    totals = (
        code_book.check_codes(
            code_book.check(count_column_pair_values(df, code_book.pairs))
        )
        .groupBy("place")
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(F.when(F.col("violates"), n_rows)).alias("n_violations"),
            F.sum(F.when(F.col("unmapped"), n_rows)).alias("n_unmapped"),
        )
    )
    return code_book.places.join(totals, "place", "left").drop("place").fillna(0)
