"""Detect equivalent columns, inclusion dependencies and duplicate rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulesift.dependency import Dependency
from rulesift.functions.text import quoted
from rulesift.operators.cells import column_name_at, unpivot
from rulesift.operators.columns import as_text, resolve_columns
from rulesift.operators.scoring import broken_candidates
from rulesift.sources.tables import create_local_table, repartition_small_input

_BITS_PER_WORD = 64


def _lookalike_columns(
    df: DataFrame, columns: Sequence[str], row_id_col: str
) -> list[list[str]]:
    """Group columns by their cardinality and a fingerprint of how they partition the rows."""
    fingerprints = (
        unpivot(
            df, carry=[f"xxhash64({quoted(row_id_col)}) AS row_hash"], value=columns
        )
        .groupBy("place", "value")
        .agg(F.xxhash64(F.count("*"), F.bit_xor("row_hash")).alias("group_hash"))
        .groupBy("place")
        .agg(F.count("*"), F.bit_xor("group_hash"))
    )
    fingerprints_by_idx = {
        col_idx: tuple(fingerprint) for col_idx, *fingerprint in fingerprints.collect()
    }
    cols_by_fingerprint = defaultdict(list)
    for col_idx, name in enumerate(columns):
        cols_by_fingerprint[fingerprints_by_idx.get(col_idx)].append(name)
    return list(cols_by_fingerprint.values())


def equivalent_columns(
    df: DataFrame, columns: Sequence[str], row_id_col: str = "row_id"
) -> DataFrame:
    """Group one-to-one columns into equivalence classes: ``col_name, representative, class_size``.

    Fingerprints identify candidate classes, which avoids testing all column pairs. Each member is
    then verified exactly against the class representative, its leftmost column.
    """
    col_names = resolve_columns(df, columns)
    representatives: dict[str, str] = {}
    pending_classes = _lookalike_columns(df, col_names, row_id_col)
    while pending_classes:
        representatives |= {first: first for first, *_ in pending_classes}
        candidates = [
            Dependency(first, other)
            for first, *others in pending_classes
            for other in others
        ]
        violated_ids = broken_candidates(repartition_small_input(df), candidates)
        representatives |= {
            c.rhs: c.lhs[0]
            for cand_id, c in enumerate(candidates)
            if cand_id not in violated_ids
        }
        unassigned = (
            [name for name in members if name not in representatives]
            for members in pending_classes
        )
        pending_classes = [members for members in unassigned if members]
    class_sizes = Counter(representatives.values())
    rows = [
        (name, representatives[name], class_sizes[representatives[name]])
        for name in col_names
    ]
    schema = "col_name string, representative string, class_size int"
    return create_local_table(df.sparkSession, rows, schema)


def value_inclusion(
    df: DataFrame, columns: Sequence[str] | None = None, min_share: float = 0.9
) -> DataFrame:
    """Find column pairs where at least ``min_share`` of one's distinct values occur in the other.

    The result is ``col_name, within_col, n_values, n_shared``. Missing values are ignored. Each
    value is reduced to a bitset of the columns that contain it, and values are counted per bitset
    before the bitsets are exploded.
    """
    col_names = resolve_columns(df, columns)
    bitset_sql = ", ".join(
        f"bit_or(if(place div {_BITS_PER_WORD} = {word_idx}, shiftleft(1L, place % {_BITS_PER_WORD}), 0L))"
        for word_idx in range(len(col_names) // _BITS_PER_WORD + 1)
    )
    has_bit = f"bit_get(words[cast(place div {_BITS_PER_WORD} AS int)], place % {_BITS_PER_WORD}) = 1"
    overlaps = (
        unpivot(df, value=col_names)
        .where(F.col("value") != "")
        .groupBy("value")
        .agg(F.expr(f"array({bitset_sql})").alias("words"))
        .groupBy("words")
        .count()
        .withColumn(
            "places",
            F.expr(f"filter(sequence(0, {len(col_names)}), place -> {has_bit})"),
        )
        .withColumn("place", F.explode_outer("places"))
        .withColumn("within", F.explode_outer("places"))
        .groupBy("place", "within")
        .agg(F.sum("count").alias("n_shared"))
    )
    return (
        overlaps.withColumn(
            "n_values", F.max("n_shared").over(Window.partitionBy("place"))
        )
        .where(F.col("place") != F.col("within"))
        .where(F.col("n_shared") / F.col("n_values") >= min_share)
        .select(
            column_name_at(col_names).alias("col_name"),
            column_name_at(col_names, "within").alias("within_col"),
            "n_values",
            "n_shared",
        )
    )


def duplicate_records(
    df: DataFrame, columns: Sequence[str], identity: str, row_id_col: str = "row_id"
) -> DataFrame:
    """Return ``first_row_id, n_rows, n_identities`` for each group of duplicates on ``columns``.

    ``n_identities`` counts the distinct values of the ``identity`` column among the duplicates.
    """
    key_cols = [quoted(name) for name in columns]
    return (
        as_text(df, [*columns, identity], carry=[row_id_col])
        .groupBy(*key_cols, quoted(identity))
        .agg(F.min(row_id_col).alias("_first"), F.count("*").alias("_copies"))
        .groupBy(*key_cols)
        .agg(
            F.min("_first").alias("first_row_id"),
            F.sum("_copies").alias("n_rows"),
            F.count("*").alias("n_identities"),
        )
        .select("first_row_id", "n_rows", "n_identities")
        .where(F.col("n_rows") > 1)
    )
