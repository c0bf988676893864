"""Shared helpers for corpus operators: column access, batch slicing and applying row decisions."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulesift.functions.text import quoted
from rulesift.operators.skew import fits_broadcast
from rulesift.shipping import ship_package
from rulesift.sources.scratch import materialize_as_parquet

# Word delimiters.
ASCII_WHITESPACE = " \t\n\v\f\r"

_SLICE_BYTES = 1 << 20


def id_column(name: str) -> Column:
    return F.col(quoted(name)).cast("long")


def text_column(name: str) -> Column:
    """Cast the column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(quoted(name)).cast("string"), F.lit(""))


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slice_batch(texts: pa.Array, n_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Split a batch on row boundaries into slices of about ``n_bytes`` to bound memory usage."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    bounds = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // n_bytes)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, bounds, bounds[1:])


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a non-null text column."""
    ship_package(spark)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in slice_batch(texts)])

    return F.arrow_udf(apply_in_slices, return_type)


def row_key(id_col: str, *content_cols: str) -> Column:
    """Hash the id and content columns to distinguish rows with null or duplicate ids."""
    columns = [F.col(quoted(name)).cast("string") for name in (id_col, *content_cols)]
    return F.xxhash64(*columns, *(column.isNull() for column in columns))


def repeat_rows(
    docs: DataFrame, id_col: str, key: Column, decisions: DataFrame, copy_count: Column
) -> DataFrame:
    """Drop or replicate rows of ``docs`` according to ``decisions``, preserving the columns.

    ``decisions`` has one row per row of ``docs``, with its ``doc_id`` and ``key`` as ``row_key``.
    Rows that match on both are interchangeable, and the aggregate expression ``copy_count`` gives
    the number to return for each such group. Only groups whose row count changes are joined back.
    """
    counts = decisions.groupBy(
        F.coalesce("doc_id", F.lit(0)).alias("id"), "row_key"
    ).agg(copy_count.cast("int").alias("copies"), F.count("*").alias("n_rows"))
    changes = materialize_as_parquet(counts.where("copies != n_rows"), "changed-rows")
    rows = docs.select(
        F.coalesce(id_column(id_col), F.lit(0)).alias("id"),
        key.alias("row_key"),
        F.struct("*").alias("row"),
    ).join(
        F.broadcast(changes) if fits_broadcast(changes) else changes,
        ["id", "row_key"],
        "left",
    )

    needs_dedup = F.expr("coalesce(n_rows > 1 AND copies > 0, false)")
    if not changes.where(needs_dedup).isEmpty():
        deduplicated = rows.where(needs_dedup).dropDuplicates(["id", "row_key"])
        rows = rows.where(~needs_dedup).unionByName(deduplicated)
    explode_copies = F.explode(
        F.array_repeat(F.lit(True), F.coalesce("copies", F.lit(1)))
    )
    return rows.select("row", explode_copies).select("row.*")
