"""Joins and row numbering that keep partitions balanced when keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulesift.functions.text import quoted
from rulesift.sources.scratch import materialize
from rulesift.sources.tables import create_local_table

type JoinType = Literal["inner", "left", "left_semi", "left_anti"]

BROADCAST_LIMIT_KEY = "spark.rulesift.maxBroadcastBytes"

_BROADCAST_BYTES = 32 << 20
_BYTES_PER_DIGEST = 32
_KEY_BUCKETS = 1 << 16
_PIECES_PER_TASK = 32

# Key frequencies of a stream aren't known in advance, so every key gets this many salts.
_STREAM_SALTS = 16


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes. Operators shuffle anything larger."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(_BROADCAST_BYTES)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the target number of shuffle partitions."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def total_bytes() -> Column:
    """Return an aggregate estimating the size in bytes, to check :func:`get_broadcast_limit`."""
    return F.sum(F.octet_length(F.to_json(F.struct("*"))))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits the broadcast limit. This scans it, so materialize it first."""
    n_bytes = df.agg(total_bytes()).first()[0] or 0
    return n_bytes <= get_broadcast_limit(df.sparkSession)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    stored: bool = False,
) -> DataFrame:
    """Join ``rows``, whose keys may be heavily skewed, to a ``lookup`` with few rows per key.

    The lookup is materialized, unless it is already ``stored``, and its size is estimated. A small
    lookup is broadcast, and a large one is joined with :func:`salted_join`.
    """
    if not stored:
        lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Perform a shuffle join, salting hot keys in proportion to their counts in ``rows``."""
    bucket = F.pmod(F.xxhash64(*map(quoted, keys)), F.lit(_KEY_BUCKETS))
    hot_buckets = F.broadcast(_find_hot_buckets(rows, bucket))
    n_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        bucketed = df.withColumn("_bucket", bucket).join(hot_buckets, "_bucket", "left")
        return bucketed.withColumn("_salt", salt).drop("_bucket", "_salts")

    # Unlike a random salt, this is stable across retries. The partition id spreads duplicate rows.
    row_hash = F.hash(F.spark_partition_id(), *map(quoted, rows.columns))
    salted_rows = add_salt(rows, F.pmod(row_hash, n_salts))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    if not rows.isStreaming:
        # Without the hint, Spark might broadcast the lookup based on its compressed file size.
        replicated_lookup = replicated_lookup.hint("merge")
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _find_hot_buckets(rows: DataFrame, bucket: Column) -> DataFrame:
    """Return ``_bucket, _salts`` for the hash buckets, out of a fixed number, that need salting."""
    spark = rows.sparkSession
    if rows.isStreaming:
        all_buckets = spark.range(_KEY_BUCKETS)
        return all_buckets.selectExpr("id AS _bucket", f"{_STREAM_SALTS} AS _salts")
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    target_size = sum(bucket_sizes.values()) / min(
        _KEY_BUCKETS, _PIECES_PER_TASK * get_shuffle_partitions(spark)
    )
    hot_buckets = [
        (bucket_id, math.ceil(size / target_size))
        for bucket_id, size in bucket_sizes.items()
        if size > target_size
    ]
    return create_local_table(spark, hot_buckets, "_bucket long, _salts int")


def sparse_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: JoinType = "inner"
) -> DataFrame:
    """Join ``rows`` by id to a ``lookup`` that matches few of them, shuffling only likely matches.

    The lookup's ids are hashed into a bitmap that fits the broadcast limit. A row whose bit is
    unset cannot have a match, so it skips the shuffle.
    """
    lookup = materialize(lookup)
    n_words = max(1, get_broadcast_limit(rows.sparkSession) // _BYTES_PER_DIGEST)
    key_hash = F.xxhash64(
        F.col(quoted(key)).try_cast(rows.select(quoted(key)).schema[0].dataType)
    )
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(n_words))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    with_bitmap = rows.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    joined = (
        with_bitmap.where(might_match)
        .drop("_word", "_bits")
        .join(lookup.hint("merge"), key, how)
    )
    if how in ("inner", "left_semi"):
        return joined
    unmatched = with_bitmap.where(~might_match).drop("_word", "_bits")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def prefilter_by_keys(
    df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to rows whose ``keys`` occur in ``batch_df``, allowing false positives.

    All rows with the same key are kept or dropped together. If the batch's key hashes fit the
    limit, they are broadcast to avoid shuffling ``df``; otherwise it is joined to the distinct keys.
    """
    if _BYTES_PER_DIGEST * batch_df.count() > get_broadcast_limit(df.sparkSession):
        distinct_keys = batch_df.select(*map(quoted, keys)).distinct()
        return salted_join(df, distinct_keys, keys, "left_semi").select(
            *map(quoted, df.columns)
        )
    key_hash = F.xxhash64(*map(quoted, keys))
    batch_hashes = F.broadcast(batch_df.select(key_hash.alias("_digest")))
    return df.join(batch_hashes, key_hash == F.col("_digest"), "left_semi")


def add_row_numbers(
    df: DataFrame, group_column: str, order: Sequence[str], name: str
) -> DataFrame:
    """Add 1-based row numbers, in the given order, within a few potentially very large groups.

    A plain window would sort an entire group in one task. Instead, the rows are range-partitioned,
    numbered within each partition, and offset by the group's row count in preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(group_column, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    running_total = F.sum("count").over(
        Window.partitionBy(group_column).orderBy("_range")
    )
    offsets = (
        partitioned.groupBy(group_column, "_range")
        .count()
        .select(
            group_column, "_range", (running_total - F.col("count")).alias("_offset")
        )
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(group_column, "_range").orderBy(*order)
    )
    numbered = partitioned.join(offsets, [group_column, "_range"]).withColumn(
        name, F.col("_offset") + local_row_number
    )
    return numbered.select(*df.columns, name)
