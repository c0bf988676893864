"""Incremental exact deduplication, with the history indexed by a sharded minimal perfect hash.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as
empty. The canonical document of a group has the longest original text, then the lowest id (nulls
last). Remaining ties keep a single row, preferring a historical one. Only digests are indexed and
looked up.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulesift.llm.corpus import (
    ASCII_WHITESPACE,
    id_column,
    repeat_rows,
    row_key,
    text_column,
)
from rulesift.llm.perfect_hash import PerfectHash
from rulesift.llm.words import to_binary_array, to_utf8_bytes
from rulesift.operators.skew import lookup_join, get_shuffle_partitions
from rulesift.shipping import ship_package
from rulesift.sources.scratch import new_scratch_path, materialize_as_parquet

# Target number of digests per shard, and the maximum rows a task looks up in a shard at a time.
ROWS_PER_TASK = 1 << 17

# Values stored with the digest in each slot. The id and tag identify the canonical row.
_GROUP_COLUMNS = ("keep_id", "keep_tag", "keep_chars", "group_size")
_GROUP_SCHEMA = ", ".join(f"{name} long" for name in _GROUP_COLUMNS)
_SHARD_SCHEMA = (
    "shard int, n_shards int, layer_sizes array<long>, bits binary, digests binary, "
    + ", ".join(f"{name} array<long>" for name in _GROUP_COLUMNS)
)
_FINGERPRINT_COLUMNS = ("doc_id", "row_key", "tag", "n_chars", "digest")
_LOOKUP_SCHEMA = (
    f"doc_id long, row_key long, tag long, n_chars long, digest binary, {_GROUP_SCHEMA}"
)


def _remove_whitespace(text: Column) -> Column:
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), ASCII_WHITESPACE, text)


def fingerprint(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Materialize one row per document with its SHA-256 ``digest`` and a unique ``tag``."""
    text = text_column(text_col)
    fingerprints = docs.select(
        id_column(id_col).alias("doc_id"),
        row_key(id_col, text_col).alias("row_key"),
        F.monotonically_increasing_id().bitwiseXOR(uuid.uuid4().int >> 65).alias("tag"),
        F.length(text).cast("long").alias("n_chars"),
        F.unhex(F.sha2(_remove_whitespace(text), 256)).alias("digest"),
    )
    return materialize_as_parquet(fingerprints, "fingerprints")


def _digests_to_keys(digests: pa.ChunkedArray) -> np.ndarray:
    """Convert single or concatenated digests to rows of four 64-bit integers."""
    return np.frombuffer(
        to_utf8_bytes(digests.combine_chunks())[0].tobytes(), "<u8"
    ).reshape(-1, 4)


def _build_shard(groups: pa.Table) -> pa.Table:
    keys = _digests_to_keys(groups["digest"])
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    return pa.table(
        {
            "shard": groups["shard"][:1],
            "n_shards": groups["n_shards"][:1],
            "layer_sizes": [perfect_hash.layer_sizes],
            "bits": [perfect_hash.bits],
            "digests": [keys[slot_order].tobytes()],
        }
        | {
            name: pa.ListArray.from_arrays(
                [0, len(keys)], groups[name].combine_chunks().take(slot_order)
            )
            for name in _GROUP_COLUMNS
        }
    )


def _probe_shard(rows: pa.Table, shard: pa.Table) -> pa.Table:
    columns = {name: rows[name] for name in _FINGERPRINT_COLUMNS}
    if shard.num_rows == 0:
        return pa.table(
            columns
            | {name: pa.nulls(rows.num_rows, pa.int64()) for name in _GROUP_COLUMNS}
        )
    keys = _digests_to_keys(rows["digest"])
    slots = PerfectHash(
        shard["layer_sizes"][0].as_py(), shard["bits"][0].as_py()
    ).slots(keys)
    # Unindexed keys hash to arbitrary slots, so compare all 32 bytes to confirm membership.
    is_member = (slots >= 0) & (_digests_to_keys(shard["digests"])[slots] == keys).all(
        axis=1
    )
    hits = pa.array(slots, mask=~is_member)
    return pa.table(
        columns | {name: shard[name][0].values.take(hits) for name in _GROUP_COLUMNS}
    )


def _unpack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shards in batches:
        data, _ = to_utf8_bytes(shards["digests"])
        digests = to_binary_array(data, np.arange(0, len(data) + 1, 32))
        slots = {name: shards[name].flatten() for name in _GROUP_COLUMNS}
        yield pa.record_batch({"digest": digests} | slots)


def _to_candidates(fingerprints: DataFrame) -> DataFrame:
    return fingerprints.selectExpr(
        "digest",
        "doc_id AS keep_id",
        "tag AS keep_tag",
        "n_chars AS keep_chars",
        "1L AS group_size",
        "true AS is_new",
    )


def _select_canonical_docs(candidates: DataFrame) -> DataFrame:
    """Return the canonical document and group size per digest, using map-side aggregation."""
    precedence = (
        "struct(-keep_chars AS brevity, keep_id IS NULL, keep_id, is_new, keep_tag)"
    )
    groups = candidates.groupBy("digest").agg(
        F.expr(f"min({precedence})").alias("best"),
        F.sum("group_size").alias("group_size"),
    )
    return groups.selectExpr(
        "digest",
        "best.keep_id",
        "best.keep_tag",
        "-best.brevity AS keep_chars",
        "group_size",
    )


def _with_shard(df: DataFrame, n_shards: int) -> DataFrame:
    return df.withColumn(
        "shard", F.pmod(F.xxhash64("digest"), F.lit(n_shards)).cast("int")
    )


@dataclass(frozen=True)
class DigestIndex:
    """Index from each digest seen so far to its canonical document, stored as one row per shard."""

    shards: DataFrame
    n_shards: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> DigestIndex:
        ship_package(spark)
        shards = spark.read.schema(_SHARD_SCHEMA).parquet(path)
        return cls(shards, shards.agg(F.max("n_shards")).first()[0] or 1)

    @classmethod
    def build(cls, fingerprints: DataFrame, path: str | None = None) -> DigestIndex:
        """Index the output of :func:`fingerprint` at a new ``path`` or in shared scratch space."""
        return cls._write(
            _select_canonical_docs(_to_candidates(fingerprints)),
            fingerprints.count(),
            path,
        )

    @classmethod
    def _write(
        cls, groups: DataFrame, max_groups: int, path: str | None
    ) -> DigestIndex:
        spark = groups.sparkSession
        ship_package(spark)
        n_shards = max(
            get_shuffle_partitions(spark), math.ceil(max_groups / ROWS_PER_TASK)
        )
        sharded_groups = _with_shard(groups, n_shards).withColumn(
            "n_shards", F.lit(n_shards)
        )
        shards = sharded_groups.repartition(n_shards, "shard").groupBy("shard")
        path = path or new_scratch_path(spark, "digest-index")
        shards.applyInArrow(_build_shard, _SHARD_SCHEMA).write.parquet(path)
        return cls(spark.read.schema(_SHARD_SCHEMA).parquet(path), n_shards)

    def lookup(self, fingerprints: DataFrame) -> DataFrame:
        """Add the indexed ``keep_id`` and ``group_size`` to ``fingerprints``, null if unmatched.

        To handle skew, rows of a hot shard are salted (the ``lane`` column) and the shard is
        replicated per salt, so a heavily duplicated text is spread over as many tasks as needed.
        """
        rows = _with_shard(fingerprints.select(*_FINGERPRINT_COLUMNS), self.n_shards)
        row_counts = dict(rows.groupBy("shard").count().collect())
        rows_per_salt = min(
            ROWS_PER_TASK, 2 * sum(row_counts.values()) // self.n_shards + 1
        )
        salt_counts = [
            math.ceil(row_counts.get(shard, 0) / rows_per_salt)
            for shard in range(self.n_shards)
        ]
        n_salts = F.get(
            F.from_json(F.lit(json.dumps(salt_counts)), "array<long>"), F.col("shard")
        )
        salted_rows = rows.withColumn("lane", F.pmod(F.xxhash64("tag"), n_salts))
        all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
        replicas = self.shards.where(n_salts > 0).withColumn("lane", all_salts)
        cogrouped = salted_rows.groupBy("shard", "lane").cogroup(
            replicas.groupBy("shard", "lane")
        )
        return cogrouped.applyInArrow(_probe_shard, _LOOKUP_SCHEMA)

    def groups(self) -> DataFrame:
        """Return one row per slot: ``digest, keep_id, keep_tag, keep_chars, group_size``."""
        slots = self.shards.select("digests", *_GROUP_COLUMNS)
        return slots.mapInArrow(_unpack_shards, f"digest binary, {_GROUP_SCHEMA}")

    def extend(self, fingerprints: DataFrame, path: str | None = None) -> DigestIndex:
        """Return a new index with ``fingerprints`` merged in.

        Rows that match an indexed digest only update that group's size and canonical document.
        Unmatched rows are grouped by digest, and each group gets a new slot.
        """
        lookups = materialize_as_parquet(self.lookup(fingerprints), "looked-up")
        existing = self.groups().withColumn("is_new", F.lit(False))
        updated = _select_canonical_docs(
            existing.unionByName(
                _to_candidates(lookups.where("group_size IS NOT NULL"))
            )
        )
        inserted = _select_canonical_docs(
            _to_candidates(lookups.where("group_size IS NULL"))
        )
        n_existing = self.shards.agg(F.sum(F.size("group_size"))).first()[0] or 0
        return self._write(
            updated.unionByName(inserted), n_existing + lookups.count(), path
        )

    def verdicts(self, fingerprints: DataFrame) -> DataFrame:
        """Return ``doc_id, keep_id, group_size, kept, text_sha256, row_key`` for indexed rows."""
        return self.lookup(fingerprints).selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "tag = keep_tag AS kept",
            "lower(hex(digest)) AS text_sha256",
            "row_key",
        )


def confirm_copies(
    docs: DataFrame, verdicts: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Raise ``ValueError`` if texts in a duplicate group differ after removing whitespace.

    Comparing each group's min and max text lets duplicates be aggregated map-side.
    """
    duplicate_keys = verdicts.where("group_size > 1").select(
        "doc_id", "row_key", "text_sha256"
    )
    texts = docs.select(
        id_column(id_col).alias("doc_id"),
        row_key(id_col, text_col).alias("row_key"),
        text_column(text_col).alias("text"),
    )
    duplicates = lookup_join(
        texts.fillna(0), duplicate_keys.fillna(0).distinct(), ["doc_id", "row_key"]
    )
    groups = duplicates.withColumn("text", _remove_whitespace(F.col("text"))).groupBy(
        "text_sha256"
    )
    if (
        collision := groups.agg((F.min("text") != F.max("text")).alias("mixed"))
        .where("mixed")
        .first()
    ):
        raise ValueError(
            f"different texts are filed under the digest {collision.text_sha256}"
        )


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return a keep/drop decision for every row of ``docs``; empty input gives empty output.

    The lower half of the ids is indexed as the history, and the rest is added incrementally. The
    result does not depend on the split point. Duplicates are verified against the canonical text.
    """
    fingerprints = fingerprint(docs, id_col, text_col)
    median_id = fingerprints.agg(F.percentile_approx("doc_id", 0.5, 100)).first()[0]
    is_historical = F.coalesce(F.col("doc_id") <= F.lit(median_id), F.lit(False))
    index = DigestIndex.build(fingerprints.where(is_historical)).extend(
        fingerprints.where(~is_historical)
    )
    decisions = materialize_as_parquet(index.verdicts(fingerprints), "verdicts")
    confirm_copies(docs, decisions, id_col, text_col)
    return decisions


def drop_exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deduplicate ``docs`` to one row per distinct text, preserving the columns."""
    decisions = exact_copies(docs, id_col, text_col)
    return repeat_rows(
        docs, id_col, row_key(id_col, text_col), decisions, F.count_if("kept")
    )
