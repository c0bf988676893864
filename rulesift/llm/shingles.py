"""Per-document sets of word n-grams (shingles), ordered by ascending document frequency.

Shingles are identified by a 64-bit hash and counted in one request/response round trip. Documents
are partitioned into bounded-size blocks. Each block sends its compressed local counts to the
buckets that own the hashes. Each bucket sums the counts and responds with one byte per hash. A
shingle in every document thus costs one entry per block, and shingles are never exploded into rows.

Buckets use 32-bit keys, so collisions can overcount but never undercount. The join stays exact, as
it only requires a consistent global order and that no shared shingle is treated as unique.
"""

from __future__ import annotations

import hashlib
import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rulesift.llm import words
from rulesift.llm.corpus import slice_batch
from rulesift.operators.skew import get_shuffle_partitions
from rulesift.shipping import ship_package

BLOCK_BYTES = 4 << 20
_BLOCKS_PER_BUCKET = 2
_BYTES_PER_ROW = 64

_SHINGLE_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "row_key": pa.int64(),
        "n_rows": pa.int64(),
        "n_shingles": pa.int64(),
        "set_digest": pa.binary(),
        "shared": pa.list_(pa.int64()),
    }
)


def _build_shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, as a ragged array."""
    sets, sizes = [], []
    for batch_slice in slice_batch(texts):
        tokens, offsets = words.split_words(pc.ascii_lower(texts[batch_slice]))
        hashes, offsets = words.hash_ngrams(words.hash_strings(tokens), offsets, n)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        sets.append(hashes[is_first[:-1]])
        sizes.append(np.diff(words.lengths_to_offsets(is_first[:-1])[offsets]))
    return np.concatenate(sets), words.lengths_to_offsets(np.concatenate(sizes))


def _compute_bucket_keys(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Encode each shingle's bucket in the high 32 bits and its in-bucket key in the low 32 bits."""
    return ((shingles >> 32) * n_buckets) >> 32 << 32 | shingles & 0xFFFFFFFF


def _pack(values: np.ndarray) -> bytes:
    """Compress 32-bit values, splitting them into byte planes so small values compress well."""
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.stack(planes, axis=1).view("<u4").ravel()


def _build_frequency_requests(block: pa.Table, n: int, n_buckets: int) -> pa.Table:
    """Build one request per bucket with the block's delta-encoded keys and document counts."""
    shingles, _ = _build_shingle_sets(block["text"].combine_chunks(), n)
    bucket_keys, counts = np.unique(
        _compute_bucket_keys(shingles, n_buckets), return_counts=True
    )
    bucket_ids = (bucket_keys >> 32).astype(np.int32)
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    deltas = np.diff(bucket_keys, prepend=bucket_keys[:1])
    deltas[starts] = bucket_keys[starts]
    bucket_slices = [slice(*pair) for pair in pairwise([*starts, len(bucket_keys)])]
    return pa.table(
        {
            "asker": pa.repeat(block["block"][0], len(bucket_slices)),
            "bucket": bucket_ids[starts],
            "gaps": pa.array([_pack(deltas[s]) for s in bucket_slices], pa.binary()),
            "counts": pa.array([_pack(counts[s]) for s in bucket_slices], pa.binary()),
        }
    )


def _build_frequency_responses(messages: pa.Table) -> pa.Table:
    """Return each requested key's log-scaled document frequency, where 0 means a count of 1."""
    keys = [
        np.cumsum(_unpack(deltas), dtype=np.uint32)
        for deltas in messages["gaps"].to_pylist()
    ]
    counts = np.concatenate(
        [_unpack(packed) for packed in messages["counts"].to_pylist()]
    )
    _, key_idx = np.unique(np.concatenate(keys), return_inverse=True)
    log_freqs = np.minimum(np.ceil(8 * np.log2(np.bincount(key_idx, counts))), 255)
    offsets = words.lengths_to_offsets(
        np.array([len(message_keys) for message_keys in keys])
    )
    responses = words.to_binary_array(log_freqs.astype(np.uint8)[key_idx], offsets)
    return pa.table(
        {"asker": messages["asker"], "bucket": messages["bucket"], "grades": responses}
    )


def _order_shingles_by_frequency(
    block: pa.Table, responses: pa.Table, n: int, n_buckets: int, threshold: Fraction
) -> pa.Table:
    shingles, offsets = _build_shingle_sets(block["text"].combine_chunks(), n)
    _, key_idx = np.unique(
        _compute_bucket_keys(shingles, n_buckets), return_inverse=True
    )
    log_freqs = words.to_utf8_bytes(
        responses.sort_by("bucket")["grades"].combine_chunks()
    )[0][key_idx]
    sizes = np.diff(offsets)
    n_shared = np.diff(words.lengths_to_offsets(log_freqs > 0)[offsets])
    is_candidate = (sizes > 0) & (
        threshold.denominator * n_shared >= threshold.numerator * sizes
    )

    digests = [None] * len(sizes)
    shared = [None] * len(sizes)
    for row in np.flatnonzero(is_candidate):
        doc_slice = slice(offsets[row], offsets[row + 1])
        rarest_first = shingles[doc_slice][
            np.argsort(log_freqs[doc_slice], kind="stable")
        ]
        digests[row] = hashlib.blake2b(shingles[doc_slice], digest_size=16).digest()
        shared[row] = rarest_first[-n_shared[row] :].view(np.int64)
    passthrough_cols = block.select(["doc_id", "row_key", "n_rows"]).columns
    return pa.table(
        [*passthrough_cols, sizes, digests, shared], schema=_SHINGLE_SETS_SCHEMA
    )


def _deduplicate_rows(texts: DataFrame) -> tuple[DataFrame, int]:
    """Deduplicate to avoid skew, returning the rows with ``n_rows`` counts and their total bytes."""
    key_stats = texts.groupBy("row_key").agg(
        F.count("*").alias("n_rows"), F.max(F.octet_length("text")).alias("n_bytes")
    )
    agg_exprs = F.sum(F.col("n_bytes") + _BYTES_PER_ROW), F.max("n_rows") > 1
    n_bytes, has_duplicates = key_stats.agg(*agg_exprs).first()
    if has_duplicates:
        return texts.groupBy(*texts.columns).agg(F.count("*").alias("n_rows")), n_bytes
    return texts.selectExpr("*", "1L AS n_rows"), n_bytes or 0


def build_frequency_ordered_sets(
    texts: DataFrame, n: int, threshold: Fraction
) -> DataFrame:
    """Map ``doc_id, row_key, text`` rows to ``doc_id, row_key, n_shingles, set_digest, shared``.

    Shingles unique to a document sort first and cannot match, so ``shared`` omits them. Both
    ``shared`` and ``set_digest`` are null if the fraction of shared shingles is too small to reach
    a similarity of ``threshold`` with any other document.
    """
    spark = texts.sparkSession
    ship_package(spark)
    texts, n_bytes = _deduplicate_rows(texts)
    n_blocks = max(get_shuffle_partitions(spark), math.ceil(n_bytes / BLOCK_BYTES))
    n_buckets = math.ceil(n_blocks / _BLOCKS_PER_BUCKET)

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_frequency_requests(block, n, n_buckets)

    def order_shingles(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _order_shingles_by_frequency(block, responses, n, n_buckets, threshold)

    blocks = (
        texts.withColumn("block", F.pmod("row_key", F.lit(n_blocks)))
        .repartition(n_blocks, "block")
        .groupBy("block")
    )
    responses = (
        blocks.applyInArrow(
            build_requests, "asker long, bucket int, gaps binary, counts binary"
        )
        .groupBy("bucket")
        .applyInArrow(
            _build_frequency_responses, "asker long, bucket int, grades binary"
        )
    )
    cogrouped = blocks.cogroup(
        responses.repartition(n_blocks, "asker").groupBy("asker")
    )
    sets = cogrouped.applyInArrow(
        order_shingles, from_arrow_schema(_SHINGLE_SETS_SCHEMA)
    )
    # Restore duplicate rows in batches of 1,000 to keep the generated arrays small.
    batches = sets.withColumn(
        "done", F.expr("explode(sequence(0L, n_rows - 1, 1000L))")
    )
    row_numbers = F.expr("explode(sequence(done + 1, least(done + 1000, n_rows)))")
    return batches.withColumn("done", row_numbers).drop("done", "n_rows")
