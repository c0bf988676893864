"""Packing documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

Planning needs only a histogram of piece lengths, which has at most ``window`` entries regardless
of corpus size. A subset-sum over those lengths finds the multiset that best fills a window, and
this *pattern* is repeated as often as the counts allow. Spark then assigns row numbers to the
pieces of each length, and each piece's position is computed from its row number.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulesift.llm.tokens import ID_BYTES, tokenize_into_pieces
from rulesift.operators.skew import add_row_numbers
from rulesift.sources.scratch import materialize_as_parquet
from rulesift.sources.tables import create_local_table

_PLACEMENT_SCHEMA = (
    "length long, first long, last long, per_window long, origin long, stride long"
)


def solve_subset_sum(counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the multiset of lengths from ``counts`` with the largest sum within ``capacity``.

    Bit ``s`` of ``reachable`` is set if the sum ``s`` is achievable. Copies of a length are added
    in batches of doubling size, longest first, so short pieces are saved for later windows.
    """
    reachable, capacity_mask = 1, (2 << capacity) - 1
    history = []
    for length in sorted(
        (length for length in counts if length <= capacity), reverse=True
    ):
        remaining = min(counts[length], capacity // length)
        batch_size = 1
        while remaining and not reachable >> capacity:
            batch_size = min(batch_size, remaining)
            history.append((length, batch_size, reachable))
            reachable |= (reachable << length * batch_size) & capacity_mask
            remaining = remaining - batch_size
            batch_size = 2 * batch_size
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, batch_size, reachable_before in reversed(history):
        if not reachable_before >> total & 1:
            selected[length] += batch_size
            total -= length * batch_size
    return selected


def plan_patterns(
    counts: Mapping[int, int], window: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield packing patterns that cover ``counts``, each with the number of windows that use it.

    Every pattern starts from the longest remaining piece, which is the hardest to place.
    """
    remaining = {length: n for length, n in sorted(counts.items()) if n}
    while remaining:
        longest = next(reversed(remaining))
        pattern = solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, window - longest
        )
        pattern[longest] += 1
        n_windows = min(remaining[length] // n for length, n in pattern.items())
        for length, n in pattern.items():
            remaining[length] -= n * n_windows
            if not remaining[length]:
                del remaining[length]
        yield pattern, n_windows


def _pattern_length(pattern: Counter[int]) -> int:
    return sum(length * n for length, n in pattern.items())


def _plan_placements(
    counts: Mapping[int, int], window: int, close_gaps: bool
) -> Iterator[tuple[int, ...]]:
    """Yield rows mapping each length's row-number ranges to offsets in the concatenated windows."""
    placed_counts, origin = Counter(), 0
    for pattern, n_windows in sorted(
        plan_patterns(counts, window), key=lambda p: -_pattern_length(p[0])
    ):
        stride = _pattern_length(pattern) if close_gaps else window
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            first = placed_counts[length] + 1
            placed_counts[length] += n * n_windows
            yield length, first, placed_counts[length], n, origin + offset, stride
            offset += n * length
        origin += n_windows * stride


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    close_gaps: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id, start, length, doc_tokens, sequence_id, offset, ids`` per packed piece.

    Documents are split into full windows and a remainder, and the remainders are packed unsplit.
    With ``close_gaps``, underfilled windows are then compacted, at the cost of one extra split
    each, so that only the last sequence is short. Sequence ids are consecutive from 0.

    A null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates
    and rows with null ids. Equal-length pieces are ordered by hash, so the result is deterministic.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, end_id, window, id_col, text_col
    ).withColumns(
        {
            "piece": F.monotonically_increasing_id(),
            "lot": F.xxhash64("doc_id", "start", "ids"),
        }
    )
    pieces = materialize_as_parquet(pieces, "token-pieces")
    counts = dict(pieces.groupBy("length").count().collect())
    placements = create_local_table(
        docs.sparkSession,
        _plan_placements(counts, window, close_gaps),
        _PLACEMENT_SCHEMA,
    )

    numbered = add_row_numbers(
        pieces.select("piece", "length", "lot"), "length", ["lot", "piece"], "n"
    )
    with_placement = numbered.join(F.broadcast(placements), "length").where(
        "n BETWEEN first AND last"
    )
    position_expr = "origin + (n - first) DIV per_window * stride + (n - first) % per_window * length"
    with_position = pieces.join(
        with_placement.selectExpr("piece", f"{position_expr} AS place"), "piece"
    )

    sequence_id_expr = (
        f"explode(sequence(place DIV {window}, (place + length - 1) DIV {window}))"
    )
    segments = with_position.selectExpr(
        "*", f"{sequence_id_expr} AS sequence_id"
    ).withColumns(
        {
            "begin": F.expr(f"greatest(0, sequence_id * {window} - place)"),
            "end": F.expr(f"least(length, (sequence_id + 1) * {window} - place)"),
        }
    )
    return segments.selectExpr(
        "doc_id",
        "start + begin AS start",
        "`end` - begin AS length",
        "doc_tokens",
        "sequence_id",
        f"(place + begin) % {window} AS offset",
        f"substring(ids, int({ID_BYTES} * begin + 1), int({ID_BYTES} * (`end` - begin))) AS ids",
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Build ``sequence_id, n_tokens, doc_ids, offsets, ids`` from :func:`pack_documents` output.

    ``ids`` is padded to ``window``, unless ``n_tokens`` is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    concat_ids_expr = "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids))"
    n_bytes_expr = f"int({ID_BYTES} * if(bit_count(n_tokens) = 1, n_tokens, {window}))"
    pad_hex = pad_id.to_bytes(ID_BYTES, "little").hex()
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
        f"rpad({concat_ids_expr}, {n_bytes_expr}, X'{pad_hex}') AS ids",
    )
