"""Group a table by thousands of grouping sets (*sides*) without shuffling each row once per set.

A value is *common* if its column has low cardinality or it is too frequent to fit in a block, and
*rare* otherwise. A group with a rare value falls within one *block* once the rows are partitioned
by that column (the *pivot*), so a row is shuffled once per pivot regardless of the number of sides.
Groups of common values are few but may be huge, so their rows are not shuffled: each *run* (a local
batch of rows) emits partial aggregates, which a grouped aggregation merges. Every group is handled
by exactly one of these two paths.

Cells are identified by their 64-bit hash; two values collide with a probability of 1 in 2^64.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rulesift.functions.text import quoted, text_sql
from rulesift.shipping import ship_package
from rulesift.sources.scratch import materialize_as_parquet
from rulesift.sources.tables import create_local_table

type Side = tuple[str, ...]
type Sides = Mapping[Side, Sequence[str]]
# A work function yields columns by name. Scalars are repeated per row; omitted columns are null.
type Work = Callable[[Block], Iterable[Mapping[str, object]]]

ROWS_PER_BLOCK = 1 << 17

# Above this many observations, processing runs and blocks is cheaper than one row per observation.
BULK_OBSERVATIONS = 5_000_000

# A column has low cardinality if a block has at least this many rows per distinct value.
_ROWS_PER_VALUE = 64
_MOST_LISTED = 1 << 16
_MIN_BLOCKS = 4
_BLOCKS_PER_TASK = 4
_ROWS_PER_BATCH = 1 << 16
_SINGLE_ROWS_PER_BATCH = 1 << 10
_PIECES_SCHEMA = "task int, block long, n_bytes long, piece binary"


@dataclass(frozen=True)
class ColumnEncoding:
    """A column's encoding: indices into the ``listed`` hash dictionary, or raw hashes without one.

    ``common`` holds the hashes of the common values, and ``n_rare`` counts the remaining rows.
    """

    n_values: int
    n_rare: int
    listed: np.ndarray | None
    common: np.ndarray

    @property
    def dtype(self) -> np.dtype:
        return (
            np.dtype(np.int64)
            if self.listed is None
            else np.min_scalar_type(self.n_values)
        )

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        if self.listed is None:
            return hashes
        return np.searchsorted(self.listed, hashes).astype(self.dtype)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return codes if self.listed is None else self.listed[codes]


def _factorize(
    keys: np.ndarray, n_keys: float = math.inf
) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense code for each key, and the distinct keys. Small key ranges skip hashing."""
    if n_keys > 4 * len(keys):
        encoded = pa.array(keys).dictionary_encode()
        return encoded.indices.to_numpy().astype(np.intp), encoded.dictionary.to_numpy()
    seen = np.zeros(n_keys, dtype=bool)
    code_by_key = np.empty(n_keys, dtype=np.intp)
    seen[keys] = True
    distinct = np.flatnonzero(seen)
    code_by_key[distinct] = np.arange(len(distinct))
    return code_by_key.take(keys), distinct


@dataclass
class Groups:
    """A grouping of a block's rows: ordered row indices in ``members`` and their group ``ids``.

    ``parents`` maps each of the ``count`` groups to the group it was split from. ``n_alone`` counts
    the rows dropped as singleton groups.
    """

    members: np.ndarray
    ids: np.ndarray
    parents: np.ndarray
    n_alone: int = 0

    @property
    def count(self) -> int:
        return len(self.parents)

    @cached_property
    def leaders(self) -> np.ndarray:
        """The index of one representative row per group."""
        representatives = np.zeros(self.count, dtype=np.intp)
        representatives[self.ids] = self.members
        return representatives

    def own(self, column: np.ndarray) -> np.ndarray:
        """Return the values of a block column for the member rows."""
        return column if len(column) == len(self.members) else column.take(self.members)

    def sizes(self, weights: np.ndarray | None = None) -> np.ndarray:
        member_weights = None if weights is None else self.own(weights)
        return np.bincount(self.ids, member_weights, self.count).astype(np.int64)

    def where(self, mask: np.ndarray) -> Groups:
        indices = np.flatnonzero(self.own(mask))
        return Groups(
            self.members[indices], self.ids[indices], self.parents, self.n_alone
        )

    def split(self, codes: np.ndarray, n_codes: int) -> Groups:
        ids, keys = _factorize(
            self.ids * n_codes + self.own(codes), self.count * n_codes
        )
        return Groups(self.members, ids, keys // n_codes, self.n_alone)

    def in_company(self) -> Groups:
        multi_row = self.sizes() > 1
        indices = np.flatnonzero(multi_row[self.ids])
        ids = (np.cumsum(multi_row) - 1)[self.ids[indices]]
        n_dropped = len(self.ids) - len(indices)
        return Groups(
            self.members[indices],
            ids,
            self.parents[multi_row],
            self.n_alone + n_dropped,
        )


class Block:
    """Encoded rows in one task: a partition of rare ``pivot`` values, or a run if no pivot."""

    def __init__(
        self,
        cells: dict[str, np.ndarray],
        encodings: Mapping[str, ColumnEncoding],
        pivot: str | None = None,
    ) -> None:
        self.cells = cells
        self.codings = encodings
        self.pivot = pivot
        self.n_rows = len(next(iter(cells.values())))
        root_ids = np.zeros(self.n_rows, dtype=np.intp)
        self._starts = {(): Groups(np.arange(self.n_rows), root_ids, root_ids[:1])}
        self._dense: dict[str, tuple[np.ndarray, int]] = {}
        self._common: dict[str, np.ndarray] = {}

    def where(self, mask: np.ndarray) -> Block:
        cells = {name: column[mask] for name, column in self.cells.items()}
        return Block(cells, self.codings, self.pivot)

    def dense(self, name: str) -> tuple[np.ndarray, int]:
        """Return a column's dense codes and its cardinality within this block."""
        if name not in self._dense:
            encoding = self.codings[name]
            n_codes = math.inf if encoding.listed is None else encoding.n_values
            ids, values = _factorize(self.cells[name], n_codes)
            self._dense[name] = ids.astype(np.min_scalar_type(len(values))), len(values)
        return self._dense[name]

    def is_common(self, name: str) -> np.ndarray:
        if name not in self._common:
            encoding = self.codings[name]
            if encoding.listed is None:
                self._common[name] = np.isin(self.cells[name], encoding.common)
            else:
                common_mask = np.zeros(encoding.n_values, dtype=bool)
                common_mask[encoding.encode(encoding.common)] = True
                self._common[name] = common_mask.take(self.cells[name])
        return self._common[name]

    def groups(self, side: Side, drop_alone: bool = False) -> Groups:
        """Return the groups of ``side`` whose first rare value is in the pivot column.

        Without the pivot, return the groups of common values. Sides with a shared prefix reuse its
        cached grouping if they are requested in order and with the same options.
        """
        if side not in self._starts:
            parent = self.groups(side[:-1], drop_alone)
            name = side[-1]
            has_pivot = self.pivot in side
            if not has_pivot and self.codings[name].n_rare:
                parent = parent.where(self.is_common(name))
            groups = parent.split(*self.dense(name))
            self._starts = {
                side[:size]: self._starts[side[:size]] for size in range(len(side))
            }
            self._starts[side] = (
                groups.in_company() if has_pivot and drop_alone else groups
            )
        return self._starts[side]

    def planes(self, names: Sequence[str], rows: np.ndarray) -> np.ndarray:
        """Split the named columns into byte planes, shaped ``(bytes per row, len(rows))``."""
        offsets = list(
            accumulate((self.cells[name].itemsize for name in names), initial=0)
        )
        planes = np.empty((offsets[-1], len(rows)), dtype=np.uint8)
        for name, (start, end) in zip(names, pairwise(offsets), strict=True):
            planes[start:end] = self.cells[name].take(rows)[:, None].view(np.uint8).T
        return planes

    def keys(self, names: Sequence[str], rows: np.ndarray) -> pa.Array:
        """Return a binary composite key for each of ``rows``, consistent across blocks."""
        matrix = self.planes(names, rows).T
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * matrix.shape[1]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())]
        return pa.Array.from_buffers(pa.binary(), len(rows), buffers)


def to_list_array(
    columns: Sequence[np.ndarray], unknown: Sequence[bool] | None = None
) -> pa.Array:
    """Combine ``columns`` into one list per row, with nulls for those flagged in ``unknown``."""
    matrix = np.stack(columns, axis=1, dtype=np.int64)
    mask = None if unknown is None else np.tile(unknown, len(matrix))
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * len(columns)
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), mask=mask))


@dataclass(frozen=True)
class EncodedTable:
    """A table's ``rows``, together with its materialized ``runs`` and column encodings.

    ``runs`` has one row per run, with a compressed blob for each column in ``names``.
    """

    rows: DataFrame
    runs: DataFrame
    names: list[str]
    codings: Broadcast[dict[str, ColumnEncoding]]
    rows_per_block: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        names: Sequence[str],
        rows_per_block: int | None = None,
        carry: Sequence[str] = (),
    ) -> EncodedTable:
        """Scan ``names`` and the integer ``carry`` columns once, and count the values in ``names``.

        Only small dictionaries and values too frequent for a block are collected to the driver.
        """
        ship_package(rows.sparkSession)
        block_size = rows_per_block or ROWS_PER_BLOCK
        runs_df = materialize_as_parquet(
            _compress_runs(rows, names, carry, block_size), "runs"
        )
        counts_df = materialize_as_parquet(_value_counts(runs_df, len(names)), "values")
        totals = counts_df.groupBy("place").agg(F.count("*"), F.sum("n")).collect()
        n_values = {col_idx: count for col_idx, count, _ in totals}
        n_rows = max((total for *_, total in totals), default=0)
        dict_cols = [
            col_idx for col_idx, count in n_values.items() if count < _MOST_LISTED
        ]
        collected = counts_df.where(
            F.col("place").isin(dict_cols) | (F.col("n") > block_size)
        ).toArrow()
        col_indices, hashes, counts = (
            col.to_numpy() for col in collected.sort_by("hash").columns
        )
        encodings = {}
        rows_per_run = min(block_size, n_rows / max(1, runs_df.count()))
        for col_idx, name in enumerate(names):
            count, mask = n_values.get(col_idx, 0), col_indices == col_idx
            is_common = (
                mask
                if count * _ROWS_PER_VALUE <= rows_per_run
                else mask & (counts > block_size)
            )
            dictionary = hashes[mask] if count < _MOST_LISTED else None
            n_rare = n_rows - int(counts[is_common].sum())
            encodings[name] = ColumnEncoding(
                count, n_rare, dictionary, hashes[is_common]
            )
        broadcast_encodings = rows.sparkSession.sparkContext.broadcast(encodings)
        return cls(rows, runs_df, [*names, *carry], broadcast_encodings, block_size)

    def side(self, names: Iterable[str]) -> Side:
        """Order ``names`` by descending cardinality so that sides share pivots."""
        encodings = self.codings.value
        return tuple(
            sorted(set(names), key=lambda name: (-encodings[name].n_values, name))
        )

    def map_runs(
        self, sides: Sides, func: Work, fields: str, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Apply ``func`` to each run and return its output with the DDL schema ``fields``.

        A run holds only part of each common group. ``sides`` maps each side to the additional
        columns it needs. The ``carry`` columns are passed through unencoded.
        """
        names = sorted(
            {name for side, extra in sides.items() for name in (*side, *extra)}
        )
        if not names:
            return create_local_table(self.rows.sparkSession, [], fields)
        encodings = self.codings
        schema = _ddl_to_arrow_schema(fields)

        def process_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for run in _decompress_runs(batches):
                cells = {}
                for name, (ids, values) in zip([*names, *carry], run, strict=True):
                    codes = (
                        values
                        if name in carry
                        else encodings.value[name].encode(values)
                    )
                    cells[name] = codes.take(ids)
                yield from _coalesce_batches(
                    func(Block(cells, encodings.value)), schema
                )

        required_cols = (f"c{self.names.index(name)}" for name in [*names, *carry])
        return self.runs.select("n_rows", *required_cols).mapInArrow(
            process_runs, fields
        )

    def map_blocks(
        self,
        sides: Sides,
        func: Work,
        fields: str,
        carry: Sequence[str] = (),
        trial: int = 0,
    ) -> DataFrame:
        """Like :meth:`map_runs`, but apply ``func`` to blocks, which hold complete groups.

        A nonzero ``trial`` limits the number of blocks built per pivot.
        """
        spark = self.rows.sparkSession
        encodings = self.codings
        schema = _ddl_to_arrow_schema(fields)
        required_cols = defaultdict(set)
        prefixes = defaultdict(set)
        for side, extra in sides.items():
            for position, name in enumerate(side):
                if can_contain_groups(encodings.value, name, side):
                    required_cols[name].update(side, extra, carry)
                    prefixes[name].add(side[:position])
        if not required_cols:
            return create_local_table(spark, [], fields)
        pivots = list(required_cols)
        block_cols = [sorted(names) for names in required_cols.values()]
        n_blocks = [
            max(
                _MIN_BLOCKS,
                math.ceil(encodings.value[pivot].n_rare / self.rows_per_block),
            )
            for pivot in pivots
        ]
        *offsets, total_blocks = accumulate(
            (min(n, trial or n) for n in n_blocks), initial=0
        )
        n_cores = spark.sparkContext.defaultParallelism
        n_tasks = max(min(total_blocks, 2 * n_cores), total_blocks // _BLOCKS_PER_TASK)

        def partition_run(run: Block) -> Iterator[dict]:
            for pivot_idx, pivot in enumerate(pivots):
                rows = _select_pivot_rows(run, pivot, prefixes[pivot])
                block_ids = (
                    run.cells[pivot][rows].astype(np.int64) % n_blocks[pivot_idx]
                )
                if trial:
                    rows = rows[block_ids < trial]
                    block_ids = block_ids[block_ids < trial]
                for chunk in _pieces(
                    run, block_cols[pivot_idx], rows, offsets[pivot_idx] + block_ids
                ):
                    yield chunk | {"task": chunk["block"] % n_tasks}

        def process_block(chunks: pa.Table) -> pa.Table:
            pivot_idx = (
                np.searchsorted(offsets, chunks["block"][0].as_py(), "right") - 1
            )
            cells = _unpack_columns(chunks, block_cols[pivot_idx], encodings.value)
            batches = _coalesce_batches(
                func(Block(cells, encodings.value, pivots[pivot_idx])), schema
            )
            return pa.Table.from_batches(list(batches), schema)

        pivot_sides = {
            (pivot,): list(required_cols[pivot].difference(carry)) for pivot in pivots
        }
        return (
            self.map_runs(pivot_sides, partition_run, _PIECES_SCHEMA, carry)
            .repartitionById(n_tasks, "task")
            .groupBy("task", "block")
            .applyInArrow(process_block, fields)
        )

    def random_blocks(self, n_blocks: int, n_sampled: int, seed: int) -> DataFrame:
        """Randomly partition the rows into ``n_blocks`` and materialize the first ``n_sampled``.

        Blocks use the run format plus a ``task`` column. The cost of processing them is independent
        of the table's row count. See :func:`block_cells`.
        """
        encodings = self.codings
        names = list(self.codings.value)
        fields = f"task int, {_build_run_ddl(len(names))}"
        schema = _ddl_to_arrow_schema(fields)

        def partition_run(run: Block) -> Iterator[dict]:
            block_ids = np.random.default_rng(seed).integers(n_blocks, size=run.n_rows)
            rows = np.flatnonzero(block_ids < n_sampled)
            for chunk in _pieces(run, names, rows, block_ids[rows]):
                yield chunk | {"task": chunk["block"]}

        def merge_chunks(chunks: pa.Table) -> pa.Table:
            cells = _unpack_columns(chunks, names, encodings.value)
            row = [chunks["task"][0].as_py(), len(cells[names[0]])]
            row += map(_compress_column, cells.values())
            return pa.table([[value] for value in row], schema=schema)

        chunks_df = self.map_runs(
            {(): names}, partition_run, _PIECES_SCHEMA
        ).repartitionById(n_sampled, "task")
        return materialize_as_parquet(
            chunks_df.groupBy("task").applyInArrow(merge_chunks, fields), "blocks"
        )


def block_cells(stored: pa.Table) -> pa.Table:
    """Decompress one stored block (``n_rows``, then selected columns) into integer codes."""
    (block,) = _decompress_runs(stored.to_batches())
    return pa.table([ids for ids, _ in block], stored.column_names[1:])


def can_contain_groups(
    encodings: Mapping[str, ColumnEncoding], pivot: str | None, side: Side
) -> bool:
    """Return whether the blocks of ``pivot`` (or runs, if None) can contain groups of ``side``."""
    if pivot is not None and (pivot not in side or not encodings[pivot].n_rare):
        return False
    prefix = side if pivot is None else side[: side.index(pivot)]
    return all(len(encodings[name].common) for name in prefix)


def _select_pivot_rows(run: Block, pivot: str, prefixes: set[Side]) -> np.ndarray:
    """Return indices of rows with a rare ``pivot`` and only common values in one of ``prefixes``."""
    mask = ~run.is_common(pivot)
    if () not in prefixes:
        mask &= np.any(
            [np.all([*map(run.is_common, cols)], axis=0) for cols in prefixes], axis=0
        )
    return np.flatnonzero(mask)


def _pieces(
    run: Block, names: Sequence[str], rows: np.ndarray, block_ids: np.ndarray
) -> Iterator[dict]:
    """Split ``rows`` by ``block_ids`` into compressed ``block, n_bytes, piece`` chunks."""
    order = np.argsort(
        block_ids.astype(np.min_scalar_type(block_ids.max(initial=0))), kind="stable"
    )
    # Codes compress much better in column-major than in row-major order.
    block_ids = block_ids[order]
    planes = run.planes(names, rows[order])
    for start, end in pairwise(
        np.flatnonzero(np.diff(block_ids, prepend=-1, append=-1))
    ):
        chunk = planes[:, start:end].tobytes()
        yield {
            "block": int(block_ids[start]),
            "n_bytes": len(chunk),
            "piece": pa.compress(chunk, "zstd", asbytes=True),
        }


def _unpack_columns(
    chunks: pa.Table, names: Sequence[str], encodings: Mapping[str, ColumnEncoding]
) -> dict[str, np.ndarray]:
    dtypes = [
        encodings[name].dtype if name in encodings else np.dtype(np.int64)
        for name in names
    ]
    ends = np.cumsum([dtype.itemsize for dtype in dtypes])
    buffers = (
        pa.decompress(chunk.as_buffer(), n_bytes.as_py(), "zstd")
        for chunk, n_bytes in zip(chunks["piece"], chunks["n_bytes"], strict=True)
    )
    planes = np.hstack(
        [np.frombuffer(buf, np.uint8).reshape(ends[-1], -1) for buf in buffers]
    )
    return {
        name: col_planes.T.copy().view(dtype).ravel()
        for name, dtype, col_planes in zip(
            names, dtypes, np.split(planes, ends[:-1]), strict=True
        )
    }


def _build_run_ddl(n_columns: int) -> str:
    return ", ".join(
        ["n_rows long", *(f"c{col_idx} binary" for col_idx in range(n_columns))]
    )


def _compress_column(column: np.ndarray) -> bytes:
    """Dictionary-encode and compress a column as: index width, index byte planes, dictionary."""
    ids, values = _factorize(column.astype(np.int64, copy=False))
    ids = ids.astype(np.min_scalar_type(len(values)))
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as stream:
        stream.write(bytes([ids.itemsize]))
        stream.write(ids[:, None].view(np.uint8).T.tobytes())
        stream.write(values.tobytes())
    return sink.getvalue().to_pybytes()


def _compress_runs(
    rows: DataFrame, names: Sequence[str], carry: Sequence[str], rows_per_run: int
) -> DataFrame:
    """Return ``n_rows, c0, c1, ...`` per run, hashing ``names`` and compressing every column."""
    fields = _build_run_ddl(len(names) + len(carry))
    schema = _ddl_to_arrow_schema(fields)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, rows_per_run):
            matrices = [
                arr.flatten().to_numpy().reshape(len(arr), -1).T
                for arr in run[0].chunks
            ]
            columns = (
                [_compress_column(np.concatenate(chunks))]
                for chunks in zip(*matrices, strict=True)
            )
            yield pa.record_batch([[run.num_rows], *columns], schema=schema)

    # Hash in a single transform: one expression per column generates code too large to compile.
    strings_sql = f"cast(array({', '.join(map(text_sql, names))}) AS array<string>)"
    carry_sql = f"cast(array({', '.join(map(quoted, carry))}) AS array<long>)"
    cells_sql = f"concat(transform({strings_sql}, cell -> xxhash64(cell)), {carry_sql}) AS cells"
    return rows.selectExpr(cells_sql).mapInArrow(compress, fields)


def _decompress_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Yield the columns of each stored run in the format returned by :func:`_factorize`."""

    def decompress_column(blob: bytes, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
        with pa.CompressedInputStream(pa.BufferReader(blob), "zstd") as stream:
            (width,) = stream.read(1)
            planes = np.frombuffer(stream.read(width * n_rows), np.uint8).reshape(
                width, n_rows
            )
            ids = np.stack(list(planes), axis=1).view(f"u{width}").ravel()
            return ids, np.frombuffer(stream.read(), np.int64)

    for batch in batches:
        for n_rows, *blobs in zip(*batch.columns, strict=True):
            yield [decompress_column(blob.as_py(), n_rows.as_py()) for blob in blobs]


def _value_counts(stored: DataFrame, n_columns: int) -> DataFrame:
    """Return ``place, hash, n`` per value. Runs are pre-aggregated, so skip map-side combining."""
    fields = "place int, hash long, n long"
    schema = _ddl_to_arrow_schema(fields)

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for run in _decompress_runs(batches):
            for col_idx, (ids, hashes) in enumerate(run[:n_columns]):
                yield {"place": col_idx, "hash": hashes, "n": np.bincount(ids)}

    partials = stored.mapInArrow(
        lambda batches: _coalesce_batches(count_values(batches), schema), fields
    )
    return (
        partials.repartition("place", "hash")
        .groupBy("place", "hash")
        .agg(F.sum("n").alias("n"))
    )


def _ddl_to_arrow_schema(fields: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(fields))


def runs(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Buffer ``batches`` into tables of at least ``n_rows`` rows; the last may be smaller."""
    run, size = [], 0
    for batch in batches:
        run.append(batch)
        size += batch.num_rows
        if size >= n_rows:
            yield pa.Table.from_batches(run)
            run, size = [], 0
    if size:
        yield pa.Table.from_batches(run)


def _coalesce_batches(
    results: Iterable[Mapping[str, object]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Coalesce a work function's results into batches large enough to transfer efficiently."""
    dtypes = dict(zip(schema.names, schema.types, strict=True))

    def get_arrays(result: Mapping[str, object]) -> dict[str, np.ndarray | pa.Array]:
        return {
            name: val
            for name, val in result.items()
            if isinstance(val, np.ndarray | pa.Array)
        }

    def to_batch(result: Mapping[str, object]) -> pa.RecordBatch:
        arrays = get_arrays(result)
        size = max(map(len, arrays.values()))
        columns = [
            (
                arrays[name]
                if name in arrays
                else pa.repeat(pa.scalar(result.get(name), dtype), size)
            )
            for name, dtype in dtypes.items()
        ]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    def iter_batches() -> Iterator[pa.RecordBatch]:
        for are_single_rows, group in groupby(
            results, lambda result: not get_arrays(result)
        ):
            if are_single_rows:
                for rows in batched(group, _SINGLE_ROWS_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(list(rows), schema)
            else:
                yield from map(to_batch, group)

    for table in runs(iter_batches(), _ROWS_PER_BATCH):
        yield from table.combine_chunks().to_batches()
