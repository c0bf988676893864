"""Compute contingency counts for many candidate dependencies in a single scan.

Results are keyed by ``cand_id`` and by group: the values ``x1, x2, x3, ...`` of the candidate's
LHS columns, padded with ''. Each step is a grouped aggregation with a map-side combine, first per
(group, RHS value) pair and then per group, so no task has to hold an entire group.

A task's hash table would grow with its row count times the number of candidates. Large columnar
tables are therefore pre-aggregated in runs of bounded length, and the partial counts are merged by
a number of tasks that scales with the table size.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from rulesift.dependency import (
    MAX_LHS,
    Candidates,
    Dependency,
    get_candidate_columns,
    index_candidates,
)
from rulesift.functions.aggregates import most_frequent
from rulesift.functions.text import quoted, text_sql
from rulesift.operators.blocks import BULK_OBSERVATIONS, ROWS_PER_BLOCK, runs
from rulesift.operators.columns import require_columns
from rulesift.shipping import ship_package
from rulesift.sources.tables import is_columnar

OBSERVATIONS_PER_TASK = 2_500_000

# A task buffers its pairs until they are sorted for the shuffle. Runs pre-aggregate most
# observations, so a scan task can handle this many; above that, runs are spread over more tasks.
OBSERVATIONS_PER_SCAN_TASK = 8 * OBSERVATIONS_PER_TASK

# Salt column. Named like an extra LHS value so that the parts of a group aggregate separately.
PART_COL = "x0"


def get_lhs_value_columns(df: DataFrame) -> list[str]:
    """Return the names of the LHS value columns (``x1, x2, ...``) in ``df``."""
    return [name for name in df.columns if re.fullmatch(r"x\d+", name)]


def get_group_key(df: DataFrame) -> list[str]:
    """Return the columns of ``df`` that identify one group of one candidate."""
    return ["cand_id", *get_lhs_value_columns(df)]


def group_by_key(df: DataFrame) -> GroupedData:
    """Group ``df`` by the columns from :func:`get_group_key`.

    Spark aggregates strings by sorting, which is much faster with a high-cardinality leading key.
    """
    return df.groupBy(*get_lhs_value_columns(df), "cand_id")


def get_group_key_names(candidates: Candidates) -> list[str]:
    """Return the :func:`get_group_key` columns of the results for ``candidates``."""
    lhs_width = max(
        [MAX_LHS, *(len(dep.lhs) for dep in index_candidates(candidates).values())]
    )
    return ["cand_id", *(f"x{idx + 1}" for idx in range(lhs_width))]


def build_group_key_ddl(candidates: Candidates) -> str:
    """Build the DDL schema for the columns from :func:`get_group_key_names`."""
    return ", ".join(
        [
            "cand_id long",
            *(f"{name} string" for name in get_group_key_names(candidates)[1:]),
        ]
    )


def build_candidate_positions(candidates: Candidates, columns: Sequence[str]) -> Column:
    """Build a constant array of each candidate's ``id`` and LHS and RHS indices in ``columns``."""
    positions = {name: idx for idx, name in enumerate(columns)}
    entries = [
        {
            "id": cand_id,
            "lhs": [positions[name] for name in dep.lhs],
            "rhs": positions[dep.rhs],
        }
        for cand_id, dep in index_candidates(candidates).items()
    ]
    return F.from_json(
        F.lit(json.dumps(entries)),
        "array<struct<id: bigint, lhs: array<int>, rhs: int>>",
    )


def expand_candidates(
    df: DataFrame,
    candidates: Candidates,
    carry: Sequence[str] = (),
    filled_lhs: bool = False,
) -> DataFrame:
    """Emit one observation ``cand_id, x1, x2, x3, rhs_value`` plus ``carry`` per row and candidate.

    The candidates enter the plan as one constant array of column positions, so the generated code
    does not grow with their number. With ``filled_lhs``, observations with a missing LHS value are
    filtered out.
    """
    by_id = index_candidates(candidates)
    names = get_candidate_columns(by_id)
    require_columns(df.columns, names)
    lhs_width = max((len(candidate.lhs) for candidate in by_id.values()), default=0)
    positions = build_candidate_positions(by_id, names)
    carry_exprs = [quoted(name) for name in carry]
    cells_sql = (
        f"cast(array({', '.join(map(text_sql, names))}) AS array<string>) AS _cells"
    )
    exploded_df = df.selectExpr(cells_sql, *carry_exprs).withColumn(
        "_pick", F.explode(positions)
    )

    lhs_exprs = [f"get(_cells, get(_pick.lhs, {idx}))" for idx in range(lhs_width)]
    if filled_lhs:
        for expr in lhs_exprs:
            exploded_df = exploded_df.where(f"{expr} IS DISTINCT FROM ''")
    padded = [f"coalesce({expr}, '')" for expr in lhs_exprs] + ["''"] * (
        MAX_LHS - lhs_width
    )
    return exploded_df.selectExpr(
        "_pick.id AS cand_id",
        *(f"{expr} AS x{idx}" for idx, expr in enumerate(padded, 1)),
        "coalesce(get(_cells, _pick.rhs), '') AS rhs_value",
        *carry_exprs,
    )


def count_bulk_observations(df: DataFrame, n_candidates: int) -> int:
    """Return rows times candidates if ``df`` is columnar and above the bulk threshold, else 0."""
    n_observations = df.count() * n_candidates if is_columnar(df) else 0
    return n_observations if n_observations > BULK_OBSERVATIONS else 0


def count_bulk_tasks(df: DataFrame, n_candidates: int) -> int:
    """Return the number of bounded-size tasks for :func:`count_bulk_observations`, or 0 if none."""
    n_tasks = math.ceil(
        count_bulk_observations(df, n_candidates) / OBSERVATIONS_PER_TASK
    )
    return n_tasks and max(n_tasks, df.sparkSession.sparkContext.defaultParallelism)


def _weighted_count(weight: str | None) -> Column:
    return F.count("*") if weight is None else F.sum(weight)


def count_pairs(observations: DataFrame, weight: str | None = None) -> DataFrame:
    """Count observations per group and RHS value as ``n_rows``, weighted by ``weight`` if given."""
    pairs = observations.groupBy(*get_group_key(observations), "rhs_value")
    return pairs.agg(_weighted_count(weight).alias("n_rows"))


def _map_runs(
    cells_df: DataFrame,
    func: Callable[[pa.Table], Iterator[pa.RecordBatch]],
    fields: str,
    n_tasks: int,
) -> DataFrame:
    """Apply ``func`` to each dictionary-encoded run of ``cells_df``, in at least ``n_tasks`` tasks.

    Spark splits files by compressed size. If that gives too few partitions, each run is serialized
    to one compressed blob and the blobs are repartitioned.
    """
    rows_per_run = ROWS_PER_BLOCK

    def encode_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for run in runs(batches, rows_per_run):
            encoded = [
                column.combine_chunks().dictionary_encode() for column in run.columns
            ]
            yield pa.table(encoded, run.column_names)

    def process_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in encode_runs(batches):
            yield from func(run)

    def serialize_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in encode_runs(batches):
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd")
            with pa.ipc.new_stream(sink, run.schema, options=options) as stream:
                stream.write_table(run)
            yield pa.record_batch({"run": [sink.getvalue().to_pybytes()]})

    def process_serialized_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob in batch["run"]:
                yield from func(pa.ipc.open_stream(blob.as_py()).read_all())

    if cells_df.rdd.getNumPartitions() >= n_tasks:
        return cells_df.mapInArrow(process_runs, fields)
    repartitioned_df = cells_df.mapInArrow(serialize_runs, "run binary").repartition(
        n_tasks
    )
    return repartitioned_df.mapInArrow(process_serialized_runs, fields)


def _count_pairs_per_run(
    df: DataFrame,
    by_id: Mapping[int, Dependency],
    n_tasks: int,
    filled_lhs: bool = False,
    in_parts: bool = False,
) -> DataFrame:
    """Compute :func:`pair_counts` per run, in ``n_tasks`` partitions by pair or by salted group."""
    names = get_candidate_columns(by_id)
    key = [*get_group_key_names(by_id), "rhs_value"]
    require_columns(df.columns, names)
    ship_package(df.sparkSession)
    aliases = {name: f"c{idx}" for idx, name in enumerate(names)}

    def count_run_pairs(run: pa.Table) -> Iterator[pa.RecordBatch]:
        str_type = run.schema.types[0].value_type
        for cand_id, dep in by_id.items():
            group_cols = sorted({aliases[name] for name in dep.columns})
            pairs = run.group_by(group_cols, use_threads=False).aggregate(
                [([], "count_all")]
            )
            *lhs, rhs = (pairs[aliases[name]].cast(str_type) for name in dep.columns)
            ids = pa.repeat(pa.scalar(cand_id, pa.int64()), len(pairs))
            padding = [pa.repeat(pa.scalar("", str_type), len(pairs))] * (
                len(key) - 2 - len(lhs)
            )
            result = pa.table([ids, *lhs, *padding, rhs], key)
            result = result.append_column("n_rows", pairs["count_all"])
            for name in key[1 : 1 + len(lhs)] if filled_lhs else ():
                result = result.filter(pc.not_equal(result[name], ""))
            yield from result.to_batches()

    cells_df = df.selectExpr(
        *(f"{text_sql(name)} AS {aliases[name]}" for name in names)
    )
    fields = f"{build_group_key_ddl(by_id)}, rhs_value string, n_rows long"
    n_scan_tasks = math.ceil(
        n_tasks * OBSERVATIONS_PER_TASK / OBSERVATIONS_PER_SCAN_TASK
    )
    counts = _map_runs(cells_df, count_run_pairs, fields, n_scan_tasks)
    if in_parts:
        counts = counts.withColumn(
            PART_COL, F.pmod(F.xxhash64("rhs_value"), F.lit(n_tasks))
        )
    return counts.repartition(n_tasks, *(get_group_key(counts) if in_parts else key))


def pair_counts(
    df: DataFrame,
    candidates: Candidates,
    weight: str | None = None,
    filled_lhs: bool = False,
    in_parts: bool = False,
) -> DataFrame:
    """Count each RHS value per group, returning ``cand_id, x1, x2, x3, rhs_value, n_rows``.

    With ``in_parts``, the groups of a large columnar table are salted with ``PART_COL``. Each part
    is aggregated within one task; :func:`group_partial_summaries` regroups the results.
    """
    by_id = index_candidates(candidates)
    if weight is None and (n_tasks := count_bulk_tasks(df, len(by_id))):
        return count_pairs(
            _count_pairs_per_run(df, by_id, n_tasks, filled_lhs, in_parts), "n_rows"
        )
    carry = () if weight is None else (weight,)
    return count_pairs(expand_candidates(df, by_id, carry, filled_lhs), weight)


def distinct_rhs_values(df: DataFrame, candidates: Candidates) -> DataFrame:
    """Return the distinct RHS values of each group as ``cand_id, x1, x2, x3, rhs_value``."""
    by_id = index_candidates(candidates)
    if n_tasks := count_bulk_tasks(df, len(by_id)):
        return _count_pairs_per_run(df, by_id, n_tasks).drop("n_rows").distinct()
    return expand_candidates(df, by_id).distinct()


def summarize_groups(counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate pair counts per group.

    ``n_group`` is the row count, ``n_values`` the number of distinct RHS values, and ``n_majority``
    the row count of the most frequent one.
    """
    return counts.groupBy(*get_group_key(counts)).agg(
        F.sum("n_rows").alias("n_group"),
        F.count("*").alias("n_values"),
        F.max("n_rows").alias("n_majority"),
        *extra_aggs,
    )


def group_partial_summaries(partials: DataFrame, n_tasks: int) -> GroupedData:
    """Drop the salt and group the partial summaries by group key in ``n_tasks`` partitions."""
    unsalted_df = partials.drop(PART_COL)
    return group_by_key(unsalted_df.repartition(n_tasks, *get_group_key(unsalted_df)))


def group_summaries(
    df: DataFrame, candidates: Candidates, weight: str | None = None
) -> DataFrame:
    """Apply :func:`summarize_groups` to :func:`pair_counts`, scaling parallelism to input size."""
    by_id = index_candidates(candidates)
    summaries = summarize_groups(pair_counts(df, by_id, weight, in_parts=True))
    if PART_COL not in summaries.columns:
        return summaries
    merged = group_partial_summaries(summaries, count_bulk_tasks(df, len(by_id))).agg(
        F.sum("n_group").alias("n_group"),
        F.sum("n_values").alias("n_values"),
        F.max("n_majority").alias("n_majority"),
    )
    return merged.select(*summaries.drop(PART_COL).columns)


def compute_group_majorities(counts: DataFrame) -> DataFrame:
    """Return :func:`summarize_groups` plus ``majority_value``, breaking ties by smallest value."""
    majority = most_frequent(F.col("rhs_value"), F.col("n_rows"))
    return summarize_groups(counts, majority.alias("majority_value"))


def group_sizes(
    df: DataFrame, candidates: Candidates, weight: str | None = None
) -> DataFrame:
    """Return the row count of each group as ``cand_id, x1, x2, x3, n_group``."""
    observations = expand_candidates(
        df, candidates, () if weight is None else (weight,)
    )
    return observations.groupBy(*get_group_key(observations)).agg(
        _weighted_count(weight).alias("n_group")
    )


def peak_counts(df: DataFrame, candidates: Candidates) -> DataFrame:
    """Return ``cand_id, n_peak``: the highest count of any RHS value within a single group."""
    return (
        pair_counts(df, candidates)
        .groupBy("cand_id")
        .agg(F.max("n_rows").alias("n_peak"))
    )


def group_ratios(df: DataFrame, candidates: Candidates) -> DataFrame:
    """Return each group's summary with two ratios relative to the group size.

    ``majority_share`` uses the group's own majority count. ``peak_ratio`` uses the candidate's
    highest majority count, which may come from a larger group, so it can exceed 1.
    """
    counts = pair_counts(df, candidates)
    peak_per_candidate = counts.groupBy("cand_id").agg(F.max("n_rows").alias("n_peak"))
    return (
        summarize_groups(counts)
        .join(F.broadcast(peak_per_candidate), "cand_id")
        .withColumn("majority_share", F.col("n_majority") / F.col("n_group"))
        .withColumn("peak_ratio", F.col("n_peak") / F.col("n_group"))
        .drop("n_peak")
    )
