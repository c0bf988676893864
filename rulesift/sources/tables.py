"""Parquet read and write helpers. Existing paths are never overwritten or deleted."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rulesift.sources import files

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if scanning its files would use fewer than half of them.

    The shuffle pays off before operations that explode rows. Large inputs are returned unchanged.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    paths = df.inputFiles()
    if (
        0 < 2 * len(paths) < n_cores
        and 2 * _estimate_nonempty_tasks(spark, paths) < n_cores
    ):
        return df.repartition(n_cores)
    return df


def _estimate_nonempty_tasks(spark: SparkSession, paths: Sequence[str]) -> int:
    """Estimate how many scan tasks receive rows. A Parquet row group cannot span tasks."""
    n_bytes = sum(files.size(spark, unquote(path)) for path in paths)
    n_splits = max(len(paths), n_bytes // _MIN_SPLIT_BYTES)
    if n_splits == len(paths) or not paths[0].endswith(".parquet"):
        return n_splits
    footers_only = spark.read.schema(StructType()).parquet(*map(unquote, paths))
    return len(footers_only.select(F.spark_partition_id()).distinct().collect())


def is_columnar(df: DataFrame) -> bool:
    """Return whether ``df`` is a plain Parquet or ORC projection that supports column pruning."""
    if df.isStreaming:
        return False
    plan = df._jdf.queryExecution().optimizedPlan()
    if plan.nodeName() == "Project":
        if plan.references().size() < len(df.columns):
            return False
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation" and plan.relation().toString() in (
        "parquet",
        "orc",
    )


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a local relation for metadata such as dependencies. Reading it launches no tasks."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new path and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables_by_label(
    df: DataFrame, partition_col: str, labels: Sequence[str], output_dir: str
) -> dict[str, str]:
    """Write Parquet partitioned by ``partition_col`` in one pass and return each label's path.

    Labels with no rows get an empty table.
    """
    spark = df.sparkSession
    df.write.mode("errorifexists").partitionBy(partition_col).parquet(output_dir)
    paths = {label: f"{output_dir}/{partition_col}={label}" for label in labels}
    for path in paths.values():
        if not files.exists(spark, path):
            write_report(df.drop(partition_col).limit(0), path)
    return paths
