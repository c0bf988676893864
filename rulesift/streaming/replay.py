"""Backfill a streaming job from a stored table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulesift.sources import files

DEFAULT_NUM_DELIVERIES = 3

_STAGED_MARKER = "_STAGED"


def _stage_deliveries(df: DataFrame, staging_dir: str, n_deliveries: int) -> str:
    """Stage ``df`` if needed and return the directory of pending deliveries.

    A partial write is left in place and retried in a new directory.
    """
    spark = df.sparkSession
    attempts = files.children(spark, staging_dir)
    if attempts and files.exists(spark, f"{attempts[-1].path}/{_STAGED_MARKER}"):
        return attempts[-1].path
    path = f"{staging_dir}/{len(attempts):05d}"
    deliveries = df.withColumn(
        "_delivery", F.monotonically_increasing_id() % n_deliveries
    )
    deliveries.write.mode("errorifexists").partitionBy("_delivery").parquet(path)
    files.touch(spark, f"{path}/{_STAGED_MARKER}")
    return path


def replay(
    df: DataFrame,
    work_dir: str,
    catch_up: Callable[[DataFrame], None],
    n_deliveries: int = DEFAULT_NUM_DELIVERIES,
    n_partitions: int | None = None,
) -> None:
    """Replay the rows of ``df``, unchanged, through a streaming job in several deliveries.

    Each delivery is a batch of files staged under ``work_dir``. They are moved into its ``inbox``
    directory one at a time. After each move, ``catch_up`` is called with a stream over that
    directory, so the job resumes from its checkpoint. Rerunning resumes a replay interrupted at
    any point, and is a no-op for a completed one.

    A checkpoint permanently fixes its stream's partition count. Pass ``n_partitions`` to set it
    without modifying the caller's session; it defaults to ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    pending_dir = _stage_deliveries(df, f"{work_dir}/waiting", n_deliveries)
    input_dir = f"{work_dir}/inbox"
    files.make_folder(spark, input_dir)
    stream_session = spark
    if n_partitions is not None:
        stream_session = spark.newSession()
        settings = spark.conf.getAll | {
            "spark.sql.shuffle.partitions": str(n_partitions)
        }
        for name, value in settings.items() - stream_session.conf.getAll.items():
            stream_session.conf.set(name, value)
    stream = stream_session.readStream.schema(df.schema).parquet(
        input_dir, recursiveFileLookup=True
    )

    deliveries = [
        entry for entry in files.children(spark, pending_dir) if "=" in entry.name
    ]
    if files.children(spark, input_dir) or not deliveries:
        catch_up(stream)
    for delivery in deliveries:
        files.move(
            spark, delivery.path, f"{input_dir}/{delivery.name.partition('=')[2]}"
        )
        catch_up(stream)
