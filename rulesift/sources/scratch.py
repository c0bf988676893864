"""Scratch storage in a directory shared by all cluster nodes."""

from __future__ import annotations

import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else the context's checkpoint folder.

    Only a session that runs on one machine may name neither; it then works in its warehouse.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        shared_dir = (
            f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
        )
    shared_dir = shared_dir.rstrip("/")
    checkpoint_dir = sc.getCheckpointDir()
    if checkpoint_dir is None or urlparse(shared_dir).path not in checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared directory as compressed Parquet and read it back.

    Prefer this to :func:`materialize` for results that are large or expensive to compute, or that
    benefit from column pruning.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
