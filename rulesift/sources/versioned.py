"""Append-only, versioned Parquet tables for fault-tolerant state.

Each version is written to its own directory and committed with a marker file. Directories without
the marker are incomplete writes and are ignored. Writing an already committed version is a no-op,
so retries are idempotent. Nothing is ever renamed or deleted. A table supports only one writer at
a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rulesift.functions.text import quoted
from rulesift.operators.skew import prefilter_by_keys
from rulesift.sources import files
from rulesift.sources.tables import create_local_table

VERSION_COL = "_version"
VERSIONS_PER_SNAPSHOT = 32

# Rows are sorted by key hash so that small lookups can skip pages using Parquet statistics.
_KEY_HASH_COL = "_key_hash"
_MAX_LOOKUP_KEYS = 256

_COMMIT_MARKER = "_COMMITTED"
_FOLDER_NAME_PATTERN = re.compile(r"(\d+)-(rows|snapshot)-[0-9a-f]+")


class _VersionFolder(NamedTuple):
    version: int
    is_snapshot: bool
    path: str


class VersionedTable:
    """A table where each version either appends rows or replaces the contents.

    ``sought_by`` lists the lookup key columns used by :meth:`near`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        sought_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.sought_by = sought_by
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self.schema = declared_schema.toNullable()
        metadata_fields = (
            StructField(name, LongType()) for name in (VERSION_COL, _KEY_HASH_COL)
        )
        self._stored_schema = StructType([*self.schema, *metadata_fields])
        self._folders = [
            _VersionFolder(int(match[1]), match[2] == "snapshot", entry.path)
            for entry in files.children(spark, path)
            if (match := _FOLDER_NAME_PATTERN.fullmatch(entry.name))
            and files.exists(spark, f"{entry.path}/{_COMMIT_MARKER}")
        ]

    @property
    def versions(self) -> list[int]:
        return sorted({folder.version for folder in self._folders})

    def append(self, rows: DataFrame, version: int) -> DataFrame:
        """Append ``rows`` as ``version`` unless already committed, and return the rows it added.

        Periodically writes a full snapshot to limit the number of directories readers must scan.
        """
        if version not in self.versions:
            self._write(rows, version, is_snapshot=False)
            if len(self._live_folders(version)) > VERSIONS_PER_SNAPSHOT:
                self._write(self.read(version), version, is_snapshot=True)
        return self.additions([version])

    def additions(self, versions: Sequence[int]) -> DataFrame:
        """Return the rows appended in any of ``versions``."""
        folders = [
            f for f in self._folders if f.version in versions and not f.is_snapshot
        ]
        return self._scan(folders).drop(VERSION_COL, _KEY_HASH_COL)

    def replace(self, rows: DataFrame, version: int) -> None:
        """Replace the contents with ``rows`` as of ``version``, unless it is already committed."""
        if version not in self.versions:
            self._write(rows, version, is_snapshot=True)

    def log(self, as_of: int | None = None) -> DataFrame:
        """Return the unmerged rows, with ``VERSION_COL``, at ``as_of`` (default: latest)."""
        return self._scan(self._live_folders(as_of)).drop(_KEY_HASH_COL)

    def near(self, batch: DataFrame, as_of: int | None = None) -> DataFrame:
        """Prefilter :meth:`log` by the lookup keys in ``batch``. Small batches read few pages."""
        stored = self._scan(self._live_folders(as_of))
        batch = batch.to(StructType([self.schema[name] for name in self.sought_by]))
        hashes = batch.select(self._key_hash()).distinct().take(_MAX_LOOKUP_KEYS + 1)
        if len(hashes) <= _MAX_LOOKUP_KEYS:
            stored = stored.where(
                F.col(_KEY_HASH_COL).isin([value for (value,) in hashes])
            )
        return prefilter_by_keys(stored.drop(_KEY_HASH_COL), batch, self.sought_by)

    def merge(self, log: DataFrame) -> DataFrame:
        """Merge rows from :meth:`log` into the resulting table state."""
        return log.drop(VERSION_COL)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at ``as_of`` (default: latest). It is empty before the first version."""
        return self.merge(self.log(as_of))

    def _key_hash(self) -> Column:
        return F.xxhash64(F.lit(0), *map(quoted, self.sought_by))

    def _live_folders(self, as_of: int | None) -> list[_VersionFolder]:
        folders = sorted(
            f for f in self._folders if as_of is None or f.version <= as_of
        )
        snapshot_indices = [i for i, folder in enumerate(folders) if folder.is_snapshot]
        return folders[max(snapshot_indices, default=0) :]

    def _scan(self, folders: Sequence[_VersionFolder]) -> DataFrame:
        if not folders:
            return create_local_table(self.spark, [], self._stored_schema)
        return self.spark.read.schema(self._stored_schema).parquet(
            *(f.path for f in folders)
        )

    def _write(self, rows: DataFrame, version: int, is_snapshot: bool) -> None:
        kind = "snapshot" if is_snapshot else "rows"
        path = f"{self.path}/{version:010d}-{kind}-{uuid.uuid4().hex[:12]}"
        output_df = rows.selectExpr(
            *map(quoted, self.schema.names), f"{version}L AS {VERSION_COL}"
        )
        if self.sought_by:
            hashed_df = output_df.withColumn(_KEY_HASH_COL, self._key_hash())
            output_df = hashed_df.sortWithinPartitions(_KEY_HASH_COL)
        output_df.write.mode("errorifexists").parquet(path)
        files.touch(self.spark, f"{path}/{_COMMIT_MARKER}")
        self._folders.append(_VersionFolder(version, is_snapshot, path))


class CountTable(VersionedTable):
    """Counts ``n_rows`` by all other columns. Versions add to them, and zero counts disappear."""

    def merge(self, log: DataFrame) -> DataFrame:
        keys = [quoted(name) for name in self.schema.names if name != "n_rows"]
        return (
            log.groupBy(*keys)
            .agg(F.sum("n_rows").alias("n_rows"))
            .where(F.col("n_rows") != 0)
        )


class UpsertTable(VersionedTable):
    """Keeps the latest row for each key.

    ``key`` and ``values`` are DDL column definitions. A row that does not satisfy the ``present``
    SQL predicate is a tombstone that deletes its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        values: str,
        present: str = "true",
    ) -> None:
        super().__init__(spark, path, f"{key}, {values}")
        self.keys = StructType.fromDDL(key).names
        self.present = present

    def merge(self, log: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*map(quoted, self.schema.names)), VERSION_COL).alias(
            "_latest"
        )
        rows = log.groupBy(*map(quoted, self.keys)).agg(latest).select("_latest.*")
        return rows.where(self.present)
