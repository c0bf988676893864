"""Base class and shared helpers for change feed monitors."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rulesift.operators.changes import is_delete
from rulesift.operators.columns import select_columns
from rulesift.operators.contingency import get_group_key
from rulesift.sources import files
from rulesift.sources.versioned import CountTable


def trigger(interval: str | None) -> dict[str, str | bool]:
    """Return trigger options for an interval such as '1 minute', or ``availableNow`` for None."""
    return {"availableNow": True} if interval is None else {"processingTime": interval}


class Monitor(ABC):
    """Incrementally updates the tables under ``path`` from a stream.

    Every table is versioned by batch number, and each batch reads the previous version's state.
    When Spark retries a failed batch, completed writes are kept and only the remaining ones run.
    """

    output_mode = "append"

    def __init__(self, path: str) -> None:
        self.path = path

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def absorb(self, batch: DataFrame, version: int) -> None:
        """Merge a micro-batch from :meth:`prepare` into the stored tables. Versions start at 1."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the latest stored batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query on ``stream``; see :func:`trigger` for ``interval``."""
        return (
            self.prepare(stream)
            .writeStream.foreachBatch(self._on_batch)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger(interval))
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream).awaitTermination()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        attempt_marker = f"{self.path}/attempts/{batch_id}"
        if files.exists(batch.sparkSession, attempt_marker):
            # Spark requires a retried batch to be evaluated even if all its output is stored.
            batch.write.format("noop").mode("append").save()
        else:
            files.touch(batch.sparkSession, attempt_marker)
        self.absorb(batch, batch_id + 1)


def deduplicate_upserts(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``update_id`` and ``columns`` from non-delete changes and deduplicate by id.

    No watermark is set because a duplicate can arrive at any time; state holds one id per change.
    """
    records = select_columns(feed.where(~is_delete()), ["update_id", *columns])
    return records.dropDuplicates(["update_id"])


def get_changed_groups(
    counts: CountTable, count_deltas: DataFrame, version: int
) -> DataFrame:
    """Return the groups changed by ``count_deltas``, which is stored as ``version`` of ``counts``.

    Each group has its updated ``n_group, n_majority, n_values``, plus their previous values in
    columns suffixed with ``_before``.
    """
    key_cols = get_group_key(count_deltas)
    previous_counts = counts.near(count_deltas, version - 1)
    return (
        previous_counts.selectExpr(
            *key_cols, "rhs_value", "n_rows", "n_rows AS n_before"
        )
        .union(count_deltas.selectExpr(*key_cols, "rhs_value", "n_rows", "0L"))
        .groupBy(*key_cols, "rhs_value")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_before").alias("n_before"))
        .groupBy(*key_cols)
        .agg(
            F.sum("n_rows").alias("n_group"),
            F.max("n_rows").alias("n_majority"),
            F.expr("count_if(n_rows > 0)").alias("n_values"),
            F.sum("n_before").alias("n_group_before"),
            F.max("n_before").alias("n_majority_before"),
            F.expr("count_if(n_before > 0)").alias("n_values_before"),
            F.expr("bool_or(n_rows != n_before)").alias("touched"),
        )
        .where("touched")
        .drop("touched")
    )
