"""Change data capture (CDC) feeds.

A feed row has ``update_id, row_id, change_type, changed_at, received_at`` and the full row after
the change. A 'delete' removes the row; any other type is an upsert. Changes may arrive out of order
or be redelivered. Conflicts are resolved per row by last-write-wins: a null ``changed_at`` sorts
earliest, and ties are broken by the highest ``update_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulesift.functions.text import quoted, text_sql
from rulesift.operators.columns import as_text

FEED_COLUMNS = ("update_id", "row_id", "change_type", "changed_at", "received_at")


def is_delete() -> Column:
    return F.col("change_type") == "delete"


def to_utc_date(feed: DataFrame, name: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    timestamp = F.col(name)
    if dict(feed.dtypes)[name] == "timestamp":
        timestamp = F.to_utc_timestamp(timestamp, F.current_timezone())
    return timestamp.cast("date")


def to_record_struct(columns: Sequence[str]) -> Column:
    """Pack ``columns`` into a struct of string fields."""
    return F.expr(
        f"struct({', '.join(f'{text_sql(name)} AS {quoted(name)}' for name in columns)})"
    )


def to_revisions(feed: DataFrame, columns: Sequence[str], *carry: str) -> DataFrame:
    """Return ``row_id, revision`` and ``carry``; a row's maximum revision is its current state.

    A revision is a struct of ``precedence`` and ``record``. ``record`` is null for a delete.
    """
    revision = F.struct(
        F.struct("changed_at", "update_id").alias("precedence"),
        F.when(~is_delete(), to_record_struct(columns)).alias("record"),
    )
    return feed.select("row_id", revision.alias("revision"), *carry)


def apply_change_feed(
    table: DataFrame, feed: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Merge ``feed`` into ``table`` and return ``row_id`` plus ``columns`` cast to strings."""
    latest = (
        to_revisions(feed, columns)
        .groupBy("row_id")
        .agg(F.max("revision").alias("revision"))
    )
    upserts = latest.where("revision.record IS NOT NULL").select(
        "row_id", "revision.record.*"
    )
    unchanged = as_text(table, columns, carry=["row_id"]).join(
        latest, "row_id", "left_anti"
    )
    return unchanged.unionByName(upserts)
