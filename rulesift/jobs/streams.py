"""Jobs that backfill a streaming monitor from a stored table and return its final result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rulesift.dependency import get_candidate_columns
from rulesift.jobs.register import (
    FIELDS,
    SNAPSHOT_LAYOUT,
    read_candidates,
    read_rules,
    read_table,
    read_voters,
)
from rulesift.operators.changes import FEED_COLUMNS
from rulesift.operators.columns import select_columns
from rulesift.sources.scratch import new_scratch_path
from rulesift.streaming import alerts, profiles
from rulesift.streaming.cleaning import LineCleaner
from rulesift.streaming.monitor import Monitor
from rulesift.streaming.replay import replay


def _monitor_update_stream(
    spark: SparkSession, data_dir: str, monitor: Monitor, columns: Sequence[str]
) -> DataFrame:
    updates_df = select_columns(
        read_table(spark, data_dir, "voter_updates"), [*FEED_COLUMNS, *columns]
    )
    replay(updates_df, f"{monitor.path}/feed", monitor.catch_up)
    return monitor.result()


def stream_clean_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean snapshot lines as they arrive, quarantining the malformed ones."""
    cleaner = LineCleaner(
        spark, output or new_scratch_path(spark, "cleaner"), SNAPSHOT_LAYOUT
    )
    replay(
        read_table(spark, data_dir, "snapshot_lines"),
        f"{cleaner.path}/feed",
        cleaner.catch_up,
    )
    return cleaner.result()


def stream_column_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a running profile of each column in the update stream."""
    monitor = profiles.ColumnProfileMonitor(
        spark, output or new_scratch_path(spark, "monitor"), FIELDS
    )
    return _monitor_update_stream(spark, data_dir, monitor, FIELDS)


def stream_soft_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute soft scores for the candidates over the update stream."""
    candidates = read_candidates(spark, data_dir)
    monitor = profiles.SoftScoreMonitor(
        spark, output or new_scratch_path(spark, "monitor"), candidates
    )
    return _monitor_update_stream(
        spark, data_dir, monitor, get_candidate_columns(candidates)
    )


def stream_code_violations_daily(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute daily counts of incoming records whose labels do not match the code book."""
    path = output or new_scratch_path(spark, "monitor")
    monitor = profiles.CodeViolationMonitor(
        path, read_table(spark, data_dir, "code_book"), FIELDS
    )
    return _monitor_update_stream(spark, data_dir, monitor, monitor.book.columns)


def stream_first_violation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the first incoming record that violates each candidate."""
    candidates = read_candidates(spark, data_dir)
    path = output or new_scratch_path(spark, "monitor")
    monitor = alerts.FirstViolationMonitor(spark, path, candidates)
    return _monitor_update_stream(
        spark, data_dir, monitor, get_candidate_columns(candidates)
    )


def stream_delta_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one alert per group whose incoming values exceed a delta rule's edit distance limit."""
    rules = read_rules(spark, data_dir, "delta")
    monitor = alerts.DeltaAlertMonitor(
        spark, output or new_scratch_path(spark, "monitor"), rules
    )
    return _monitor_update_stream(
        spark, data_dir, monitor, get_candidate_columns(rules)
    )


def stream_live_violations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the voter groups that currently violate a hard rule as changes arrive."""
    rules = read_rules(spark, data_dir, "hard")
    path = output or new_scratch_path(spark, "monitor")
    monitor = alerts.LiveViolationMonitor(path, read_voters(spark, data_dir), rules)
    return _monitor_update_stream(
        spark, data_dir, monitor, get_candidate_columns(rules)
    )
