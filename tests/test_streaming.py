"""Tests for monitors with late, duplicate and out-of-order changes, and mid-batch failures."""

import pytest
from pyspark.errors import StreamingQueryException

from rulesift import Dependency, Layout
from rulesift.sources import files
from rulesift.sources.tables import create_local_table
from rulesift.streaming import alerts, profiles
from rulesift.streaming.cleaning import LineCleaner
from rulesift.streaming.replay import replay
from tests.tables import (
    FEED_SCHEMA,
    make_change_row,
    make_line_table,
    make_table_with_row_ids,
    has_same_rows,
    table,
    collect_sorted_tuples,
)

RULES = {8: Dependency("a", "b")}
MICRO_BATCHES = [
    [
        make_change_row(1, 0, 2, "x", "aa", received=10),
        make_change_row(2, 1, 2, "x", "ab", received=12),
        make_change_row(3, 5, 3, "y", "far", received=13),
        make_change_row(4, 6, 3, "y", None, received=14),
    ],
    [
        make_change_row(1, 0, 2, "x", "aa", received=10),
        make_change_row(5, 1, None, "x", "bb", received=2),
        make_change_row(6, 6, 4, "y", "far", received=20),
        make_change_row(7, 2, 4),
    ],
]


def make_march_date(day):
    return make_change_row(0, 0, day)[3].date()


def code_monitor(spark, path):
    codebook_df = table(
        spark, "left_col right_col left_value right_value", [("a", "b", "x", "aa")]
    )
    return profiles.CodeViolationMonitor(path, codebook_df, ["a", "b"])


def live_monitor(spark, path):
    base_df = make_table_with_row_ids(spark, "a b", ["x1", "x1", "z1", "z2", "w1"])
    return alerts.LiveViolationMonitor(path, base_df, RULES)


# Per monitor: its factory, the table it writes last, and the expected rows after each micro-batch.
MONITORS = {
    "column_profile": (
        lambda spark, path: profiles.ColumnProfileMonitor(spark, path, ["a", "b"]),
        "profile",
        [("a", 4, 2, 0), ("b", 4, 4, 1)],
        [("a", 6, 2, 0), ("b", 6, 5, 1)],
    ),
    "soft_scores": (
        lambda spark, path: profiles.SoftScoreMonitor(spark, path, RULES),
        "shapes",
        [(8, 2, 1 / 2, 1 / 2)],
        [(8, 2, 2 / 3, 1 / 3)],
    ),
    "code_violations": (
        code_monitor,
        "days",
        [(make_march_date(2), "a", "b", 2, 1), (make_march_date(3), "a", "b", 2, 2)],
        [
            (make_march_date(2), "a", "b", 3, 2),
            (make_march_date(3), "a", "b", 2, 2),
            (make_march_date(4), "a", "b", 1, 1),
        ],
    ),
    "first_violation": (
        lambda spark, path: alerts.FirstViolationMonitor(spark, path, RULES),
        "alerts",
        [(8, 2, "aa", "ab")],
        [(8, 1, "bb", "aa")],
    ),
    "delta_alerts": (
        lambda spark, path: alerts.DeltaAlertMonitor(spark, path, RULES),
        "alerts",
        [(8, "y", "", "")],
        [(8, "x", "", ""), (8, "y", "", "")],
    ),
    "live_violations": (
        live_monitor,
        "violations",
        [(8, "x", "", "", 2, 2), (8, "y", "", "", 2, 2), (8, "z", "", "", 2, 2)],
        [(8, "x", "", "", 2, 2)],
    ),
}


@pytest.mark.parametrize("name", MONITORS)
def test_monitor_recovers_from_failed_final_write(
    spark, tmp_path, monkeypatch, join_path, name
):
    make_monitor, last_table, expected_after_first, expected_after_second = MONITORS[
        name
    ]
    input_path = str(tmp_path / "inbox")
    monitor_path = str(tmp_path / "monitor")

    def restart_monitor():
        monitor = make_monitor(spark, monitor_path)
        monitor.catch_up(spark.readStream.schema(FEED_SCHEMA).parquet(input_path))
        return monitor.result()

    create_local_table(spark, MICRO_BATCHES[0], FEED_SCHEMA).write.parquet(input_path)
    assert has_same_rows(restart_monitor(), expected_after_first)

    def touch_or_raise(session, marker_path, original_touch=files.touch):
        if f"/{last_table}/" in marker_path:
            raise OSError("a crash made up for this test")
        original_touch(session, marker_path)

    create_local_table(spark, MICRO_BATCHES[1], FEED_SCHEMA).write.mode(
        "append"
    ).parquet(input_path)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(files, "touch", touch_or_raise)
        restart_monitor()
    assert has_same_rows(restart_monitor(), expected_after_second)
    assert has_same_rows(restart_monitor(), expected_after_second)


def test_cleaner_processes_lines_exactly_once_across_restarts(spark, tmp_path):
    # Synthetic input: a padded header, two identical rows and two malformed lines.
    lines = make_line_table(
        spark, ["id\t name\tnote", "1\t Ann \tx", "cut", "1\t Ann \tx", ""]
    )
    input_path = str(tmp_path / "inbox")
    cleaner = LineCleaner(
        spark, str(tmp_path), Layout(["id", "name", "note"], deny=["note"])
    )
    for batch_filter in ("line_id < 30", "line_id >= 30", "false"):
        lines.where(batch_filter).write.mode("append").parquet(input_path)
        cleaner.catch_up(spark.readStream.schema(lines.schema).parquet(input_path))
    assert collect_sorted_tuples(cleaner.result()) == [(10, "1\tAnn"), (30, "1\tAnn")]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "rejected")), "line_id"
    ) == [(20,), (40,)]


def test_replay_recovers_from_partial_staging_write_and_preserves_session_config(
    spark, tmp_path
):
    staging_dir = tmp_path / "waiting" / "00000" / "_delivery=0"
    staging_dir.mkdir(parents=True)
    (staging_dir / "part-0.parquet").write_text(
        "a write that died, made up for this test"
    )
    config_key = "spark.sql.shuffle.partitions"
    observed_values = []

    def record_config(stream):
        observed_values.append(
            (stream.sparkSession.conf.get(config_key), spark.conf.get(config_key))
        )

    replay(
        spark.range(9, numPartitions=1), str(tmp_path), record_config, n_partitions=2
    )
    assert observed_values == [("2", "8")] * 3
    assert (
        spark.read.parquet(str(tmp_path / "inbox"), recursiveFileLookup=True).count()
        == 9
    )
