"""Tests for versioned tables and the counts and rule catalog stored in them."""

from types import SimpleNamespace

import pytest

from rulesift import Dependency, pair_counts
from rulesift.operators.changes import apply_change_feed
from rulesift.plans.catalog import RuleCatalog
from rulesift.plans.maintenance import MaintainedCounts
from rulesift.sources import files, scratch, versioned
from rulesift.sources.tables import create_local_table, write_tables_by_label
from tests.tables import (
    FEED_SCHEMA,
    make_change_row,
    make_table_with_row_ids,
    has_same_rows,
    table,
    collect_sorted_tuples,
)


def test_count_table_sums_across_snapshots_and_drops_zero_counts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "VERSIONS_PER_SNAPSHOT", 2)
    schema = "word string, n_rows long"
    counts = versioned.CountTable(spark, str(tmp_path), schema)
    assert counts.read().isEmpty()
    for version, row in enumerate([("a", 2), ("b", 1), ("a", -2), ("b", 4)]):
        counts.append(create_local_table(spark, [row], schema), version)

    reopened = versioned.CountTable(spark, str(tmp_path), schema)
    assert collect_sorted_tuples(
        reopened.append(create_local_table(spark, [("c", 9)], schema), 2)
    ) == [("a", -2)]
    assert collect_sorted_tuples(reopened.read()) == [("b", 5)]
    assert collect_sorted_tuples(reopened.read(as_of=1)) == [("a", 2), ("b", 1)]
    assert collect_sorted_tuples(reopened.log(), "word") == [("b",), ("b",)]


def test_upsert_table_applies_latest_update_or_delete_per_key(spark, tmp_path):
    stock = versioned.UpsertTable(
        spark, str(tmp_path), "item string", "n int", present="n > 0"
    )
    stock.append(
        create_local_table(spark, [("a", 1), ("b", 1), ("c", 1)], stock.schema), 1
    )
    stock.append(create_local_table(spark, [("a", 0), ("b", 7)], stock.schema), 2)
    assert collect_sorted_tuples(stock.read()) == [("b", 7), ("c", 1)]


def test_writes_empty_table_for_label_without_rows(spark, tmp_path):
    df = table(spark, "a status", [("x", "good")])
    paths = write_tables_by_label(df, "status", ["good", "bad"], str(tmp_path / "out"))
    assert [
        collect_sorted_tuples(spark.read.parquet(path)) for path in paths.values()
    ] == [[("x",)], []]


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "job").startswith(
        spark.conf.get(scratch.CHECKPOINT_DIR_KEY)
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_merged_counts_match_full_recompute_with_out_of_order_changes(
    spark, tmp_path, join_path
):
    base_df = make_table_with_row_ids(spark, "a b", ["x1", "x1", "y2", "z3"])
    rules = {4: Dependency("a", "b")}
    feeds = [
        [
            make_change_row(1, 0, 5, "x", "9"),
            make_change_row(2, 2, 5),
            make_change_row(3, 9, 5),
            make_change_row(4, 3, None, "z", ""),
        ],
        [
            make_change_row(5, 0, 4, "x", "stale"),
            make_change_row(6, 2, 5, "y", "tie"),
            make_change_row(7, 9, 1, "w", "late"),
        ],
    ]
    for rows in feeds:
        counts = MaintainedCounts(base_df, rules, str(tmp_path))
        counts.merge(create_local_table(spark, rows * 2, FEED_SCHEMA))

    all_changes_df = create_local_table(spark, feeds[0] + feeds[1], FEED_SCHEMA)
    current_df = apply_change_feed(base_df, all_changes_df, ["a", "b"])
    assert collect_sorted_tuples(current_df) == [
        (0, "x", "9"),
        (1, "x", "1"),
        (2, "y", "tie"),
        (3, "z", ""),
    ]
    assert counts.merge(all_changes_df).isEmpty()
    assert collect_sorted_tuples(counts.counts.read()) == collect_sorted_tuples(
        pair_counts(current_df, rules)
    )


def test_merge_loses_no_changes_after_failed_counts_commit(
    spark, tmp_path, monkeypatch
):
    base_df = make_table_with_row_ids(spark, "a b", ["x1", "y2"])
    rules = [Dependency("a", "b")]
    first_change = make_change_row(1, 0, 5, "x", "8")
    second_change = make_change_row(2, 1, 5, "y", "9")

    def touch_or_raise(session, marker_path, original_touch=files.touch):
        if "/counts/" in marker_path:
            raise OSError("a crash made up for this test")
        original_touch(session, marker_path)

    counts = MaintainedCounts(base_df, rules, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(files, "touch", touch_or_raise)
        counts.merge(create_local_table(spark, [first_change], FEED_SCHEMA))
    reopened = MaintainedCounts(base_df, rules, str(tmp_path))
    reopened.merge(create_local_table(spark, [second_change], FEED_SCHEMA))
    expected = [("x", "1", 1, 0), ("x", "8", 0, 1), ("y", "2", 1, 0), ("y", "9", 0, 1)]
    assert (
        collect_sorted_tuples(
            reopened.net_changes(), "x1", "rhs_value", "n_before", "n_after"
        )
        == expected
    )


def test_state_lookup_returns_only_rows_for_batch_keys(
    spark, tmp_path, join_path, capsys
):
    state = versioned.CountTable(
        spark, str(tmp_path), "word long, n_rows long", ["word"]
    )
    state.append(spark.range(50_000).selectExpr("id AS word", "1L AS n_rows"), 0)
    small_df, large_df = (
        state.near(spark.range(n_keys).toDF("word")) for n_keys in (3, 1000)
    )
    assert (small_df.count(), large_df.count()) == (3, 1000)
    small_df.explain("formatted")
    assert "In(_key_hash" in capsys.readouterr().out


def test_catalog_writes_new_version_only_on_change(spark, tmp_path):
    equivalent_rules = {7: Dependency(("b", "a"), "c"), 3: Dependency(("a", "b"), "c")}
    rules = equivalent_rules | {5: Dependency("c", "a")}

    def update_catalog(rows):
        catalog = RuleCatalog(spark, str(tmp_path), ["a", "b", "c"])
        catalog.declare(rules)
        catalog.check(table(spark, "a b c", rows), ["a", "b"])
        return catalog

    declared_rows = [(["a", "b"], "c", 3, "confirmed"), (["c"], "a", 5, "refuted")]
    initial_catalog = update_catalog(["xp1", "yp1"])
    assert has_same_rows(
        initial_catalog.read(), [*declared_rows, (["a"], "b", None, "new")]
    )
    assert (
        update_catalog(["xp1", "yp1"]).table.versions == initial_catalog.table.versions
    )
    assert has_same_rows(
        update_catalog(["xp1", "yp1", "yq1"]).read(),
        [*declared_rows, (["a"], "b", None, "refuted")],
    )
