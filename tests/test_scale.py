"""Test query plan properties and task sizes that affect performance on a large cluster."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import rulesift
from rulesift import Dependency
from rulesift.dependency import generate_candidates
from rulesift.operators import repair, scoring, skew
from rulesift.sources.tables import is_columnar, repartition_small_input
from tests.tables import collect_sorted_tuples

COLUMNS = [f"c{i}" for i in range(30)]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    exprs = [f"cast(id % {i + 2} AS string) AS c{i}" for i in range(30)]
    path = str(tmp_path_factory.mktemp("wide") / "table")
    return rulesift.write_report(spark.range(100).selectExpr(*exprs), path)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan):
    """Return the columns read by each scan in the query plan."""
    return [
        re.findall(r"(\w+):", fields)
        for fields in re.findall(r"ReadSchema: (.*)", plan)
    ]


@pytest.mark.parametrize("score", [rulesift.soft_scores, rulesift.delta_scores])
def test_candidates_share_one_pruned_scan_without_joins_or_python_udfs(
    stored, plan_of, score
):
    plan = plan_of(score(stored, generate_candidates(COLUMNS[:6])))
    assert get_scanned_columns(plan) == [COLUMNS[:6]]
    assert not re.search("Join|Cartesian|Python|Window", plan)


def test_profiling_reads_each_stored_column_once(stored, plan_of):
    column_batches = get_scanned_columns(plan_of(rulesift.distinct_counts(stored)))
    assert len(column_batches) > 1 and sum(column_batches, []) == COLUMNS


def test_derived_table_is_not_recomputed_per_column_batch(stored, plan_of):
    parsed_df = stored.selectExpr(*(f"substr(c0, {i}) AS p{i}" for i in range(30)))
    assert not is_columnar(parsed_df) and not is_columnar(stored.distinct())
    assert get_scanned_columns(plan_of(rulesift.distinct_counts(parsed_df))) == [["c0"]]


@pytest.mark.parametrize(
    ("rows_per_group", "shuffled"), [(6_000_000, True), (100_000, False)]
)
def test_input_is_repartitioned_only_with_too_few_row_groups(
    spark, tmp_path, monkeypatch, plan_of, rows_per_group, shuffled
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    path = tmp_path / "one file.parquet"
    random_table = pa.table({"x": np.random.default_rng(0).random(6_000_000)})
    pq.write_table(random_table, path, row_group_size=rows_per_group)
    assert (
        "Exchange" in plan_of(repartition_small_input(spark.read.parquet(str(path))))
    ) == shuffled


def test_worst_groups_applies_partial_limit_before_shuffle(stored, plan_of):
    assert ", 10, Partial" in plan_of(
        scoring.worst_groups(stored, [Dependency("c0", "c1")])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, join_path, how):
    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 50, 7)) AS key", "id"
    )
    lookup_df = spark.range(0, 60, 2).selectExpr("id AS key", "-id AS found")
    joined_df = skew.lookup_join(df, lookup_df, ["key"], how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        df.join(lookup_df, "key", how)
    )


def test_hot_key_is_distributed_across_partitions(spark, join_path):
    df = spark.range(600_000).selectExpr(
        "id * (id % 2) AS key", "md5(string(id)) AS load"
    )
    lookup_df = spark.range(0, 600_000, 5).withColumnRenamed("id", "key")
    joined_df = skew.lookup_join(df, lookup_df, ["key"], "left")
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("load"))
        .collect()
    )
    assert max(row[1] for row in partition_stats) < 600_000 / 3


def test_lookup_above_threshold_is_not_broadcast(spark, plan_of, join_path):
    joined_df = skew.lookup_join(spark.range(10), spark.range(5), ["id"])
    assert ("SortMergeJoin" in plan_of(joined_df)) == (join_path == "shuffle")


def test_add_row_numbers_handles_skewed_groups(spark):
    df = spark.range(400_000).selectExpr(
        "id >= 10 AS big", "id", "md5(string(id)) AS load"
    )
    numbered_df = skew.add_row_numbers(df, "big", ["id"], "place")
    assert numbered_df.where("place != if(big, id - 9, id + 1)").isEmpty()
    assert numbered_df.count() == 400_000


def test_small_file_size_alone_does_not_trigger_broadcast(
    spark, stored, plan_of, monkeypatch
):
    monkeypatch.setattr(skew, "_BROADCAST_BYTES", 100)
    df = spark.range(10).selectExpr("string(id) AS c0")
    assert "SortMergeJoin" in plan_of(skew.lookup_join(df, stored, ["c0"], stored=True))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_standard_join(spark, join_path, how):
    df = spark.range(900).selectExpr("id", "nullif(id % 500, 7) AS key")
    lookup_df = spark.range(0, 600, 20).selectExpr(
        "int(nullif(id % 540, 60)) AS key", "-id AS found"
    )
    joined_df = skew.sparse_join(df, lookup_df, "key", how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        df.join(lookup_df, "key", how)
    )


def test_unchanged_rows_are_not_shuffled(spark):
    df = spark.range(0, 4000, 1, 4).selectExpr("id AS row_id", "'old' AS cell")
    changes_df = spark.range(0, 10**7).where("id % 100 = 0 AND id < 4000")
    changes_df = changes_df.selectExpr(
        "id AS row_id", "'cell' AS col_name", "'new' AS new_value"
    )
    updated_df = repair.apply_changes(df, changes_df, ["cell"])
    rows = collect_sorted_tuples(
        updated_df.select("row_id", "cell", F.spark_partition_id())
    )
    assert sorted(row_id for row_id, cell, _ in rows if cell == "new") == [
        *range(0, 4000, 100)
    ]
    changed_partitions, unchanged_partitions = (
        {partition_id for _, cell, partition_id in rows if cell == state}
        for state in ("new", "old")
    )
    assert (
        len(rows) == 4000
        and len(unchanged_partitions) == 4
        and not changed_partitions & unchanged_partitions
    )
