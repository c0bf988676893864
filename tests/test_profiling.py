"""Test column statistics, value mappings and relationships between columns."""

import pytest
from pyspark.sql import functions as F

import rulesift
from rulesift.operators import drift, relations
from rulesift.operators.sampling import nested_samples
from tests.tables import (
    make_table_with_row_ids,
    has_same_rows,
    table,
    collect_sorted_tuples,
)


def test_null_and_empty_string_are_equivalent_and_the_only_missing_values(spark):
    df = table(
        spark, "a", [(None,), ("",), (" ",), ("7",), ("07",), ("NULL",), ("7",), ("7",)]
    )
    assert collect_sorted_tuples(rulesift.distinct_counts(df)) == [("a", 5)]
    assert collect_sorted_tuples(rulesift.missing_counts(df)) == [("a", 8, 2, 0.25)]


def test_profiling_empty_table_reports_all_columns(spark):
    df = table(spark, "a b", [])
    assert collect_sorted_tuples(rulesift.distinct_counts(df)) == [("a", 0), ("b", 0)]
    assert collect_sorted_tuples(rulesift.missing_counts(df)) == [
        ("a", 0, 0, None),
        ("b", 0, 0, None),
    ]
    assert rulesift.profile_table(df).count() == 2


def test_typed_columns_are_compared_as_strings(spark):
    df = spark.range(6).select(
        "id", (F.col("id") % 2 == 0).alias("even"), F.lit(1.5).alias("x")
    )
    assert collect_sorted_tuples(rulesift.uninformative_columns(df)) == [
        ("id", "key"),
        ("x", "constant"),
    ]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([("a", "1"), ("a", "1"), ("b", "2")], True),
        ([("a", "2"), ("b", "1")], True),
        ([("", "1"), (None, "1"), ("b", "2")], True),
        ([("a", "1"), ("a", "2"), ("b", "1")], False),
        ([("a", "1"), ("b", "1")], False),
    ],
)
def test_one_to_one(spark, rows, expected):
    assert (
        rulesift.one_to_one(table(spark, "l r", rows)).first().is_one_to_one is expected
    )


def test_middle_of_three_adjacent_equivalent_columns_is_redundant(spark):
    df = table(spark, "a b c", [("a", "1", "p"), ("a", "1", "p"), ("b", "2", "q")])
    assert collect_sorted_tuples(rulesift.redundant_columns(df)) == [("b", "a")]
    assert rulesift.select_kept(df, rulesift.profile_table(df)).columns == ["a", "c"]
    assert rulesift.select_kept(df, rulesift.profile_table(df, deny=["a"])).columns == [
        "c"
    ]


def test_frequency_mapping_can_mismatch_values_with_tied_counts(spark):
    df = table(
        spark, "l r other", [("a", "2", ""), ("b", "1", ""), *[("c", "3", "")] * 2]
    )
    assert collect_sorted_tuples(rulesift.frequency_mapping(df)) == [
        ("l", "r", 1, "a", "1", 0),
        ("l", "r", 2, "b", "2", 0),
        ("l", "r", 3, "c", "3", 2),
    ]


def test_mapping_allows_multiple_labels_per_code(spark, join_path):
    rows = [("a", "Apple"), ("a", "Ape"), ("a", "Ant"), ("z", "Zebra"), (None, "")]
    entries = [("a", "Apple"), ("a", "Apple"), ("a", "Ape"), ("", None)]
    mapping_df = table(
        spark,
        "left_col right_col left_value right_value",
        [*(("code", "label", *entry) for entry in entries), ("code", None, "a", "Ant")],
    )
    violations_df = rulesift.mapping_violations(
        table(spark, "code label", rows), mapping_df
    )
    assert collect_sorted_tuples(violations_df) == [("code", "label", 5, 2, 1)]


def test_equivalent_columns_handles_fingerprint_collisions(spark, monkeypatch):
    df = make_table_with_row_ids(spark, "a b c d", ["xp1m", "xq1n", "yp2m", "yq2n"])
    expected = [("a", "a", 2), ("b", "b", 2), ("c", "a", 2), ("d", "b", 2)]
    assert (
        collect_sorted_tuples(relations.equivalent_columns(df, list("abcd")))
        == expected
    )
    monkeypatch.setattr(relations, "_lookalike_columns", lambda *_: [list("abcd")])
    assert (
        collect_sorted_tuples(relations.equivalent_columns(df, list("abcd")))
        == expected
    )


def test_inclusion_ignores_missing_values(spark):
    df = table(
        spark, "few many blank", [("1", "1", ""), ("", "2", None), ("1", "3", "")]
    )
    assert collect_sorted_tuples(relations.value_inclusion(df)) == [
        ("few", "many", 1, 1)
    ]


def test_drift_distance_is_null_for_empty_table(spark):
    old_df = table(spark, "a", ["x", "x", "y", "z"])
    new_df = table(spark, "a", ["x", "w"])
    assert collect_sorted_tuples(drift.profile_drift(old_df, new_df)) == [
        ("a", 1, 2, 0.5)
    ]
    assert collect_sorted_tuples(drift.profile_drift(old_df, new_df.limit(0))) == [
        ("a", 0, 3, None)
    ]


def test_ordered_limit_is_deterministic(spark):
    shuffled_df = spark.range(100).repartition(5)
    assert has_same_rows(
        rulesift.limit_rows(shuffled_df, 2, order_by="id"), [(0,), (1,)]
    )


def test_keyed_sample_preserves_groups_regardless_of_partitioning(spark):
    df = spark.range(3000).withColumn("person", F.col("id") % 1000)
    sample_df = rulesift.sample_rows(df, 0.1, key="person")
    assert collect_sorted_tuples(sample_df) == collect_sorted_tuples(
        rulesift.sample_rows(df.repartition(7), 0.1, key="person")
    )
    assert collect_sorted_tuples(
        sample_df.groupBy("person").count().select("count").distinct()
    ) == [(3,)]


def test_random_samples_are_seeded_and_nested(spark):
    df = spark.range(20_000)
    samples_df = nested_samples(df, [0.01, 0.5])
    assert collect_sorted_tuples(
        samples_df.where("stage = 1"), "id"
    ) == collect_sorted_tuples(rulesift.sample_rows(df, 0.01))
    assert samples_df.count() == pytest.approx(10_000, abs=400)
    assert [rulesift.sample_rows(df, fraction).count() for fraction in (0.0, 1.0)] == [
        0,
        20_000,
    ]
