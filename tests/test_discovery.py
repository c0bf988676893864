"""Tests for dependency discovery, compared with a brute-force search in pure Python."""

import pytest
from pyspark.sql import functions as F

import rulesift
from rulesift import Dependency
from rulesift.dependency import generate_candidates
from rulesift.plans import cascade, screens, search, variants, verification
from rulesift.plans.greedy import greedy_determinants
from rulesift.plans.resumable import discover_resumably
from tests import tables
from tests.tables import (
    collect_dependencies,
    dependency_holds,
    find_minimal_dependencies,
    collect_records,
    table,
    generate_rows_with_dependencies,
    collect_sorted_tuples,
)

COLUMNS = list("abcdef")


@pytest.fixture
def tangled(spark):
    return table(spark, "a b c d e f", generate_rows_with_dependencies(seed=1))


@pytest.fixture(params=["small", "large"])
def table_size(request, monkeypatch):
    """Run a test with the default thresholds, then with ones that force the large-table code path."""
    if request.param == "large":
        monkeypatch.setattr(screens, "ROWS_PER_BLOCK", 3)
        monkeypatch.setattr(screens, "_CANDIDATES_PER_TASK", 60)
        monkeypatch.setattr(screens, "_LEFT_SIDES_PER_CLUSTERING", 1)
        monkeypatch.setattr(search, "WIDEST_COLLAPSE", 2)
        monkeypatch.setattr(search, "CHEAP_OBSERVATIONS", 0)
        monkeypatch.setattr(search, "SMALLEST_SAMPLE", 10)
        monkeypatch.setattr(search, "CANDIDATES_PER_JOB", 40)
        monkeypatch.setattr(search, "CANDIDATES_PER_LATTICE", 130)


def test_discover_hard(tangled, table_size):
    tangled = tangled.withColumn("e", F.expr("string(a < b)"))
    rows = collect_records(tangled)
    expected = find_minimal_dependencies(
        COLUMNS, lambda dep: dependency_holds(rows, dep), max_lhs=5
    )
    assert {len(dep.lhs) for dep in expected} >= {1, 2, 3}
    assert (
        collect_dependencies(rulesift.discover_hard(tangled, max_lhs=None)) == expected
    )


def test_discover_soft_with_p_min(tangled, table_size):
    rows = collect_records(tangled)
    passing = find_minimal_dependencies(
        COLUMNS, lambda dep: tables.p_min(rows, dep) >= 0.6
    )
    expected = {
        dep: tables.p_min(rows, dep)
        for dep in passing
        if not dependency_holds(rows, dep)
    }
    actual = rulesift.discover_soft(tangled, tau=0.6).collect()
    assert (
        expected
        and {Dependency(row.lhs, row.rhs): row.score for row in actual} == expected
    )


def test_discover_soft_with_p_peak(tangled, join_path):
    rows = collect_records(tangled)
    expected = find_minimal_dependencies(
        COLUMNS, lambda dep: 0.7 <= tables.p_peak(rows, dep) < 1
    )
    result_df = rulesift.discover_soft(tangled, tau=0.7, score="p_peak")
    assert expected and collect_dependencies(result_df) == expected


def test_finds_wide_lhs_among_candidates_without_large_groups(spark):
    bit_exprs = [
        f"string(bit_get(id, {position})) AS {name}"
        for position, name in enumerate("abcd")
    ]
    parity_expr = "string(if(id < 16, 9, bit_count(id % 16) % 2)) AS e"
    df = spark.range(160).selectExpr(*bit_exprs, parity_expr, "string(id) AS f")
    rows = collect_records(df)
    expected = find_minimal_dependencies(
        COLUMNS, lambda dep: 0.9 <= tables.p_peak(rows, dep) < 1, 5
    )
    assert Dependency(tuple("abcd"), "e") in expected
    assert (
        collect_dependencies(rulesift.discover_soft(df, 0.9, "p_peak", max_lhs=5))
        == expected
    )


@pytest.mark.parametrize("delta", [0, 1, 2])
def test_discover_delta(tangled, table_size, delta):
    rows = collect_records(tangled)
    passing = find_minimal_dependencies(
        COLUMNS, lambda dep: tables.max_dist(rows, dep) <= delta
    )
    result_rows = rulesift.discover_delta(tangled, delta).collect()
    distances = {Dependency(row.lhs, row.rhs): row.max_dist for row in result_rows}
    assert distances == {dep: tables.max_dist(rows, dep) for dep in passing}


def test_hard_dependencies_prune_soft_and_delta_results(tangled):
    result_df = rulesift.discover_all(tangled, hard=True, tau=0.9, delta=1)
    hard_deps = collect_dependencies(result_df.where("kind = 'hard'"))
    unpruned_deps = collect_dependencies(rulesift.discover_delta(tangled, 1))
    expected = {
        dep for dep in unpruned_deps if not any(rule.implies(dep) for rule in hard_deps)
    }
    assert (
        collect_dependencies(result_df.where("kind = 'delta'"))
        == expected
        < unpruned_deps
    )
    assert Dependency("a", "e") in expected & collect_dependencies(
        result_df.where("kind = 'soft'")
    )


def test_threshold_is_inclusive(spark):
    df = table(spark, "a b", [("x", "1")] * 199 + [("x", "2")])
    for score in ("p_min", "p_peak"):
        assert collect_sorted_tuples(
            rulesift.discover_soft(df, 0.995, score), "rhs", "score"
        ) == [("b", 0.995)]


def test_degenerate_tables(spark):
    def discover(df):
        return collect_dependencies(
            rulesift.discover_all(df, hard=True, tau=0.5, delta=1)
        )

    assert discover(table(spark, "a b", [])) == set()
    assert discover(table(spark, "a", ["x", "y"])) == set()
    single_row_df = table(spark, "a.b task", ["xy"])
    assert discover(single_row_df) == {
        Dependency("a.b", "task"),
        Dependency("task", "a.b"),
    }


def test_rejects_invalid_settings(tangled):
    for settings in (
        {"tau": 1.5},
        {"tau": 0.9, "score": "best"},
        {"delta": -1},
        {"max_lhs": 0},
    ):
        with pytest.raises(ValueError):
            rulesift.discover_all(tangled, **settings)


def test_detects_single_violation_outside_screened_blocks(spark, monkeypatch):
    monkeypatch.setattr(screens, "ROWS_PER_BLOCK", 50)
    df = spark.range(30_000).selectExpr(
        "id div 2 AS a", "id div 4 AS b", "id = 20001 AS odd"
    )
    assert collect_dependencies(rulesift.discover_hard(df)) == {Dependency("a", "b")}


def test_task_input_is_bounded_and_sampling_runs_once(spark, monkeypatch):
    monkeypatch.setattr(screens, "_LEFT_SIDES_PER_CLUSTERING", 1)
    monkeypatch.setattr(search, "WIDEST_COLLAPSE", 2)
    monkeypatch.setattr(search, "SMALLEST_SAMPLE", 100)
    monkeypatch.setattr(search, "CANDIDATES_PER_JOB", 2)
    block_sizes, sampling_calls = [], []

    def spy_search(blocks_df, *args, original=screens._search):
        block_sizes.extend(
            size for _, size in blocks_df.groupBy("task").count().collect()
        )
        return original(blocks_df, *args)

    def spy_nested_samples(
        input_df, fractions, original=search.nested_samples, **kwargs
    ):
        sampling_calls.append(fractions)
        return original(input_df, fractions, **kwargs)

    monkeypatch.setattr(screens, "_search", spy_search)
    monkeypatch.setattr(search, "nested_samples", spy_nested_samples)
    df = spark.range(2000).selectExpr(
        "greatest(id, 1500) AS hot", "hot % 7 AS b", "b < 3 AS c"
    )
    assert len(collect_dependencies(rulesift.discover_hard(df))) == 3
    assert (
        len(block_sizes) > 8 and max(block_sizes) < 1000 and sampling_calls == [[0.1]]
    )


def test_anchors_preserve_verification_results_and_group_counts(
    spark, monkeypatch, join_path
):
    monkeypatch.setattr(verification, "ANCHOR_OBSERVATIONS", 0)
    rows = [
        (str(n), str(max(n, 9)), *row[:4])
        for n, row in enumerate(generate_rows_with_dependencies(2, 80))
    ]
    df = table(spark, "a b c d e f", rows)
    records = collect_records(df)
    candidates = generate_candidates(COLUMNS)
    expected = {
        dep: len(tables.groups(records, dep))
        for dep in candidates
        if dependency_holds(records, dep)
    }
    assert verification.holding_candidates(df, len(rows), candidates) == expected


def test_discovers_dependencies_masked_by_missing_values(tangled, table_size):
    rows = collect_records(tangled)

    def holds_on_complete_rows(dep):
        complete_rows = [row for row in rows if all(row[name] for name in dep.columns)]
        return bool(complete_rows) and dependency_holds(complete_rows, dep)

    actual = collect_dependencies(variants.discover_ignoring_missing(tangled))
    assert Dependency("a", "c") in actual and actual == find_minimal_dependencies(
        COLUMNS, holds_on_complete_rows
    )


def test_discover_by_row_error(tangled, table_size):
    rows = collect_records(tangled)
    expected = find_minimal_dependencies(
        COLUMNS, lambda dep: tables.count_violating_rows(rows, dep) <= 6
    )
    assert (
        collect_dependencies(variants.discover_by_row_error(tangled, 6 / len(rows)))
        == expected
    )


def test_key_discovery_ignores_exact_duplicates_but_rejects_key_collisions(spark):
    rows = ["xp1", "xp1", "xq2", "yp3"]
    keys_df = variants.discover_keys(table(spark, "a b rest", rows), ["a", "b"])
    assert collect_sorted_tuples(keys_df) == [(["a", "b"], 2)]
    assert variants.discover_keys(
        table(spark, "a b rest", [*rows, "yp4"]), ["a", "b"]
    ).isEmpty()


def test_greedy_breaks_ties_by_column_order_and_stops_without_improvement(
    spark, join_path
):
    rows = ["xxp1k", "xxq2k", "yyp3k", "yyq3k", "zzp4k", "zzp5k"]
    steps_df = greedy_determinants(
        table(spark, "a b c t k", rows), ["t", "k"], list("abctk")
    )
    assert collect_sorted_tuples(steps_df) == [("t", 1, "a", 2), ("t", 2, "c", 1)]


def test_cascade_prunes_refuted_candidates_and_stops_when_none_remain(
    spark, monkeypatch
):
    tested_ids = []
    original = cascade.broken_candidates

    def spy_broken_candidates(sample_df, remaining_candidates, delta):
        tested_ids.append(set(remaining_candidates))
        return original(sample_df, remaining_candidates, delta)

    monkeypatch.setattr(cascade, "broken_candidates", spy_broken_candidates)
    df = spark.range(2000).select("id", F.lit("x").alias("same"))
    sample_diff_df = rulesift.sample_rows(df, 0.5, key="id").subtract(
        rulesift.sample_rows(df, 0.1, key="id")
    )
    df = df.withColumn("rare", F.col("id") == sample_diff_df.first().id)
    candidates = [Dependency("same", "id"), Dependency("same", "rare")]
    result_df = rulesift.sample_cascade(df, candidates, [0.0, 0.1, 0.5, 0.9], key="id")
    assert collect_sorted_tuples(result_df) == [(0, 0.1, False), (1, 0.5, False)]
    assert tested_ids == [{0, 1}, {1}]


def test_discovery_resumes_from_checkpoint(tangled, tmp_path):
    checkpoint_dir = str(tmp_path)
    columns = list("abcd")
    assert discover_resumably(tangled, checkpoint_dir, columns, stop_after=1).isEmpty()
    partial_write_dir = tmp_path / "0000000002-rows-abc"
    partial_write_dir.mkdir()
    (partial_write_dir / "part-0.parquet").write_text(
        "a write that died, made up for this test"
    )

    resumed_df = discover_resumably(tangled, checkpoint_dir, columns)
    assert (
        collect_dependencies(resumed_df)
        == collect_dependencies(rulesift.discover_hard(tangled, columns))
        != set()
    )
    assert collect_sorted_tuples(resumed_df.select("run_no").distinct()) == [(2,)]

    checkpoint_paths = sorted(tmp_path.rglob("*"))
    unreadable_df = tangled.withColumn(
        "a", F.raise_error("nothing is left to search").cast("string")
    )
    assert collect_sorted_tuples(
        discover_resumably(unreadable_df, checkpoint_dir, columns)
    ) == collect_sorted_tuples(resumed_df)
    assert sorted(tmp_path.rglob("*")) == checkpoint_paths
    with pytest.raises(ValueError, match="other columns"):
        discover_resumably(tangled, checkpoint_dir, ["a", "b"])


def test_row_limit_counts_data_rows_in_read_order(spark, tmp_path):
    (tmp_path / "1.tsv").write_text("a\tb\tc\nx\t1\t-\na\tb\tc\ny\t1\t-\n")
    (tmp_path / "2.tsv").write_text("a\tb\tc\n" + "x\t2\t-\n" * 50)
    result_df = rulesift.discover_file(spark, str(tmp_path), n_columns=2, n_rows=2)
    assert collect_dependencies(result_df) == {Dependency("a", "b")}
    assert rulesift.discover_file(spark, str(tmp_path), n_columns=2).isEmpty()
