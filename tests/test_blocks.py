"""Tests for encoded-block and batch operations, compared with pure-Python reference results."""

import math
import re
from collections import Counter
from functools import partial
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import rulesift
from rulesift import Dependency
from rulesift.dependency import generate_candidates
from rulesift.operators import blocks, contingency, distances, pairwise, scoring, shapes
from rulesift.plans import (
    delivery,
    greedy,
    normalization,
    pivots,
    screens,
    search,
    verification,
)
from rulesift.plans.discovery import trial_run
from rulesift.plans.peaks import find_high_peak_dependencies
from tests import tables
from tests.tables import (
    collect_dependencies,
    dependency_holds,
    find_minimal_dependencies,
    collect_records,
    has_same_rows,
    collect_sorted_tuples,
)


@pytest.fixture
def bulk(monkeypatch):
    """Lower thresholds so test tables have dictionary-encoded and hashed columns, frequent and rare values."""
    monkeypatch.setattr(contingency, "BULK_OBSERVATIONS", 0)
    monkeypatch.setattr(search, "BULK_OBSERVATIONS", 0)
    monkeypatch.setattr(search, "_FEWEST_GROUPINGS_IN_BULK", 1)
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 24)
    monkeypatch.setattr(blocks, "_ROWS_PER_VALUE", 4)
    monkeypatch.setattr(blocks, "_MOST_LISTED", 50)


@pytest.fixture
def uneven(spark):
    column_exprs = {
        "phone": "if(n % 3 = 0, n, null)",
        "name": "if(n % 4 = 0, 0, n % 37)",
        "town": "n % 6",
        "region": "n % 2",
        "late": "n DIV 100 % 3",
        "code": "pmod(hash(if(n % 3 = 0, n, -1), if(n % 4 = 0, 0, n % 37), n % 6), 90)",
    }
    numbers_df = spark.range(0, 330, 1, 3).selectExpr("id % 300 AS n")
    return numbers_df.selectExpr(
        *(f"string({sql}) AS {name}" for name, sql in column_exprs.items())
    )


@pytest.fixture
def stored(uneven, bulk, monkeypatch, tmp_path):
    """Write the skewed table to disk and treat it as large, with multiple batches per task."""
    monkeypatch.setattr(contingency, "ROWS_PER_BLOCK", 24)
    monkeypatch.setattr(contingency, "OBSERVATIONS_PER_TASK", 900)
    conf = uneven.sparkSession.conf
    conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    yield rulesift.write_report(uneven, str(tmp_path / "uneven"))
    conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def refuse(*_, **__):
    raise AssertionError("a large table must not be multiplied by its candidates")


def test_bulk_hard_discovery_avoids_candidate_expansion(uneven, bulk, monkeypatch):
    monkeypatch.setattr(verification, "expand_candidates", refuse)
    rows = collect_records(uneven)
    expected = find_minimal_dependencies(
        uneven.columns, lambda dep: dependency_holds(rows, dep)
    )
    assert {len(dep.lhs) for dep in expected} >= {1, 3}
    assert collect_dependencies(rulesift.discover_hard(uneven)) == expected


def test_pivot_verification_counts_each_group_once(uneven, bulk):
    rows = collect_records(uneven)
    candidates = generate_candidates(uneven.columns)
    expected = {
        dep: len(tables.groups(rows, dep))
        for dep in candidates
        if dependency_holds(rows, dep)
    }
    encoded = blocks.EncodedTable.of(uneven, uneven.columns)
    assert pivots.verify_by_pivots(uneven, len(rows), candidates, encoded) == expected


def test_increasing_trial_sizes_preserve_verification_results(uneven, bulk):
    rows, candidates = collect_records(uneven), generate_candidates(uneven.columns)
    candidates += [Dependency(dep.lhs, name) for dep in candidates for name in dep.lhs]
    expected = {
        dep: len(tables.groups(rows, dep))
        for dep in candidates
        if dependency_holds(rows, dep)
    }
    encoded = blocks.EncodedTable.of(uneven, uneven.columns, rows_per_block=10)
    assert pivots.verify_by_pivots(uneven, len(rows), candidates, encoded) == expected


def test_detects_violations_across_partitions(spark):
    df = spark.range(0, 90, 1, 3).selectExpr("id % 2 AS a", "id DIV 30 AS b")
    assert pivots.verify_by_pivots(df, 90, generate_candidates(["a", "b"])) == {}


def test_block_size_is_bounded_for_skewed_keys(uneven, bulk):
    encoded = blocks.EncodedTable.of(uneven, uneven.columns)
    sizes_df = encoded.map_blocks(
        {("phone", "name"): []}, lambda block: [{"n": block.n_rows}], "n long"
    )
    assert max(row.n for row in sizes_df.collect()) <= 2 * blocks.ROWS_PER_BLOCK


def test_incoming_rows_are_validated_against_reference_groups(uneven, bulk, join_path):
    reference_rows = collect_records(uneven)
    rules = sorted(
        find_minimal_dependencies(
            uneven.columns, lambda dep: dependency_holds(reference_rows, dep)
        )
    )
    # Inject synthetic errors into the incoming rows.
    overrides = [
        {},
        {"region": "1"},
        {"code": "x"},
        {"town": "new", "late": ""},
        {"name": "0"},
    ]
    rows = [row | overrides[i % 5] for i, row in enumerate(reference_rows)]
    incoming_df = tables.make_table_with_row_ids(
        uneven.sparkSession, " ".join(uneven.columns), [row.values() for row in rows]
    )
    expected = [
        (row_id, rule_id)
        for rule_id, rule in enumerate(rules)
        for reference_groups in [tables.groups(reference_rows, rule)]
        for row_id, row in enumerate(rows)
        if reference_groups[tuple(row[name] for name in rule.lhs)].keys()
        - {row[rule.rhs]}
    ]
    result_df = delivery.find_contradictions(uneven, incoming_df, rules, "row_id")
    assert expected and has_same_rows(result_df, expected)


def test_bulk_search_avoids_candidate_expansion_for_frequent_values(
    uneven, bulk, monkeypatch
):
    monkeypatch.setattr(verification, "expand_candidates", refuse)
    df = uneven.selectExpr("*", "concat('town ', town) AS label")
    rows = collect_records(df)
    expected = find_minimal_dependencies(
        df.columns, lambda dep: dependency_holds(rows, dep)
    )
    with search.SearchContext(df) as context:
        actual = context.hard_by_representatives()
    assert actual == {dep: len(tables.groups(rows, dep)) for dep in expected}


def test_shape_scores_match_soft_scores(uneven, bulk):
    edge_cases = [
        Dependency(lhs, name) for name in uneven.columns for lhs in [(), (name, "town")]
    ]
    candidates = [*generate_candidates(uneven.columns), *edge_cases]
    shapes_df = shapes.group_shapes(
        blocks.EncodedTable.of(uneven, uneven.columns), candidates
    )
    assert collect_sorted_tuples(
        shapes.score_shapes(shapes_df)
    ) == collect_sorted_tuples(rulesift.soft_scores(uneven, candidates))


def test_bulk_soft_discovery_scores_all_groups(uneven, bulk, monkeypatch):
    monkeypatch.setattr(screens, "BULK_OBSERVATIONS", 1)
    monkeypatch.setattr(contingency, "expand_candidates", refuse)
    rows = collect_records(uneven)
    passing = find_minimal_dependencies(
        uneven.columns, lambda dep: tables.p_min(rows, dep) >= 0.4
    )
    expected = {
        dep: tables.p_min(rows, dep)
        for dep in passing
        if not dependency_holds(rows, dep)
    }
    actual = rulesift.discover_soft(uneven, tau=0.4).collect()
    assert (
        expected
        and {Dependency(row.lhs, row.rhs): row.score for row in actual} == expected
    )


def test_normalization_encodes_large_table_once(spark, bulk, monkeypatch, tmp_path):
    calls = []

    def spy_value_counts(*args, original=blocks._value_counts):
        calls.append(args)
        return original(*args)

    monkeypatch.setattr(blocks, "_value_counts", spy_value_counts)
    monkeypatch.setattr(contingency, "expand_candidates", refuse)
    column_exprs = [
        "id % 4 AS a",
        "id % 5 AS b",
        "(a + b) % 3 AS of_two",
        "id % 7 AS other",
    ]
    df = spark.range(420).selectExpr("id AS row_id", *column_exprs)
    summary_df = normalization.normalize_schema(df, df.columns[1:], str(tmp_path))
    assert (["a", "b"], ["of_two"], 20) in collect_sorted_tuples(
        summary_df, "key_cols", "other_cols", "n_rows"
    )
    assert len(calls) == 1


def test_normalization_planning_scans_wide_table_once(
    spark, bulk, monkeypatch, tmp_path
):
    column_exprs = [
        "id % 4 AS a",
        "id % 5 AS b",
        "id % 3 AS c",
        "(a + b) % 3 AS of_two",
        "0 AS same",
    ]
    column_exprs += ["(a + b + c) % 2 AS of_three", "id DIV 2 AS couple"]
    df = spark.range(0, 420, 1, 2).selectExpr("id AS row_id", *column_exprs)
    n_read = spark.sparkContext.accumulator(0)
    n_read_before_write = []

    def count_rows_read(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    def spy_write_decomposition(
        instrumented_df, *args, original=normalization.write_decomposition
    ):
        n_read_before_write.append(n_read.value)
        return original(df, *args)

    def normalize_and_collect(input_df, output_dir):
        summary_df = normalization.normalize_schema(
            input_df, df.columns[1:], str(output_dir)
        )
        return collect_sorted_tuples(summary_df), collect_sorted_tuples(
            spark.read.parquet(str(output_dir / "passed_over"))
        )

    expected = normalize_and_collect(df, tmp_path / "narrow")
    monkeypatch.setattr(search, "WIDEST_COLLAPSE", 2)
    monkeypatch.setattr(search, "is_columnar", lambda _: True)
    monkeypatch.setattr(normalization, "write_decomposition", spy_write_decomposition)
    assert (
        normalize_and_collect(
            df.mapInArrow(count_rows_read, df.schema), tmp_path / "wide"
        )
        == expected
    )
    # One pass reads the values. The other is a row count, which a stored table gets from its file footers.
    assert n_read_before_write == [2 * 420]


def test_bulk_greedy_search_aggregates_once_per_step(uneven, bulk, monkeypatch):
    calls = []

    def spy_group_shapes(*args):
        calls.append(args)
        return shapes.group_shapes(*args)

    monkeypatch.setattr(search, "group_shapes", spy_group_shapes)
    rows, expected = collect_records(uneven), []
    for target in ("code", "late"):
        lhs = ()
        for round_no in (1, 2):
            candidates = [
                Dependency((*lhs, c), target) for c in uneven.columns if c != target
            ]
            best = min(
                candidates, key=lambda dep: tables.count_violating_rows(rows, dep)
            )
            lhs = best.lhs
            expected.append(
                (target, round_no, lhs[-1], tables.count_violating_rows(rows, best))
            )
    steps_df = greedy.greedy_determinants(
        uneven, ["code", "late"], uneven.columns, max_steps=2
    )
    assert has_same_rows(steps_df, expected) and len(calls) == 2


def test_dependency_matrix_is_exact_without_shuffling_string_pairs(
    uneven, bulk, capsys
):
    rows = collect_records(uneven)
    expected = [
        (
            *dep.columns,
            tables.p_min(rows, dep),
            tables.p_peak(rows, dep),
            n_agree / len(rows),
        )
        for dep in generate_candidates(uneven.columns, max_lhs=1)
        for n_agree in [len(rows) - tables.count_violating_rows(rows, dep)]
    ]
    matrix_df = pairwise.dependency_matrix(uneven)
    matrix_df.explain()
    assert "value_a" not in capsys.readouterr().out and has_same_rows(
        matrix_df, expected
    )


@pytest.mark.parametrize("tau", [0.3, 0.5])
def test_finds_peaks_in_blocks_and_frequent_groups(uneven, bulk, tau):
    rows = collect_records(uneven)
    candidates = generate_candidates(uneven.columns)
    peaks = {dep: tables.p_peak(rows, dep) for dep in candidates}
    with search.SearchContext(uneven) as context:
        actual = find_high_peak_dependencies(context.coded(), tau, candidates)
    assert actual and actual == {
        dep: peak for dep, peak in peaks.items() if tau <= peak < 1
    }


def test_mutual_information_uses_fewer_rows_than_distinct_value_pairs(
    uneven, bulk, monkeypatch
):
    rows, shape_dfs = collect_records(uneven), []

    def count_values(*names):
        return Counter(tuple(row[name] for name in names) for row in rows).values()

    def entropy(*names):
        return -sum(
            n / len(rows) * math.log2(n / len(rows)) for n in count_values(*names)
        )

    def spy_group_shapes(*args):
        shape_dfs.append(shapes.group_shapes(*args))
        return shape_dfs[-1]

    monkeypatch.setattr(pairwise, "group_shapes", spy_group_shapes)
    pairs = list(combinations(uneven.columns, 2))
    expected = {(a, b): entropy(a) + entropy(b) - entropy(a, b) for a, b in pairs}
    assert pairwise.mutual_information(uneven) == pytest.approx(expected, abs=1e-12)
    assert 5 * shape_dfs[0].count() < sum(len(count_values(*pair)) for pair in pairs)


def test_trial_run_verifies_large_file_in_blocks(
    spark, uneven, bulk, monkeypatch, tmp_path
):
    monkeypatch.setattr(contingency, "expand_candidates", refuse)
    rows = collect_records(uneven)
    lines = [uneven.columns, *(row.values() for row in rows)]
    (tmp_path / "rows.tsv").write_text(
        "".join("\t".join(line) + "\n" for line in lines)
    )
    trial_deps = find_minimal_dependencies(
        uneven.columns, lambda dep: dependency_holds(rows[:20], dep)
    )
    result_rows = trial_run(spark, str(tmp_path), n_columns=6, n_rows=20).collect()
    actual = {Dependency(row.lhs, row.rhs): row.holds_on_all for row in result_rows}
    assert actual == {dep: dependency_holds(rows, dep) for dep in trial_deps}
    assert set(actual.values()) == {True, False}


@pytest.mark.parametrize("filled_lhs", [False, True])
def test_batched_pair_counts_match_unbatched(uneven, stored, monkeypatch, filled_lhs):
    lhs_cases = [(), "phone", ("town", "town"), ("code", "name"), uneven.columns[:4]]
    candidates = [Dependency(lhs, "code") for lhs in lhs_cases]
    expected = collect_sorted_tuples(
        contingency.pair_counts(uneven, candidates, filled_lhs=filled_lhs)
    )
    monkeypatch.setattr(contingency, "expand_candidates", refuse)
    assert (
        collect_sorted_tuples(
            contingency.pair_counts(stored, candidates, filled_lhs=filled_lhs)
        )
        == expected
    )


def test_batched_information_scores_match_unbatched(uneven, stored, monkeypatch):
    candidates = generate_candidates(uneven.columns, max_lhs=1)
    expected = collect_sorted_tuples(scoring.information_scores(uneven, candidates))
    monkeypatch.setattr(contingency, "expand_candidates", refuse)
    actual = collect_sorted_tuples(scoring.information_scores(stored, candidates))
    assert actual == [pytest.approx(row, abs=1e-12) for row in expected]


@pytest.mark.parametrize("delta", [0, 1])
def test_merges_partial_group_aggregates(uneven, stored, delta):
    candidates = generate_candidates(uneven.columns, max_lhs=2)
    for aggregate in (
        contingency.group_summaries,
        partial(distances.sized_diameters, delta=delta),
    ):
        assert collect_sorted_tuples(
            aggregate(stored, candidates)
        ) == collect_sorted_tuples(aggregate(uneven, candidates))


def test_batched_delta_scores_avoid_candidate_expansion(uneven, stored, monkeypatch):
    monkeypatch.setattr(contingency, "expand_candidates", refuse)
    rows = collect_records(uneven)
    candidates = generate_candidates(uneven.columns, max_lhs=1)
    expected = [
        (i, min(3, tables.max_dist(rows, dep))) for i, dep in enumerate(candidates)
    ]
    assert has_same_rows(rulesift.delta_scores(stored, candidates, delta=2), expected)


def test_distinct_rhs_values_partition_count_scales_with_table_size(uneven, stored):
    candidates = generate_candidates(uneven.columns, max_lhs=2)
    values_df = contingency.distinct_rhs_values(stored, candidates)
    n_partitions = values_df.select(F.spark_partition_id()).distinct().count()
    assert n_partitions * contingency.OBSERVATIONS_PER_TASK >= stored.count() * len(
        candidates
    )
    assert collect_sorted_tuples(values_df) == collect_sorted_tuples(
        contingency.distinct_rhs_values(uneven, candidates)
    )


def test_large_file_batches_are_aggregated_by_multiple_tasks(
    uneven, stored, monkeypatch
):
    partition_sizes = []

    def spy_repartition(pairs_df, *args, original=type(stored).repartition):
        if "rhs_value" in args:
            partition_sizes.extend(
                n for _, n in pairs_df.groupBy(F.spark_partition_id()).count().collect()
            )
        return original(pairs_df, *args)

    monkeypatch.setattr(contingency, "OBSERVATIONS_PER_SCAN_TASK", 900, raising=False)
    monkeypatch.setattr(type(stored), "repartition", spy_repartition)
    candidates = generate_candidates(uneven.columns, max_lhs=1)
    values_df = contingency.distinct_rhs_values(stored, candidates)
    assert max(partition_sizes) < sum(partition_sizes) / 4
    assert collect_sorted_tuples(values_df) == collect_sorted_tuples(
        contingency.distinct_rhs_values(uneven, candidates)
    )
