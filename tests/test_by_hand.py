"""Small test cases with hand-computed expected results. All places and people are fictional."""

from datetime import date
from itertools import product
from string import ascii_letters

import pytest

import rulesift
from rulesift import Dependency, Layout
from rulesift.operators import distances, drift, pairwise, profiling, relations, scoring
from rulesift.plans import cascade, delivery, discovery, history, variants
from rulesift.sources.tables import create_local_table
from tests.tables import (
    FEED_SCHEMA,
    make_change_row,
    make_table_with_row_ids,
    has_same_rows,
    table,
    collect_sorted_tuples,
)

ZIP_TOWN_RULES = {7: Dependency("zip", "town")}
ADDRESS_ROWS = [
    ("1", "Ash", "N"),
    ("1", "Ash", "N"),
    ("1", "Ash", "N"),
    ("1", "Asj", "N"),
    ("2", "Elm", "N"),
    (None, "Oak", "S"),
    ("", None, "S"),
]


@pytest.fixture(scope="module")
def homes(spark):
    return table(spark, "zip town side", ADDRESS_ROWS)


def test_value_frequencies(homes):
    result_df = rulesift.value_frequencies(homes, ["zip"])
    assert collect_sorted_tuples(result_df) == [
        ("zip", "", 2),
        ("zip", "1", 4),
        ("zip", "2", 1),
    ]


def test_profile_per_segment(homes):
    result_df = profiling.profile_by(homes, "side", ["town"])
    assert collect_sorted_tuples(result_df) == [
        ("N", "town", 5, 3, 0, "Ash", 3),
        ("S", "town", 2, 2, 1, "Oak", 1),
    ]


def test_duplicate_records(spark):
    people_df = make_table_with_row_ids(spark, "name person", ["b9", "a1", "a1", "a2"])
    assert collect_sorted_tuples(
        relations.duplicate_records(people_df, ["name"], "person")
    ) == [(1, 3, 2)]


def test_intermediate_scoring_results(homes):
    pairs = [(zip_code or "", town or "") for zip_code, town, _ in ADDRESS_ROWS]
    expanded_df = rulesift.expand_candidates(homes, ZIP_TOWN_RULES)
    assert has_same_rows(
        expanded_df, [(7, zip_code, "", "", town) for zip_code, town in pairs]
    )
    assert has_same_rows(
        rulesift.distinct_rhs_values(homes, ZIP_TOWN_RULES)["x1", "rhs_value"],
        set(pairs),
    )
    sizes_df = rulesift.group_sizes(homes, ZIP_TOWN_RULES)
    assert collect_sorted_tuples(sizes_df, "x1", "n_group") == [
        ("", 2),
        ("1", 4),
        ("2", 1),
    ]
    assert collect_sorted_tuples(rulesift.peak_counts(homes, ZIP_TOWN_RULES)) == [
        (7, 3)
    ]
    ratios = collect_sorted_tuples(
        rulesift.group_ratios(homes, ZIP_TOWN_RULES),
        "x1",
        "majority_share",
        "peak_ratio",
    )
    assert ratios == [("", 1 / 2, 3 / 2), ("1", 3 / 4, 3 / 4), ("2", 1.0, 3.0)]


def test_majority_distances(homes):
    result_df = rulesift.majority_distances(homes, ZIP_TOWN_RULES)
    assert collect_sorted_tuples(
        result_df, "rhs_value", "n_rows", "majority_value", "dist"
    ) == [
        ("", 1, "", 0),
        ("Ash", 3, "Ash", 0),
        ("Asj", 1, "Ash", 1),
        ("Elm", 1, "Elm", 0),
        ("Oak", 1, "", 2),
    ]


def test_computes_one_distance_per_distinct_value_in_skewed_group(spark, join_path):
    skewed_df = spark.range(200_000).selectExpr(
        "'1' AS zip", "if(id < 50000, 0, id) AS town"
    )
    assert rulesift.majority_distances(skewed_df, ZIP_TOWN_RULES).count() == 150_001


def test_delta_two_avoids_pairwise_comparison_in_skewed_groups(spark, monkeypatch):
    monkeypatch.delattr(distances, "_tiles")
    rows = [("1", f"P{a}{b}-X", a * 3 + b) for a, b in product(ascii_letters, repeat=2)]
    candidates = [Dependency("zip", "near"), Dependency("zip", "far")]
    result_df = rulesift.delta_scores(
        table(spark, "zip near far", rows), candidates, delta=2
    )
    assert collect_sorted_tuples(result_df) == [(0, 2), (1, 3)]


def test_sample_scores_match_scoring_sampled_rows(spark):
    df = spark.range(400).selectExpr(
        "id", "id % 9 AS zip", "if(id % 50 = 0, 77, 7) AS town"
    )
    stage_scores_df = scoring.scores_on_samples(
        df, ZIP_TOWN_RULES, [0.0, 0.3, 1.0], key="id"
    )
    expected = []
    for stage, sample_df in [(2, rulesift.sample_rows(df, 0.3, key="id")), (3, df)]:
        scores = rulesift.soft_scores(sample_df, ZIP_TOWN_RULES).first()
        expected.append((7, stage, scores.n_rows, scores.p_peak, scores.p_min, 1))
    assert collect_sorted_tuples(stage_scores_df) == expected
    sample_scores_df = rulesift.soft_scores(
        rulesift.sample_rows(df, 0.3), ZIP_TOWN_RULES
    )
    assert collect_sorted_tuples(
        rulesift.soft_scores(df, ZIP_TOWN_RULES, sample=0.3)
    ) == collect_sorted_tuples(sample_scores_df)


def test_drift(spark):
    old_df, new_df = (
        table(spark, "a b c", rows) for rows in (["x1p", "x1q"], ["x1p", "x2p"])
    )
    candidates = [Dependency("a", "b"), Dependency("a", "c"), Dependency("b", "a")]
    assert collect_sorted_tuples(
        drift.dependency_drift(old_df, new_df, candidates)
    ) == [
        (0, 1.0, 0.5, "lost"),
        (1, 0.5, 1.0, "gained"),
        (2, 1.0, 1.0, "holds"),
    ]


def test_dependency_matrix(homes):
    assert collect_sorted_tuples(
        pairwise.dependency_matrix(homes, ["zip", "town"])
    ) == [
        ("town", "zip", 1.0, 1.0, 1.0),
        ("zip", "town", 1 / 2, 3 / 4, 5 / 7),
    ]


def test_dependency_can_hold_per_segment_but_not_globally(spark):
    df = table(spark, "side code label", ["N1a", "N2a", "S1b"])
    assert collect_sorted_tuples(
        variants.discover_per_segment(df, "side", ["code", "label"])
    ) == [
        ("N", ["code"], "label", False),
        ("S", ["code"], "label", False),
        ("S", ["label"], "code", False),
    ]


def test_threshold_sweep(homes):
    result_df = variants.threshold_sweep(homes, [0.8, 0.81], ["zip", "side"])
    assert collect_sorted_tuples(result_df) == [(0.8, ["side"], "zip", 0.8)]


def test_ranking_by_redundancy(homes):
    assert collect_sorted_tuples(variants.rank_by_redundancy(homes)) == [
        (["town"], "side", 2, 2),
        (["town"], "zip", 2, 2),
        (["zip"], "side", 4, 1),
    ]


def test_trial_run_dependency_can_fail_on_full_file(spark, tmp_path):
    (tmp_path / "1.tsv").write_text("a\tb\nx\t1\ny\t2\nx\t3\n")
    result_df = discovery.trial_run(spark, str(tmp_path), n_columns=2, n_rows=2)
    assert collect_sorted_tuples(result_df) == [
        (["a"], "b", 1, False),
        (["b"], "a", 1, True),
    ]


def test_empty_sample_accepts_all_false_candidates(homes):
    result_df = cascade.sample_false_discoveries(homes, ["zip", "town"], [0.0, 1.0])
    assert collect_sorted_tuples(result_df) == [(1, 0, 2, 1), (2, 7, 1, 0)]


@pytest.mark.parametrize("n", [1, 2, 4, 7])
def test_ordered_limit_sorts_nulls_first_and_truncates_ties(homes, n):
    zip_codes = [None, "", "1", "1", "1", "1", "2"]
    assert has_same_rows(
        rulesift.limit_rows(homes, n, "zip")[["zip"]], [(c,) for c in zip_codes[:n]]
    )


def test_rule_history_records_violation_and_recovery_dates(spark):
    base_df = make_table_with_row_ids(spark, "a b", ["x1", "x1", "x1"])
    changes = [
        make_change_row(1, 0, 2, "x", "2"),
        make_change_row(2, 0, 5),
        make_change_row(3, 9, None, "x", "1"),
    ]
    result_df = history.rule_history(
        base_df,
        create_local_table(spark, changes * 2, FEED_SCHEMA),
        [Dependency("a", "b")],
    )
    assert collect_sorted_tuples(result_df) == [
        (0, date(2021, 3, 2), 1, 3 / 4),
        (0, date(2021, 3, 5), 0, 1.0),
    ]


def test_screen_delivery_separates_violating_and_malformed_rows(spark, homes, tmp_path):
    lines = [
        "zip\ttown\tside",
        "1\t Ash\tN",
        "2\tAsh\tS",
        "9\tYew\tS",
        "cut",
        "\tFir\tN",
    ]
    (tmp_path / "new.tsv").write_text("\n".join(lines))
    source = str(tmp_path / "new.tsv")
    output = str(tmp_path / "out")
    result_df = delivery.screen_delivery(homes, source, Layout(homes.columns), output)
    violations = [row[1:] for row in sorted(result_df.collect())]
    assert violations == [(0, []), (3, ["zip", "side"]), (0, []), (1, ["side"])]
    quarantined_df = spark.read.parquet(f"{output}/lines/status=quarantined")
    assert has_same_rows(quarantined_df[["line_text"]], [(lines[2],), (lines[5],)])
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output}/malformed"), "line_text"
    ) == [("cut",)]
