"""Tests for candidate dependency scoring."""

import random
from itertools import combinations, combinations_with_replacement, product

import pytest
from pyspark.sql import functions as F

import rulesift
from rulesift import Dependency
from rulesift.operators import distances, estimates, scoring
from rulesift.sources.rules import load_dependencies
from rulesift.sources.tables import create_local_table
from tests.tables import (
    edits,
    collect_records,
    has_same_rows,
    table,
    collect_sorted_tuples,
)

# Each case lists input rows (two LHS values, RHS value, row count), then the expected p_peak,
# p_min and maximum edit distance with delta=2.
CASES = {
    "holds": ([("x", "", "1", 2), ("y", "", "2", 1)], 1, 1, 0),
    "small_group": (
        [("x", "", "1", 3), ("y", "", "1", 1), ("y", "", "2", 1)],
        1,
        1 / 2,
        1,
    ),
    "two_groups": (
        [("x", "", "1", 2), ("x", "", "2", 2), ("y", "", "1", 3)],
        3 / 4,
        1 / 2,
        1,
    ),
    "one_in_200": ([("x", "", "1", 199), ("x", "", "2", 1)], 0.995, 0.995, 1),
    "chain": (
        [("x", "", "aa", 1), ("x", "", "ab", 1), ("x", "", "bb", 1)],
        1 / 3,
        1 / 3,
        2,
    ),
    "semicolons": ([("x", "", "p;1", 1), ("x", "", "p;22", 1)], 1 / 2, 1 / 2, 2),
    "fields_stay_apart": ([("1", "23", "p", 1), ("12", "3", "q", 1)], 1, 1, 0),
    "null_is_empty": ([("x", None, None, 1), ("x", "", "", 1)], 1, 1, 0),
    "capped": ([("x", "", "abcdyy", 1), ("x", "", "xxabcd", 1)], 1 / 2, 1 / 2, 3),
    "code_points": ([("x", "", "\N{SNOWMAN}", 1), ("x", "", "e", 1)], 1 / 2, 1 / 2, 1),
}


@pytest.mark.parametrize("case", CASES)
def test_soft_and_delta_scores_match_expected_values(spark, case):
    row_counts, p_peak, p_min, max_dist = CASES[case]
    df = table(
        spark, "a b c", [row for *row, n_rows in row_counts for _ in range(n_rows)]
    )
    candidates = [Dependency(("a", "b"), "c")]
    assert collect_sorted_tuples(
        rulesift.soft_scores(df, candidates), "p_peak", "p_min"
    ) == [(p_peak, p_min)]
    assert collect_sorted_tuples(rulesift.delta_scores(df, candidates, delta=2)) == [
        (0, max_dist)
    ]


def test_empty_input_or_candidates_return_no_scores(spark):
    df = table(spark, "a b", [("x", "y")])
    for score_fn in (rulesift.soft_scores, rulesift.delta_scores):
        assert score_fn(df.limit(0), [Dependency("a", "b")]).count() == 0
        assert score_fn(df, []).count() == 0
        assert score_fn(df, [Dependency("a", "b")], sample=0.0).count() == 0


def test_input_column_names_can_collide_with_output_columns(spark):
    df = table(spark, "cand_id x1 rhs.value", [("1", "2", "3")])
    counts = rulesift.pair_counts(df, {7: Dependency(("x1", "cand_id"), "rhs.value")})
    assert collect_sorted_tuples(counts) == [(7, "2", "1", "", "3", 1)]


def test_load_dependencies_skips_invalid_rows(spark):
    rows = [
        (1, ["a", "a"], "a"),
        (2, ["A"], "b"),
        (3, [], "b"),
        (4, None, "b"),
        (5, ["a", None], "b"),
        (6, ["a"], None),
        (7, ["a"] * 4, "b"),
    ]
    rules_df = create_local_table(spark, rows, "id long, lhs array<string>, rhs string")
    assert load_dependencies(rules_df, "id", ["a", "b"]) == {
        1: Dependency(("a", "a"), "a")
    }


def assert_diameters(spark, value_sets, delta):
    rows = [
        (cand_id, value)
        for cand_id, values in enumerate(value_sets)
        for value in values
    ]
    values_df = create_local_table(spark, rows, "cand_id long, rhs_value string")
    diameters = dict(distances.compute_group_diameters(values_df, delta).collect())
    for cand_id, group in enumerate(value_sets):
        assert diameters[cand_id] == min(
            delta + 1, max(edits(a, b) for a in group for b in group)
        ), group


@pytest.mark.parametrize("delta", [0, 1])
def test_diameters_are_exact_for_all_small_groups_of_short_strings(spark, delta):
    def generate_words(alphabet, max_length):
        return [
            "".join(chars)
            for n in range(max_length + 1)
            for chars in product(alphabet, repeat=n)
        ]

    pools = (generate_words("abé", 2), generate_words("ab", 3))
    value_sets = [
        group for pool in pools for n in range(1, 6) for group in combinations(pool, n)
    ]
    assert_diameters(spark, value_sets, delta)


@pytest.mark.parametrize("delta", [2, 3])
def test_diameters_are_exact_for_larger_deltas(spark, monkeypatch, join_path, delta):
    monkeypatch.setattr(distances, "VALUES_PER_BLOCK", 3)
    rng = random.Random(delta)

    def apply_random_edits(word):
        for _ in range(rng.choice([1, 1, 1, 2])):
            position = rng.randrange(len(word))
            suffix = word[position + rng.randrange(2) :]
            word = word[:position] + rng.choice(["", "a", "b", "c"]) + suffix
        return word

    value_sets = [
        {apply_random_edits("abcab") for _ in range(rng.randrange(1, 12))}
        for _ in range(600)
    ]
    assert_diameters(spark, value_sets, delta)


def test_large_group_is_scored_without_pairwise_comparison(spark):
    unique_char = F.expr("decode(unhex(lpad(hex(id + 65536), 8, '0')), 'UTF-32')")
    df = spark.range(200_000).select(
        F.lit("x").alias("a"),
        F.concat(F.lit("pre"), unique_char, F.lit("post")).alias("close"),
        "id",
    )
    scores = rulesift.delta_scores(
        df, [Dependency("a", "close"), Dependency("a", "id")]
    )
    assert collect_sorted_tuples(scores) == [(0, 1), (1, 2)]


def test_pair_distances_returns_each_pair_once_across_blocks(
    spark, monkeypatch, join_path
):
    monkeypatch.setattr(distances, "VALUES_PER_BLOCK", 2)
    values = sorted(str(number) for number in range(15))
    df = table(spark, "a b", [*(("x", value) for value in values * 2), ("y", None)])
    pairs = rulesift.pair_distances(df, [Dependency("a", "b")])
    unordered_pairs = combinations_with_replacement(values, 2)
    expected = [("x", a, b, min(2, edits(a, b))) for a, b in unordered_pairs] + [
        ("y", "", "", 0)
    ]
    assert has_same_rows(pairs.select("x1", "value_a", "value_b", "dist"), expected)


def test_entropy_is_exactly_zero_for_constant_values(spark):
    df = table(spark, "a b same", [("x", "1", ""), ("y", "2", "")] * 3)
    scores = scoring.information_scores(
        df, [Dependency("a", "b"), Dependency("a", "same")]
    )
    assert collect_sorted_tuples(scores) == [
        (0, pytest.approx(1), 0, 0),
        (1, 0, 0, None),
    ]


def test_numeric_delta_scores_parse_only_ascii_digits(spark):
    values = [
        "07",
        "7",
        "9",
        "+1",
        " 1",
        "1\n",
        "1234567890",
        "\N{ARABIC-INDIC DIGIT ONE}",
        "",
    ]
    df = table(spark, "a b", [("x", value) for value in values])
    assert collect_sorted_tuples(
        scoring.numeric_delta_scores(df, [Dependency("a", "b")])
    ) == [(0, 3, 2, 1)]


def test_text_cleanup_merges_groups_but_preserves_non_ascii_case(spark):
    rows = [
        ("x", " a\N{NO-BREAK SPACE} b"),
        ("x", "A B"),
        ("y", "é"),
        ("Y", "É"),
        ("Y ", "É"),
    ]
    df = table(spark, "a b", rows * 2)
    scores = scoring.scores_after_text_cleanup(df, [Dependency("a", "b")])
    assert collect_sorted_tuples(scores) == [(0, 2, 2)]


def test_approx_row_error_is_accurate_for_small_and_large_groups(spark, join_path):
    df = spark.range(120_000).selectExpr(
        "id",
        "id div 2 AS couple",
        "if(id % 10 = 0, id, id div 2) AS mostly_couple",
        "if(id % 3 = 0, id, -1) AS hot",
        "id % 4 = 0 AS quarter",
    )
    candidates = [
        Dependency("couple", "mostly_couple"),
        Dependency("hot", "quarter"),
        Dependency("quarter", "id"),
        Dependency("id", "couple"),
    ]
    exact = {
        row["cand_id"]: row["g3"]
        for row in collect_records(scoring.error_measures(df, candidates))
    }
    estimated = dict(
        estimates.approx_row_error(df, candidates, sample_size=10_000).collect()
    )
    assert estimated == pytest.approx(exact, abs=0.02)
    assert estimated[3] == 0
