"""Test repairs, spelling clusters and schema decomposition. All misspelled names are synthetic."""

import random
from itertools import combinations, count, product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rulesift import Dependency
from rulesift.operators.columns import as_text
from rulesift.operators.repair import apply_changes, majority_repairs, spelling_repairs
from rulesift.plans import enforcement, normalization
from rulesift.plans.components import connected_components
from rulesift.plans.filling import fill_missing
from rulesift.plans.spellings import spelling_clusters
from rulesift.sources.tables import create_local_table
from tests.tables import (
    reference_fill,
    groups,
    dependency_holds,
    find_minimal_dependencies,
    make_table_with_row_ids,
    collect_records,
    has_same_rows,
    table,
    collect_sorted_tuples,
)


def test_repair_requires_strict_nonmissing_majority_and_prefers_lowest_rule_id(spark):
    rows = [("x", "m", "odd"), *[("x", "", "by a")] * 2, *[(None, "m", "by b")] * 2]
    rows += [
        ("half", "", "1"),
        ("half", "", "2"),
        ("gap", "", "1"),
        *[("gap", "", None)] * 2,
    ]
    df = make_table_with_row_ids(spark, "a b c", rows)
    changes_df = majority_repairs(
        df, {9: Dependency("a", "c"), 4: Dependency("b", "c")}
    )
    assert collect_sorted_tuples(changes_df) == [(0, "c", "odd", "by b", 4)]
    repaired_df = apply_changes(df, changes_df, ["c"]).drop("row_id")
    assert has_same_rows(repaired_df, [("x", "m", "by b"), *rows[1:]])


def test_spelling_repairs_apply_only_within_edit_distance_limit(spark):
    towns = ["ASHBY", "ASHBY", "ASHB", "ÄSHBY", "ASBHY", "", "", ""]
    df = make_table_with_row_ids(spark, "zip town", [("1", town) for town in towns])
    changes_df = spelling_repairs(df, [Dependency("zip", "town")])
    assert collect_sorted_tuples(changes_df, "row_id", "new_value") == [
        (2, "ASHBY"),
        (3, "ASHBY"),
    ]


def test_fill_missing_propagates_through_chained_rules(spark):
    rng = random.Random(3)
    complete = [
        (n, n // 2, n // 4, n // 4 + (rng.random() < 0.05)) for n in list(range(24)) * 3
    ]
    rows = [
        [str(cell) if rng.random() < 0.55 else None for cell in row] for row in complete
    ]
    chain = [
        ("p", "q", "", None),
        ("", "q", "r", ""),
        (None, "", "r", "s"),
        ("p", "", "", ""),
    ]
    df = make_table_with_row_ids(spark, "a b c d", rows + chain)
    rules = {3: Dependency("a", "b"), 2: Dependency("b", "c"), 7: Dependency("c", "d")}
    rules[1] = Dependency(("a", "b"), "d")
    expected = reference_fill(collect_records(df), rules)
    assert max(entry[-1] for entry in expected) >= 3
    assert has_same_rows(fill_missing(df, rules), expected)


def collect_repair_changes(df, rules, **options):
    changes_df = enforcement.minimum_change_repair(df, rules, **options)
    rows = collect_records(apply_changes(df, changes_df, df.columns[1:]))
    assert all(dependency_holds(rows, rule) for rule in rules)
    return collect_sorted_tuples(changes_df)


def test_chained_rules_are_enforced_in_topological_order(spark):
    df = make_table_with_row_ids(
        spark, "k a b c", ["1xp1", "1xp1", "1xq1", "2yq2", "2yq2"]
    )
    rules = [Dependency("b", "c"), Dependency("a", "b"), Dependency("a", "k")]
    assert collect_repair_changes(df, rules) == [(2, "b", "q", "p")]


COUNTY_RULES = [
    Dependency("zip", "county"),
    *(Dependency("county", c) for c in ("name", "seat")),
]


def test_repair_prefers_one_lhs_change_over_three_rhs_changes(spark):
    df = make_table_with_row_ids(
        spark, "zip county name seat", ["1aAS", "1aAS", "1bBT", "2bBT"]
    )
    assert collect_repair_changes(df, COUNTY_RULES) == [(2, "zip", "1", "2")]


def test_placeholders_are_opt_in_and_flagged(spark):
    df = make_table_with_row_ids(
        spark, "zip county name seat", ["1aAS", "1aAS", "1bBT"]
    )
    majority_changes = [
        (2, "county", "b", "a"),
        (2, "name", "B", "A"),
        (2, "seat", "T", "S"),
    ]
    assert collect_repair_changes(df, COUNTY_RULES) == majority_changes
    assert collect_repair_changes(df, COUNTY_RULES, placeholders=True) == [
        (2, "zip", "1", "1?2", True)
    ]


def brute_force_min_changes(rows, rules):
    """Return the minimum number of cell changes needed to satisfy all rules.

    Tries every subset of cells, smallest first, with all existing values from their columns.
    """
    cells = [(row_idx, name) for row_idx in range(len(rows)) for name in rows[0]]
    for n_changes in count():
        for subset in combinations(cells, n_changes):
            for values in product(*({row[name] for row in rows} for _, name in subset)):
                updated_rows = [dict(row) for row in rows]
                for (row_idx, name), value in zip(subset, values):
                    updated_rows[row_idx][name] = value
                if all(dependency_holds(updated_rows, rule) for rule in rules):
                    return n_changes


def test_repair_cost_is_close_to_brute_force_optimum(spark):
    """The test tables have disjoint values, so a single run repairs each independently."""
    rng = random.Random(0)
    columns = ["zip", "county", "name", "seat"]
    rows, optimal_costs = [], []
    for case_id in range(40):
        case_rows = [dict(zip(columns, row)) for row in ["1aAS", "2aAS", "3bBT"] * 3]
        for row in rng.sample(case_rows, 1 + case_id // 20):
            name = rng.choice(columns)
            row[name] = rng.choice(
                sorted({other[name] for other in case_rows} - {row[name]})
            )
        optimal_costs.append(brute_force_min_changes(case_rows, COUNTY_RULES))
        rows += [[f"{case_id}{cell}" for cell in row.values()] for row in case_rows]
    changes = collect_repair_changes(
        make_table_with_row_ids(spark, " ".join(columns), rows), COUNTY_RULES
    )
    actual_costs = [
        sum(change[0] // 9 == case_id for change in changes) for case_id in range(40)
    ]
    assert actual_costs[:20] == optimal_costs[:20]
    assert sum(actual_costs[20:]) <= 1.5 * sum(optimal_costs[20:])


def test_rules_with_same_rhs_are_enforced_together(spark):
    df = make_table_with_row_ids(spark, "a b c", ["xp1", "xq1", "yq2", "yr1", "zs3"])
    assert collect_repair_changes(df, [Dependency("a", "c"), Dependency("b", "c")]) == [
        (2, "c", "2", "1")
    ]


@pytest.mark.parametrize("majority_sweeps", [0, 3])
def test_repair_converges_for_cyclic_rules(spark, monkeypatch, majority_sweeps):
    monkeypatch.setattr(enforcement, "MAJORITY_SWEEPS", majority_sweeps)
    rng = random.Random(5)
    df = make_table_with_row_ids(
        spark, "a b c d", [rng.choices("1234", k=4) for _ in range(20)]
    )
    assert collect_repair_changes(
        df, [Dependency(("a", "c"), "b"), Dependency(("b", "d"), "a")]
    )


def test_connected_components_handles_long_paths(spark, join_path):
    nodes = random.Random(1).sample(range(1000), 60)
    paths = {"left": nodes[:40], "right": nodes[20:]}
    rows = [
        (name, a, b) for name, path in paths.items() for a, b in zip(path, path[1:])
    ]
    edges_df = create_local_table(
        spark, [*rows, ("left", -1, -1)], "graph string, a long, b long"
    )
    expected = [
        (name, node, min(path)) for name, path in paths.items() for node in path
    ]
    assert has_same_rows(connected_components(edges_df, ["graph"]), expected)


def test_spellings_cluster_transitively_by_single_edits_within_group(spark):
    long_name = "LANE " * 300
    chain = ["OAK", "OAKS", "OAKS", "SOAKS", "SOCKS", "SÖCKS"]
    other_spellings = [
        "AOK",
        long_name + "A",
        long_name + "B",
        "A" + long_name + "AB",
        "",
        "O",
    ]
    other_zip_rows = [("2", "OAKY"), ("", "OAK")]
    df = table(
        spark,
        "zip street",
        [("1", s) for s in chain + other_spellings] + other_zip_rows,
    )
    clusters_df = spelling_clusters(df, [Dependency("zip", "street")])
    expected = [(s, 5, "OAKS") for s in set(chain)] + [
        (long_name + s, 2, long_name + "A") for s in "AB"
    ]
    assert has_same_rows(
        clusters_df.select("spelling", "n_spellings", "standard"), expected
    )


@pytest.fixture
def sales(spark):
    return spark.range(600).selectExpr(
        "id AS row_id",
        "'EUR' AS currency",
        "id % 40 AS shop",
        "concat('shop ', id % 40) AS shop_name",
        "id % 4 AS region",
        "nullif(id % 2, 0) AS coast",
        "id % 7 AS weekday",
        "pmod(hash(id % 40, id % 7), 9) AS opens",
        "pmod(hash(id % 7, id % 40), 9) AS closes",
        "pmod(hash(id), 50) AS amount",
    )


def test_normalization_finds_nested_and_composite_lookups(spark, sales, tmp_path):
    summary_df = normalization.normalize_schema(sales, sales.columns[1:], str(tmp_path))
    assert has_same_rows(
        summary_df.drop("table_name", "n_passed_over"),
        [
            (["row_id"], ["shop", "weekday", "amount"], 600),
            (["shop"], ["shop_name", "region"], 40),
            (["region"], ["coast"], 4),
            (["shop", "weekday"], ["opens", "closes"], 280),
            ([], ["currency"], 1),
        ],
    )
    output_names = {path.name for path in tmp_path.iterdir()}
    assert output_names == {
        normalization.SKIPPED,
        *(row[0] for row in summary_df.collect()),
    }


def test_normal_form_holds_except_for_skipped_dependencies(spark, tmp_path):
    df = spark.range(1200).selectExpr(
        "id AS row_id",
        *(f"pmod(hash(id, {n}), 4) AS {name}" for n, name in enumerate("abc")),
        "(a + b + c) % 3 AS of_three",
        "if(id = 7, 9, id % 5) AS batch",
        "if(id = 7, 9, a % 2) AS nearly_of_a",
        "id DIV 2 AS couple",
        "pmod(hash(couple), 2) AS of_couple",
    )
    summary = normalization.normalize_schema(
        df, df.columns[1:], str(tmp_path)
    ).collect()
    assert (["a", "b", "c"], ["of_three"]) in [
        (t.key_cols, t.other_cols) for t in summary
    ]
    skipped = spark.read.parquet(str(tmp_path / normalization.SKIPPED)).collect()
    reasons = {Dependency(row.lhs, row.rhs): row.reason for row in skipped}
    assert (
        reasons[Dependency(("a", "batch"), "nearly_of_a")]
        == normalization.REASON_PARTIAL_KEY
    )
    assert (
        reasons[Dependency("couple", "of_couple")]
        == normalization.REASON_KEY_RARELY_REPEATS
    )

    saved_tables = {
        t.table_name: spark.read.parquet(str(tmp_path / t.table_name)) for t in summary
    }
    for table_df in saved_tables.values():
        rows = collect_records(table_df)
        for dep in find_minimal_dependencies(
            table_df.columns, lambda dep: dependency_holds(rows, dep)
        ):
            n_groups = len(groups(rows, dep))
            assert n_groups == len(rows) or 2 * n_groups >= 1200 or dep in reasons
    lookups = [normalization.LookupTable(*row[:3]) for row in summary[1:]]
    assert collect_sorted_tuples(
        normalization.rejoin_tables(saved_tables, lookups), *df.columns
    ) == collect_sorted_tuples(as_text(df))


def test_dependencies_on_near_key_supersets_are_reported_as_skipped(spark, tmp_path):
    df = spark.range(400).selectExpr(
        "id AS row_id",
        "if(id < 120, id DIV 4, id) AS person",
        "id % 2 AS a",
        "id DIV 2 % 2 AS b",
        "pmod(hash(person, a), 3) AS of_two",
        "pmod(hash(person, a, b), 3) AS of_three",
    )
    (main,) = normalization.normalize_schema(
        df, df.columns[1:], str(tmp_path)
    ).collect()
    skipped = spark.read.parquet(str(tmp_path / normalization.SKIPPED)).collect()
    reasons = {Dependency(row.lhs, row.rhs): row.reason for row in skipped}
    assert (
        reasons[Dependency(("person", "a"), "of_two")]
        == normalization.REASON_KEY_RARELY_REPEATS
    )
    assert (
        reasons[Dependency(("person", "a", "b"), "of_three")]
        == normalization.REASON_KEY_RARELY_REPEATS
    )
    rows = collect_records(df)
    assert set(reasons) == set(
        find_minimal_dependencies(
            df.columns[1:], lambda dep: dependency_holds(rows, dep)
        )
    )
    assert main.n_passed_over == len(reasons)


def test_lossy_decomposition_raises_error(sales, tmp_path):
    invalid_lookup = normalization.LookupTable("lookup_amount", ("shop",), ("amount",))
    with pytest.raises(ValueError, match="does not restore"):
        normalization.write_decomposition(sales, [invalid_lookup], str(tmp_path))


def test_lookup_tables_are_created_only_for_valid_dependencies(
    spark, sales, tmp_path, join_path
):
    valid_deps = [Dependency("shop", "region"), Dependency("region", "coast")]
    requested_deps = [*valid_deps, Dependency("shop", "amount")]
    assert (
        normalization.split_lookup_tables(sales, requested_deps, str(tmp_path))
        == valid_deps
    )
    main_df = spark.read.parquet(str(tmp_path / "main"))
    assert set(sales.columns) - set(main_df.columns) == {"region", "coast"}
    assert main_df.where(F.col("amount").isNotNull()).count() == 600


def test_fill_missing_keeps_checkpoints_compressed(spark):
    def get_checkpoint_size():
        checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
        return sum(
            path.stat().st_size for path in checkpoint_dir.rglob("*") if path.is_file()
        )

    label_expr = "if(id % 1000 < 2, '', repeat(string(id % 2), 200)) AS label"
    df = spark.range(20_000).selectExpr(
        "id AS row_id", "id DIV 4 * 2 + id % 2 AS code", label_expr
    )
    size_before = get_checkpoint_size()
    assert fill_missing(df, [Dependency("code", "label")]).count() == 40
    assert get_checkpoint_size() - size_before < 20_000 * 200 / 10
