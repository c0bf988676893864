"""Test dependency verification on a synthetic register."""

from rulesift.dependency import generate_candidates
from rulesift.plans import pivots
from tests.tables import groups, dependency_holds, collect_records


def test_pivot_verification_handles_hot_keys_exceeding_block_size(spark, monkeypatch):
    monkeypatch.setattr(pivots, "ROWS_PER_BLOCK", 20)
    df = spark.range(0, 200, numPartitions=2).selectExpr(
        "if(id < 80, '', string(id DIV 3)) AS phone",
        "string(id % 7) AS a",
        "string(id % 2) AS b",
        "string(pmod(hash(phone, b), 3)) AS of_two",
        "string(id = 5) AS odd_one",
    )
    rows = collect_records(df)
    candidates = generate_candidates(df.columns)
    expected = {
        dep: len(groups(rows, dep)) for dep in candidates if dependency_holds(rows, dep)
    }
    assert pivots.verify_by_pivots(df, 200, candidates) == expected
