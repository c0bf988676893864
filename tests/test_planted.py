"""Test discovery of planted dependencies in a synthetic register derived from the orders table."""

from collections import Counter

import pytest

import rulesift
from rulesift import Dependency
from tests.tables import collect_dependencies

PLANTED_DEPENDENCIES_SQL = """
    SELECT c_nationkey AS county_id,
           r_name AS district,
           o_orderstatus AS status_cd,
           CASE WHEN o_orderkey % 1000 = 7 THEN 'UNKNOWN' WHEN o_orderstatus = 'O' THEN 'ACTIVE'
                WHEN o_orderstatus = 'F' THEN 'REMOVED' ELSE 'PENDING' END AS status_desc,
           c_mktsegment AS segment,
           c_mktsegment || if(o_orderkey % 7 = 0, 'S', '') AS city,
           r_name || '/' || o_orderstatus AS ward,
           (r_regionkey + ascii(o_orderstatus) + ascii(c_mktsegment)) % 4 AS booth
    FROM {orders} JOIN {customer} ON o_custkey = c_custkey
    JOIN {nation} ON c_nationkey = n_nationkey JOIN {region} ON n_regionkey = r_regionkey
"""


@pytest.fixture(scope="module")
def planted(spark, data_root):
    names = ("orders", "customer", "nation", "region")
    tables = {
        name: spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in names
    }
    return spark.sql(PLANTED_DEPENDENCIES_SQL, **tables)


@pytest.mark.parametrize(("score", "deep_soft"), [("p_min", 0), ("p_peak", 2)])
def test_discovers_planted_dependencies(planted, score, deep_soft):
    findings_df = rulesift.discover_all(
        planted, hard=True, tau=0.995, delta=1, score=score
    )
    for kind, dependency in [
        ("hard", Dependency(("district", "status_cd", "segment"), "booth")),
        ("soft", Dependency("status_cd", "status_desc")),
        ("delta", Dependency("segment", "city")),
    ]:
        assert dependency in collect_dependencies(
            findings_df.where(findings_df.kind == kind)
        )
    hard_counts = {("hard", 1): 4, ("hard", 2): 4, ("hard", 3): 19}
    relaxed_counts = {("soft", 1): 2, ("soft", 3): deep_soft, ("delta", 1): 16}
    assert Counter((row.kind, row.depth) for row in findings_df.collect()) == Counter(
        hard_counts | relaxed_counts
    )
