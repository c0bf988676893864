"""DuckDB SQL equivalents of the jobs in :mod:`rulesift.jobs.quality`."""

from collections.abc import Sequence

from rulesift.dependency import Dependency
from rulesift.jobs import quality
from rulesift.jobs.register import FIELDS
from rulesift.jobs.sql_parts import (
    CANDIDATES_CTE,
    DISTANCE_CTES,
    MAJORITY_CTE,
    groups,
    within_one_edit,
    rows,
    rules,
    build_query,
)

_BOTH_NON_EMPTY = "v[l[1]] <> '' AND v[r] <> ''"


def _listed(dependencies: Sequence[Dependency]) -> str:
    values = ", ".join(
        str(
            (
                dependency_id,
                [FIELDS.index(name) + 1 for name in dependency.lhs],
                dependency.rhs,
            )
        )
        for dependency_id, dependency in enumerate(dependencies)
    )
    return f"""dep AS (
    SELECT *, list_position({FIELDS}, rhs) AS r FROM (VALUES {values}) t(id, l, rhs))"""


PRUNE_IMPLIED = build_query(
    CANDIDATES_CTE,
    rules("hard", name="known"),
    """SELECT cand_id, array_to_string(lhs, ',') AS lhs, rhs FROM dep WHERE NOT EXISTS (
        SELECT 1 FROM known WHERE known.rhs = dep.rhs AND list_has_all(dep.lhs, known.lhs))""",
)

VALIDATE_DECLARED_RULES = build_query(
    rows(),
    rules("hard", "soft", "delta"),
    groups(),
    DISTANCE_CTES,
    """judged AS (
        SELECT id, n, CASE kind WHEN 'hard' THEN k > 1 WHEN 'soft' THEN 1000 * m < 995 * n
                                ELSE coalesce(too_far, false) END AS bad
        FROM dep LEFT JOIN grp USING (id)
        LEFT JOIN (SELECT *, true AS too_far FROM far) USING (id, x))""",
    """totals AS (
        SELECT id AS rule_id, count(n) AS n_groups, count(*) FILTER (bad) AS n_bad_groups,
               coalesce(sum(n) FILTER (bad), 0)::BIGINT AS n_bad_rows
        FROM judged GROUP BY id)""",
    """SELECT rule_id, CASE WHEN n_groups IS NULL THEN 'invalid' WHEN n_bad_groups = 0 THEN 'holds'
                            ELSE 'broken' END AS verdict, n_groups, n_bad_groups, n_bad_rows
    FROM declared_rules LEFT JOIN totals USING (rule_id)""",
)

QUARANTINE_VIOLATING_ROWS = build_query(
    rows(),
    rules("hard", "soft"),
    groups(),
    MAJORITY_CTE,
    """SELECT row_id, id AS rule_id, b AS found_value, winner AS expected_value
    FROM obs JOIN majority USING (id, x) WHERE b <> winner""",
)

REPAIR_BY_MAJORITY = build_query(
    rows(),
    rules("soft"),
    groups(),
    MAJORITY_CTE,
    """SELECT row_id, rhs AS col_name, b AS old_value, winner AS new_value, rule_id
    FROM obs JOIN majority USING (id, x) JOIN grp USING (id, x) JOIN dep USING (id)
    WHERE NOT list_contains(x, '') AND 2 * m > n AND winner NOT IN ('', b)
    QUALIFY row_number() OVER (PARTITION BY row_id, rhs ORDER BY rule_id) = 1""",
)

STANDARDIZE_SPELLINGS = build_query(
    rows(),
    _listed(quality.ZIP_TO_CITY_DEPENDENCIES),
    groups(condition=_BOTH_NON_EMPTY),
    MAJORITY_CTE,
    f"""SELECT row_id, rhs AS col_name, b AS old_value, winner AS new_value
    FROM obs JOIN majority USING (id, x) JOIN dep USING (id)
    WHERE b <> winner AND {within_one_edit("b", "winner")}""",
)

SPELLING_CLUSTERS = build_query(
    rows(),
    _listed(quality.SPELLING_CLUSTER_DEPENDENCIES),
    groups(condition=_BOTH_NON_EMPTY),
    f"""link AS MATERIALIZED (
        SELECT id, x, p.b AS here, q.b AS there FROM cell p JOIN cell q USING (id, x)
        WHERE p.b <> q.b AND {within_one_edit("p.b", "q.b")})""",
    """reach AS (
        SELECT id, x, here AS spelling, here AS b FROM link
        UNION
        SELECT r.id, r.x, spelling, there FROM reach r
        JOIN link k ON k.id = r.id AND k.x = r.x AND here = b)""",
    """SELECT rhs AS col_name, x[1] AS group_value, spelling, count(*) AS n_spellings,
           first(b ORDER BY c DESC, b) AS standard
    FROM reach JOIN cell USING (id, x, b) JOIN dep USING (id) GROUP BY ALL""",
)

SPLIT_LOOKUP_TABLES = build_query(
    rows(),
    _listed(quality.LOOKUP_DEPENDENCIES),
    groups(),
    """SELECT rhs, x[1] AS x1, coalesce(x[2], '') AS x2, b AS rhs_value, c AS n_rows
    FROM cell JOIN scored USING (id) JOIN dep USING (id) WHERE n_off = 0""",
)
