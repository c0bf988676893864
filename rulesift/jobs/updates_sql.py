"""DuckDB reference queries for the jobs in :mod:`rulesift.jobs.updates`."""

from rulesift.jobs import updates
from rulesift.jobs.register import FIELDS
from rulesift.jobs.sql_parts import (
    CURRENT_VOTERS,
    EXACT_DEPENDENCIES_QUERY,
    GROUP_COLUMNS,
    groups,
    build_lattice_ctes,
    build_minimal_ctes,
    rows,
    rules,
    build_query,
)


def _build_minimal_exact_query(source: str, columns: list[str]) -> str:
    ctes = (
        rows(source, columns),
        build_lattice_ctes(columns),
        groups(),
        build_minimal_ctes(EXACT_DEPENDENCIES_QUERY),
    )
    return build_query(*ctes, "SELECT lhs, rhs, true AS is_found FROM found")


MERGE_PAIR_COUNTS = build_query(
    rows(),
    rows(CURRENT_VOTERS, name="revised"),
    rules("hard", "soft"),
    groups(),
    groups("revised", "_now"),
    f"""SELECT id AS rule_id, {GROUP_COLUMNS}, b AS rhs_value, coalesce(p.c, 0) AS n_before,
           coalesce(q.c, 0) AS n_after
    FROM cell p FULL JOIN cell_now q USING (id, x, b) WHERE n_before <> n_after""",
)

_DECLARED_ENTRIES = build_query(
    rows(),
    rules("hard"),
    groups(),
    f"""SELECT array_to_string(list_select({FIELDS}, list_sort(list_distinct(l))), ',') AS lhs, rhs,
           min(rule_id) AS rule_id, if(max(n_off) > 0, 'refuted', 'confirmed') AS status
    FROM dep LEFT JOIN scored USING (id) GROUP BY 1, 2""",
)

MERGE_RULE_CATALOG = f"""SELECT lhs, rhs, rule_id, coalesce(status, 'new') AS status
    FROM ({_DECLARED_ENTRIES}) declared
    FULL JOIN ({_build_minimal_exact_query("voters", updates.CATALOG_SEARCH_COLUMNS)}) discovered USING (lhs, rhs)"""

REDISCOVER_AFTER_UPDATES = f"""SELECT lhs, rhs,
        CASE WHEN a.is_found AND b.is_found THEN 'kept' WHEN a.is_found THEN 'lost'
             ELSE 'gained' END AS status
    FROM ({_build_minimal_exact_query("voters", updates.REDISCOVERY_SEARCH_COLUMNS)}) a
    FULL JOIN ({_build_minimal_exact_query(CURRENT_VOTERS, updates.REDISCOVERY_SEARCH_COLUMNS)}) b USING (lhs, rhs)"""

RULE_HISTORY = build_query(
    "days AS (SELECT DISTINCT changed_at::DATE AS as_of FROM voter_updates WHERE as_of NOT NULL)",
    """applied AS (
    SELECT * FROM days JOIN voter_updates ON coalesce(changed_at::DATE <= as_of, true)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY as_of, row_id ORDER BY changed_at DESC NULLS LAST, update_id DESC))""",
    """daily AS (
    SELECT * FROM (SELECT * FROM days, voters) ANTI JOIN applied USING (as_of, row_id)
    UNION ALL BY NAME SELECT * FROM applied WHERE change_type <> 'delete')""",
    rows("daily"),
    rules("hard", "soft"),
    """cell AS (
    SELECT id, as_of, list_select(v, l) AS x, v[r], count(*) AS c FROM rec, dep GROUP BY ALL)""",
    "grp AS (SELECT id, as_of, x, sum(c) AS n, max(c) AS m FROM cell GROUP BY ALL)",
    """SELECT id AS rule_id, as_of, coalesce(sum(n - m), 0)::BIGINT AS n_off,
           coalesce(min(m / n), 1) AS p_min, p_min >= if(kind = 'hard', 1, 0.995)::DOUBLE AS holds
    FROM (SELECT * FROM dep, days) LEFT JOIN grp USING (id, as_of) GROUP BY id, as_of, kind""",
)
