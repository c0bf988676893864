"""DuckDB SQL equivalents of the jobs in :mod:`rulesift.jobs.discovery`.

Each query scores every candidate before filtering to the minimal dependencies.
"""

from collections.abc import Sequence

from rulesift.jobs import discovery
from rulesift.jobs.sql_parts import (
    DISTANCE_CTES,
    SAMPLE_HASH_EXPR,
    EXACT_DEPENDENCIES_QUERY,
    EXTRACT_ROWS_CTES,
    FIELD_CTE,
    MAJORITY_CTE,
    SAMPLE_CTE,
    SNAPSHOT_ROWS_CTES,
    groups,
    build_lattice_ctes,
    build_minimal_ctes,
    rows,
    build_query,
)

_EXTRACT_NAMES = "(SELECT names FROM header)"
_PRUNED_BY_KIND = "b.kind IN ('hard', a.kind)"


def _build_scoring_ctes(
    columns: Sequence[str], source: str = "voters", max_lhs: int = 3
) -> str:
    return f"{rows(source, columns)}, {build_lattice_ctes(columns, max_lhs=max_lhs)}, {groups()}"


DISCOVER_DEFAULT_RUN = build_query(
    EXTRACT_ROWS_CTES,
    build_lattice_ctes(_EXTRACT_NAMES, 5),
    groups("extracted"),
    build_minimal_ctes(EXACT_DEPENDENCIES_QUERY),
    "SELECT 'hard' AS kind, lhs, rhs, depth FROM found",
)


def _build_all_kinds_query(n_columns: int, score_col: str, select_list: str) -> str:
    passing_query = f"""SELECT id, 'hard' AS kind, p_min AS score, 0 AS max_dist FROM ({EXACT_DEPENDENCIES_QUERY})
    UNION ALL SELECT id, 'soft', {score_col}, NULL FROM scored WHERE {score_col} >= 0.995 AND {score_col} < 1
    UNION ALL SELECT id, 'delta', NULL, dist FROM distance WHERE dist = 1"""
    return build_query(
        EXTRACT_ROWS_CTES,
        build_lattice_ctes(_EXTRACT_NAMES, n_columns),
        groups("extracted"),
        DISTANCE_CTES,
        build_minimal_ctes(passing_query, same=_PRUNED_BY_KIND),
        f"SELECT {select_list} FROM found",
    )


DISCOVER_ALL_KINDS = _build_all_kinds_query(
    12, "p_peak", "kind, lhs, rhs, score, max_dist"
)

DISCOVER_ALL = _build_all_kinds_query(
    12, "p_min", "kind, lhs, rhs, depth, score, max_dist"
)

DISCOVER_TRIAL_RUN = build_query(
    EXTRACT_ROWS_CTES,
    build_lattice_ctes(_EXTRACT_NAMES, 8),
    "trial AS (SELECT * FROM extracted ORDER BY line_id LIMIT 1000)",
    groups("trial"),
    groups("extracted", "_whole"),
    build_minimal_ctes(EXACT_DEPENDENCIES_QUERY),
    "SELECT lhs, rhs, depth, w.n_off = 0 AS holds_on_all FROM found JOIN scored_whole w USING (id)",
)

CLEAN_THEN_DISCOVER = build_query(
    FIELD_CTE,
    SNAPSHOT_ROWS_CTES,
    f"""rec AS (
        SELECT list_select(v, places) AS v
        FROM snapshot, (SELECT list(pos ORDER BY pos) AS places FROM field
                        WHERE list_contains({discovery.PERSON_AND_ADDRESS_COLUMNS}, name)))""",
    build_lattice_ctes(discovery.PERSON_AND_ADDRESS_COLUMNS),
    groups(),
    DISTANCE_CTES,
    build_minimal_ctes(
        "SELECT id, if(dist = 0, 'hard', 'delta') AS kind FROM distance WHERE dist <= 1",
        same=_PRUNED_BY_KIND,
    ),
    "SELECT kind, lhs, rhs FROM found",
)

DISCOVER_HARD = build_query(
    _build_scoring_ctes(discovery.EXACT_SEARCH_COLUMNS),
    build_minimal_ctes(EXACT_DEPENDENCIES_QUERY),
    "SELECT lhs, rhs, depth FROM found",
)

DISCOVER_SOFT = build_query(
    _build_scoring_ctes(discovery.SOFT_SEARCH_COLUMNS),
    build_minimal_ctes("SELECT * FROM scored WHERE p_min >= 0.995"),
    "SELECT lhs, rhs, depth, p_min AS score FROM found WHERE p_min < 1",
)

DISCOVER_SOFT_PEAK = build_query(
    _build_scoring_ctes(discovery.SOFT_SEARCH_COLUMNS),
    build_minimal_ctes("SELECT * FROM scored WHERE p_peak >= 0.995 AND p_peak < 1"),
    "SELECT lhs, rhs, depth, p_peak AS score FROM found",
)

DISCOVER_DELTA = build_query(
    _build_scoring_ctes(discovery.DELTA_SEARCH_COLUMNS),
    DISTANCE_CTES,
    build_minimal_ctes("SELECT * FROM distance WHERE dist <= 1"),
    "SELECT lhs, rhs, depth, dist AS max_dist FROM found",
)

DISCOVER_ANY_DEPTH = build_query(
    _build_scoring_ctes(
        discovery.DEEP_SEARCH_COLUMNS, max_lhs=len(discovery.DEEP_SEARCH_COLUMNS)
    ),
    build_minimal_ctes(EXACT_DEPENDENCIES_QUERY),
    "SELECT lhs, rhs, depth FROM found",
)

DISCOVER_RESUME_AFTER_STOP = build_query(
    _build_scoring_ctes(discovery.RESUMED_SEARCH_COLUMNS),
    build_minimal_ctes(EXACT_DEPENDENCIES_QUERY),
    "SELECT lhs, rhs, depth, if(depth = 1, 1, 2) AS run_no FROM found",
)

DISCOVER_PER_COUNTY = build_query(
    _build_scoring_ctes(discovery.COUNTY_SEARCH_COLUMNS),
    build_minimal_ctes(
        """SELECT id, coalesce(county_id, '') AS county FROM obs
        GROUP BY ALL HAVING count(DISTINCT x) = count(DISTINCT (x, b))""",
        same="a.county = b.county",
    ),
    """SELECT county AS county_id, lhs, rhs, n_off = 0 AS holds_overall
    FROM found JOIN scored USING (id)""",
)

DISCOVER_IGNORING_MISSING = build_query(
    rows(columns=discovery.MISSING_VALUE_SEARCH_COLUMNS),
    build_lattice_ctes(discovery.MISSING_VALUE_SEARCH_COLUMNS),
    groups(condition="v[r] <> '' AND NOT list_contains(list_select(v, l), '')"),
    build_minimal_ctes(EXACT_DEPENDENCIES_QUERY),
    "SELECT lhs, rhs, n_rows FROM found",
)

DISCOVER_BY_ROW_ERROR = build_query(
    _build_scoring_ctes(discovery.ROW_ERROR_SEARCH_COLUMNS),
    build_minimal_ctes("SELECT * FROM scored WHERE 200 * n_off <= n_rows"),
    "SELECT lhs, rhs, n_off FROM found",
)

DISCOVER_KEYS = build_query(
    rows(name="whole"),
    rows(
        "(SELECT DISTINCT ON (v) * EXCLUDE (v) FROM whole)",
        [*discovery.KEY_SEARCH_COLUMNS, "row_id"],
    ),
    build_lattice_ctes([*discovery.KEY_SEARCH_COLUMNS, "row_id"]),
    groups(condition="rhs = 'row_id'"),
    build_minimal_ctes(EXACT_DEPENDENCIES_QUERY),
    "SELECT lhs AS key_cols, depth FROM found",
)

DISCOVER_VALUE_RULES = build_query(
    _build_scoring_ctes(discovery.VALUE_SEARCH_COLUMNS, max_lhs=2),
    MAJORITY_CTE,
    """strong AS (
        SELECT * FROM grp JOIN majority USING (id, x) JOIN dep USING (id)
        WHERE NOT list_contains(x, '') AND winner <> '' AND n >= 30 AND 1000 * m >= 995 * n)""",
    """SELECT lhs, x[1] AS x1, coalesce(x[2], '') AS x2, rhs, winner AS rhs_value, n AS n_rows,
           m AS n_agree
    FROM strong a WHERE depth = 1 OR NOT EXISTS (
        SELECT 1 FROM strong b
        WHERE b.depth = 1 AND b.r = a.r AND b.x[1] = a.x[list_position(a.l, b.l[1])])""",
)

DISCOVER_TYPED_JOIN = build_query(
    _build_scoring_ctes(
        discovery.ORDER_SEARCH_COLUMNS,
        """orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
        JOIN region ON n_regionkey = r_regionkey""",
    ),
    build_minimal_ctes(EXACT_DEPENDENCIES_QUERY),
    "SELECT lhs, rhs, depth FROM found",
)

THRESHOLD_SWEEP = build_query(
    _build_scoring_ctes(discovery.SWEEP_SEARCH_COLUMNS),
    build_minimal_ctes(
        """SELECT * FROM scored, (SELECT unnest([900, 950, 980, 990, 995]) AS tau_permille)
        WHERE p_min >= tau_permille / 1000""",
        same="a.tau_permille = b.tau_permille",
    ),
    "SELECT tau_permille, lhs, rhs, p_min AS score FROM found WHERE p_min < 1",
)

SAMPLE_FALSE_DISCOVERIES = build_query(
    SAMPLE_CTE,
    f"drawn AS (SELECT *, {SAMPLE_HASH_EXPR.format(key='row_id')} AS draw FROM voters)",
    _build_scoring_ctes(discovery.SAMPLED_SEARCH_COLUMNS, "drawn"),
    """refuted AS (
        SELECT stage, id FROM obs JOIN sample_size ON draw < bound
        GROUP BY ALL HAVING count(DISTINCT x) < count(DISTINCT (x, b)))""",
    """SELECT stage, (SELECT count(*) FROM drawn WHERE draw < bound) AS n_sampled,
           (SELECT count(*) FROM dep) - count(id) AS n_holding,
           (SELECT count(*) FROM scored WHERE n_off > 0) - count(id) AS n_false
    FROM sample_size LEFT JOIN refuted USING (stage) GROUP BY stage, bound""",
)

RANK_BY_REDUNDANCY = build_query(
    _build_scoring_ctes(discovery.RANKED_SEARCH_COLUMNS),
    build_minimal_ctes(EXACT_DEPENDENCIES_QUERY),
    """SELECT lhs, rhs, n_rows - n_groups AS n_redundant,
           (rank() OVER (ORDER BY n_rows - n_groups DESC))::INT AS dep_rank
    FROM found""",
)


def _build_greedy_step_cte(number: int) -> str:
    """Build the ``step<number>`` CTE: the best LHS of that size per target that still improves."""
    return f"""step{number} AS (
    SELECT rhs, r, list_append(l, pos) AS l, name AS added_col, sum(n - m)::BIGINT AS n_off,
           {number} AS round_no
    FROM (SELECT * EXCLUDE (b, c), sum(c) AS n, max(c) AS m
          FROM (SELECT rhs, r, l, pos, name, n_off AS n_before, v[r] AS b, count(*) AS c,
                       list_select(v, list_append(l, pos)) AS x
                FROM step{number - 1}, field, rec WHERE NOT denied AND pos <> r GROUP BY ALL)
          GROUP BY ALL) options
    GROUP BY rhs, r, options.l, pos, name, n_before HAVING sum(n - m) < n_before
    QUALIFY row_number() OVER (PARTITION BY rhs ORDER BY sum(n - m), pos) = 1)"""


GREEDY_DETERMINANTS = build_query(
    FIELD_CTE,
    rows(),
    f"""step0 AS (
        SELECT rhs, r, []::BIGINT[] AS l, sum(c) - max(c) AS n_off
        FROM (SELECT name AS rhs, pos AS r, v[pos], count(*) AS c FROM rec, field
              WHERE list_contains({discovery.GREEDY_TARGET_COLUMNS}, name) GROUP BY ALL)
        GROUP BY rhs, r)""",
    *map(_build_greedy_step_cte, (1, 2, 3)),
    """SELECT rhs, round_no, added_col, n_off
    FROM (FROM step1 UNION ALL FROM step2 UNION ALL FROM step3)""",
)
