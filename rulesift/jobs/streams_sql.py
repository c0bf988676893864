"""DuckDB reference queries for the final results of the jobs in :mod:`rulesift.jobs.streams`."""

from rulesift.jobs.profiling_sql import CODE_BOOK_CTE
from rulesift.jobs.register import FIELDS
from rulesift.jobs.sql_parts import (
    CANDIDATES_CTE,
    CURRENT_VOTERS,
    DISTANCE_CTES,
    FIELD_CTE,
    GROUP_COLUMNS,
    UPSERT_RECORDS,
    SNAPSHOT_ROWS_CTES,
    groups,
    rows,
    rules,
    build_query,
)

STREAM_CLEAN_LINES = build_query(
    FIELD_CTE,
    SNAPSHOT_ROWS_CTES,
    f"""SELECT line_id, array_to_string(list_select(v, places), chr(9)) AS line_text
    FROM good_line, (SELECT list(pos ORDER BY pos) AS places FROM field WHERE NOT denied)
    WHERE v <> {FIELDS}""",
)

STREAM_COLUMN_PROFILE = build_query(
    FIELD_CTE,
    rows(UPSERT_RECORDS),
    """SELECT name AS col_name, count(*) AS n_rows, count(DISTINCT v[pos]) AS n_distinct,
           count(*) FILTER (v[pos] = '') AS n_missing
    FROM rec, field GROUP BY name""",
)

STREAM_SOFT_SCORES = build_query(
    rows(UPSERT_RECORDS),
    CANDIDATES_CTE,
    groups(),
    "SELECT id AS cand_id, n_groups, p_peak, p_min FROM scored",
)

STREAM_CODE_VIOLATIONS_DAILY = build_query(
    FIELD_CTE,
    rows(UPSERT_RECORDS),
    CODE_BOOK_CTE,
    """SELECT coalesce(changed_at, received_at)::DATE AS change_day, left_col, right_col,
           count(*) AS n_updates,
           count(*) FILTER (NOT list_contains(listed, [v[l], v[r]])) AS n_violations
    FROM rec, book GROUP BY ALL""",
)

STREAM_FIRST_VIOLATION = build_query(
    rows(UPSERT_RECORDS),
    CANDIDATES_CTE,
    groups(),
    """followed AS (
        SELECT id, received_at, update_id, b,
               lag(b) OVER (PARTITION BY id, x ORDER BY received_at, update_id) AS previous
        FROM obs)""",
    """SELECT id AS cand_id, update_id, previous AS old_value, b AS new_value
    FROM followed WHERE b <> previous
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, update_id) = 1""",
)

STREAM_DELTA_ALERTS = build_query(
    rows(UPSERT_RECORDS),
    rules("delta"),
    groups(),
    DISTANCE_CTES,
    f"SELECT id AS rule_id, {GROUP_COLUMNS} FROM far",
)

STREAM_LIVE_VIOLATIONS = build_query(
    rows(CURRENT_VOTERS),
    rules("hard"),
    groups(),
    f"SELECT id AS rule_id, {GROUP_COLUMNS}, k AS n_values, n AS n_rows FROM grp WHERE k > 1",
)
