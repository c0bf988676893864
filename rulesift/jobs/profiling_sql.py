"""DuckDB SQL equivalents of the jobs in :mod:`rulesift.jobs.profiling`."""

from rulesift.jobs.register import FIELDS
from rulesift.jobs.sql_parts import (
    FIELD_CTE,
    ALL_FIELDS_QUERY,
    PROFILE_COLUMNS,
    SNAPSHOT_ROWS_CTES,
    profile,
    rows,
    build_query,
    strip_after_first,
)

_FREQUENCY_CTES = f"""{FIELD_CTE}, {rows()},
frequency AS (
    SELECT pos, name, denied, v[pos] AS val, count(*) AS n FROM rec, field GROUP BY ALL)"""

_FIELD_PROFILE_CTES = f"{FIELD_CTE}, {rows()}, {profile('rec', ALL_FIELDS_QUERY)}"

CODE_BOOK_CTE = """entry AS (
    SELECT DISTINCT left_col, right_col, a.pos AS l, b.pos AS r,
           coalesce(left_value, '') AS code, coalesce(right_value, '') AS meaning
    FROM code_book JOIN field a ON a.name = left_col JOIN field b ON b.name = right_col),
book AS (
    SELECT left_col, right_col, l, r, list(code) AS codes, list([code, meaning]) AS listed
    FROM entry GROUP BY ALL)"""

DISTINCT_COUNTS = build_query(
    _FIELD_PROFILE_CTES, "SELECT name AS col_name, n_distinct FROM counted"
)

MISSING_COUNTS = build_query(
    _FIELD_PROFILE_CTES,
    """SELECT name AS col_name, n_rows, n_missing, n_missing / nullif(n_rows, 0) AS missing_share
    FROM counted""",
)

VALUE_FREQUENCIES = build_query(
    _FREQUENCY_CTES,
    "SELECT name AS col_name, val AS field_value, n AS n_rows FROM frequency",
)

CLEANED_VALUE_FREQUENCIES = f"{VALUE_FREQUENCIES} WHERE NOT denied"

FREQUENCY_MAPPING = build_query(
    _FREQUENCY_CTES,
    """ranked AS (
        SELECT *, row_number() OVER (PARTITION BY pos ORDER BY n, val) AS freq_rank,
               count(*) OVER (PARTITION BY pos) AS n_values
        FROM frequency)""",
    "together AS (SELECT pos, v[pos:pos + 1] AS pair, count(*) AS n FROM rec, field GROUP BY ALL)",
    """SELECT a.name AS left_col, b.name AS right_col, a.freq_rank, a.val AS left_value,
           b.val AS right_value, coalesce(t.n, 0) AS n_together
    FROM ranked a
    JOIN ranked b ON b.pos = a.pos + 1 AND b.freq_rank = a.freq_rank AND b.n_values = a.n_values
    LEFT JOIN together t ON t.pos = a.pos AND t.pair = [a.val, b.val]""",
)

MAPPING_VIOLATIONS = build_query(
    FIELD_CTE,
    rows(),
    CODE_BOOK_CTE,
    """SELECT left_col, right_col, count(v) AS n_rows,
           count(v) FILTER (NOT list_contains(listed, [v[l], v[r]])) AS n_violations,
           count(v) FILTER (NOT list_contains(codes, v[l])) AS n_unmapped
    FROM book LEFT JOIN rec ON true GROUP BY ALL""",
)

ONE_TO_ONE = build_query(
    _FIELD_PROFILE_CTES,
    """SELECT s.name AS left_col, f.name AS right_col, n_distinct AS n_left, n_next AS n_right,
           n_pairs, one_to_one_next AS is_one_to_one
    FROM stat s JOIN field f ON f.pos = s.pos + 1""",
)

REDUNDANT_COLUMNS = build_query(
    _FIELD_PROFILE_CTES,
    """SELECT j.name AS col_name, f.name AS duplicate_of
    FROM judged j JOIN field f ON f.pos = j.pos - 1 WHERE verdict = 'redundant'""",
)

_ID_AND_FIELDS = (
    "SELECT pos + 1 AS pos, name, denied FROM field UNION SELECT 1, 'row_id', false"
)
_TABLE_PROFILE_CTES = f"{FIELD_CTE}, {rows(columns=['row_id', *FIELDS])}, {profile('rec', _ID_AND_FIELDS)}"

UNINFORMATIVE_COLUMNS = build_query(
    _TABLE_PROFILE_CTES,
    """SELECT name AS col_name, if(n_distinct = 1, 'constant', 'key') AS reason
    FROM counted WHERE n_distinct IN (1, n_rows)""",
)

PROFILE_TABLE = build_query(
    _TABLE_PROFILE_CTES,
    f"SELECT (pos - 1)::INT AS col_no, {PROFILE_COLUMNS} FROM judged",
)

PROFILE_BY_COUNTY = build_query(
    FIELD_CTE,
    rows(),
    """frequency AS (
        SELECT coalesce(county_id, '') AS county_id, name, v[pos] AS val, count(*) AS n
        FROM rec, field WHERE name <> 'county_id' GROUP BY ALL)""",
    """SELECT county_id, name AS col_name, sum(n)::BIGINT AS n_rows, count(*) AS n_distinct,
           sum(if(val = '', n, 0))::BIGINT AS n_missing,
           first(val ORDER BY n DESC, val) FILTER (val <> '') AS top_value,
           max(if(val = '', 0, n)) AS n_top
    FROM frequency GROUP BY ALL""",
)

PROFILE_DRIFT = build_query(
    FIELD_CTE,
    rows(),
    SNAPSHOT_ROWS_CTES,
    f"""both_sides AS (
        SELECT true AS is_old, {strip_after_first("v")} AS v FROM rec
        UNION ALL SELECT false, v FROM snapshot)""",
    """frequency AS (
        SELECT name, v[pos] AS val, count(*) FILTER (is_old) AS n_old,
               count(*) FILTER (NOT is_old) AS n_new
        FROM both_sides, field GROUP BY ALL)""",
    """SELECT name AS col_name, count(*) FILTER (n_old = 0) AS n_added,
           count(*) FILTER (n_new = 0) AS n_removed,
           sum(abs(n_old / (SELECT nullif(count(*), 0) FROM voters)
                   - n_new / (SELECT nullif(count(*), 0) FROM snapshot))) / 2 AS distance
    FROM field LEFT JOIN frequency USING (name) GROUP BY name""",
)

EQUIVALENT_COLUMNS = build_query(
    FIELD_CTE,
    rows(),
    """labelled AS (
        SELECT pos, row_id, min(row_id) OVER (PARTITION BY pos, v[pos]) AS leader
        FROM rec, field)""",
    """pattern AS (
        SELECT pos, name, string_agg(leader, ',' ORDER BY row_id) AS leaders
        FROM field LEFT JOIN labelled USING (pos) GROUP BY ALL)""",
    """SELECT name AS col_name, arg_min(name, pos) OVER alike AS representative,
           (count(*) OVER alike)::INT AS class_size
    FROM pattern WINDOW alike AS (PARTITION BY leaders)""",
)

VALUE_INCLUSION = build_query(
    _FREQUENCY_CTES,
    """filled AS (
        SELECT name, val, count(*) OVER (PARTITION BY name) AS n_values
        FROM frequency WHERE val <> '')""",
    """SELECT a.name AS col_name, b.name AS within_col, a.n_values, count(*) AS n_shared
    FROM filled a JOIN filled b ON a.val = b.val AND a.name <> b.name
    GROUP BY ALL HAVING 10 * count(*) >= 9 * a.n_values""",
)

DUPLICATE_RECORDS = build_query(
    FIELD_CTE,
    rows(),
    """SELECT min(row_id) AS first_row_id, count(*) AS n_rows,
           count(DISTINCT coalesce(ncid, '')) AS n_ncids
    FROM rec, (SELECT list(pos) AS places FROM field WHERE NOT denied)
    GROUP BY list_select(v, places) HAVING count(*) > 1""",
)
