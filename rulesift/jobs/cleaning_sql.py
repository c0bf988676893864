"""DuckDB reference queries for :mod:`rulesift.jobs.cleaning`."""

from rulesift.jobs.register import CLEANED_FIELDS, FIELDS, SNAPSHOT_LAYOUT
from rulesift.jobs.sql_parts import (
    SAMPLE_HASH_EXPR,
    FIELD_CTE,
    ALL_FIELDS_QUERY,
    PROFILE_COLUMNS,
    SAMPLE_CTE,
    SNAPSHOT_ROWS_CTES,
    profile,
    rows,
    build_query,
)

_SNAPSHOT_PROFILE_CTES = profile(
    "snapshot", f"SELECT * FROM field WHERE pos > {SNAPSHOT_LAYOUT.profile_from}"
)
_N_FOUND = "len(string_split(line_text, chr(9)))::INT"

CLEAN_SNAPSHOT = build_query(
    FIELD_CTE,
    SNAPSHOT_ROWS_CTES,
    _SNAPSHOT_PROFILE_CTES,
    """kept AS (
        SELECT list(pos ORDER BY pos) AS places FROM field
        WHERE NOT denied AND pos NOT IN (SELECT pos FROM judged WHERE verdict <> 'kept'))""",
    """SELECT is_header, array_to_string(list_select(v, places), chr(9)) AS line_text
    FROM (SELECT true AS is_header, v FROM header UNION ALL SELECT false, v FROM snapshot), kept""",
)

SNAPSHOT_PROFILE_REPORT = build_query(
    FIELD_CTE,
    SNAPSHOT_ROWS_CTES,
    _SNAPSHOT_PROFILE_CTES,
    f"SELECT (pos - 1)::INT AS field_no, {PROFILE_COLUMNS} FROM judged",
)

WRITE_TSV = build_query(
    rows(),
    r"""SELECT row_id, row_id || chr(9) || array_to_string(v, chr(9)) AS line_text FROM rec
    WHERE NOT regexp_matches(array_to_string(v, ''), '[\t\r\n]')""",
)

DROP_HEADER_ROWS = """SELECT line_id, file_name, line_text FROM extract_lines
    WHERE line_text <> (SELECT arg_min(line_text, line_id) FROM extract_lines)"""

WELLFORMED_ROWS = f"SELECT * FROM snapshot_lines WHERE {_N_FOUND} = {len(FIELDS)}"

MALFORMED_ROWS = f"""SELECT *, {_N_FOUND} AS n_found FROM snapshot_lines
    WHERE n_found <> {len(FIELDS)}"""

ROW_COUNTS = build_query(
    SNAPSHOT_ROWS_CTES,
    """SELECT a.file_name, count(*) AS n_lines, count(*) - count(g.v) AS n_malformed,
           count(g.v) - count(s.v) AS n_header, count(s.v) AS n_rows
    FROM snapshot_lines a LEFT JOIN good_line g USING (line_id) LEFT JOIN snapshot s USING (line_id)
    GROUP BY a.file_name""",
)

DROP_COLUMNS = f"SELECT row_id, {', '.join(CLEANED_FIELDS)} FROM voters"

SELECT_KEPT = build_query(
    FIELD_CTE,
    rows(),
    profile("rec", ALL_FIELDS_QUERY),
    """kept AS (
        SELECT coalesce(list(pos ORDER BY pos), []) AS places
        FROM judged WHERE verdict = 'kept')""",
    """SELECT row_id, len(places)::INT AS n_kept,
           coalesce(array_to_string(list_select(v, places), chr(9)), '') AS kept_values
    FROM rec, kept""",
)

SAMPLE_ROWS_BY_KEY = build_query(
    SAMPLE_CTE,
    f"""SELECT row_id, coalesce(ncid, '') AS ncid, min(stage) AS stage
    FROM voters JOIN sample_size ON {SAMPLE_HASH_EXPR.format(key="ncid")} < bound GROUP BY ALL""",
)
