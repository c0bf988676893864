"""Shared SQL fragments for the DuckDB reference queries used to test the jobs.

The queries implement each definition by brute force and share no logic with the Spark code.
A row is a list ``v`` of strings, and a dependency is an ``id`` with the positions ``l`` and ``r``
of its LHS and RHS in that list. Most functions here return common table expressions (CTEs).
"""

from __future__ import annotations

from collections.abc import Sequence

from rulesift.jobs.register import EXCLUDED_FIELDS, FIELDS

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x{85}\p{Z}]"

FIELD_CTE = f"""field AS (
    SELECT pos, {FIELDS}[pos] AS name, list_contains({EXCLUDED_FIELDS}, {FIELDS}[pos]) AS denied
    FROM range(1, {len(FIELDS) + 1}) t(pos))"""

GROUP_COLUMNS = (
    "coalesce(x[1], '') AS x1, coalesce(x[2], '') AS x2, coalesce(x[3], '') AS x3"
)

SAMPLE_HASH_EXPR = (
    "('0x' || substr(md5('420:' || coalesce({key}::VARCHAR, '')), 1, 8))::BIGINT"
)

SAMPLE_CTE = """sample_size AS (
    SELECT stage::INT AS stage, fraction::DOUBLE AS fraction, floor(fraction * 4294967296) AS bound
    FROM (VALUES (1, 0.0001), (2, 0.001), (3, 0.01), (4, 0.05), (5, 0.1)) t(stage, fraction))"""

UPSERT_RECORDS = "(SELECT DISTINCT * FROM voter_updates WHERE change_type <> 'delete')"

CURRENT_VOTERS = """(
    SELECT * FROM voters WHERE row_id NOT IN (SELECT row_id FROM voter_updates)
    UNION ALL BY NAME
    SELECT * FROM voter_updates
    QUALIFY change_type <> 'delete' AND 1 = row_number() OVER (
        PARTITION BY row_id ORDER BY changed_at DESC NULLS LAST, update_id DESC))"""


def build_query(*parts: str) -> str:
    """Combine CTEs and a final query into a single statement."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def strip_whitespace(value: str) -> str:
    return f"regexp_replace({value}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def strip_after_first(values: str) -> str:
    return f"list_concat({values}[:1], [{strip_whitespace('s')} FOR s IN {values}[2:]])"


def within_one_edit(a: str, b: str) -> str:
    """Build a predicate for a character edit distance <= 1. DuckDB's levenshtein counts bytes."""
    return f"""(CASE WHEN abs(length({a}) - length({b})) > 1 THEN false
        WHEN strlen({a} || {b}) = length({a} || {b}) THEN levenshtein({a}, {b}) <= 1
        ELSE list_bool_or([left({a}, i) = left({b}, i) AND (
                substr({a}, i + 2) IN (substr({b}, i + 1), substr({b}, i + 2))
                OR substr({a}, i + 1) = substr({b}, i + 2))
            FOR i IN range(length({a}) + 1)]) END)"""


def rows(
    source: str = "voters", columns: Sequence[str] = FIELDS, name: str = "rec"
) -> str:
    """Build a CTE that selects from ``source`` and packs ``columns`` into the list ``v``."""
    column_exprs = ", ".join(f"coalesce({column}::VARCHAR, '')" for column in columns)
    return f"{name} AS (SELECT *, [{column_exprs}] AS v FROM {source})"


SNAPSHOT_ROWS_CTES = f"""split_line AS (
    SELECT *, string_split(line_text, chr(9)) AS raw FROM snapshot_lines),
good_line AS (
    SELECT *, {strip_after_first("raw")} AS v FROM split_line WHERE len(raw) = {len(FIELDS)}),
header AS (SELECT v FROM good_line ORDER BY line_id LIMIT 1),
snapshot AS (SELECT * FROM good_line WHERE v <> (SELECT v FROM header))"""

EXTRACT_ROWS_CTES = """split_line AS (SELECT *, string_split(line_text, chr(9)) AS v FROM extract_lines),
header AS (SELECT v AS names FROM split_line ORDER BY line_id LIMIT 1),
extracted AS (SELECT line_id, v FROM split_line, header WHERE v <> names AND len(v) = len(names))"""


def _select_valid_dependencies(table: str, id_column: str, condition: str) -> str:
    return f"""(
    SELECT *, {id_column} AS id, [list_position({FIELDS}, name) FOR name IN lhs] AS l,
           list_position({FIELDS}, rhs) AS r
    FROM {table} WHERE {condition} AND len(lhs) BETWEEN 1 AND 3
        AND r IS NOT NULL AND list_count(l) = len(l))"""


CANDIDATES_CTE = (
    f"dep AS {_select_valid_dependencies('fd_candidates', 'cand_id', 'true')}"
)


def rules(*kinds: str, name: str = "dep") -> str:
    return f"{name} AS {_select_valid_dependencies('declared_rules', 'rule_id', f'list_contains({[*kinds]}, kind)')}"


def groups(source: str = "rec", suffix: str = "", condition: str = "true") -> str:
    """Build CTEs for the observations, pair counts, groups and scores of ``dep`` on ``source``."""
    return f"""obs{suffix} AS NOT MATERIALIZED (
    SELECT id, list_select(v, l) AS x, v[r] AS b, {source}.* FROM {source}, dep WHERE {condition}),
cell{suffix} AS (SELECT id, x, b, count(*) AS c FROM obs{suffix} GROUP BY ALL),
grp{suffix} AS (
    SELECT id, x, sum(c)::BIGINT AS n, max(c) AS m, count(*) AS k FROM cell{suffix} GROUP BY ALL),
scored{suffix} AS (
    SELECT id, count(*) AS n_groups, max(m) AS n_peak, max(m) / max(n) AS p_peak,
           min(m / n) AS p_min, sum(n)::BIGINT AS n_rows, sum(n - m)::BIGINT AS n_off
    FROM grp{suffix} GROUP BY id)"""


MAJORITY_CTE = """majority AS (
    SELECT id, x, b AS winner FROM cell
    QUALIFY row_number() OVER (PARTITION BY id, x ORDER BY c DESC, b) = 1)"""

DISTANCE_CTES = f"""ends AS (
    SELECT id, x, {within_one_edit("lo", "hi")} AS near
    FROM (SELECT id, x, min(b) AS lo, max(b) AS hi FROM cell GROUP BY ALL HAVING count(*) > 1)),
suspect AS MATERIALIZED (SELECT id, x, b FROM cell JOIN ends USING (id, x) WHERE near),
far AS (
    SELECT id, x FROM ends WHERE NOT near
    UNION SELECT id, x FROM suspect p JOIN suspect q USING (id, x)
    WHERE p.b < q.b AND NOT {within_one_edit("p.b", "q.b")}),
distance AS (
    SELECT id, CASE WHEN id IN (SELECT id FROM far) THEN 2 WHEN n_off > 0 THEN 1 ELSE 0 END AS dist
    FROM scored)"""


def build_lattice_ctes(
    names: Sequence[str] | str, n_columns: int | None = None, max_lhs: int = 3
) -> str:
    """Enumerate all candidates over the first ``n_columns`` of ``names`` (a Python or SQL list)."""
    n_columns = n_columns or len(names)
    return f"""dep AS (
    SELECT mask * 64 + r AS id, mask, r, bit_count(mask)::INT AS depth,
           [i FOR i IN range(1, {n_columns + 1}) IF (mask >> (i - 1)) & 1 = 1] AS l,
           array_to_string(list_select(names, l), ',') AS lhs, names[r] AS rhs
    FROM (SELECT {names} AS names), range(1, {1 << n_columns}) a(mask), range(1, {n_columns + 1}) b(r)
    WHERE bit_count(mask) <= {max_lhs} AND (mask >> (r - 1)) & 1 = 0
        AND r <= len(names) AND mask >> len(names) = 0)"""


def build_minimal_ctes(
    passing_query: str, name: str = "found", same: str = "true"
) -> str:
    """Build CTEs that filter ``passing_query`` to rows where no proper subset of the LHS passes."""
    return f"""{name}_all AS (SELECT * FROM ({passing_query}) JOIN dep USING (id)),
{name} AS (
    SELECT * FROM {name}_all a WHERE NOT EXISTS (
        SELECT 1 FROM {name}_all b
        WHERE {same} AND b.r = a.r AND b.mask & a.mask = b.mask AND b.mask <> a.mask))"""


EXACT_DEPENDENCIES_QUERY = "SELECT * FROM scored WHERE n_off = 0"


def profile(source: str, columns: str) -> str:
    """Build CTEs that compute per-column statistics and verdicts as ``judged``.

    ``columns`` is a query that selects the columns to profile, with their positions in ``v``.
    """
    base_verdict = """CASE WHEN s.n_distinct = 1 THEN 'constant' WHEN s.n_distinct = s.n_rows
        THEN 'key' WHEN s.denied THEN 'denied' ELSE 'kept' END"""
    return f"""counted AS (
    SELECT pos, name, denied, count(v) AS n_rows, count(DISTINCT v[pos]) AS n_distinct,
           count(*) FILTER (v[pos] = '') AS n_missing, count(DISTINCT v[pos:pos + 1]) AS n_pairs
    FROM ({columns}) LEFT JOIN {source} ON true GROUP BY ALL),
stat AS (
    SELECT *, lead(n_distinct) OVER (ORDER BY pos) AS n_next, CASE WHEN n_next IS NOT NULL
        THEN n_distinct = n_pairs AND n_next = n_pairs END AS one_to_one_next
    FROM counted),
judged AS (
    SELECT s.*, {base_verdict} AS verdict FROM stat s WHERE pos = (SELECT min(pos) FROM stat)
    UNION ALL
    SELECT s.*, CASE WHEN j.one_to_one_next AND j.verdict IN ('denied', 'kept') THEN 'redundant'
                     ELSE {base_verdict} END
    FROM judged j JOIN stat s ON s.pos = j.pos + 1)"""


PROFILE_COLUMNS = (
    "name AS col_name, n_rows, n_distinct, n_missing, one_to_one_next, verdict"
)
ALL_FIELDS_QUERY = "SELECT pos, name, false AS denied FROM field"
