"""DuckDB reference queries for the jobs in :mod:`rulesift.jobs.scoring`."""

from string import ascii_lowercase, ascii_uppercase

from rulesift.jobs.sql_parts import (
    CANDIDATES_CTE,
    DISTANCE_CTES,
    SAMPLE_HASH_EXPR,
    FIELD_CTE,
    GROUP_COLUMNS,
    MAJORITY_CTE,
    SAMPLE_CTE,
    SNAPSHOT_ROWS_CTES,
    WHITESPACE_PATTERN,
    groups,
    within_one_edit,
    rows,
    rules,
    build_query,
    strip_after_first,
)

_SCORING_CTES = f"{rows()}, {CANDIDATES_CTE}, {groups()}"

SOFT_RULE_OBSERVATIONS = build_query(
    rows(),
    rules("soft"),
    groups(),
    f"SELECT id AS rule_id, {GROUP_COLUMNS}, b AS rhs_value, row_id FROM obs",
)

PAIR_COUNTS = build_query(
    _SCORING_CTES,
    f"SELECT id AS cand_id, {GROUP_COLUMNS}, b AS rhs_value, c AS n_rows FROM cell",
)

GROUP_SIZES = build_query(
    _SCORING_CTES, f"SELECT id AS cand_id, {GROUP_COLUMNS}, n AS n_group FROM grp"
)

PEAK_COUNTS = build_query(_SCORING_CTES, "SELECT id AS cand_id, n_peak FROM scored")

GROUP_RATIOS = build_query(
    _SCORING_CTES,
    f"""SELECT id AS cand_id, {GROUP_COLUMNS}, n AS n_group, k AS n_values, m AS n_majority,
           m / n AS majority_share, n_peak / n AS peak_ratio
    FROM grp JOIN scored USING (id)""",
)

DISTINCT_RHS_VALUES = build_query(
    _SCORING_CTES, f"SELECT id AS cand_id, {GROUP_COLUMNS}, b AS rhs_value FROM cell"
)

SOFT_SCORES = build_query(
    _SCORING_CTES, "SELECT id AS cand_id, n_groups, n_peak, p_peak, p_min FROM scored"
)

DELTA_SCORES = build_query(
    _SCORING_CTES, DISTANCE_CTES, "SELECT id AS cand_id, dist AS max_dist FROM distance"
)

# DuckDB's levenshtein counts bytes, so first map the characters of each pair to single bytes.
_AS_BYTES = "array_to_string([chr(list_position(letters, c)) FOR c IN regexp_extract_all({}, '(?s).')], '')"

DELTA_SCORES_TWO_EDITS = build_query(
    _SCORING_CTES,
    "span AS (SELECT id, x, min(b) AS lo, max(b) AS hi FROM cell GROUP BY ALL)",
    """far AS (
    SELECT DISTINCT id FROM span
    WHERE strlen(lo || hi) = length(lo || hi) AND lo <> hi AND levenshtein(lo, hi) > 2)""",
    "near AS MATERIALIZED (SELECT * FROM cell ANTI JOIN far USING (id))",
    """pair AS (
    SELECT id, p.b AS one, q.b AS other,
           list_distinct(regexp_extract_all(p.b || q.b, '(?s).')) AS letters
    FROM near p JOIN near q USING (id, x) WHERE p.b < q.b)""",
    f"""SELECT id AS cand_id, least(max(dist), 3)::INT AS max_dist FROM (
        SELECT id, 0 AS dist FROM scored UNION ALL SELECT id, 3 FROM far UNION ALL
        SELECT id, levenshtein(coalesce({_AS_BYTES.format("one")}, ''),
                               coalesce({_AS_BYTES.format("other")}, '')) FROM pair)
    GROUP BY id""",
)

SCORES_ON_SAMPLES = build_query(
    rows(),
    SAMPLE_CTE,
    "stages AS (SELECT stage, bound FROM sample_size UNION ALL SELECT 6, 4294967296)",
    CANDIDATES_CTE.replace("dep AS", "asked AS", 1),
    "dep AS (SELECT [id, stage] AS id, l, r, bound FROM asked, stages)",
    groups(condition=f"{SAMPLE_HASH_EXPR.format(key='row_id')} < bound"),
    DISTANCE_CTES,
    """SELECT id[1] AS cand_id, id[2]::INT AS stage, n_rows, p_peak, p_min, dist AS max_dist
    FROM scored JOIN distance USING (id)""",
)

MAJORITY_DISTANCES = build_query(
    rows(),
    rules("delta"),
    groups(),
    MAJORITY_CTE,
    f"""SELECT id AS rule_id, {GROUP_COLUMNS}, b AS rhs_value, c AS n_rows,
           winner AS majority_value,
           CASE WHEN b = winner THEN 0 WHEN {within_one_edit("b", "winner")} THEN 1 ELSE 2 END AS dist
    FROM cell JOIN majority USING (id, x)""",
)

PAIR_DISTANCES = build_query(
    rows(),
    rules("delta"),
    groups(),
    f"""SELECT id AS rule_id, {GROUP_COLUMNS}, p.b AS value_a, q.b AS value_b,
           CASE WHEN p.b = q.b THEN 0 WHEN {within_one_edit("p.b", "q.b")} THEN 1 ELSE 2 END AS dist
    FROM cell p JOIN cell q USING (id, x) WHERE p.b <= q.b""",
)


def _build_cascade_query(max_edits: int) -> str:
    """Build a query scoring each candidate on every sample and the full table (null ``fraction``)."""
    return build_query(
        rows(),
        SAMPLE_CTE,
        CANDIDATES_CTE.replace("dep AS", "asked AS", 1),
        f"drawn AS (SELECT v, {SAMPLE_HASH_EXPR.format(key='row_id')} AS draw FROM rec)",
        """dep AS (
            SELECT [id, stage] AS id, cand_id, l, r, fraction, bound
            FROM asked, (FROM sample_size UNION ALL SELECT 0, NULL, 4294967296))""",
        groups("drawn", condition="draw < bound"),
        DISTANCE_CTES,
        f"""SELECT cand_id, min(fraction) FILTER (dist > {max_edits}) AS refuted_at,
               coalesce(max(dist), 0) <= {max_edits} AS holds
        FROM dep LEFT JOIN distance USING (id) GROUP BY cand_id""",
    )


SAMPLE_CASCADE_HARD = _build_cascade_query(0)

SAMPLE_CASCADE_DELTA = _build_cascade_query(1)

WORST_GROUPS = build_query(
    _SCORING_CTES,
    MAJORITY_CTE,
    f"""SELECT id AS cand_id,
           (row_number() OVER (PARTITION BY id ORDER BY n - m DESC, x))::INT AS group_rank,
           {GROUP_COLUMNS}, n AS n_group, winner AS majority_value, n - m AS n_off
    FROM grp JOIN majority USING (id, x) WHERE n > m QUALIFY group_rank <= 10""",
)

ERROR_MEASURES = build_query(
    _SCORING_CTES,
    """SELECT id AS cand_id, sum(c * (n - c)) / (n_rows * n_rows) AS g1,
           sum(if(k > 1, c, 0)) / n_rows AS g2, n_off / n_rows AS g3
    FROM cell JOIN grp USING (id, x) JOIN scored USING (id) GROUP BY id, n_rows, n_off""",
)

INFORMATION_SCORES = build_query(
    _SCORING_CTES,
    """own AS (
        SELECT id, sum(c / n_rows * log2(n_rows / c)) AS rhs_entropy
        FROM (SELECT id, b, sum(c) AS c FROM cell GROUP BY ALL) JOIN scored USING (id)
        GROUP BY id)""",
    """SELECT id AS cand_id, rhs_entropy, sum(c * log2(n / c)) / sum(c) AS cond_entropy,
           cond_entropy / nullif(rhs_entropy, 0) AS unexplained
    FROM cell JOIN grp USING (id, x) JOIN own USING (id) GROUP BY id, rhs_entropy""",
)

NUMERIC_DELTA_SCORES = build_query(
    rows(),
    CANDIDATES_CTE,
    groups(condition="regexp_full_match(v[r], '[0-9]{1,9}')"),
    """spreads AS (
        SELECT id, x, sum(c) AS n, max(b::BIGINT) - min(b::BIGINT) AS spread
        FROM cell GROUP BY ALL)""",
    """SELECT id AS cand_id, sum(n)::BIGINT AS n_rows, max(spread) AS max_spread,
           count(*) FILTER (spread > 1) AS n_wide_groups
    FROM spreads GROUP BY id""",
)

SCORES_AFTER_TEXT_CLEANUP = build_query(
    _SCORING_CTES,
    f"""tidy AS (
        SELECT [translate(trim(regexp_replace(s, '{WHITESPACE_PATTERN}+', ' ', 'g'), ' '),
                          '{ascii_lowercase}', '{ascii_uppercase}') FOR s IN v] AS v
        FROM rec)""",
    groups("tidy", "_tidy"),
    """SELECT id AS cand_id, a.n_off AS n_off_raw, b.n_off AS n_off_clean
    FROM scored a JOIN scored_tidy b USING (id)""",
)

DEPENDENCY_DRIFT = build_query(
    rows(),
    SNAPSHOT_ROWS_CTES,
    CANDIDATES_CTE,
    f"loaded AS (SELECT {strip_after_first('v')} AS v FROM rec)",
    groups("loaded", "_old"),
    groups("snapshot", "_new"),
    """SELECT cand_id, coalesce(a.p_min, 1) AS score_old, coalesce(b.p_min, 1) AS score_new,
           CASE WHEN score_old = 1 AND score_new = 1 THEN 'holds' WHEN score_old = 1 THEN 'lost'
                WHEN score_new = 1 THEN 'gained' ELSE 'fails' END AS drift
    FROM dep LEFT JOIN scored_old a USING (id) LEFT JOIN scored_new b USING (id)""",
)

DEPENDENCY_MATRIX = build_query(
    FIELD_CTE,
    rows(),
    """dep AS (
        SELECT a.pos * 100 + b.pos AS id, [a.pos] AS l, b.pos AS r, a.name AS lhs, b.name AS rhs
        FROM field a, field b WHERE a.pos <> b.pos AND NOT a.denied AND NOT b.denied)""",
    groups(),
    """SELECT lhs, rhs, p_min, p_peak, (n_rows - n_off) / n_rows AS agreement
    FROM scored JOIN dep USING (id)""",
)
