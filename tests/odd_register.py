"""Edge-case variants of the voter register tables. All data corruption is synthetic."""

import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from rulesift.jobs.register import FIELDS

TABLES = (
    "voters snapshot_lines extract_lines voter_updates review_labels fd_candidates declared_rules"
    " code_book orders customer nation region"
).split()
RULE_TABLES = ("fd_candidates", "declared_rules", "code_book")

_EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    "a",
    "b",
    "ab",
    "A",
    "é",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
]
_EDGE_CASE_VALUES += ["07", "7", "x;y", '"', "\\", "\N{NO-BREAK SPACE}x", "long " * 40]
_SHORT_STRINGS = [
    None,
    "",
    "a",
    "b",
    "c",
    "ab",
    "ba",
    "aa",
    "ac",
    "abc",
    "é",
    "aé",
    "1",
    "03",
    "A ",
]
_EDGE_CASE_CLAIMS = [
    (["age", "age"], "age_group"),
    (["age_group"], "age"),
    (["sex"], "sex"),
    (["state_cd", "sex_code", "age"], "party_desc"),
    (["county_id", None], "age"),
    (None, "age"),
]


def _perturb_rows(rows, luck):
    """Copy the first row's fields into about a third of the rows, then inject edge-case values."""
    hot_values = {name: rows[0][name] for name in FIELDS}
    rows = [row | hot_values if luck.random() < 1 / 3 else row for row in rows]
    for _ in range(60):
        luck.choice(rows)[luck.choice(FIELDS)] = luck.choice(
            [*_EDGE_CASE_VALUES, "a\tb", "\r"]
        )
    return rows


def _perturb_lines(rows, luck):
    for row in luck.sample(rows[1:], 20):
        cells = row["line_text"].split("\t")
        cells[luck.randrange(len(cells))] = luck.choice(_EDGE_CASE_VALUES) or ""
        row["line_text"] = "\t".join(cells)
    header = rows[0]["line_text"]
    header_variants = [
        " " + header,
        header + " ",
        header.upper(),
        "\t" * header.count("\t"),
        "",
    ]
    for row, text in zip(luck.sample(rows[1:], len(header_variants)), header_variants):
        row["line_text"] = text
    return rows


def _perturb_feed(rows, luck):
    """Add hot keys, tied or null timestamps, and duplicate events to the change feed."""
    rows = _perturb_rows(list({row["update_id"]: row for row in rows}.values()), luck)
    for row in rows:
        row["row_id"] = luck.choice([1, row["row_id"], luck.randrange(-5, 40)])
        row["change_type"] = luck.choice([row["change_type"]] * 9 + ["DELETE"])
        row["changed_at"] = luck.choice(
            [None, datetime(1969, 12, 31, 23), row["changed_at"]]
        )
        row["received_at"] = luck.choice([rows[0]["received_at"], row["received_at"]])
    return rows + luck.choices(rows, k=60)


def _perturb_table(name, rows, luck):
    if name == "voters":
        return _perturb_rows(rows, luck)
    if name == "voter_updates":
        return _perturb_feed(rows, luck)
    if name.endswith("_lines"):
        return _perturb_lines(rows, luck)
    if name in ("fd_candidates", "declared_rules"):
        rules = [
            (kind, *rule)
            for kind in ("hard", "soft", "delta")
            for rule in _EDGE_CASE_CLAIMS
        ]
        ids = [(-3) ** (i + 20) for i in range(len(rules))]
        return rows + [
            {
                "cand_id": rule_id,
                "rule_id": rule_id,
                "kind": kind,
                "lhs": lhs,
                "rhs": rhs,
            }
            for rule_id, (kind, lhs, rhs) in zip(ids, rules)
        ]
    return rows


def _generate_random_cells(luck):
    """Generate low-cardinality cells, often copying the previous one, to cause ties and near misses."""
    cells, column_rng = [], random.Random(0)
    for _ in FIELDS:
        domain = column_rng.sample(
            _SHORT_STRINGS, column_rng.choice([1, 2, 3, 5, len(_SHORT_STRINGS)])
        )
        copy_previous = cells and luck.random() < column_rng.choice([0, 0, 0.998, 1])
        cells.append(cells[-1] if copy_previous else luck.choice(domain))
    return cells


def _randomize_table(name, rows, luck):
    if name == "voter_updates":
        rows = list({row["update_id"]: row for row in rows}.values())
    if name in ("voters", "voter_updates"):
        return [row | dict(zip(FIELDS, _generate_random_cells(luck))) for row in rows]
    if name.endswith("_lines"):
        n_columns = rows[0]["line_text"].count("\t") + 1
        for row in rows[1:]:
            row["line_text"] = "\t".join(
                cell or "" for cell in _generate_random_cells(luck)[:n_columns]
            )
    return rows


VARIANTS = {
    "smudged": _perturb_table,
    "scrambled": _randomize_table,
    "no_rows": lambda name, rows, _: rows if name in RULE_TABLES else [],
    "one_row": lambda name, rows, _: rows if name in RULE_TABLES else rows[:1],
    "no_rules": lambda name, rows, _: [] if name in RULE_TABLES else rows[:3],
}


def write_variant(variant, source_dir, output_dir, seed=0):
    """Apply ``variant`` to each table in ``source_dir`` and write shuffled rows to ``output_dir``."""
    rng = random.Random(seed)
    for name in TABLES:
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = VARIANTS[variant](name, source_table.to_pylist(), rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)
