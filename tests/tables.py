"""Test table builders and pure-Python reference implementations for verifying the Spark code."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from functools import cache
from itertools import combinations, count

from rulesift import Dependency
from rulesift.sources.tables import create_local_table

FEED_SCHEMA = (
    "update_id long, row_id long, change_type string, changed_at timestamp_ntz,"
    " received_at timestamp_ntz, a string, b string"
)


def table(spark, columns, rows):
    """Create a DataFrame of string columns; ``columns`` is a space-separated list of names."""
    return create_local_table(
        spark, rows, ", ".join(f"`{name}` string" for name in columns.split())
    )


def make_table_with_row_ids(spark, columns, rows):
    """Create a DataFrame like :func:`table`, prepending each row's index as ``row_id``."""
    schema = ", ".join(["row_id long", *(f"{name} string" for name in columns.split())])
    return create_local_table(
        spark, [(row_id, *row) for row_id, row in enumerate(rows)], schema
    )


def make_line_table(spark, texts, file_name="a.tsv"):
    rows = [(10 * i, file_name, text) for i, text in enumerate(texts)]
    return create_local_table(
        spark, reversed(rows), "line_id long, file_name string, line_text string"
    )


def make_change_row(update_id, row_id, day, a=None, b=None, received=28):
    """Build a change feed row for a day in March 2021; it is a delete if both values are None."""
    change_type = "delete" if a is None and b is None else "update"
    changed_at = day and datetime(2021, 3, day)
    return (
        update_id,
        row_id,
        change_type,
        changed_at,
        datetime(2021, 3, received),
        a,
        b,
    )


def collect_sorted_tuples(df, *columns):
    """Collect the rows of ``df`` as tuples in a deterministic order."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=repr
    )


def has_same_rows(df, expected):
    return Counter(map(repr, collect_sorted_tuples(df))) == Counter(map(repr, expected))


def collect_records(df):
    """Collect the rows of ``df`` as dictionaries, replacing nulls with empty strings."""
    rows = df.toArrow().to_pylist()
    return [
        {name: "" if cell is None else cell for name, cell in row.items()}
        for row in rows
    ]


def collect_dependencies(df):
    return {Dependency(row.lhs, row.rhs) for row in df.collect()}


def generate_rows_with_dependencies(seed, n_rows=150):
    """Generate rows for columns 'a b c d e f' with exact, approximate and misspelt dependencies."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n_rows):
        a = rng.randrange(3)
        b = rng.randrange(4)
        c = rng.randrange(2)
        noisy_a = a if rng.random() > 0.03 else 7
        misspelt_b = ["north", "south", "east", ""][b] + rng.choice(
            ["", "", "", "é", "s"]
        )
        derived_from_abc = (a + b + c) % 3 * 55
        rows.append(
            (
                str(a),
                str(b),
                [None, "yes"][c],
                str(derived_from_abc),
                str(noisy_a),
                misspelt_b,
            )
        )
    return rows


@cache
def edits(left, right):
    if not left or not right:
        return len(left) + len(right)
    return min(
        edits(left[1:], right) + 1,
        edits(left, right[1:]) + 1,
        edits(left[1:], right[1:]) + (left[0] != right[0]),
    )


def groups(rows, dependency):
    """Group rows by their LHS values and count the RHS values in each group."""
    rhs_counts = defaultdict(Counter)
    for row in rows:
        rhs_counts[tuple(row[name] for name in dependency.lhs)][
            row[dependency.rhs]
        ] += 1
    return rhs_counts


def count_violating_rows(rows, dependency):
    return sum(
        counts.total() - max(counts.values())
        for counts in groups(rows, dependency).values()
    )


def dependency_holds(rows, dependency):
    return count_violating_rows(rows, dependency) == 0


def p_min(rows, dependency):
    return min(
        max(counts.values()) / counts.total()
        for counts in groups(rows, dependency).values()
    )


def p_peak(rows, dependency):
    counters = groups(rows, dependency).values()
    return max(max(counts.values()) for counts in counters) / max(
        counts.total() for counts in counters
    )


def max_dist(rows, dependency):
    counters = groups(rows, dependency).values()
    return max(edits(a, b) for counts in counters for a in counts for b in counts)


def find_minimal_dependencies(columns, predicate, max_lhs=3):
    """Return the dependencies that satisfy ``predicate`` where no proper subset of the LHS does."""
    passing = {
        Dependency(lhs, rhs)
        for size in range(1, max_lhs + 1)
        for lhs in combinations(columns, size)
        for rhs in columns
        if rhs not in lhs and predicate(Dependency(lhs, rhs))
    }
    return {
        dep
        for dep in passing
        if not any(
            other.rhs == dep.rhs and set(other.lhs) < set(dep.lhs) for other in passing
        )
    }


def reference_fill(rows, rules):
    """Fill missing values in ``rows`` in place using ``rules`` and return the change log."""
    change_log = []
    for round_no in count(1):
        pending_fills = {}
        for rule_id, rule in sorted(rules.items(), reverse=True):
            rhs_counts = groups([row for row in rows if row[rule.rhs]], rule)
            for row_idx, row in enumerate(rows):
                lhs_key = tuple(row[name] for name in rule.lhs)
                if all(lhs_key) and not row[rule.rhs] and len(rhs_counts[lhs_key]) == 1:
                    pending_fills[row_idx, rule.rhs] = (*rhs_counts[lhs_key], rule_id)
        if not pending_fills:
            return change_log
        for (row_idx, name), (value, rule_id) in pending_fills.items():
            rows[row_idx][name] = value
            change_log.append((rows[row_idx]["row_id"], name, value, rule_id, round_no))
