"""Load dependency tables with ``lhs array<string>``, ``rhs string`` and an ID column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulesift.dependency import MAX_LHS, Dependency
from rulesift.functions.text import names_array

MAX_RULES = 100_000


def references_valid_columns(columns: Sequence[str], max_lhs: int = MAX_LHS) -> Column:
    """Build a predicate for rules that use only ``columns`` and have LHS size 1 to ``max_lhs``."""
    unknown_cols = F.array_except(
        F.array_append("lhs", F.col("rhs")), names_array(columns)
    )
    return F.coalesce(
        F.size("lhs").between(1, max_lhs) & (F.size(unknown_cols) == 0), F.lit(False)
    )


def load_dependencies(
    rules_df: DataFrame, id_column: str, columns: Sequence[str], max_lhs: int = MAX_LHS
) -> dict[int, Dependency]:
    """Collect the valid rows of a dependency table, keyed by ID.

    Dependencies are embedded in the query plan, so more than ``MAX_RULES`` raises ``ValueError``.
    """
    valid_df = rules_df.where(references_valid_columns(columns, max_lhs)).select(
        id_column, "lhs", "rhs"
    )
    rows = valid_df.limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(
            f"more than {MAX_RULES} dependencies; run the job on parts of the table"
        )
    return {rule_id: Dependency(lhs, rhs) for rule_id, lhs, rhs in sorted(rows)}
