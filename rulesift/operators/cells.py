"""Apply one operation to many columns, each identified by its zero-based list index (``place``).

A columnar table is read in slices of a few columns. That costs no more I/O than one wide scan,
keeps the generated code and the hash tables small, and lets several cores share one row group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulesift.functions.text import names_array, text_sql
from rulesift.sources.tables import is_columnar

COLUMNS_PER_SLICE = 12


def _explode_in_slices(
    df: DataFrame, entries: Sequence[Sequence[str]], carry: Sequence[str]
) -> DataFrame:
    """Explode each row into one row per entry (a list of aliased expressions), keeping ``carry``."""
    structs = [
        f"struct({idx} AS place, {', '.join(exprs)})"
        for idx, exprs in enumerate(entries)
    ]
    slice_size = COLUMNS_PER_SLICE if is_columnar(df) else len(structs)
    inline_exprs = (
        f"inline(array({', '.join(batch)}))" for batch in batched(structs, slice_size)
    )
    return reduce(
        DataFrame.union, (df.selectExpr(*carry, expr) for expr in inline_exprs)
    )


def unpivot(
    df: DataFrame, carry: Sequence[str] = (), **sources: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and ``place``, with one string column per keyword argument.

    ``unpivot(df, left=["a", "b"], right=["b", "c"])`` gives (0, a, b) and (1, b, c). ``carry``
    lists SQL expressions to pass through as the leading columns.
    """
    entries = [
        [
            f"{text_sql(name)} AS {alias}"
            for alias, name in zip(sources, names, strict=True)
        ]
        for names in zip(*sources.values(), strict=True)
    ]
    if not entries:
        placeholders = [f"'' AS {alias}" for alias in sources]
        return _explode_in_slices(df, [placeholders], carry).where(F.lit(False))
    return _explode_in_slices(df, entries, carry)


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **measures: str
) -> DataFrame:
    """Return ``col_name`` and ``measures`` (SQL aggregates over ``{cell}``) for each column."""
    entries = [
        [
            f"{sql.format(cell=text_sql(column))} AS {name}"
            for name, sql in measures.items()
        ]
        for column in columns
    ]
    return _explode_in_slices(df, entries, carry=()).select(
        column_name_at(columns).alias("col_name"), *measures
    )


def column_name_at(columns: Sequence[str], index_col: str = "place") -> Column:
    """Look up the name in ``columns`` at the index held in ``index_col``."""
    return F.get(names_array(columns), F.col(index_col))
