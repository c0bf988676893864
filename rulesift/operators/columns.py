"""Column selection and column-wise transformations."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulesift.functions.text import quoted, strip_sql, text_sql, tidy_sql

WEIGHT_COL = "_weight"


def require_columns(available: Sequence[str], names: Iterable[str]) -> None:
    """Raise ``ValueError`` unless every name exactly matches an available column."""
    if unknown := sorted(set(names) - set(available)):
        raise ValueError(f"unknown columns: {unknown}")


def resolve_columns(df: DataFrame, columns: Sequence[str] | None) -> list[str]:
    """Validate and return ``columns``, defaulting to all columns of ``df``."""
    names = list(df.columns if columns is None else columns)
    require_columns(df.columns, names)
    if len(set(names)) < len(names):
        raise ValueError(f"repeated column names in {names}")
    return names


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns``, quoting the names to allow special characters."""
    return df.selectExpr(*map(quoted, resolve_columns(df, columns)))


def first_columns(df: DataFrame, n: int) -> DataFrame:
    """Select the first ``n`` columns, or all of them if there are fewer."""
    if n < 1:
        raise ValueError(f"at least one column is needed, got {n}")
    return select_columns(df, df.columns[:n])


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns. An unknown name is an error, since it is likely a typo."""
    require_columns(df.columns, names)
    return select_columns(df, [name for name in df.columns if name not in names])


def select_kept(df: DataFrame, profile: DataFrame) -> DataFrame:
    """Drop the columns whose ``verdict`` in ``profile`` is not 'kept'."""
    dropped = profile.where(F.col("verdict") != "kept").select("col_name").collect()
    return drop_columns(df, [row.col_name for row in dropped])


def as_text(
    df: DataFrame, columns: Sequence[str] | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Select ``carry`` unchanged, then ``columns`` cast to strings with nulls replaced by ''."""
    cast_exprs = [
        f"{text_sql(name)} AS {quoted(name)}" for name in resolve_columns(df, columns)
    ]
    return df.selectExpr(*map(quoted, carry), *cast_exprs)


def _transform_columns(
    df: DataFrame, columns: Sequence[str], func: Callable[[str], str]
) -> DataFrame:
    """Apply the SQL-to-SQL transform ``func`` to ``columns``, leaving other columns unchanged."""
    targets = set(map(quoted, columns))
    names = map(quoted, df.columns)
    return df.selectExpr(
        *(f"{func(name)} AS {name}" if name in targets else name for name in names)
    )


def trim_fields(
    df: DataFrame, skip_first: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """Trim leading and trailing whitespace from the fields (all columns not in ``carry``)."""
    fields = [name for name in df.columns if name not in carry]
    return _transform_columns(df, fields[1:] if skip_first else fields, strip_sql)


def normalize_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalize ASCII letter case and whitespace in ``columns``."""
    return _transform_columns(df, resolve_columns(df, columns), tidy_sql)


def deduplicate_with_weights(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the distinct rows of ``columns`` as strings, with their counts in ``WEIGHT_COL``.

    For categorical columns, the result size is bounded by their domains regardless of row count.
    """
    strings_df = as_text(df, columns)
    return strings_df.groupBy(*map(quoted, strings_df.columns)).agg(
        F.count("*").alias(WEIGHT_COL)
    )
