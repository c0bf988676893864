"""Parse raw text lines into rows.

A lines DataFrame holds the text in ``line_text``, the source file in ``file_name`` and the position
in read order in ``line_id``. Fields are tab-separated, and quotes are ordinary characters.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulesift.functions.text import WHITESPACE, names_array, quoted, strip

SEPARATOR = "\t"


def count_fields(line: Column) -> Column:
    """Count the fields in a line, including empty ones, without splitting it."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(SEPARATOR))) + 1


def wellformed_rows(lines: DataFrame, n_fields: int) -> DataFrame:
    """Return the lines with exactly ``n_fields`` fields."""
    return lines.where(count_fields(F.col("line_text")) == n_fields)


def malformed_rows(lines: DataFrame, n_fields: int) -> DataFrame:
    """Return the lines whose field count, added as ``n_found``, differs from ``n_fields``."""
    with_counts = lines.withColumn("n_found", count_fields(F.col("line_text")))
    return with_counts.where(F.col("n_found") != n_fields)


def find_header(lines: DataFrame, n_fields: int | None = None) -> str | None:
    """Return the first line in read order, or the first with ``n_fields`` fields if specified."""
    eligible_lines = lines if n_fields is None else wellformed_rows(lines, n_fields)
    first_row = eligible_lines.select("line_id", "line_text").orderBy("line_id").first()
    return first_row.line_text if first_row else None


def parse_header_fields(header: str) -> list[str]:
    """Split a header line into fields, trimming whitespace from all but the first."""
    first, *rest = header.split(SEPARATOR)
    return [first, *(name.strip(WHITESPACE) for name in rest)]


def is_header(line: Column, header: str | None, padded: bool = False) -> Column:
    """Check whether a line matches ``header``. ``padded`` ignores padding after the first field."""
    if header is None:
        return F.lit(False)
    if not padded:
        return line == header
    header_fields = parse_header_fields(header)
    trimmed_fields = F.transform(
        F.split(line, SEPARATOR, -1),
        lambda field, i: F.when(i == 0, field).otherwise(strip(field)),
    )
    return line.startswith(header_fields[0]) & (
        trimmed_fields == names_array(header_fields)
    )


def drop_header_rows(
    lines: DataFrame, header: str | None, padded: bool = False
) -> DataFrame:
    """Drop all header lines, including repeats from concatenated files."""
    return lines.where(~is_header(F.col("line_text"), header, padded))


def split_fields(
    lines: DataFrame, columns: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Split each line into one string column per field, preceded by ``passthrough_cols``."""
    name_counts = Counter(name.lower() for name in (*passthrough_cols, *columns))
    if duplicates := sorted(name for name, count in name_counts.items() if count > 1):
        raise ValueError(f"repeated column names: {duplicates}")
    fields = lines.select(
        *passthrough_cols, F.split("line_text", SEPARATOR, -1).alias("_fields")
    )
    field_exprs = [
        f"get(_fields, {i}) AS {quoted(name)}" for i, name in enumerate(columns)
    ]
    return fields.selectExpr(*passthrough_cols, *field_exprs)


def row_counts(lines: DataFrame, header: str | None, n_fields: int) -> DataFrame:
    """Count each file's lines by type as ``file_name, n_lines, n_malformed, n_header, n_rows``."""
    line = F.col("line_text")
    line_type = (
        F.when(count_fields(line) != n_fields, "malformed")
        .when(is_header(line, header, padded=True), "header")
        .otherwise("data")
    )
    return (
        lines.select("file_name", line_type.alias("role"))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.col("role") == "malformed").alias("n_malformed"),
            F.count_if(F.col("role") == "header").alias("n_header"),
            F.count_if(F.col("role") == "data").alias("n_rows"),
        )
    )
