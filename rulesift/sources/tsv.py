"""Read and write unquoted, tab-separated UTF-8 text.

Uses Spark's text format because the CSV reader skips blank rows and converts empty fields to null,
and the CSV writer treats quotes and a leading ``#`` as special characters.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulesift.concurrency import run_concurrently
from rulesift.functions.text import text_sql
from rulesift.operators.lines import (
    SEPARATOR,
    drop_header_rows,
    count_fields,
    find_header,
    split_fields,
    wellformed_rows,
)
from rulesift.sources import files
from rulesift.sources.tables import create_local_table, write_report

# monotonically_increasing_id stores the row index within a partition in the low 33 bits.
_IDS_PER_PARTITION = 1 << 33


def _is_line_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_id, file_name, line_text`` from a text file, directory or ``*.parquet`` table.

    Sorting by ``line_id`` restores the original line order, with files ordered by name.
    """
    if not path:
        raise ValueError("the input path is empty")
    if _is_line_table(path):
        return spark.read.parquet(path).select("line_id", "file_name", "line_text")
    line_id = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
    )
    return spark.read.text(path).select(
        line_id.alias("line_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.make_valid_utf8("value").alias("line_text"),
    )


def _read_first_line(spark: SparkSession, path: str, lines: DataFrame) -> str | None:
    """Return the first line without scanning the text of the remaining lines."""
    if _is_line_table(path):
        min_id_row = lines.select("line_id").orderBy("line_id").first()
        first_row = (
            min_id_row and lines.where(F.col("line_id") == min_id_row.line_id).first()
        )
    else:
        first_file = min(lines.inputFiles(), default=None)
        if first_file is None or files.size(spark, unquote(first_file)) == 0:
            return None
        is_first_block = (
            F.col("_metadata.file_name") == first_file.rpartition("/")[2]
        ) & (F.col("_metadata.file_block_start") == 0)
        first_block = spark.read.text(path).where(is_first_block)
        first_row = first_block.select(
            F.make_valid_utf8("value").alias("line_text")
        ).first()
    return first_row.line_text if first_row else None


def read_with_header(
    spark: SparkSession, path: str, n_fields: int | None = None
) -> tuple[DataFrame, str | None]:
    """Return the lines at ``path`` and the header: the first line (with ``n_fields``, if given)."""
    lines = read_lines(spark, path)
    first_line = _read_first_line(spark, path, lines)
    if first_line is not None and n_fields in (None, first_line.count(SEPARATOR) + 1):
        return lines, first_line
    return lines, find_header(lines, n_fields)


def scan_tsv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Read data rows as untrimmed strings, with column names from ``columns`` or the first line.

    Lines that match the header or have the wrong field count are dropped. ``carry`` lists columns
    from :func:`read_lines` to pass through ahead of the data columns.
    """
    if columns is None:
        lines, header = read_with_header(spark, path)
        if header is None:
            return lines.select(*carry)
        columns = header.split(SEPARATOR)
    else:
        lines = read_lines(spark, path)
        header = SEPARATOR.join(columns)
    data_lines = drop_header_rows(wellformed_rows(lines, len(columns)), header)
    return split_fields(data_lines, columns, carry)


def read_written_lines(
    spark: SparkSession, path: str, header: Sequence[str]
) -> DataFrame:
    """Read ``line_text`` for the data rows written by :func:`write_tsv` with ``header``.

    Only one header line per file is dropped, so data rows identical to the header are preserved.
    """
    lines = read_lines(spark, path)
    header_line = SEPARATOR.join(header)
    rows_matching_header = (
        lines.where(F.col("line_text") == header_line)
        .groupBy("file_name")
        .agg((F.count("*") - 1).cast("int").alias("n_rows"))
        .select(F.explode(F.array_repeat(F.lit(True), "n_rows")))
        .select(F.lit(header_line).alias("line_text"))
    )
    return (
        drop_header_rows(lines, header_line)
        .select("line_text")
        .union(rows_matching_header)
    )


def join_fields(columns: Sequence[str]) -> Column:
    """Concatenate ``columns`` into a TSV line, writing nulls as empty strings."""
    return F.expr(f"concat_ws({', '.join([repr(SEPARATOR), *map(text_sql, columns)])})")


def _write_lines(lines: DataFrame, path: str, header_line: str) -> None:
    """Write the ``_line`` column as one file per partition, each starting with the header."""
    spark = lines.sparkSession
    is_first_row = F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    header_prefix = F.when(is_first_row, header_line + "\n").otherwise("")
    writer = lines.select(F.concat(header_prefix, "_line")).write.option(
        "maxRecordsPerFile", 0
    )
    writer.mode("errorifexists").text(path)
    if spark.read.text(path).isEmpty():
        create_local_table(spark, [(header_line,)], "line string").write.mode(
            "append"
        ).text(path)


def write_tsv(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    rejects: str | None = None,
    header: Sequence[str] | None = None,
) -> None:
    """Write ``df`` to a new directory, with one header line in each file.

    Values cannot contain tabs or line breaks. Rows with such values are written as Parquet to
    ``rejects``, or fail the write if that path is not set. ``single_file`` writes through one task,
    so use it only for small exports. ``header`` overrides the column names.
    """
    if not path:
        raise ValueError("the output path is empty")
    names = list(header or df.columns)
    if (
        not names
        or len(names) != len(df.columns)
        or set("".join(names)) & set("\t\r\n")
    ):
        raise ValueError(f"{names} can't be the header of {len(df.columns)} columns")

    # A generator builds the line once; a projection would be re-evaluated for each predicate.
    rows = df.select(
        "*", F.explode_outer(F.array(join_fields(df.columns))).alias("_line")
    )
    line = F.col("_line")
    is_valid = (
        (count_fields(line) == len(df.columns))
        & ~line.contains("\n")
        & ~line.contains("\r")
    )
    if rejects is None:
        error = F.raise_error(
            "a value holds a tab or a line break; give a path for rejects"
        )
        lines = rows.select(F.when(is_valid, line).otherwise(error).alias("_line"))
        writes = []
    else:
        lines = rows.where(is_valid).select(line)
        writes = [partial(write_report, rows.where(~is_valid).drop("_line"), rejects)]
    if single_file:
        lines = lines.coalesce(1)
    writes.append(partial(_write_lines, lines, path, SEPARATOR.join(names)))
    run_concurrently(df.sparkSession, writes)
