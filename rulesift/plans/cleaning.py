"""The cleaning pipeline: parse raw lines, trim fields and drop unwanted columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rulesift.concurrency import run_concurrently
from rulesift.operators.columns import require_columns, select_columns, trim_fields
from rulesift.operators.lines import (
    drop_header_rows,
    find_header,
    parse_header_fields,
    malformed_rows,
    split_fields,
    wellformed_rows,
)
from rulesift.operators.profiling import (
    ColumnProfile,
    profile_columns,
    build_profile_report,
)
from rulesift.sources import files
from rulesift.sources.tables import repartition_small_input, write_report
from rulesift.sources.tsv import read_with_header, read_written_lines, write_tsv


@dataclass(frozen=True)
class Layout:
    """A file's columns, a denylist of columns to drop, and the first column index to profile.

    Columns before ``profile_from`` are only dropped if they are in the denylist.
    """

    columns: Sequence[str]
    deny: Sequence[str] = ()
    profile_from: int = 0

    def __post_init__(self) -> None:
        require_columns(self.columns, self.deny)

    @classmethod
    def of(cls, header: str | None) -> Layout:
        """Create a layout from a header line."""
        if header is None:
            raise ValueError("there is no line to take the column names from")
        return cls(parse_header_fields(header))

    def rows(
        self, lines: DataFrame, header: str | None, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Parse well-formed, non-header lines into rows, trimming every field except the first."""
        data_lines = drop_header_rows(
            wellformed_rows(lines, len(self.columns)), header, padded=True
        )
        return trim_fields(
            split_fields(data_lines, self.columns, carry), skip_first=True, carry=carry
        )

    def profile(self, df: DataFrame) -> list[ColumnProfile]:
        return profile_columns(df, self.profile_from, self.deny)

    def kept(self, profile: Sequence[ColumnProfile] = ()) -> list[str]:
        """Return the columns that are neither in the denylist nor rejected by ``profile``."""
        dropped = {
            *self.deny,
            *(column.col_name for column in profile if column.verdict != "kept"),
        }
        return [name for name in self.columns if name not in dropped]


@dataclass(frozen=True)
class CleanedFile:
    """A cleaned TSV directory. ``header`` holds the source names of the retained ``columns``."""

    path: str
    columns: Sequence[str]
    header: Sequence[str]

    def lines(self, spark: SparkSession) -> DataFrame:
        return read_written_lines(spark, self.path, self.header)

    def table(self, spark: SparkSession) -> DataFrame:
        return split_fields(self.lines(spark), self.columns)


def read_rows(spark: SparkSession, source: str, layout: Layout) -> DataFrame:
    """Read trimmed data rows from a TSV file, a TSV directory or a table of lines."""
    lines, header = read_with_header(spark, source, len(layout.columns))
    return layout.rows(repartition_small_input(lines), header)


def profile_file(
    spark: SparkSession, source: str, report_path: str, layout: Layout
) -> DataFrame:
    """Profile the rows at ``source``, write the report to ``report_path`` and read it back."""
    profile = layout.profile(read_rows(spark, source, layout))
    return write_report(build_profile_report(spark, profile).coalesce(1), report_path)


def clean_table(
    lines: DataFrame,
    columns: Sequence[str] | None = None,
    start: int = 0,
    deny: Sequence[str] = (),
) -> DataFrame:
    """Clean raw lines without writing output. ``columns`` defaults to the first line's fields."""
    header = find_header(lines, columns and len(columns))
    layout = Layout(columns or Layout.of(header).columns, deny, start)
    rows = layout.rows(repartition_small_input(lines), header)
    return select_columns(rows, layout.kept(layout.profile(rows)))


def clean_file(
    spark: SparkSession,
    source: str,
    output: str,
    layout: Layout,
    single_file: bool = False,
) -> CleanedFile:
    """Clean a TSV file, TSV directory or table of lines into three new directories in ``output``.

    ``rows`` is the cleaned TSV, ``rejected`` a table of the lines with the wrong number of fields,
    and ``profile`` a table of the statistics and verdict for each profiled column. With
    ``single_file``, row order is preserved at the cost of writing from a single task.
    """
    if not output:
        raise ValueError("the output path is empty")
    lines, header = read_with_header(spark, source, len(layout.columns))
    rejected = malformed_rows(lines, len(layout.columns))
    rows = layout.rows(repartition_small_input(lines), header)
    write_rejected = partial(write_report, rejected, f"{output}/rejected")
    profile, _ = run_concurrently(
        spark, [partial(layout.profile, rows), write_rejected]
    )
    write_report(build_profile_report(spark, profile).coalesce(1), f"{output}/profile")

    retained_columns = layout.kept(profile)
    path = f"{output}/rows"
    if header is None:
        files.make_folder(spark, path)
        return CleanedFile(path, retained_columns, retained_columns)
    source_names = dict(zip(layout.columns, parse_header_fields(header), strict=True))
    cleaned = CleanedFile(
        path, retained_columns, [source_names[name] for name in retained_columns]
    )
    if single_file:
        numbered_rows = layout.rows(lines, header, carry=["line_id"])
        rows = numbered_rows.repartition(1).sortWithinPartitions("line_id")
    write_tsv(
        select_columns(rows, retained_columns), path, single_file, header=cleaned.header
    )
    return cleaned
