"""Jobs that read, clean, project, sample and export the voter register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulesift.functions.text import text
from rulesift.jobs.register import (
    EXCLUDED_FIELDS,
    FIELDS,
    SNAPSHOT_LAYOUT,
    read_table,
    read_voters,
    table_path,
)
from rulesift.operators import columns, lines, sampling
from rulesift.operators.profiling import profile_table
from rulesift.plans import cleaning
from rulesift.plans.discovery import load_table
from rulesift.sources import tsv
from rulesift.sources.scratch import new_scratch_path
from rulesift.sources.tables import (
    create_local_table,
    repartition_small_input,
    write_report,
)


def clean_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the raw snapshot, write the retained columns as TSV and read back header and rows."""
    input_path = table_path(data_dir, "snapshot_lines")
    cleaned = cleaning.clean_file(
        spark,
        input_path,
        output or new_scratch_path(spark, "snapshot"),
        SNAPSHOT_LAYOUT,
    )
    _, header = tsv.read_with_header(spark, cleaned.path)
    rows = cleaned.lines(spark).selectExpr("false AS is_header", "line_text")
    return (
        rows
        if header is None
        else create_local_table(spark, [(True, header)], rows.schema).union(rows)
    )


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the narrow extract, inferring its layout from the header."""
    return cleaning.clean_table(read_table(spark, data_dir, "extract_lines"))


def snapshot_profile_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the statistics and keep/drop verdict of each snapshot field profiled during cleaning."""
    input_path = table_path(data_dir, "snapshot_lines")
    report = cleaning.profile_file(
        spark, input_path, output or new_scratch_path(spark, "profile"), SNAPSHOT_LAYOUT
    )
    return report.withColumnRenamed("col_no", "field_no")


def scan_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the extract's lines into a DataFrame, taking column names from the header."""
    return tsv.scan_tsv(spark, table_path(data_dir, "extract_lines"), carry=["line_id"])


def write_tsv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export voters as TSV, quarantine rows the format can't represent and read the lines back."""
    output = output or new_scratch_path(spark, "export")
    voters = read_voters(spark, data_dir)
    tsv.write_tsv(voters, f"{output}/rows", rejects=f"{output}/set_aside")
    written_lines = tsv.read_written_lines(spark, f"{output}/rows", voters.columns)
    row_id = F.substring_index("line_text", lines.SEPARATOR, 1).try_cast("long")
    return written_lines.select(row_id.alias("row_id"), "line_text")


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's lines with all header rows removed."""
    raw_lines, header = tsv.read_with_header(
        spark, table_path(data_dir, "extract_lines")
    )
    return lines.drop_header_rows(raw_lines, header)


def wellformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshot lines that have the expected number of fields."""
    return lines.wellformed_rows(
        read_table(spark, data_dir, "snapshot_lines"), len(FIELDS)
    )


def malformed_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine snapshot lines that have the wrong number of fields."""
    rejected_lines = lines.malformed_rows(
        read_table(spark, data_dir, "snapshot_lines"), len(FIELDS)
    )
    return write_report(rejected_lines, output or new_scratch_path(spark, "rejected"))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the malformed, header and data lines in each input file."""
    raw_lines, header = tsv.read_with_header(
        spark, table_path(data_dir, "snapshot_lines"), len(FIELDS)
    )
    return lines.row_counts(raw_lines, header, len(FIELDS))


def trim_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from the extract's values."""
    return columns.trim_fields(scan_tsv(spark, data_dir), carry=["line_id"])


def first_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the extract's first five columns, which dependency discovery uses by default."""
    return load_table(spark, table_path(data_dir, "extract_lines"), n_columns=5)


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the extract's first 1,000 data rows in file order."""
    return load_table(spark, table_path(data_dir, "extract_lines"), n_rows=1000)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the excluded columns from the voters table."""
    return columns.drop_columns(read_voters(spark, data_dir), EXCLUDED_FIELDS)


def select_kept(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save voters without constant, key and redundant columns, and return the retained values."""
    voters = read_voters(spark, data_dir)
    pruned_df = columns.select_kept(
        repartition_small_input(voters), profile_table(voters, start=1)
    )
    saved_df = write_report(pruned_df, output or new_scratch_path(spark, "narrowed"))
    retained_columns = saved_df.columns[1:]
    return saved_df.select(
        "row_id",
        F.lit(len(retained_columns)).alias("n_kept"),
        tsv.join_fields(retained_columns).alias("kept_values"),
    )


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random samples used to prefilter candidates, one row per stage and voter."""
    samples = sampling.nested_samples(
        read_voters(spark, data_dir).select("row_id", "county_id")
    )
    stages = F.sequence("stage", F.lit(len(sampling.FRACTIONS)))
    return samples.select(F.explode(stages).alias("stage"), "row_id", "county_id")


def sample_rows_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw nested samples by person ID, labeling each row with the first stage that includes it."""
    samples = sampling.nested_samples(read_voters(spark, data_dir), key="ncid")
    return samples.select("row_id", text("ncid").alias("ncid"), "stage")
