"""Single-column and cross-column profiling jobs for the voter register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rulesift.jobs.register import (
    CLEANED_FIELDS,
    EXCLUDED_FIELDS,
    FIELDS,
    SNAPSHOT_LAYOUT,
    read_fields,
    read_table,
    read_voters,
    table_path,
)
from rulesift.operators import drift, estimates, mappings, profiling, relations
from rulesift.operators.columns import trim_fields
from rulesift.plans.cleaning import read_rows
from rulesift.sources import tables
from rulesift.sources.scratch import new_scratch_path


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of each field."""
    return profiling.distinct_counts(read_fields(spark, data_dir))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and fraction of missing values in each field."""
    return profiling.missing_counts(read_fields(spark, data_dir))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each distinct value of each field."""
    return profiling.value_frequencies(read_fields(spark, data_dir))


def frequency_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer code-to-label mappings between adjacent fields by matching frequency ranks."""
    return mappings.frequency_mapping(read_fields(spark, data_dir))


def mapping_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the voter rows whose labels do not match the code book."""
    code_book_df = read_table(spark, data_dir, "code_book")
    return mappings.mapping_violations(read_fields(spark, data_dir), code_book_df)


def one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each field maps one-to-one to the next field."""
    return profiling.one_to_one(read_fields(spark, data_dir))


def uninformative_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the columns of the voters table that are constant or unique."""
    return profiling.uninformative_columns(read_voters(spark, data_dir))


def redundant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fields that are redundant with the preceding field."""
    return profiling.redundant_columns(read_fields(spark, data_dir))


def profile_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write statistics and a keep-or-drop decision for each column of the voters table."""
    profile_df = profiling.profile_table(
        read_voters(spark, data_dir), deny=EXCLUDED_FIELDS
    )
    return tables.write_report(
        profile_df.coalesce(1), output or new_scratch_path(spark, "profile")
    )


def write_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the value frequencies of the cleaned fields and read the table back."""
    frequencies_df = profiling.value_frequencies(
        read_voters(spark, data_dir), CLEANED_FIELDS
    )
    return tables.write_report(
        frequencies_df, output or new_scratch_path(spark, "dictionary")
    )


def profile_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field per county to find counties where it is empty or constant."""
    profile_columns = [name for name in FIELDS if name != "county_id"]
    return profiling.profile_by(
        read_voters(spark, data_dir), "county_id", profile_columns
    )


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each field's distribution drift between the loaded and incoming snapshots."""
    loaded_df = trim_fields(read_fields(spark, data_dir), skip_first=True)
    incoming_df = read_rows(
        spark, table_path(data_dir, "snapshot_lines"), SNAPSHOT_LAYOUT
    )
    return drift.profile_drift(loaded_df, incoming_df)


def equivalent_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group fields that map one-to-one into equivalence classes, regardless of position."""
    return relations.equivalent_columns(read_voters(spark, data_dir), FIELDS)


def value_inclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields with at least 90% of their distinct values contained in another field.

    Such fields could share a lookup table.
    """
    return relations.value_inclusion(read_fields(spark, data_dir))


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find voter rows that are duplicates once the excluded fields are dropped."""
    duplicates_df = relations.duplicate_records(
        read_voters(spark, data_dir), CLEANED_FIELDS, identity="ncid"
    )
    return duplicates_df.withColumnRenamed("n_identities", "n_ncids")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each field."""
    return estimates.approx_distinct_counts(read_fields(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which values make up at least 1% of a field, such as placeholders and hot keys."""
    return estimates.approx_frequent_values(read_fields(spark, data_dir))
