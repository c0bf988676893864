"""Jobs that validate the voters table against declared rules and repair or normalize it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulesift.dependency import Dependency, get_candidate_columns
from rulesift.jobs.register import (
    FIELDS,
    SNAPSHOT_LAYOUT,
    flatten_name_arrays,
    read_rules,
    read_table,
    read_voters,
    table_path,
)
from rulesift.operators import repair, rules
from rulesift.operators.contingency import pair_counts
from rulesift.operators.skew import sparse_join
from rulesift.plans import enforcement, normalization, spellings
from rulesift.plans.delivery import screen_delivery
from rulesift.plans.filling import fill_missing
from rulesift.sources.rules import references_valid_columns
from rulesift.sources.scratch import new_scratch_path
from rulesift.sources.tables import (
    repartition_small_input,
    write_report,
    write_tables_by_label,
)

ZIP_TO_CITY_DEPENDENCIES = [
    Dependency("zip_code", "res_city_desc"),
    Dependency("mail_zipcode", "mail_city"),
]
SPELLING_CLUSTER_DEPENDENCIES = [
    Dependency("zip_code", "street_name"),
    Dependency("mail_state", "mail_city"),
]
LOOKUP_DEPENDENCIES = [
    Dependency("county_id", "county_desc"),
    Dependency("reason_cd", "voter_status_reason_desc"),
    Dependency("race_code", "race_desc"),
    Dependency("party_cd", "party_desc"),
    Dependency(("county_id", "precinct_abbrv"), "precinct_desc"),
    Dependency(("county_id", "precinct_abbrv"), "nc_house_desc"),
]


def _save_repair(
    voters_df: DataFrame,
    changes_df: DataFrame,
    columns: Iterable[str],
    output: str | None,
) -> DataFrame:
    """Write the change log to ``changes`` and the full repaired table to ``voters``.

    Return the change log.
    """
    output = output or new_scratch_path(voters_df.sparkSession, "repair")
    change_log_df = write_report(changes_df, f"{output}/changes")
    write_report(
        repair.apply_changes(voters_df, change_log_df, columns), f"{output}/voters"
    )
    return change_log_df


def prune_implied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates that still need scoring because no declared hard rule implies them."""
    is_valid = references_valid_columns(FIELDS)
    candidates_df = read_table(spark, data_dir, "fd_candidates").where(is_valid)
    hard_rules_df = read_table(spark, data_dir, "declared_rules").where(
        is_valid & (F.col("kind") == "hard")
    )
    return flatten_name_arrays(
        rules.prune_implied(candidates_df, hard_rules_df).select(
            "cand_id", "lhs", "rhs"
        )
    )


def validate_declared_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate every declared rule against the voters table and write the results."""
    rules_df = read_table(spark, data_dir, "declared_rules")
    results_df = rules.validate_rules(
        repartition_small_input(read_voters(spark, data_dir).drop("row_id")), rules_df
    )
    return write_report(results_df, output or new_scratch_path(spark, "verdicts"))


def quarantine_violating_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split voter rows into clean and quarantined tables and return the rule violations."""
    output = output or new_scratch_path(spark, "quarantine")
    voters_df = repartition_small_input(read_voters(spark, data_dir))
    violations_df = rules.violating_rows(
        voters_df, read_rules(spark, data_dir, "hard", "soft")
    )
    reasons_df = write_report(violations_df, f"{output}/reasons")
    quarantined_ids_df = reasons_df.select(
        "row_id", F.lit("quarantined").alias("status")
    ).distinct()
    labeled_df = sparse_join(voters_df, quarantined_ids_df, "row_id", "left").fillna(
        {"status": "clean"}
    )
    write_tables_by_label(
        labeled_df, "status", ["clean", "quarantined"], f"{output}/voters"
    )
    return reasons_df


def screen_new_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine incoming snapshot lines that violate an exact dependency of the voters table."""
    source_path = table_path(data_dir, "snapshot_lines")
    output = output or new_scratch_path(spark, "delivery")
    return flatten_name_arrays(
        screen_delivery(
            read_voters(spark, data_dir), source_path, SNAPSHOT_LAYOUT, output
        )
    )


def repair_by_majority(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replace values that violate a soft rule with their group's strict majority value."""
    voters_df = repartition_small_input(read_voters(spark, data_dir))
    soft_rules = read_rules(spark, data_dir, "soft")
    changes_df = repair.majority_repairs(voters_df, soft_rules)
    return _save_repair(
        voters_df, changes_df, (rule.rhs for rule in soft_rules.values()), output
    )


def standardize_spellings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Correct city names at edit distance 1 from the most frequent spelling for their ZIP code."""
    voters_df = repartition_small_input(read_voters(spark, data_dir))
    changes_df = repair.spelling_repairs(voters_df, ZIP_TO_CITY_DEPENDENCIES).drop(
        "rule_id"
    )
    return _save_repair(
        voters_df, changes_df, (rule.rhs for rule in ZIP_TO_CITY_DEPENDENCIES), output
    )


def fill_missing_to_fixpoint(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute every missing value that the hard rules determine, directly or transitively."""
    voters_df = repartition_small_input(read_voters(spark, data_dir))
    hard_rules = read_rules(spark, data_dir, "hard")
    changes_df = fill_missing(voters_df, hard_rules)
    return _save_repair(
        voters_df, changes_df, (rule.rhs for rule in hard_rules.values()), output
    )


def minimum_change_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair the voters table to satisfy all hard rules at once with few cell changes."""
    voters_df = repartition_small_input(read_voters(spark, data_dir))
    hard_rules = read_rules(spark, data_dir, "hard")
    changes_df = enforcement.minimum_change_repair(voters_df, hard_rules)
    return _save_repair(
        voters_df, changes_df, get_candidate_columns(hard_rules), output
    )


def spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants of street names per ZIP code and of mailing cities per state."""
    clusters_df = spellings.spelling_clusters(
        read_voters(spark, data_dir), SPELLING_CLUSTER_DEPENDENCIES
    )
    return clusters_df.select(
        repair.get_rule_rhs(SPELLING_CLUSTER_DEPENDENCIES, "cand_id").alias("col_name"),
        F.col("x1").alias("group_value"),
        "spelling",
        "n_spellings",
        "standard",
    )


def split_lookup_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Move labels determined by their codes into lookup tables; return entries with row counts."""
    voters_df = read_voters(spark, data_dir)
    output = output or new_scratch_path(spark, "lookups")
    extracted_dependencies = normalization.split_lookup_tables(
        voters_df, LOOKUP_DEPENDENCIES, output
    )
    rhs_col = repair.get_rule_rhs(extracted_dependencies, "cand_id").alias("rhs")
    return pair_counts(voters_df, extracted_dependencies).select(
        rhs_col, "x1", "x2", "rhs_value", "n_rows"
    )


def normalize_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decompose the voters table by its discovered dependencies; return a row per output table."""
    voters_df = read_voters(spark, data_dir)
    output = output or new_scratch_path(spark, "normalized")
    return flatten_name_arrays(
        normalization.normalize_schema(voters_df, FIELDS, output)
    )
