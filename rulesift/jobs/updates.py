"""Jobs that update counts, catalogs and discovered dependencies as the voter register changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulesift.dependency import TAU
from rulesift.jobs.register import (
    FIELDS,
    parse_fields,
    flatten_name_arrays,
    read_rules,
    read_table,
    read_voters,
)
from rulesift.operators.changes import apply_change_feed
from rulesift.plans.catalog import RuleCatalog
from rulesift.plans.history import rule_history
from rulesift.plans.maintenance import MaintainedCounts
from rulesift.plans.variants import compare_dependencies
from rulesift.sources.scratch import new_scratch_path
from rulesift.sources.tables import write_report

CATALOG_SEARCH_COLUMNS = parse_fields(
    "county_id status_cd reason_cd precinct_abbrv municipality_abbrv ward_abbrv cong_dist_abbrv"
)
REDISCOVERY_SEARCH_COLUMNS = parse_fields(
    "county_id status_cd voter_status_desc reason_cd precinct_abbrv municipality_abbrv ward_abbrv"
    " cong_dist_abbrv"
)


def merge_pair_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the rules' stored pair counts and return those that changed."""
    rules = read_rules(spark, data_dir, "hard", "soft")
    counts_path = output or new_scratch_path(spark, "counts")
    counts = MaintainedCounts(read_voters(spark, data_dir), rules, counts_path)
    counts.merge(read_table(spark, data_dir, "voter_updates"))
    return counts.net_changes().withColumnRenamed("cand_id", "rule_id")


def merge_rule_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register declared hard rules in a catalog, validate them and add discovered dependencies."""
    catalog = RuleCatalog(spark, output or new_scratch_path(spark, "catalog"), FIELDS)
    catalog.declare(read_rules(spark, data_dir, "hard"))
    catalog.check(read_voters(spark, data_dir), CATALOG_SEARCH_COLUMNS)
    return flatten_name_arrays(catalog.read())


def rediscover_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal exact dependencies kept, lost or gained by applying the change feed."""
    voters_df = read_voters(spark, data_dir)
    current_df = apply_change_feed(
        voters_df,
        read_table(spark, data_dir, "voter_updates"),
        REDISCOVERY_SEARCH_COLUMNS,
    )
    return flatten_name_arrays(
        compare_dependencies(voters_df, current_df, REDISCOVERY_SEARCH_COLUMNS)
    )


def backfill_rule_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill end-of-day scores for each hard and soft rule to show when it started failing."""
    rules = read_rules(spark, data_dir, "hard", "soft")
    soft_rules = read_rules(spark, data_dir, "soft")
    updates_df = read_table(spark, data_dir, "voter_updates")
    threshold = F.when(F.col("cand_id").isin(list(soft_rules)), TAU).otherwise(1.0)
    history_df = rule_history(read_voters(spark, data_dir), updates_df, rules)
    evaluated_df = history_df.withColumn("holds", F.col("p_min") >= threshold)
    return write_report(
        evaluated_df.withColumnRenamed("cand_id", "rule_id"),
        output or new_scratch_path(spark, "history"),
    )
