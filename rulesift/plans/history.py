"""Reconstruct end-of-day rule scores from a table and its change feed.

No daily snapshots are built. Each (group, RHS value) pair has a count that is constant over
intervals of days, and only groups that have multiple RHS values and change over time are expanded
by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulesift.dependency import Candidates, get_candidate_columns, index_candidates
from rulesift.operators.changes import to_revisions, to_record_struct, to_utc_date
from rulesift.operators.contingency import expand_candidates, get_group_key
from rulesift.operators.skew import lookup_join
from rulesift.sources.scratch import materialize
from rulesift.sources.tables import create_local_table


def _compute_daily_deltas(
    base: DataFrame, feed: DataFrame, columns: list[str], calendar: DataFrame
) -> DataFrame:
    """Return ``_day, _sign`` and ``columns`` for each row added (+1) or removed (-1) on a day."""
    dated_feed = feed.withColumn("as_of", to_utc_date(feed, "changed_at"))
    changes = to_revisions(
        dated_feed.join(F.broadcast(calendar), "as_of", "left"), columns, "_day"
    )
    initial_revision = F.struct(
        F.lit(None).alias("precedence"), to_record_struct(columns).alias("record")
    )
    base_rows = base.select("row_id", initial_revision.alias("revision")).to(
        changes.schema.toNullable()
    )
    latest_per_day = (
        changes.union(base_rows)
        .groupBy("row_id", F.coalesce("_day", F.lit(0)).alias("_day"))
        .agg(F.max("revision")["record"].alias("record"))
        .withColumn(
            "ousted", F.lag("record").over(Window.partitionBy("row_id").orderBy("_day"))
        )
    )
    deltas = latest_per_day.selectExpr(
        "_day", "stack(2, -1L, ousted, 1L, record) AS (_sign, _record)"
    )
    return deltas.where("_record IS NOT NULL").select("_day", "_sign", "_record.*")


def rule_history(base: DataFrame, feed: DataFrame, rules: Candidates) -> DataFrame:
    """Return ``cand_id, as_of, n_off, p_min`` for each rule and each UTC date in the change feed.

    The metrics match :func:`~rulesift.operators.scoring.soft_scores`; while the table is empty,
    ``n_off`` is 0 and ``p_min`` is 1. A change with an unknown date takes effect on the first day.
    """
    rules_by_id = index_candidates(rules)
    spark = base.sparkSession
    dates = (
        feed.select(to_utc_date(feed, "changed_at").alias("as_of")).dropna().distinct()
    )
    days = list(enumerate(sorted(row.as_of for row in dates.collect())))
    calendar = create_local_table(spark, days, "_day int, as_of date")

    deltas = _compute_daily_deltas(
        base, feed, get_candidate_columns(rules_by_id) or ["row_id"], calendar
    )
    observations = expand_candidates(deltas, rules_by_id, ["_day", "_sign"])
    group_key = get_group_key(observations)
    day_window = Window.partitionBy(*group_key, "rhs_value").orderBy("_day")
    intervals = materialize(
        observations.groupBy(*group_key, "rhs_value", "_day")
        .agg(F.sum("_sign").alias("change"))
        .where("change != 0")
        .withColumn("n_rows", F.sum("change").over(day_window))
        .withColumn("last_day", F.lead("_day", 1, len(days)).over(day_window) - 1)
        .where("n_rows > 0")
    )
    multi_value_groups = (
        intervals.groupBy(*group_key, "rhs_value")
        .agg(
            F.expr(f"bool_and(_day = 0 AND last_day = {len(days) - 1})").alias("steady")
        )
        .groupBy(*group_key)
        .agg(F.count("*").alias("n_values"), F.bool_and("steady").alias("steady"))
        .where("n_values > 1")
    )
    # Score unchanged groups once, using the sentinel day -1 to represent all days.
    exploded_days = F.expr("explode(if(steady, array(-1), sequence(_day, last_day)))")
    scores = (
        lookup_join(intervals, multi_value_groups, group_key)
        .select(*group_key, "n_rows", exploded_days.alias("day"))
        .groupBy(*group_key, "day")
        .agg(F.sum("n_rows").alias("n_group"), F.max("n_rows").alias("n_majority"))
        .groupBy("cand_id", "day")
        .agg(
            F.expr("sum(n_group - n_majority)").alias("n_off"),
            F.expr("min(n_majority / n_group)").alias("p_min"),
        )
    )
    date_spine = create_local_table(
        spark,
        [
            (rule_id, as_of, day_key)
            for rule_id in rules_by_id
            for day, as_of in days
            for day_key in (day, -1)
        ],
        "cand_id long, as_of date, day int",
    )
    return (
        date_spine.join(scores, ["cand_id", "day"], "left")
        .fillna({"n_off": 0, "p_min": 1.0})
        .groupBy("cand_id", "as_of")
        .agg(F.sum("n_off").alias("n_off"), F.min("p_min").alias("p_min"))
    )
