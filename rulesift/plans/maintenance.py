"""Incrementally maintain the contingency counts of rules as their table changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulesift.dependency import Candidates, get_candidate_columns, index_candidates
from rulesift.operators.changes import to_revisions, to_record_struct
from rulesift.operators.contingency import get_group_key, pair_counts
from rulesift.sources.scratch import materialize
from rulesift.sources.tables import repartition_small_input
from rulesift.sources.versioned import CountTable, VersionedTable


class MaintainedCounts:
    """Persisted pair counts for ``base``, updated incrementally from change feeds.

    Version 0 stores the counts and row values of ``base``. Each later version subtracts changed
    rows from their old groups and adds them to their new ones, so only rows affected by the feed
    are re-aggregated. Already merged or stale changes have no effect.
    """

    def __init__(self, base: DataFrame, rules: Candidates, path: str) -> None:
        self.base = base
        self.rules = index_candidates(rules)
        self.path = path
        initial_counts = pair_counts(repartition_small_input(base), self.rules)
        self.counts = CountTable(
            base.sparkSession,
            f"{path}/counts",
            initial_counts.schema,
            get_group_key(initial_counts),
        )
        self.counts.append(initial_counts, 0)

    def merge(self, feed: DataFrame, version: int | None = None) -> DataFrame:
        """Merge ``feed`` as ``version`` (default: the next version) and return the count deltas.

        Any merge interrupted between writing its row changes and its counts is completed first.
        """
        columns = get_candidate_columns(self.rules) or ["row_id"]
        incoming_df = to_revisions(feed, columns)
        schema = incoming_df.withColumn("ousted", F.col("revision.record")).schema
        change_log = VersionedTable(
            self.base.sparkSession, f"{self.path}/moves", schema, ["row_id"]
        )
        initial_revision = F.struct(
            F.lit(None).alias("precedence"), to_record_struct(columns).alias("record")
        )
        base_rows = self.base.select("row_id", initial_revision.alias("revision"))
        change_log.append(base_rows.to(change_log.schema), 0)

        for pending_version in sorted({*change_log.versions} - {*self.counts.versions}):
            self._count(change_log.additions([pending_version]), pending_version)
        if version is None:
            version = self.counts.versions[-1] + 1
        existing_df = change_log.near(incoming_df, version - 1).select(
            "row_id", "revision"
        )
        return self._count(
            change_log.append(
                _get_effective_revisions(incoming_df, existing_df), version
            ),
            version,
        )

    def net_changes(self) -> DataFrame:
        """Return ``cand_id, x1, x2, x3, rhs_value, n_before, n_after`` for each changed count."""
        net_deltas = materialize(
            self.counts.merge(self.counts.additions(self.counts.versions[1:]))
        )
        join_key = [*get_group_key(net_deltas), "rhs_value"]
        initial_counts = self.counts.near(net_deltas, 0).selectExpr(
            *join_key, "n_rows AS n_before"
        )
        joined_df = net_deltas.join(initial_counts, join_key, "left").fillna(
            {"n_before": 0}
        )
        return joined_df.selectExpr(
            *join_key, "n_before", "n_before + n_rows AS n_after"
        )

    def _count(self, changes: DataFrame, version: int) -> DataFrame:
        row_deltas = changes.selectExpr(
            "stack(2, -1L, ousted, 1L, revision.record) AS (_sign, _record)"
        )
        rows = row_deltas.where("_record IS NOT NULL").select("_sign", "_record.*")
        count_deltas = pair_counts(rows, self.rules, weight="_sign").where(
            "n_rows != 0"
        )
        return self.counts.append(count_deltas, version)


def _get_effective_revisions(
    incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return ``row_id, revision, ousted`` for rows where an incoming revision takes effect."""
    return (
        existing_df.selectExpr("*", "revision AS held")
        .unionByName(incoming_df, allowMissingColumns=True)
        .groupBy("row_id")
        .agg(F.max("revision").alias("revision"), F.max("held").alias("held"))
        .where("revision IS DISTINCT FROM held")
        .withColumn("ousted", F.col("held.record"))
    )
