"""Alerts for dependency violations in a change feed.

These monitors are idempotent, so they don't need to track update ids to deduplicate changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulesift.dependency import DELTA, Candidates, index_candidates
from rulesift.operators.changes import is_delete
from rulesift.operators.contingency import (
    distinct_rhs_values,
    expand_candidates,
    build_group_key_ddl,
    get_group_key,
    get_group_key_names,
    summarize_groups,
)
from rulesift.operators.distances import compute_group_diameters
from rulesift.operators.skew import lookup_join
from rulesift.plans.maintenance import MaintainedCounts
from rulesift.sources.versioned import VERSION_COL, UpsertTable, VersionedTable
from rulesift.streaming.monitor import Monitor, get_changed_groups

_ARRIVAL_DDL = "arrival struct<received_at: timestamp_ntz, update_id: bigint>"


class FirstViolationMonitor(Monitor):
    """Tracks the first record that violates each candidate dependency.

    Output columns: ``cand_id, update_id, old_value, new_value``.

    Records are ordered by ``received_at`` and ``update_id``, not by processing time, so a late
    batch can move an alert to an earlier record. The state holds the first occurrence of each RHS
    value per group. Once a candidate has an alert, later records are not added to its state.
    """

    def __init__(self, spark: SparkSession, path: str, candidates: Candidates) -> None:
        super().__init__(path)
        self.candidates = index_candidates(candidates)
        first_seen_schema = (
            f"{build_group_key_ddl(self.candidates)}, rhs_value string, {_ARRIVAL_DDL}"
        )
        self.sightings = VersionedTable(
            spark,
            f"{path}/sightings",
            first_seen_schema,
            get_group_key_names(self.candidates),
        )
        alert_schema = (
            f"cand_id long, {_ARRIVAL_DDL}, old_value string, new_value string"
        )
        self.alerts = VersionedTable(spark, f"{path}/alerts", alert_schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        received_at = F.col("received_at").cast("timestamp_ntz").alias("received_at")
        return stream.where(~is_delete()).withColumn(
            "arrival", F.struct(received_at, "update_id")
        )

    def absorb(self, batch: DataFrame, version: int) -> None:
        previous_alerts = self.alerts.read(version - 1)
        alert_per_candidate = previous_alerts.selectExpr(
            "cand_id", "arrival AS refuted"
        )
        relevant_records = (
            expand_candidates(batch, self.candidates, carry=["arrival"])
            .join(F.broadcast(alert_per_candidate), "cand_id", "left")
            .where("refuted IS NULL OR arrival < refuted")
        )
        key_cols = get_group_key(relevant_records)
        appended = self.sightings.append(self._earliest(relevant_records), version)

        # Spark applies this rank limit within each task before the shuffle.
        arrival_rank = F.row_number().over(
            Window.partitionBy(*key_cols).orderBy("arrival")
        )
        violations = (
            self._earliest(self.sightings.near(appended, version))
            .withColumn("turn", arrival_rank)
            .where("turn <= 2")
            .groupBy(*key_cols)
            .agg(
                F.max("arrival").alias("arrival"),
                F.min_by("rhs_value", "turn").alias("old_value"),
                F.max_by("rhs_value", "turn").alias("new_value"),
            )
            .where("old_value != new_value")
        )
        first_violation = F.min(F.struct("arrival", "old_value", "new_value")).alias(
            "first"
        )
        alerts = (
            previous_alerts.union(violations.select(*previous_alerts.columns))
            .groupBy("cand_id")
            .agg(first_violation)
        )
        self.alerts.replace(alerts.select("cand_id", "first.*"), version)

    def result(self) -> DataFrame:
        return self.alerts.read().select(
            "cand_id", "arrival.update_id", "old_value", "new_value"
        )

    @staticmethod
    def _earliest(occurrences: DataFrame) -> DataFrame:
        grouped = occurrences.groupBy(*get_group_key(occurrences), "rhs_value")
        return grouped.agg(F.min("arrival").alias("arrival"))


class DeltaAlertMonitor(Monitor):
    """Alerts on groups whose maximum edit distance between values exceeds ``delta``.

    Output columns: ``rule_id, x1, x2, x3``.

    Each alert is appended once, by the first batch that detects the violation. After that, the
    group's values are no longer tracked.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Candidates, delta: int = DELTA
    ) -> None:
        super().__init__(path)
        self.rules = index_candidates(rules)
        self.delta = delta
        key_schema = build_group_key_ddl(self.rules)
        self.values = VersionedTable(
            spark,
            f"{path}/values",
            f"{key_schema}, rhs_value string",
            get_group_key_names(self.rules),
        )
        self.alerts = VersionedTable(spark, f"{path}/alerts", key_schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(~is_delete())

    def absorb(self, batch: DataFrame, version: int) -> None:
        previous_alerts = self.alerts.read(version - 1)
        key_cols = previous_alerts.columns
        batch_values = distinct_rhs_values(batch, self.rules)
        tracked_values = lookup_join(
            batch_values, previous_alerts, key_cols, "left_anti", stored=True
        )
        appended = self.values.append(tracked_values, version)
        group_values = self.values.near(appended, version).drop(VERSION_COL).distinct()
        violations = compute_group_diameters(group_values, self.delta).where(
            F.col("max_dist") > self.delta
        )
        self.alerts.append(
            violations.join(previous_alerts, key_cols, "left_anti"), version
        )

    def result(self) -> DataFrame:
        return self.alerts.read().withColumnRenamed("cand_id", "rule_id")


class LiveViolationMonitor(Monitor):
    """Tracks the groups that currently violate exact rules.

    Output columns: ``rule_id, x1, x2, x3, n_values, n_rows``.

    The state is initialized from the violations in ``base``. Each batch of changes then inserts,
    updates or deletes violations for the affected groups.
    """

    def __init__(self, path: str, base: DataFrame, rules: Candidates) -> None:
        super().__init__(path)
        self.maintained = MaintainedCounts(base, rules, path)
        self.violations = UpsertTable(
            base.sparkSession,
            f"{path}/violations",
            key=build_group_key_ddl(self.maintained.rules),
            values="n_values long, n_group long",
            present="n_values > 1",
        )
        initial_groups = summarize_groups(self.maintained.counts.log(0))
        self.violations.append(initial_groups.where("n_values > 1"), 0)

    def absorb(self, batch: DataFrame, version: int) -> None:
        count_deltas = self.maintained.merge(batch, version)
        changed_groups = get_changed_groups(
            self.maintained.counts, count_deltas, version
        )
        self.violations.append(
            changed_groups.where("n_values > 1 OR n_values_before > 1"), version
        )

    def result(self) -> DataFrame:
        column_mapping = {"cand_id": "rule_id", "n_group": "n_rows"}
        return self.violations.read().withColumnsRenamed(column_mapping)
