"""Running statistics of the records in a change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulesift.dependency import Candidates, get_candidate_columns, index_candidates
from rulesift.operators.cells import column_name_at
from rulesift.operators.changes import to_utc_date
from rulesift.operators.contingency import (
    build_group_key_ddl,
    get_group_key_names,
    pair_counts,
)
from rulesift.operators.mappings import CodeBook
from rulesift.operators.profiling import unpivot_column_pairs, value_counts
from rulesift.sources.versioned import CountTable, UpsertTable, VersionedTable
from rulesift.streaming.monitor import Monitor, deduplicate_upserts, get_changed_groups


class ColumnProfileMonitor(Monitor):
    """Maintains exact column profiles: ``col_name, n_rows, n_distinct, n_missing``."""

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str]) -> None:
        super().__init__(path)
        self.columns = list(columns)
        counts_schema = "place int, value string, n_rows long"
        self.values = CountTable(
            spark, f"{path}/values", counts_schema, ["place", "value"]
        )
        profile_schema = "col_name string, n_rows long, n_distinct long, n_missing long"
        self.profile = VersionedTable(spark, f"{path}/profile", profile_schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_upserts(stream, self.columns)

    def absorb(self, batch: DataFrame, version: int) -> None:
        key_cols = self.values.sought_by
        count_deltas = self.values.append(value_counts(batch, self.columns), version)
        seen_values = (
            self.values.near(count_deltas, version - 1).groupBy(*key_cols).count()
        )
        profile_deltas = count_deltas.join(seen_values, key_cols, "left").select(
            column_name_at(self.columns).alias("col_name"),
            "n_rows",
            F.col("count").isNull().cast("long").alias("n_distinct"),
            F.when(F.col("value") == "", F.col("n_rows"))
            .otherwise(0)
            .alias("n_missing"),
        )
        sum_exprs = (F.sum(name).alias(name) for name in profile_deltas.columns[1:])
        profile = (
            profile_deltas.union(self.profile.read(version - 1))
            .groupBy("col_name")
            .agg(*sum_exprs)
        )
        self.profile.replace(profile.coalesce(1), version)

    def result(self) -> DataFrame:
        return self.profile.read()


class SoftScoreMonitor(Monitor):
    """Maintains soft dependency scores over all records processed so far.

    Output columns: ``cand_id, n_groups, p_peak, p_min``.

    In addition to the counts, the state holds ``shapes``, a histogram of groups by (group size,
    majority count). The histogram is small, and all scores are derived from it. Each batch only
    moves the affected groups between bins.
    """

    def __init__(self, spark: SparkSession, path: str, candidates: Candidates) -> None:
        super().__init__(path)
        self.candidates = index_candidates(candidates)
        counts_schema = (
            f"{build_group_key_ddl(self.candidates)}, rhs_value string, n_rows long"
        )
        self.counts = CountTable(
            spark, f"{path}/counts", counts_schema, get_group_key_names(self.candidates)
        )
        histogram_schema = "cand_id long, n_group long, n_majority long, n_rows long"
        self.shapes = CountTable(spark, f"{path}/shapes", histogram_schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_upserts(stream, get_candidate_columns(self.candidates))

    def absorb(self, batch: DataFrame, version: int) -> None:
        count_deltas = self.counts.append(pair_counts(batch, self.candidates), version)
        histogram_deltas = get_changed_groups(
            self.counts, count_deltas, version
        ).selectExpr(
            "cand_id",
            "stack(2, n_group, n_majority, 1L, n_group_before, n_majority_before, -1L)"
            " AS (n_group, n_majority, n_rows)",
        )
        self.shapes.append(
            self.shapes.merge(histogram_deltas.where("n_group > 0")), version
        )

    def result(self) -> DataFrame:
        return (
            self.shapes.read()
            .groupBy("cand_id")
            .agg(
                F.sum("n_rows").alias("n_groups"),
                F.expr("max(n_majority) / max(n_group)").alias("p_peak"),
                F.expr("min(n_majority / n_group)").alias("p_min"),
            )
        )


class CodeViolationMonitor(Monitor):
    """Maintains daily counts of code book violations.

    Output columns: ``change_day, left_col, right_col, n_updates, n_violations``.

    Records are grouped by change date, falling back to the received date if it is null. There is
    no watermark, so a late record updates the counts for its date.
    """

    output_mode = "update"

    def __init__(self, path: str, code_book: DataFrame, columns: Sequence[str]) -> None:
        super().__init__(path)
        self.book = CodeBook(code_book, columns)
        self.days = UpsertTable(
            code_book.sparkSession,
            f"{path}/days",
            key="change_day date, left_col string, right_col string",
            values="n_updates long, n_violations long",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        change_day = F.coalesce(
            to_utc_date(stream, "changed_at"), to_utc_date(stream, "received_at")
        )
        dated_stream = stream.withColumn("change_day", change_day)
        records = deduplicate_upserts(dated_stream, ["change_day", *self.book.columns])
        return (
            self.book.check(
                unpivot_column_pairs(records, self.book.pairs, carry=["change_day"])
            )
            .groupBy("change_day", "place")
            .agg(
                F.count("*").alias("n_updates"),
                F.count_if("violates").alias("n_violations"),
            )
        )

    def absorb(self, batch: DataFrame, version: int) -> None:
        left_col = column_name_at([left for left, _ in self.book.pairs])
        right_col = column_name_at([right for _, right in self.book.pairs])
        updated_counts = batch.withColumns(
            {"left_col": left_col, "right_col": right_col}
        )
        self.days.append(updated_counts, version)

    def result(self) -> DataFrame:
        return self.days.read()
