"""Streaming line cleaning for incoming files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rulesift.operators.lines import SEPARATOR, malformed_rows
from rulesift.plans.cleaning import Layout
from rulesift.sources.tsv import join_fields
from rulesift.streaming.monitor import trigger


class LineCleaner:
    """Appends cleaned lines to ``<path>/cleaned`` and malformed ones to ``<path>/rejected``.

    A stream can't be profiled in advance, so only the layout's denylisted fields are dropped, and
    headers are detected by matching the layout's field names. Spark's file sink writes each line
    exactly once.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout

    def start(
        self, lines: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume one streaming query per output."""
        columns = self.layout.columns
        rows = self.layout.rows(lines, SEPARATOR.join(columns), carry=["line_id"])
        outputs = {
            "cleaned": rows.select(
                "line_id", join_fields(self.layout.kept()).alias("line_text")
            ),
            "rejected": malformed_rows(lines, len(columns)),
        }
        return [
            stream.writeStream.format("parquet")
            .option("checkpointLocation", f"{self.path}/checkpoint/{name}")
            .trigger(**trigger(interval))
            .start(f"{self.path}/{name}")
            for name, stream in outputs.items()
        ]

    def catch_up(self, lines: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(lines)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def result(self) -> DataFrame:
        """Return ``line_id, line_text`` for all lines cleaned so far."""
        reader = self.spark.read.schema("line_id long, line_text string")
        return reader.parquet(f"{self.path}/cleaned")
