"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the input table directory.
Stage output is written to Parquet and read back to avoid recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rulesift import llm
from rulesift.llm import jobs
from rulesift.sources.scratch import new_scratch_path
from rulesift.sources.tables import write_report


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the document labels and drop the documents it rejects."""
    return llm.keep_good(docs, jobs.train_quality_classifier(docs, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return llm.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by five-word shingle similarity and keep the first per cluster."""
    return llm.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their ID."""
    return llm.mix_sources(docs, jobs.SOURCE_WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of token IDs a position in a sequence."""
    return jobs.pack_for_training(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing one table per stage under ``output``."""
    output = output or new_scratch_path(spark, "corpus")
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_report(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs
