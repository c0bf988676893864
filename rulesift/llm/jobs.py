"""Predefined corpus jobs. Each takes a Spark session and the directory of input tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding). Every job does a full table scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulesift.llm import warc
from rulesift.llm.additive import AdditiveModel
from rulesift.llm.corpus import vocabulary_path
from rulesift.llm.exact_dedup import exact_copies
from rulesift.llm.extraction import extract_main_text
from rulesift.llm.jaccard import near_copies
from rulesift.llm.language import fit_languages, predict_languages
from rulesift.llm.mixing import plan_mix
from rulesift.llm.neighbours import nearest_neighbours
from rulesift.llm.packing import pack_documents
from rulesift.llm.quality import THRESHOLD, fit_quality, score_quality
from rulesift.llm.secret_scan import BASE_KINDS, find_secrets
from rulesift.sources.scratch import new_scratch_path
from rulesift.sources.tables import repartition_small_input

# Assigned cyclically to the sources in code point order.
SOURCE_WEIGHTS = (1, 2, 3)

TOKENIZER_FILE = "word_bpe_49k.json"
EOD_TOKEN_ID = 1
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"))


def _in_fold(n_folds: int, fold: int) -> Column:
    """Check fold membership using the CRC32 of ``doc_id`` as a string. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def train_quality_classifier(docs: DataFrame, data_dir: str) -> AdditiveModel:
    """Train a quality classifier on ``docs``, holding out a quarter of the labels."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality(docs, labels.where(~_in_fold(4, 2)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and flag those in the held-out fold."""
    docs = _read_documents(spark, data_dir)
    return score_quality(docs, train_quality_classifier(docs, data_dir)).select(
        "doc_id",
        _in_fold(4, 2).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pages to WARC files with deduplicated payloads, then read back and list the pages."""
    output = output or new_scratch_path(spark, "archives")
    warc.write_warc(
        repartition_small_input(read_table(spark, data_dir, "pages")), output
    )
    records = warc.read_records(spark, output, keep_payloads=False)
    return warc.archived_pages(warc.assemble_captures(records))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return exact_copies(_read_documents(spark, data_dir)).drop("row_key")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return near_copies(read_table(spark, data_dir, "documents")).drop("row_key")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in each document without exposing their values.

    ``spans`` lists all findings as ``kind:start:end``. ``base_sha256`` is the digest of the same
    list restricted to pattern-only findings.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences, returning chunks with token ids and checksums."""
    chunks = pack_documents(docs, vocabulary_path(TOKENIZER_FILE), EOD_TOKEN_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed sequences."""
    return pack_for_training(_read_documents(spark, data_dir)).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document copy counts that give each source its target share of words."""
    return plan_mix(_read_documents(spark, data_dir), SOURCE_WEIGHTS).drop("row_key")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language and flag the third held out from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(3, 1)
    model = fit_languages(
        docs.where(~held_out), vocabulary_path(SENTENCEPIECE_MODEL_FILE)
    )
    predictions = predict_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
