"""Tests for the built-in corpus jobs and the pipeline, using the sample tables."""

import base64
import hashlib
import html
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rulesift.llm import jobs, jobs_sql
from rulesift.llm.corpus import vocabulary_path
from tests.compare import assert_matches_sql
from tests.llm.test_jaccard import compute_brute_force_result


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def compute_fold_mask(ids, n_folds, fold):
    return [zlib.crc32(str(doc_id).encode()) % n_folds == fold for doc_id in ids]


def test_exact_duplicates_match_sql(spark, data_dir):
    assert_matches_sql(
        jobs.exact_duplicates(spark, data_dir), jobs_sql.EXACT_DUPLICATES, data_dir
    )


def test_near_duplicates_match_sql(spark, data_dir):
    assert_matches_sql(
        jobs.near_duplicates(spark, data_dir), jobs_sql.NEAR_DUPLICATES, data_dir
    )


def test_quality_predictions_match_held_out_labels(spark, data_dir):
    scores = jobs.quality_scores(spark, data_dir).toPandas()
    assert len(scores) == len(table(data_dir, "documents"))
    assert scores.held_out.to_list() == compute_fold_mask(scores.doc_id, 4, 2)
    held_out = scores[scores.held_out].merge(table(data_dir, "labels"))
    assert (held_out.predicted == held_out.quality).mean() >= 0.95


def test_language_predictions_match_held_out_labels(spark, data_dir):
    predictions = (
        jobs.document_languages(spark, data_dir)
        .toPandas()
        .merge(table(data_dir, "documents"))
    )
    assert predictions.held_out.to_list() == compute_fold_mask(predictions.doc_id, 3, 1)
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.98


def test_archived_page_digests_match_html(spark, data_dir):
    pages = table(data_dir, "pages")
    actual = (
        jobs.archive_pages(spark, data_dir)
        .toPandas()
        .merge(pages, validate="one_to_one")
    )
    digests = [
        base64.b32encode(hashlib.sha1(h.encode()).digest()).decode()
        for h in actual.html
    ]
    assert len(actual) == len(pages) and actual.payload_digest.to_list() == digests


def test_page_texts_match_article_content(spark, data_dir):
    def extract_article(page_html):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    expected = {
        page.page_id: extract_article(page.html)
        for page in table(data_dir, "pages").itertuples()
    }
    assert {
        row.page_id: row.text for row in jobs.page_texts(spark, data_dir).collect()
    } == expected


def test_secret_spans_are_counted_and_hashed(spark, data_dir):
    actual = (
        jobs.secret_spans(spark, data_dir)
        .toPandas()
        .merge(table(data_dir, "documents"))
    )
    assert actual.n_hex.to_list() == actual.text.str.count("[0-9a-f]{24,}").to_list()
    assert actual.n_assign.sum() > 0
    for row in actual.itertuples():
        base_spans = re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans)
        assert len(base_spans) == row.n_assign + row.n_access + row.n_hex
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )


def test_similar_vectors_meet_recall_target(spark, data_dir):
    vectors = np.stack(
        table(data_dir, "embeddings").sort_values("vec_id").embedding
    ).astype(float)
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    exact_neighbours = np.argsort(-dot_products, axis=1)[:, :20]
    actual = jobs.similar_vectors(spark, data_dir).toPandas()
    assert len(actual) == exact_neighbours[::20].size
    assert (exact_neighbours[actual.query_id] == actual.vec_id.to_numpy()[:, None]).any(
        axis=1
    ).mean() >= 0.9


def test_each_pipeline_stage_processes_previous_stage_output(spark, data_dir, tmp_path):
    docs = table(data_dir, "documents").assign(score="extra", size=-1)
    docs.loc[::97, ["text", "source"]] = None
    docs.loc[1::97, ["lang", "source"]] = None
    pd.concat([docs, docs[:20]]).to_parquet(tmp_path / "documents.parquet", index=False)
    (tmp_path / "labels.parquet").symlink_to(f"{data_dir}/labels.parquet")

    corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    filtered, exact_deduped, near_deduped, mixed, chunks = (
        pd.read_parquet(tmp_path / "out" / name) for name, _ in corpus_pipeline.STAGES
    )
    assert all(
        list(df.columns) == list(docs.columns)
        for df in (filtered, exact_deduped, near_deduped, mixed)
    )

    labelled = docs.dropna(subset="text").merge(table(data_dir, "labels"))
    assert (labelled.doc_id.isin(filtered.doc_id) == labelled.quality).mean() > 0.97
    normalized_texts = [
        {"".join((text or "").split()) for text in df.text}
        for df in (filtered, exact_deduped)
    ]
    assert normalized_texts[0] == normalized_texts[1] and len(exact_deduped) == len(
        normalized_texts[1]
    ) < len(filtered)
    roots = {
        root
        for _, _, root in compute_brute_force_result(
            zip(exact_deduped.doc_id, exact_deduped.text)
        )
    }
    assert sorted(near_deduped.doc_id) == sorted(roots) and len(near_deduped) < len(
        exact_deduped
    )
    assert set(mixed.doc_id) < roots and set(Counter(mixed.doc_id).values()) == {
        1,
        2,
        3,
    }

    tokenizer = Tokenizer.from_file(vocabulary_path(jobs.TOKENIZER_FILE))
    encodings = tokenizer.encode_batch(mixed.text.to_list(), add_special_tokens=False)
    token_ids = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(mixed.doc_id, encodings)
    }
    assert chunks.length.sum() == sum(len(token_ids[doc_id]) for doc_id in mixed.doc_id)
    for chunk in chunks.itertuples():
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
