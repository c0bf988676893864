"""Tests for the additive model and the quality classifier. Low-quality texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from rulesift.llm import additive, fit_quality, keep_good, quality, score_quality
from rulesift.sources.tables import create_local_table
from tests.llm.samples import make_documents, generate_prose, with_clashing_columns
from tests.tables import collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(0).random((4000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(float)

    def held_out_accuracy(model):
        return ((model.probabilities(features[3000:]) > 0.5) == labels[3000:]).mean()

    main_effects_model, pairwise_model = (
        additive.fit_additive(features[:3000], labels[:3000], n_pairs=n) for n in (0, 1)
    )
    assert (1, 3) in pairwise_model.tables
    assert (
        held_out_accuracy(main_effects_model) < 0.6
        and held_out_accuracy(pairwise_model) > 0.95
    )


def test_text_features_match_hand_computed_values():
    features = quality.text_features(pa.array(["", "Aa b b\nAa b b"]))
    assert not any(values[0] for values in features.values())
    actual = {name: values[1] for name, values in features.items()}
    assert actual["n_words"] == 6 and actual["words_per_line"] == 3
    assert actual["upper_case_share"] == 2 / 13
    assert (actual["repeated_word_share"], actual["commonest_word_share"]) == (
        4 / 6,
        3 / 6,
    )
    assert (actual["repeated_trigram_share"], actual["repeated_line_share"]) == (
        1 / 4,
        1 / 2,
    )


@pytest.fixture(scope="module")
def graded():
    rng = random.Random(1)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "$$$ "),
        lambda text: text[:12] * 30,
    ]
    texts = [generate_prose(rng, rng.randint(20, 200)) for _ in range(400)]
    return [
        (n, t if n % 4 else rng.choice(corruptions)(t), n % 4 > 0)
        for n, t in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark, graded):
    invalid_labels = [(None, 1), (9999, 0), (1, None), (2, 7)]
    labels = [
        (n, int(is_clean)) for n, _, is_clean in graded[:300]
    ] * 2 + invalid_labels
    docs = with_clashing_columns(make_documents(spark, [row[:2] for row in graded]))
    return fit_quality(
        docs, with_clashing_columns(create_local_table(spark, labels, LABELS_SCHEMA))
    )


def test_filter_keeps_only_clean_held_out_texts(spark, graded, model):
    docs = with_clashing_columns(
        make_documents(spark, [row[:2] for row in graded[300:]])
    )
    filtered_df = keep_good(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_tuples(filtered_df, "doc_id", "score") == [
        (n, "extra") for n, _, is_clean in graded[300:] if is_clean
    ]


def test_scores_edge_case_rows_without_truncating_long_texts(spark, model):
    clean_text = generate_prose(random.Random(2), 150)
    texts = [
        None,
        "",
        " \n",
        clean_text,
        clean_text,
        f"{clean_text} {'BUY$$$ ' * 400_000}",
    ]
    docs = with_clashing_columns(
        make_documents(spark, [*enumerate(texts), (None, clean_text), (3, clean_text)])
    )
    scores = [row.score for row in score_quality(docs, model).select("score").collect()]
    assert len(scores) == 8 and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[3] == scores[4] == scores[6] == scores[7]
    assert scores[5] < quality.THRESHOLD < scores[3]


def test_training_collects_at_most_max_examples(spark, graded, monkeypatch):
    monkeypatch.setattr(
        quality, "fit_additive", lambda features, labels: features.shape
    )
    labels = create_local_table(
        spark, [(n, int(is_clean)) for n, _, is_clean in graded], LABELS_SCHEMA
    )
    docs = make_documents(spark, [row[:2] for row in graded] * 2)
    assert fit_quality(docs, labels, max_examples=50) == (50, len(quality.FEATURES))


def test_empty_tables(spark):
    model = fit_quality(
        make_documents(spark, []), create_local_table(spark, [], LABELS_SCHEMA)
    )
    assert score_quality(make_documents(spark, []), model).isEmpty()
    assert (
        score_quality(make_documents(spark, [(1, "text")]), model).first().score == 0.5
    )
