"""Tests for language identification, checked against brute-force segmentation. Languages are synthetic."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rulesift.llm import fit_languages, predict_languages
from rulesift.llm.corpus import vocabulary_path
from rulesift.llm.segmentation import Lattice, PieceTrie
from rulesift.sources.tables import create_local_table
from tests.llm.samples import make_documents, generate_prose, with_clashing_columns

PIECES = [b"a", b"b", b"c", b"ab", b"bc", b"abc", b"aa", b"cabb"]
LABELLED_SCHEMA = "text string, lang string"
SYLLABLES = {
    "north": ("sch", "ung", "keit", "ö", "en", "ber"),
    "south": ("ción", "ado", "ñ", "os", "en", "que"),
    "east": ("жи", "на", "ско", "語", "ов"),
}


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=9), min_size=1, max_size=6))
def test_lattice_likelihoods_and_counts_match_brute_force(words):
    probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), size=2)
    likelihoods, counts = [], np.zeros(len(PIECES))
    for frequency, word in enumerate(words):
        paths = list(enumerate_segmentations(word.encode()))
        weights = np.array([probs[:, path].prod(axis=1) for path in paths])
        likelihoods.append(np.log(weights.sum(axis=0)))
        for path, weight in zip(paths, weights[:, 0] / weights[:, 0].sum()):
            np.add.at(counts, path, frequency * weight)
    lattice = Lattice(PieceTrie(PIECES), pa.array(words))
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(
        np.array(likelihoods)
    )
    assert lattice.expected_counts(
        np.log(probs[0]), np.arange(len(words))
    ) == pytest.approx(counts)


def test_scores_very_long_word_without_truncation_or_underflow():
    lattice = Lattice(PieceTrie(PIECES), pa.array(["b" * 100_001]))
    actual = lattice.log_likelihoods(np.full((1, len(PIECES)), math.log(1e-9)))
    assert actual[0, 0] == pytest.approx(100_001 * math.log(1e-9))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_prose(rng, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(20)
    ]
    edge_cases = [(None, "north"), ("", "south"), ("unlabelled words", None), rows[0]]
    labelled_df = with_clashing_columns(
        create_local_table(spark, rows + edge_cases, LABELLED_SCHEMA)
    )
    return fit_languages(labelled_df, vocabulary_path("piece_bpe_32k.model"))


def test_predicts_language_of_held_out_texts(spark, model):
    rng = random.Random(2)
    rows = [
        (generate_prose(rng, 8, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(30)
    ]
    uppercase_rows = [(text.upper(), lang) for text, lang in rows]
    predictions = predict_languages(
        create_local_table(spark, rows + uppercase_rows, LABELLED_SCHEMA), model
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in predictions
    )


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(3)
    long_text = f"{generate_prose(rng, 5000, SYLLABLES['north'])} {generate_prose(rng, 200_000, SYLLABLES['south'])}"
    runic_row = (4, "ᚠᚢᚦ")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀 \u0301"),
        (None, long_text),
        runic_row,
        runic_row,
    ]
    predictions_df = predict_languages(
        with_clashing_columns(make_documents(spark, rows)), model
    )
    *no_letters, mostly_south, unseen, duplicate = map(
        tuple, predictions_df["lang_pred", "score"].collect()
    )
    assert no_letters == [("und", 0.0)] * 3 and mostly_south == ("south", 1.0)
    assert unseen == duplicate and unseen[0] in SYLLABLES


def test_empty_tables(spark):
    model = fit_languages(
        create_local_table(spark, [], LABELLED_SCHEMA),
        vocabulary_path("piece_bpe_32k.model"),
    )
    assert predict_languages(make_documents(spark, []), model).isEmpty()
    assert (
        predict_languages(make_documents(spark, [(1, "text")]), model).first().lang_pred
        == "und"
    )
