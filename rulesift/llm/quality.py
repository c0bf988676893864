"""A quality classifier: an additive model over document-level surface and repetition features.

Scores depend only on the text. Null is scored as an empty string, identical texts get the same
score, and every input row produces one output row, regardless of its id.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulesift.functions.text import quoted
from rulesift.llm import words
from rulesift.llm.additive import AdditiveModel, fit_additive
from rulesift.llm.corpus import id_column, make_text_udf, text_column

THRESHOLD = 0.7

# Characters are classified by their first UTF-8 byte.
_CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t\v\f\r",
    "line_break": b"\n",
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "quote_or_dash": b"\"'()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "control": bytes([*range(9), *range(14, 32), 127]),
    "non_ascii": bytes(range(0xC0, 0x100)),
}

_BYTE_TO_CLASS = np.full(256, len(_CHARACTER_CLASSES), np.uint8)
for _kind, _members in enumerate(_CHARACTER_CLASSES.values()):
    _BYTE_TO_CLASS[list(_members)] = _kind


def _character_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = words.to_utf8_bytes(texts)
    n_classes = len(_CHARACTER_CLASSES) + 1
    bin_idx = (
        np.repeat(n_classes * np.arange(len(texts)), np.diff(offsets))
        + _BYTE_TO_CLASS[data]
    )
    counts = np.bincount(bin_idx, minlength=n_classes * len(texts)).reshape(
        -1, n_classes
    )[:, :-1]
    ratios = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return {
        f"{name}_share": ratio
        for name, ratio in zip(_CHARACTER_CLASSES, ratios.T, strict=True)
    }


def _repetition_features(
    unit: str, hashes: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Return each text's fraction of duplicate units, overall and for its most frequent unit."""
    text_idx = words.get_parent_indices(offsets)
    n_units = np.diff(offsets)
    keys = np.sort(text_idx.view(np.uint64) << 40 | hashes >> 24)
    group_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    n_duplicates = np.diff(group_starts, append=len(keys)) - 1
    max_duplicates = np.zeros(len(n_units), np.int64)
    np.maximum.at(max_duplicates, text_idx[group_starts], n_duplicates)
    denominator = np.maximum(n_units, 1)
    return {
        f"repeated_{unit}_share": np.bincount(
            text_idx[group_starts], n_duplicates, len(n_units)
        )
        / denominator,
        f"commonest_{unit}_share": max_duplicates / denominator,
    }


def text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the features, keyed by name and ordered to match the model's tables."""
    tokens, offsets = words.split_words(texts)
    lines, line_offsets = words.flatten_nonempty(pc.split_pattern(texts, "\n"))
    hashes = words.hash_strings(tokens)
    lengths = pc.binary_length(tokens).to_numpy()
    n_words = np.diff(offsets)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.diff(words.lengths_to_offsets(values)[offsets]) / np.maximum(
            n_words, 1
        )

    return {
        "n_words": n_words,
        "words_per_line": n_words / np.maximum(np.diff(line_offsets), 1),
        "mean_word_bytes": average_over_words(lengths),
        "one_byte_word_share": average_over_words(lengths == 1),
        "short_word_share": average_over_words((lengths > 1) & (lengths <= 4)),
        "long_word_share": average_over_words(lengths > 20),
        **_character_features(texts),
        **_repetition_features("word", hashes, offsets),
        **_repetition_features("trigram", *words.hash_ngrams(hashes, offsets, 3)),
        **_repetition_features("line", words.hash_strings(lines), line_offsets),
    }


FEATURES = tuple(text_features(pa.array([], pa.string())))


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_features(texts).values()))


def _feature_lists(texts: pa.Array) -> pa.Array:
    offsets = len(FEATURES) * np.arange(len(texts) + 1)
    return pa.ListArray.from_arrays(offsets, _feature_matrix(texts).ravel())


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> AdditiveModel:
    """Fit the classifier on at most ``max_examples`` labelled documents, sampled by id hash.

    That limit also caps the rows broadcast or collected. Labels other than 0 and 1, and labels for
    null or unknown ids, are ignored. Labels are deduplicated, and conflicting labels count once
    each. With no valid labels, every text scores 0.5.
    """
    texts = docs.select(
        id_column(id_col).alias("id"), text_column(text_col).alias("text")
    )
    label = F.col(quoted(label_col)).cast("double").alias("label")
    valid_labels = (
        labels.select(id_column(id_col).alias("id"), label)
        .where("label IN (0, 1)")
        .distinct()
        .join(texts.select("id"), "id", "left_semi")
    )
    sort_keys = [F.xxhash64("id"), "id", "label"]
    sampled_labels = F.broadcast(valid_labels.orderBy(*sort_keys).limit(max_examples))
    features_udf = make_text_udf(docs.sparkSession, _feature_lists, "array<double>")
    examples = texts.join(sampled_labels, "id").select(
        "id", "label", features_udf("text").alias("features")
    )
    sample = examples.orderBy(*sort_keys, "features").limit(max_examples).toArrow()
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
    return fit_additive(features, sample["label"].to_numpy())


def _score_quality(docs: DataFrame, model: AdditiveModel, text_col: str) -> Column:
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_feature_matrix(texts)))

    return make_text_udf(docs.sparkSession, score, "double")(text_column(text_col))


def score_quality(
    docs: DataFrame, model: AdditiveModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` column, holding the predicted probability of label 1."""
    return docs.withColumn("score", _score_quality(docs, model, text_col))


def keep_good(
    docs: DataFrame,
    model: AdditiveModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Filter ``docs`` to rows scoring at least ``threshold``, leaving the columns unchanged."""
    return docs.where(_score_quality(docs, model, text_col) >= threshold)
