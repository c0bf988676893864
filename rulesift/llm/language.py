"""Language identification using unigram models over a fixed vocabulary of subword pieces.

Each language assigns a probability to every piece, and a text's likelihood is the sum over all its
segmentations. Text is normalized to lowercase letters. Pieces never span words, so Spark first
aggregates the corpus into word counts, and expectation-maximisation runs on that far smaller table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rulesift.functions.text import quoted
from rulesift.llm import words
from rulesift.llm.corpus import slice_batch, make_text_udf, text_column
from rulesift.llm.segmentation import Lattice, PieceTrie
from rulesift.shipping import ship_package
from rulesift.sources.scratch import materialize_as_parquet

UNDETERMINED = "und"

# Model size is languages x pieces; more distinct labels than this is treated as an input error.
MAX_LANGUAGES = 512

_NOT_LETTERS = r"[^\p{L}\p{M}]+"
_LATTICE_BYTES = 1 << 18
_PSEUDO_COUNT = 0.01
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probs`` has a row per language and a column per piece."""

    languages: tuple[str, ...]
    pieces: tuple[bytes, ...] = field(repr=False)
    log_priors: np.ndarray = field(compare=False)
    log_probs: np.ndarray = field(compare=False)
    checksum: str = field(init=False)

    def __post_init__(self) -> None:
        param_bytes = self.log_priors.tobytes() + self.log_probs.tobytes()
        object.__setattr__(self, "checksum", hashlib.sha256(param_bytes).hexdigest())


def load_pieces(path: str) -> tuple[bytes, ...]:
    """Load the lowercase alphabetic pieces from a SentencePiece model and add all single bytes.

    Word-initial pieces have a leading space.
    """
    vocabulary = SentencePieceProcessor(model_file=path)
    texts = (
        vocabulary.id_to_piece(i).replace("▁", " ") for i in range(len(vocabulary))
    )
    letter_pieces = {
        t.encode() for t in texts if t.removeprefix(" ").isalpha() and t == t.lower()
    }
    return tuple(sorted(letter_pieces | {bytes([byte]) for byte in range(256)}))


@lru_cache(maxsize=1)
def _trie(pieces: tuple[bytes, ...]) -> PieceTrie:
    return PieceTrie(pieces)


def _compute_expected_counts(
    word_counts: DataFrame, model: LanguageModel
) -> np.ndarray:
    """Run the E-step: sum expected piece counts per language within each task, then globally."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros_like(model.log_probs)
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                lang_batch = batch.filter(pc.equal(batch["language"], language))
                for chunk in slice_batch(lang_batch["word"], _LATTICE_BYTES):
                    lattice = Lattice(_trie(model.pieces), lang_batch["word"][chunk])
                    frequencies = lang_batch["count"][chunk].to_numpy()
                    totals[language] += lattice.expected_counts(
                        model.log_probs[language], frequencies
                    )
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch({"cell": flat_indices, "n": totals.ravel()[flat_indices]})

    partial_counts = word_counts.mapInArrow(
        compute_partial_counts, "cell long, n double"
    )
    aggregated = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(model.log_probs.size)
    counts[aggregated["cell"].to_numpy()] = aggregated["n"].to_numpy()
    return counts.reshape(model.log_probs.shape)


def _to_log_probs(counts: np.ndarray) -> np.ndarray:
    return np.log(counts / counts.sum(axis=-1, keepdims=True))


def fit_languages(
    docs: DataFrame,
    vocabulary_path: str,
    iterations: int = 2,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model on all words in rows with a non-null language. Rows are not deduplicated.

    ``vocabulary_path`` is a SentencePiece model file; only its pieces are used.
    """
    spark = docs.sparkSession
    ship_package(spark)
    labelled = docs.select(
        F.col(quoted(lang_col)).cast("string").alias("lang"),
        text_column(text_col).alias("text"),
    ).where("lang IS NOT NULL")
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")
    languages = tuple(sorted(doc_counts))
    pieces = load_pieces(vocabulary_path)
    log_priors = _to_log_probs(
        np.array([doc_counts[language] for language in languages], float)
    )
    uniform = _to_log_probs(np.ones((len(languages), len(pieces))))
    model = LanguageModel(languages, pieces, log_priors, uniform)
    if not languages:
        return model

    lang_index = (F.array_position(F.lit(list(languages)), F.col("lang")) - 1).alias(
        "language"
    )
    word_col = F.explode(F.split(F.lower("text"), _NOT_LETTERS)).alias("word")
    words_df = labelled.select(lang_index, "text").select("language", word_col)
    words_df = words_df.groupBy("language", "word").count().where("word != ''")
    word_counts = materialize_as_parquet(
        words_df.withColumn("word", F.concat(F.lit(" "), "word")), "word-counts"
    )
    for _ in range(iterations):
        counts = _compute_expected_counts(word_counts, model)
        model = LanguageModel(
            languages, pieces, log_priors, _to_log_probs(counts + _PSEUDO_COUNT)
        )
    return model


def _normalize_letters(strings: pa.Array) -> pa.Array:
    """Reduce each string to its lowercased letter sequences, each prefixed with a space."""
    prefixed = pc.utf8_replace_slice(pc.utf8_lower(strings), 0, 0, " ")
    return pc.ascii_rtrim(pc.replace_substring_regex(prefixed, _NOT_LETTERS, " "), " ")


@lru_cache(maxsize=1)
def _make_word_scorer(model: LanguageModel) -> words.WordCache:
    """Build a cache of each word's per-language log likelihoods, then a 0/1 has-letter flag."""

    def score_words(new_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        normalized = _normalize_letters(new_words)
        chunks = slice_batch(
            normalized, 4 * _LATTICE_BYTES // max(4, len(model.languages))
        )
        lattices = (Lattice(_trie(model.pieces), normalized[chunk]) for chunk in chunks)
        scores = np.concatenate(
            [lattice.log_likelihoods(model.log_probs) for lattice in lattices]
        )
        has_letter = pc.match_substring_regex(normalized, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        table = np.column_stack([scores, has_letter])
        return table.ravel(), table.shape[1] * np.arange(len(table) + 1)

    return words.WordCache(score_words, np.float32)


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if model.languages:
        flat_words, offsets = words.split_words(texts)
        word_scores = _make_word_scorer(model)(flat_words)[0].reshape(
            -1, len(model.languages) + 1
        )
        text_indices = words.get_parent_indices(offsets)
        sums = np.column_stack(
            [np.bincount(text_indices, column, len(texts)) for column in word_scores.T]
        )
        has_letter = sums[:, -1] > 0
        log_joint = sums[has_letter, :-1] + model.log_priors
        labels[has_letter] = np.array(model.languages, object)[log_joint.argmax(axis=1)]
        scores[has_letter] = 1 / np.exp(
            log_joint - log_joint.max(axis=1, keepdims=True)
        ).sum(axis=1)
    return pa.StructArray.from_arrays(
        [pa.array(labels, pa.string()), scores], fields=_PREDICTION_TYPE
    )


def predict_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` (posterior probability) columns of ``docs``.

    Predictions depend only on the full text. Ties go to the language that sorts first. Text that is
    null or has no letters gets ``und`` and a score of 0, as does all text if the model is empty.
    """
    predict_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: _predict(model, texts),
        "lang_pred string, score double",
    )
    prediction = predict_udf(text_column(text_col))
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})
