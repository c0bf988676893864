"""Tokenize documents into binary columns of little-endian unsigned 32-bit token IDs."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from rulesift.llm import words
from rulesift.llm.corpus import ASCII_WHITESPACE, id_column, slice_batch, text_column
from rulesift.shipping import ship_package

type Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

ID_BYTES = 4

_SLICE_BYTES = 2 << 20
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def _encode_strings(
    tokenizer: Tokenizer, strings: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in strings.to_pylist()
    ]
    offsets = words.lengths_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
    return np.fromiter(chain.from_iterable(ids), "<u4", offsets[-1]), offsets


def _supports_per_word_encoding(definition: str) -> bool:
    """Check whether the tokenizer uses an end-of-word suffix and drops whitespace between words."""
    if not json.loads(definition)["model"].get("end_of_word_suffix"):
        return False
    tokenizer = Tokenizer.from_str(definition)
    per_word_ids, _ = _encode_strings(tokenizer, pa.array(["It's", "42,", "'s", "é"]))
    full_text_ids, _ = _encode_strings(
        tokenizer, pa.array([f" It's 42,\n's{ASCII_WHITESPACE}é "])
    )
    return np.array_equal(per_word_ids, full_text_ids)


@lru_cache(maxsize=1)
def _get_encoder(compressed_definition: bytes, by_word: bool) -> Encoder:
    """Return an encoder that maps texts to a ragged array of token IDs.

    Each worker reuses the encoder and its word cache across tasks.
    """
    tokenizer = Tokenizer.from_buffer(zlib.decompress(compressed_definition))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not by_word:
        return lambda texts: _encode_strings(tokenizer, texts)
    word_cache = words.WordCache(
        lambda new_words: _encode_strings(tokenizer, new_words), "<u4"
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        flat_words, word_offsets = words.split_words(texts)
        ids, id_offsets = word_cache(flat_words)
        return ids, id_offsets[word_offsets]

    return encode


def _split_into_windows(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, window_size: int
) -> pa.RecordBatch:
    n_tokens = np.diff(offsets)
    n_pieces = -(-n_tokens // window_size)
    doc_indices = np.repeat(np.arange(len(n_tokens)), n_pieces)
    starts = window_size * words.concat_ranges(0, n_pieces)
    lengths = np.minimum(window_size, n_tokens[doc_indices] - starts)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": n_tokens[doc_indices],
            "ids": words.to_binary_array(ids, words.lengths_to_offsets(lengths)),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    window_size: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document and split it into full windows plus a remainder.

    Returns the columns ``doc_id, start, length, doc_tokens, ids``. Each text is encoded with the
    ``tokenizers`` file at ``tokenizer_path``, then ``eos_token_id`` is appended. If the tokenizer
    encodes words independently, each worker caches token IDs per word to avoid re-encoding.
    """
    ship_package(docs.sparkSession)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_args = zlib.compress(definition.encode(), 1), _supports_per_word_encoding(
        definition
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_batch(batch["text"], _SLICE_BYTES):
                ids, offsets = _get_encoder(*encoder_args)(batch["text"][row_slice])
                ids_with_eos = np.insert(ids, offsets[1:], eos_token_id)
                yield _split_into_windows(
                    batch["doc_id"][row_slice],
                    ids_with_eos,
                    offsets + np.arange(len(offsets)),
                    window_size,
                )

    texts = docs.select(
        id_column(id_col).alias("doc_id"), text_column(text_col).alias("text")
    )
    return texts.mapInArrow(tokenize, _PIECES_SCHEMA)
