"""Tests for the array helpers, checked against pure-Python equivalents."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rulesift.llm import words
from rulesift.llm.corpus import slice_batch

TEXTS_STRATEGY = st.lists(st.text("ab\0é \n\v\xa0\x1c", max_size=40), max_size=8)


def ragged_to_lists(values, offsets):
    return [list(values[start:end]) for start, end in pairwise(offsets)]


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    expected_tokens = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    tokens, offsets = words.split_words(pa.array(["sliced off", *texts])[1:])
    assert ragged_to_lists(tokens.to_pylist(), offsets) == expected_tokens

    ngrams = [
        [tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, bool(w)))]
        for w in expected_tokens
    ]
    hashes = ragged_to_lists(*words.hash_ngrams(words.hash_strings(tokens), offsets, n))
    assert list(map(len, hashes)) == list(map(len, ngrams))
    pairs = set(zip(sum(ngrams, []), sum(hashes, [])))
    assert len(pairs) == len(set(sum(ngrams, []))) == len(set(sum(hashes, [])))


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert len(set(words.hash_strings(pa.array(variants)))) == 100


def test_word_cache_computes_each_word_once_until_full():
    cache_misses = []

    def encode_words(new_words):
        cache_misses.extend(new_words.to_pylist())
        return words.to_utf8_bytes(new_words)

    cache = words.WordCache(encode_words, np.uint8, max_bytes=60)
    for batch in (["ab", "c", "ab"], [], ["c", "def", "g"], ["c"]):
        assert ragged_to_lists(*cache(pa.array(batch, pa.string()))) == [
            list(w.encode()) for w in batch
        ]
    assert sorted(cache_misses) == ["ab", "c", "c", "def", "g"]


def test_slices_cover_batch_with_bounded_byte_size():
    texts = pa.array(["x" * n for n in (3, 3, 50, 0, 4, 4, 4, 4)])
    chunks = [texts[row_slice].to_pylist() for row_slice in slice_batch(texts, 10)]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(sum(map(len, chunk[1:])) < 10 for chunk in chunks)
