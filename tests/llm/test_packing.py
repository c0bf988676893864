"""Tests for sequence packing, checked against exhaustive search and whole-document tokenization."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rulesift.llm import assemble_sequences, pack_documents
from rulesift.llm.corpus import vocabulary_path
from rulesift.llm.packing import solve_subset_sum, plan_patterns
from tests.llm.samples import make_documents, generate_prose, with_clashing_columns

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"
COUNTS_STRATEGY = st.dictionaries(st.integers(1, 30), st.integers(0, 5), max_size=5)


def total(pattern):
    return sum(length * n for length, n in pattern.items())


@settings(deadline=None)
@given(COUNTS_STRATEGY, st.integers(0, 40))
def test_subset_sum_is_optimal(counts, capacity):
    choices = product(*(range(n + 1) for n in counts.values()))
    sums = (total(dict(zip(counts, choice))) for choice in choices)
    subset = solve_subset_sum(counts, capacity)
    assert subset <= Counter(counts) and total(subset) == max(
        s for s in sums if s <= capacity
    )


@settings(deadline=None)
@given(COUNTS_STRATEGY, st.sampled_from([1, 10**12]))
def test_patterns_use_each_piece_once_at_any_scale(counts, scale):
    counts, used = (
        Counter({length: n * scale for length, n in counts.items()}),
        Counter(),
    )
    for pattern, repeats in plan_patterns(counts, 30):
        assert total(pattern) <= 30
        used.update({length: n * repeats for length, n in pattern.items()})
    assert used == counts


def decode_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def get_sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == lengths[piece.sequence_id] and piece.length == len(
            decode_token_ids(piece)
        )
        lengths[piece.sequence_id] += piece.length
    assert list(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@pytest.mark.parametrize("name", [BY_WORD, BY_BYTE])
def test_packing_is_lossless_and_fills_all_but_last_sequence(spark, name):
    rng = random.Random(1)
    texts = [None, "", " \n", "It's ΟΔΟΣ e\u0301 \u0301x\xa0y\x1cz 😀<|endoftext|>a 12"]
    texts += ["z" * 3000, generate_prose(rng, 30_000)]
    texts += [generate_prose(rng, rng.randint(1, 80)) for _ in range(100)]
    docs = with_clashing_columns(
        make_documents(spark, [*enumerate(texts), (None, "no id")])
    )
    pieces = pack_documents(docs, vocabulary_path(name), end_id=1, window=64).collect()

    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += decode_token_ids(piece)
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in [*enumerate(texts), (None, "no id")]
    }
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)
    *full_lengths, last_length = get_sequence_lengths(pieces)
    assert set(full_lengths) == {64} and last_length <= 64


def make_documents_with_lengths(spark, lengths):
    return make_documents(
        spark, [(n, "a " * (length - 1)) for n, length in enumerate(lengths)]
    )


def test_beats_first_fit_decreasing_without_splitting_documents(spark):
    docs = make_documents_with_lengths(spark, [5, 4, 3, 3, 3, 2])
    pieces = pack_documents(docs, vocabulary_path(BY_WORD), 1, window=10).collect()
    assert len(pieces) == 6 and get_sequence_lengths(pieces) == [10, 10]


@pytest.mark.parametrize(
    ("close_gaps", "expected"), [(True, [10, 10, 1]), (False, [7, 7, 7])]
)
def test_close_gaps_splits_duplicate_rows_to_fill_windows(spark, close_gaps, expected):
    docs = make_documents(spark, [(1, "a " * 6)] * 3)
    pieces = pack_documents(docs, vocabulary_path(BY_WORD), 1, 10, close_gaps)
    assert get_sequence_lengths(pieces.collect()) == expected
    sequences = assemble_sequences(pieces, pad_id=70_000, window=10).orderBy(
        "sequence_id"
    )
    padding = [decode_token_ids(row)[row.n_tokens :] for row in sequences.collect()]
    assert padding == [[] if close_gaps else [70_000] * 3] * 3


def test_empty_input(spark):
    assert pack_documents(
        make_documents(spark, []), vocabulary_path(BY_WORD), 1
    ).isEmpty()
