"""Tests for perfect hashing and exact deduplication against previously seen documents."""

import hashlib

import numpy as np
import pytest

from rulesift.llm import (
    DigestIndex,
    drop_exact_copies,
    exact_copies,
    exact_dedup,
    fingerprint,
)
from rulesift.llm.perfect_hash import PerfectHash
from tests.llm.samples import make_documents, with_clashing_columns
from tests.tables import has_same_rows

LONG_TEXT = "word " * 400_000

# Input doc_id and text, followed by the expected keep_id, group_size and kept flag.
CASES = [
    (5, "a b", 9, 3, False),
    (9, " a\t\v\f\r\nb", 9, 3, True),
    (None, "ab", 9, 3, False),
    (4, "a\xa0b", 4, 1, True),
    (7, "A b", 6, 2, False),
    (6, "Ab ", 6, 2, True),
    (2, None, 2, 2, True),
    (3, "", 2, 2, False),
    (8, "twice", 8, 2, True),
    (8, "twice", 8, 2, False),
    (8, "same id", 8, 1, True),
    (None, "no id", None, 1, True),
    (10, LONG_TEXT + "x", 10, 1, True),
    (11, LONG_TEXT + "y", 11, 1, True),
]


@pytest.mark.parametrize("n_keys", [0, 1, 2, 5000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    keys = np.zeros((n_keys, 4), np.uint64)
    keys[:, 3] = np.arange(n_keys)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert 8 * len(perfect_hash.bits) <= 4 * n_keys + 128


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 4), np.uint64))


def test_exact_copies_handles_edge_cases(spark):
    def compute_digest(text):
        return hashlib.sha256(b"".join((text or "").encode().split())).hexdigest()

    docs = with_clashing_columns(make_documents(spark, [case[:2] for case in CASES]))
    expected = [
        (doc_id, *dedup_result, compute_digest(text))
        for doc_id, text, *dedup_result in CASES
    ]
    assert has_same_rows(exact_copies(docs).drop("row_key"), expected)


def test_keeps_one_unmodified_row_per_text(spark, join_path):
    docs = with_clashing_columns(make_documents(spark, [case[:2] for case in CASES]))
    deduplicated = drop_exact_copies(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [
        (doc_id, text, "extra") for doc_id, text, *_, is_kept in CASES if is_kept
    ]
    assert has_same_rows(deduplicated.select("doc_id", "text", "row_key"), expected)


def test_saved_index_matches_only_previously_seen_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "ROWS_PER_TASK", 100)
    history = make_documents(spark, [(n, f"old {n}") for n in range(1500)])
    DigestIndex.build(fingerprint(history), str(tmp_path / "index"))
    index = DigestIndex.open(spark, str(tmp_path / "index"))

    hot_key_rows = [(2000 + n, "old 3") for n in range(500)]
    unseen_rows = [(3000 + n, f"new {n // 2}") for n in range(1000)]
    batch = fingerprint(
        make_documents(spark, [(3, "old 3"), *hot_key_rows, *unseen_rows])
    )
    matched = index.lookup(batch).where("group_size IS NOT NULL")
    assert has_same_rows(matched.select("keep_id"), [(3,)] * 501)
    deduplicated = index.extend(batch).verdicts(batch).where("kept")
    assert has_same_rows(
        deduplicated.select("doc_id", "group_size"),
        [(n, 2) for n in range(3000, 4000, 2)],
    )


def test_detects_hash_collisions(spark):
    docs = make_documents(spark, [(1, "a b"), (None, "ab"), (3, "a c")])
    # Simulate a hash collision.
    dedup_results = fingerprint(docs).selectExpr(
        "*", "3 AS group_size", "'f00' AS text_sha256"
    )
    exact_dedup.confirm_copies(docs.where("text != 'a c'"), dedup_results)
    with pytest.raises(ValueError, match="f00"):
        exact_dedup.confirm_copies(docs, dedup_results)


def test_handles_empty_input(spark):
    assert drop_exact_copies(make_documents(spark, [])).isEmpty()
