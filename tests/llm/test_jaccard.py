"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from rulesift.llm import drop_near_copies, jaccard, near_copies, shingles, similar_pairs
from tests.llm.samples import make_documents, with_clashing_columns
from tests.tables import has_same_rows


def build_shingle_sets(rows, n=5):
    shingle_sets = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        n_shingles = max(len(words) - n + 1, bool(words))
        shingle_sets[doc_id] = {
            tuple(words[start : start + n]) for start in range(n_shingles)
        }
    return shingle_sets


def compute_brute_force_result(rows, threshold=0.75, n=5):
    shingle_sets = build_shingle_sets(rows, n)
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if shingle_sets[a] and len(shingle_sets[a] & shingle_sets[b]) >= Fraction(
            str(threshold)
        ) * len(shingle_sets[a] | shingle_sets[b]):
            low, high = sorted([component_ids[a], component_ids[b]])
            component_ids = {
                doc_id: low if root == high else root
                for doc_id, root in component_ids.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]


def make_word_sequence(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def generate_near_duplicates(seed):
    """Generate chains of lightly edited duplicates, many close to the similarity threshold."""
    rng = random.Random(seed)
    shared_prefix = make_word_sequence(0, 40).split()
    texts = [
        make_word_sequence(100 * n, 100 * n + rng.randint(3, 90)).split()
        for n in range(1, 9)
    ]
    texts += [
        shared_prefix + make_word_sequence(5000 + 20 * n, 5000 + 21 * n).split()
        for n in range(16)
    ]
    while len(texts) < 300:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randint(0, 3)] = [f"e{rng.randrange(30)}"]
        texts.append(words)
    return list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))


def test_connected_components_match_brute_force(spark):
    rows = generate_near_duplicates(seed=1)
    expected = compute_brute_force_result(rows)
    assert 30 < len({root for _, _, root in expected}) < 200
    assert has_same_rows(
        near_copies(make_documents(spark, rows)).drop("row_key"), expected
    )


def test_candidate_filters_keep_all_similar_pairs(spark):
    rows = generate_near_duplicates(seed=3)
    canonical_ids, expected = {}, []
    for doc_id, shingle_set in sorted(build_shingle_sets(rows).items()):
        if (
            canonical_id := canonical_ids.setdefault(frozenset(shingle_set), doc_id)
        ) != doc_id:
            expected.append((canonical_id, doc_id, 1.0))
    for a, b in combinations(canonical_ids, 2):
        if 4 * len(a & b) >= 3 * len(a | b):
            expected.append(
                (canonical_ids[a], canonical_ids[b], len(a & b) / len(a | b))
            )
    assert has_same_rows(similar_pairs(make_documents(spark, rows)), expected)


@pytest.mark.parametrize("join_path", ["shuffle"], indirect=True)
def test_result_is_independent_of_tuning_parameters(spark, monkeypatch, join_path):
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(jaccard, "TILE", 4)
    monkeypatch.setattr(jaccard, "NEIGHBOURS", 1)
    monkeypatch.setattr(jaccard, "COMPARISONS_PER_POSTING", 0)
    rows = generate_near_duplicates(seed=2)
    actual = near_copies(make_documents(spark, rows), threshold=0.8, n=3)
    assert has_same_rows(
        actual.drop("row_key"), compute_brute_force_result(rows, 0.8, 3)
    )


def test_large_cluster_needs_few_verifications_per_document(spark, monkeypatch):
    verified_pairs = []
    original_verify = jaccard._verify

    def verify_spy(*args):
        result = original_verify(*args)
        verified_pairs.extend((row.low, row.high) for row in result.collect())
        return result

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    rows = [(n, f"{make_word_sequence(0, 60)} own{n}") for n in range(2000)]
    actual = near_copies(make_documents(spark, rows + [rows[7]] * 2100))
    assert [row.component_id for row in actual.collect()] == [0] * 4100
    assert len(set(verified_pairs)) == len(verified_pairs) < 3 * len(rows)


def test_near_copies_handles_edge_cases(spark):
    texts = [None, "", " \n", "one two", "ONE\ttwo ", "one two three", "É", "é"]
    texts += [
        "a " * 9,
        "a " * 5,
        make_word_sequence(0, 7),
        make_word_sequence(0, 8),
        make_word_sequence(100, 178),
        make_word_sequence(100, 203),
    ]
    texts += [
        make_word_sequence(1000, 61_000),
        make_word_sequence(1000, 75_000),
        make_word_sequence(1000, 110_000),
    ]
    rows = list(enumerate(texts))
    expected = compute_brute_force_result(rows)
    assert [root for _, _, root in expected[10:]] == [10, 10, 12, 13, 14, 14, 16]
    actual = near_copies(with_clashing_columns(make_documents(spark, rows)))
    assert has_same_rows(actual.drop("row_key"), expected)


def test_keeps_one_document_per_cluster(spark):
    expected = [
        (1, make_word_sequence(0, 50)),
        (None, "alone"),
        (4, None),
        (4, None),
        (5, "twice"),
    ]
    duplicates = [
        (2, make_word_sequence(0, 51)),
        (5, "twice"),
        *[(None, make_word_sequence(0, 52))] * 2500,
    ]
    docs = with_clashing_columns(make_documents(spark, duplicates + expected))
    deduplicated = drop_near_copies(docs)
    assert deduplicated.dtypes == docs.dtypes and has_same_rows(
        deduplicated.select("doc_id", "text"), expected
    )


def test_handles_empty_input(spark):
    assert near_copies(make_documents(spark, [])).isEmpty()
