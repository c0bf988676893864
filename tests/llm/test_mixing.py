"""Tests for source mixing, checked against hand-computed targets and the form of the optimal rates."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from rulesift.llm import mix_sources, mixing, plan_mix
from tests.llm.samples import make_documents, with_clashing_columns
from tests.tables import has_same_rows


def test_caps_targets_and_redistributes_excess(spark):
    sizes = {"Z": 900, "a": 10, "b": 0, "é": 40, None: 50}
    rows = [
        (n, "w\v" * size or None, source)
        for n, (source, size) in enumerate(sizes.items())
    ]
    plan = plan_mix(with_clashing_columns(make_documents(spark, rows)), (1, 2, 3))
    assert has_same_rows(
        plan.select("source", "source_size", "target", "taken"),
        [
            ("Z", 900, 700.0, 900),
            ("a", 10, 30.0, 30),
            ("b", 0, 0.0, 0),
            ("é", 40, 120.0, 120),
            (None, 50, 150.0, 150),
        ],
    )


@pytest.fixture(scope="module")
def uneven():
    rng = random.Random(1)
    sources = ["hot"] * 3000 + ["mid"] * 600 + ["rare"] * 650
    return [
        (n, "w " * int(rng.lognormvariate(3, 1) + 1), s) for n, s in enumerate(sources)
    ]


def test_rates_are_exponentially_tilted_and_copies_meet_targets(
    spark, uneven, monkeypatch
):
    monkeypatch.setattr(mixing, "DOCS_PER_LANE", 500)
    weights = {"hot": 2, "mid": 2, "rare": 3}
    plan = (
        plan_mix(make_documents(spark, uneven), weights)
        .toPandas()
        .sort_values("doc_id")
    )
    for source, docs in plan.groupby("source"):
        target = plan["size"].sum() * weights[source] / 7
        assert docs.target.to_numpy() == pytest.approx(target)
        assert (docs.rate * docs["size"]).sum() == pytest.approx(target, rel=1e-5)
        uncapped = docs[docs.rate < 3]
        tilts = (np.log(uncapped.rate) / uncapped["size"]).to_numpy()
        assert tilts == pytest.approx(tilts[0])
        assert (abs(docs.copies - docs.rate) < 1).all() and docs.copies.max() <= 3
        assert docs.taken.sum() == pytest.approx(target, rel=0.003)

    reordered_plan = plan_mix(
        make_documents(spark, uneven[::-1]).repartition(3), weights
    ).toPandas()
    assert (
        reordered_plan.sort_values("doc_id").copies.to_list() == plan.copies.to_list()
    )


@pytest.mark.parametrize("join_path", ["shuffle"], indirect=True)
def test_upsamples_edge_case_rows_without_python_udfs(spark, join_path, capsys):
    tripled = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", "x"),
        (1, "long " * 300_000, "x"),
    ]
    dropped = [(2, None, "x"), (3, " ", "x"), (1, "a b", "unlisted"), (None, "c", None)]
    docs = with_clashing_columns(make_documents(spark, tripled + dropped))
    mixed_df = mix_sources(docs, {"x": 1, None: 0}, budget_share=5)
    assert mixed_df.dtypes == docs.dtypes
    assert has_same_rows(mixed_df.select("doc_id", "text", "source"), tripled * 3)
    mixed_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_word_level_entropy_gives_uniform_rate_per_source(spark, uneven):
    plan = (
        plan_mix(make_documents(spark, uneven), [1], unit="word")
        .select("source", "rate")
        .distinct()
    )
    assert Counter(row.source for row in plan.collect()) == {
        "hot": 1,
        "mid": 1,
        "rare": 1,
    }


def test_empty_input_and_invalid_weights(spark):
    assert mix_sources(make_documents(spark, []), [1]).isEmpty()
    with pytest.raises(ValueError, match="weights"):
        plan_mix(make_documents(spark, []), [1, -1])
