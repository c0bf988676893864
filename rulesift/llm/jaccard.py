"""Near-duplicate detection using a Jaccard self-join with prefix filtering (Xiao et al., 2008).

When all sets are sorted in one global order, rarest shingles first, similar sets share a shingle
in their prefixes. A *posting* is one prefix shingle of one set, and all postings of a shingle form
its *posting list*. Two postings in a list become a candidate pair if they pass three filters, none
of which drops a true match:

- length: the smaller set is large enough relative to the larger one;
- position: enough shingles follow the shared one in both sets;
- suffix: parity bitmaps of the suffixes do not show too many differences.

Postings with the same preceding shingle were already compared in an earlier list and are skipped.

Identical sets are deduplicated before the join. A cluster of near duplicates would still take
quadratic time, so each set is first checked against just two candidates, sampled from its posting
lists. This connects dense clusters in linear time. The final pass verifies every candidate pair
that still spans two components, so the components match those of the full similarity graph.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulesift.llm import words
from rulesift.llm.corpus import id_column, repeat_rows, row_key, text_column
from rulesift.llm.shingles import build_frequency_ordered_sets
from rulesift.operators.skew import lookup_join, salted_join, get_shuffle_partitions
from rulesift.plans.components import connected_components
from rulesift.sources.scratch import materialize_as_parquet

# Long posting lists are salted into buckets of about this size and compared bucket by bucket.
TILE = 512

# A sampling pass compares each posting with this many neighbours on each side in its shuffled list.
NEIGHBOURS = 32

# Sampling passes continue while the final pass would exceed this many comparisons per posting.
COMPARISONS_PER_POSTING = 256

_BITMAP_COLUMNS = [f"bits_{block}" for block in range(16)]
_SETS_PER_SLICE = 256
_EDGES_PER_CONTRACTION = 1_000_000
_BATCHES_PER_CONTRACTION = 100


@dataclass(frozen=True)
class _CandidateFilters:
    """Predicates on two postings or sets ``a`` and ``b``, using exact integer arithmetic.

    ``size`` is the set size, and ``rest`` is the suffix length, including the posting's shingle.
    """

    threshold: Fraction

    def reaches(self, overlap: str, total_size: str = "a.size + b.size") -> Column:
        numerator, denominator = self.threshold.as_integer_ratio()
        return F.expr(
            f"{numerator + denominator} * ({overlap}) >= {numerator} * ({total_size})"
        )

    def length_and_position(self) -> Column:
        return self.reaches("least(a.size, b.size)") & self.reaches(
            "least(a.rest, b.rest)"
        )

    def suffix(self) -> Column:
        hamming_distance = " + ".join(
            f"bit_count(a.{name} ^ b.{name})" for name in _BITMAP_COLUMNS
        )
        return self.reaches(f"(a.rest + b.rest - ({hamming_distance})) DIV 2")


def _extract_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    numerator, denominator = threshold.as_integer_ratio()
    length = (
        f"size(shared) - ({numerator} * size + {denominator - 1}) DIV {denominator} + 1"
    )
    return sets.selectExpr(
        "node",
        "size",
        "bigint(size(shared)) AS n_shared",
        f"slice(shared, 1, {length}) AS prefix",
    )


def _build_postings(prefixes: DataFrame) -> DataFrame:
    exploded = prefixes.select("*", F.posexplode("prefix").alias("position", "shingle"))
    posting_cols = {
        "root": F.col("node"),
        "rest": F.expr("n_shared - position"),
        "previous": F.expr("coalesce(get(prefix, position - 1), xxhash64(node))"),
    }
    return exploded.withColumns(posting_cols).drop("prefix", "n_shared")


def _distinct_pairs(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    endpoints = F.least(left_col, right_col).alias("low"), F.greatest(
        left_col, right_col
    ).alias("high")
    return pairs.select(*endpoints).distinct()


def _verify(pairs: DataFrame, sets: DataFrame, filters: _CandidateFilters) -> DataFrame:
    """Return ``low, high, jaccard, linked`` for distinct ``pairs``, using exact intersections."""
    low_sets = sets.selectExpr("node AS low", "struct(size, shared) AS a")
    high_sets = sets.selectExpr("node AS high", "struct(size, shared) AS b")
    # AQE splits skewed keys by byte size, which is sufficient once rows carry a shingle set.
    joined = salted_join(
        materialize_as_parquet(pairs, "candidates"), low_sets, ["low"]
    ).join(high_sets, "high")
    overlaps = joined.selectExpr(
        "*", "bigint(size(array_intersect(a.shared, b.shared))) AS overlap"
    )
    jaccard = F.expr("overlap / (a.size + b.size - overlap)").alias("jaccard")
    is_match = filters.reaches("overlap").alias("linked")
    return materialize_as_parquet(
        overlaps.select("low", "high", jaccard, is_match), "verified"
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each chunk of edges to one per node, pointing to its component's smallest node."""
    for chunk in batched(batches, _BATCHES_PER_CONTRACTION):
        edges = pa.Table.from_batches(chunk)
        nodes, (a, b) = np.unique(
            [col.to_numpy() for col in edges.columns], return_inverse=True
        )
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch({"a": nodes, "b": nodes[root]})


def _find_components(verified: DataFrame) -> DataFrame:
    """Return ``node, root``. Contracting edges per task first reduces distributed iterations."""
    edges = verified.where("linked").selectExpr("low AS a", "high AS b")
    coalesced = edges.coalesce(edges.count() // _EDGES_PER_CONTRACTION + 1)
    return materialize_as_parquet(
        connected_components(coalesced.mapInArrow(_contract_edges, "a long, b long")),
        "components",
    )


def _with_root(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(nodes.drop("root"), components, ["node"], "left", stored=True)
    return joined.withColumn("root", F.coalesce("root", "node"))


def _filter_unresolved_postings(
    postings: DataFrame, filters: _CandidateFilters
) -> DataFrame:
    """Return postings that could still connect two components, with posting list statistics.

    ``major`` is the component with the most postings in the list; ``n_minor`` counts the postings
    of all other components.
    """
    component_stats = postings.groupBy("shingle", "root").agg(
        F.count("*").alias("n"),
        F.min("size").alias("least_size"),
        F.min("previous").alias("least_previous"),
        F.max("previous").alias("most_previous"),
    )
    list_stats = component_stats.groupBy("shingle").agg(
        F.sum("n").alias("n_all"),
        (F.sum("n") - F.max("n")).alias("n_minor"),
        F.max_by("root", "n").alias("major"),
        F.min("least_size").alias("least_size"),
        (F.min("least_previous") != F.max("most_previous")).alias("has_new_pairs"),
    )
    mixed_lists = materialize_as_parquet(
        list_stats.where("n_minor > 0 AND has_new_pairs").drop("has_new_pairs"),
        "mixed-lists",
    )
    joined = lookup_join(
        postings.drop(*mixed_lists.columns[1:]), mixed_lists, ["shingle"], stored=True
    )
    return joined.where(filters.reaches("rest", "size + least_size"))


def _compute_suffix_bitmaps(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each posting, compute a parity bitmap of the shingle hashes from its position onward."""
    for batch in batches:
        for start in range(0, batch.num_rows, _SETS_PER_SLICE):
            sets = batch.slice(start, _SETS_PER_SLICE)
            bitmaps = []
            for shared, position_list in zip(
                sets["shared"], sets["positions"], strict=True
            ):
                positions = position_list.values.to_numpy()
                suffix = shared.values.to_numpy().view(np.uint64)[positions[0] :]
                segment_ids = words.get_parent_indices(
                    np.append(positions - positions[0], len(suffix))
                )
                parities = np.zeros((len(positions), len(_BITMAP_COLUMNS)), np.uint64)
                block_ids = (suffix >> 6) % len(_BITMAP_COLUMNS)
                np.bitwise_xor.at(
                    parities, (segment_ids, block_ids), np.uint64(1) << (suffix & 63)
                )
                bitmaps.append(np.bitwise_xor.accumulate(parities[::-1])[::-1])
            blocks = np.concatenate(bitmaps).view(np.int64).T
            postings = pa.RecordBatch.from_struct_array(sets["postings"].flatten())
            yield pa.record_batch(
                [*postings.columns, *blocks], [*postings.column_names, *_BITMAP_COLUMNS]
            )


def _with_suffixes(postings: DataFrame, sets: DataFrame) -> DataFrame:
    fields = ["position", *(name for name in postings.columns if name != "position")]
    postings_by_set = postings.groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("postings")
    )
    schema = postings.select(
        *fields, *(F.lit(0).cast("long").alias(name) for name in _BITMAP_COLUMNS)
    ).schema
    bitmap_input = postings_by_set.join(sets, "node").selectExpr(
        "shared", "postings", "postings.position AS positions"
    )
    return materialize_as_parquet(
        bitmap_input.mapInArrow(_compute_suffix_bitmaps, schema.toNullable()),
        "suffixes",
    )


def _salt_bucket(n: str) -> Column:
    return F.expr(f"pmod(xxhash64(node, shingle), ceil({n} / {TILE}))")


def _find_nearby_candidates(
    postings: pa.RecordBatch, threshold: Fraction
) -> pa.RecordBatch:
    """Return each posting's first and highest-scoring neighbours that pass the filters."""
    numerator, denominator = threshold.as_integer_ratio()
    columns = ("shingle", "node", "root", "size", "rest")
    shingle, node, root, size, suffix_len = (
        postings[name].to_numpy() for name in columns
    )
    bitmaps = np.column_stack(
        [postings[name].to_numpy() for name in _BITMAP_COLUMNS]
    ).view(np.uint64)
    first_candidate = np.zeros_like(node)
    best_candidate = np.zeros_like(node)
    best_score = np.zeros(len(node))
    for step in range(1, NEIGHBOURS + 1):
        a = np.flatnonzero(
            (shingle[:-step] == shingle[step:]) & (root[:-step] != root[step:])
        )
        b = a + step
        hamming_distance = np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum.reduce(
            [
                suffix_len[a],
                suffix_len[b],
                (suffix_len[a] + suffix_len[b] - hamming_distance) // 2,
            ]
        )
        score = (
            (numerator + denominator) * max_overlap / (numerator * (size[a] + size[b]))
        )
        for src, dst in ((a, b), (b, a)):
            is_better = (score >= 1) & (score > best_score[src])
            src = src[is_better]
            candidate = node[dst[is_better]]
            first_candidate[src] = np.where(
                best_score[src] == 0, candidate, first_candidate[src]
            )
            best_candidate[src], best_score[src] = candidate, score[is_better]
    result = {
        "node": node,
        "first": first_candidate,
        "likeliest": best_candidate,
        "promise": best_score,
    }
    return pa.record_batch(result).filter(best_score > 0)


def _sample_candidate_pairs(
    postings: DataFrame, threshold: Fraction, seed: int
) -> DataFrame:
    """Sample up to two candidates per set: the top-scoring one and a random one for exploration."""

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_find_nearby_candidates(batch, threshold) for batch in batches)

    choices = F.array(
        F.max_by("likeliest", "promise"), F.min_by("first", F.hash("node", "first"))
    )
    candidates = (
        postings.repartition("shingle", _salt_bucket("n_all"))
        .sortWithinPartitions("shingle", F.xxhash64(F.lit(seed), "node", "shingle"))
        .mapInArrow(
            find_candidates, "node long, first long, likeliest long, promise double"
        )
        .groupBy("node")
        .agg(F.explode(choices).alias("partner"))
    )
    return _distinct_pairs(candidates, "node", "partner")


def _find_cross_component_pairs(
    postings: DataFrame, filters: _CandidateFilters
) -> DataFrame:
    """Return all cross-component candidates without self-joining a list's largest component."""

    def explode_salt_buckets(n: str) -> Column:
        return F.expr(f"explode(sequence(0, ceil({n} / {TILE}) - 1))")

    join_keys = ["shingle", "row", "column"]
    n_partitions = get_shuffle_partitions(postings.sparkSession)
    minority_postings = postings.where("root != major").withColumn(
        "row", _salt_bucket("n_minor")
    )
    minority_postings = minority_postings.withColumn(
        "column", explode_salt_buckets("n_all")
    ).repartition(n_partitions, *join_keys)
    all_postings = postings.withColumn("column", _salt_bucket("n_all"))
    all_postings = all_postings.withColumn(
        "row", explode_salt_buckets("n_minor")
    ).repartition(n_partitions, *join_keys)
    is_new_cross_pair = F.expr(
        "a.previous != b.previous AND a.root != b.root AND (b.root = b.major OR a.node < b.node)"
    )
    joined = minority_postings.alias("a").join(all_postings.alias("b"), join_keys)
    candidates = joined.where(
        is_new_cross_pair & filters.length_and_position() & filters.suffix()
    )
    return _distinct_pairs(candidates, "a.node", "b.node")


class _SimilarityJoin:
    """A corpus indexed for the self-join. Identical sets form one class, identified by ``node``."""

    def __init__(
        self, docs: DataFrame, threshold: float, n: int, id_col: str, text_col: str
    ):
        if not 0 < threshold <= 1 or n < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and n at least 1"
            )
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.filters = _CandidateFilters(self.threshold)
        texts = docs.select(
            id_column(id_col).alias("doc_id"),
            row_key(id_col, text_col).alias("row_key"),
            text_column(text_col).alias("text"),
        )
        ordered_sets = build_frequency_ordered_sets(texts, n, self.threshold)
        doc_sets = materialize_as_parquet(
            ordered_sets.withColumn("row", F.monotonically_increasing_id()),
            "shingle-sets",
        )
        self.alone = doc_sets.where("set_digest IS NULL")
        self.linkable = doc_sets.where("set_digest IS NOT NULL")
        class_aggs = F.min("row").alias("node"), F.min("doc_id").alias("least_id")
        self.classes = materialize_as_parquet(
            self.linkable.groupBy("set_digest").agg(*class_aggs), "equal-sets"
        )
        sets = self.linkable.selectExpr("row AS node", "n_shingles AS size", "shared")
        self.sets = lookup_join(
            sets, self.classes[["node"]], ["node"], "left_semi", stored=True
        )
        postings = _build_postings(_extract_prefixes(self.sets, self.threshold))
        self.postings = _with_suffixes(
            _filter_unresolved_postings(postings, self.filters), self.sets
        )

    def links(self) -> DataFrame:
        """Return ``low, high, jaccard`` for all node pairs that meet the threshold."""
        pairs = _find_cross_component_pairs(self.postings, self.filters)
        return _verify(pairs, self.sets, self.filters).where("linked").drop("linked")

    def components(self) -> DataFrame:
        """Return ``node, root`` for nodes with at least one match."""
        postings, filters = self.postings, self.filters
        verified = _verify(
            _sample_candidate_pairs(postings, self.threshold, 0), self.sets, filters
        )

        def verify_and_union(pairs: DataFrame) -> DataFrame:
            new_pairs = pairs.join(verified, ["low", "high"], "left_anti")
            return verified.unionByName(_verify(new_pairs, self.sets, filters))

        prev_cost = float("inf")
        for seed in count(1):
            components = _find_components(verified)
            postings = materialize_as_parquet(
                _filter_unresolved_postings(_with_root(postings, components), filters),
                "unsettled",
            )
            comparisons_sql = "sum(if(root = major, 0D, n_all))"
            cost, n_unresolved = postings.selectExpr(
                comparisons_sql, "count(*)"
            ).first()
            if not cost:
                return components
            if cost <= COMPARISONS_PER_POSTING * n_unresolved or cost > prev_cost / 2:
                break
            verified, prev_cost = (
                verify_and_union(
                    _sample_candidate_pairs(postings, self.threshold, seed)
                ),
                cost,
            )
        return _find_components(
            verify_and_union(_find_cross_component_pairs(postings, filters))
        )


def similar_pairs(
    docs: DataFrame,
    threshold: float = 0.75,
    n: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id_a, doc_id_b, jaccard`` to inspect the matches behind :func:`near_copies`.

    Documents with identical shingle sets are represented by their smallest id and paired only with
    it. All matches between distinct sets are listed, so the result can be very large; clustering
    does not require this list.
    """
    join = _SimilarityJoin(docs, threshold, n, id_col, text_col)
    edges = join.links()
    for side in ("low", "high"):
        id_lookup = join.classes.selectExpr(f"node AS {side}", f"least_id AS {side}_id")
        edges = lookup_join(edges, id_lookup, [side], stored=True)
    sorted_ids = "sort_array(array(low_id, high_id))"
    class_pairs = edges.selectExpr(
        f"{sorted_ids}[0] AS doc_id_a", f"{sorted_ids}[1] AS doc_id_b", "jaccard"
    )
    doc_digests = join.linkable.select("doc_id", "set_digest")
    members = lookup_join(doc_digests, join.classes, ["set_digest"], stored=True)
    return class_pairs.union(
        members.where("doc_id != least_id").selectExpr("least_id", "doc_id", "1D")
    )


def near_copies(
    docs: DataFrame,
    threshold: float = 0.75,
    n: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id, n_shingles, component_id, row_key`` per row.

    A document's shingle set holds its distinct word ``n``-grams, with A-Z lowercased; a shorter
    text is a single shingle. Sets match if their Jaccard similarity is at least ``threshold``, and
    ``component_id`` is the smallest id in the connected component. Null or blank text matches
    nothing and forms its own component. Rows with null or duplicate ids are matched normally; a
    component containing only null ids has a null id.
    """
    join = _SimilarityJoin(docs, threshold, n, id_col, text_col)
    class_roots = _with_root(join.classes, join.components())
    component_ids = class_roots.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    set_components = lookup_join(class_roots, component_ids, ["root"]).select(
        "set_digest", "component_id"
    )
    members = lookup_join(join.linkable.drop("shared"), set_components, ["set_digest"])
    singletons = join.alone.withColumn("component_id", F.col("doc_id"))
    output_cols = ["doc_id", "n_shingles", "component_id", "row_key"]
    return members.select(*output_cols).unionByName(singletons.select(*output_cols))


def drop_near_copies(
    docs: DataFrame,
    threshold: float = 0.75,
    n: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, with columns unchanged.

    Rows without words are always kept. If several rows share a cluster's smallest id, one row per
    distinct text is kept.
    """
    clusters = near_copies(docs, threshold, n, id_col, text_col)
    copy_count = F.expr(
        "if(max(n_shingles) = 0, count(*), int(bool_or(doc_id <=> component_id)))"
    )
    return repeat_rows(docs, id_col, row_key(id_col, text_col), clusters, copy_count)
