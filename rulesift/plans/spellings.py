"""Cluster spelling variants that are connected by chains of single-character edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulesift.dependency import Candidates
from rulesift.functions.edits import one_edit_keys
from rulesift.operators.contingency import get_group_key, pair_counts
from rulesift.operators.skew import lookup_join, get_shuffle_partitions
from rulesift.plans.components import connected_components


def spelling_clusters(df: DataFrame, candidates: Candidates) -> DataFrame:
    """Return ``cand_id, x1, x2, x3, spelling, n_spellings, standard`` for clusters of two or more.

    RHS values are clustered separately within each LHS group, ignoring missing values.
    ``standard`` is the cluster's most frequent spelling, with ties broken lexicographically.

    To avoid pairwise comparisons, spellings that share a one-edit key are linked to the top-ranked
    spelling for that key. They differ in one character, so the alphabet size bounds the number of
    spellings per key.
    """
    counts = pair_counts(df, candidates, filled_lhs=True).where(
        F.col("rhs_value") != ""
    )
    group_cols = get_group_key(counts)
    sort_key = F.struct(
        (-F.col("n_rows")).alias("rank"), F.col("rhs_value").alias("spelling")
    )
    keyed = counts.repartition(
        get_shuffle_partitions(df.sparkSession), "rhs_value", *group_cols
    ).select(
        *group_cols,
        sort_key.alias("a"),
        F.explode(one_edit_keys(F.col("rhs_value"))).alias("key"),
    )
    edges = keyed.withColumn(
        "b", F.min("a").over(Window.partitionBy("key", *group_cols))
    )
    components = connected_components(edges, within=group_cols)
    cluster_sizes = components.groupBy(*group_cols, "root").agg(
        F.count("*").alias("n_spellings")
    )
    return lookup_join(components, cluster_sizes, [*group_cols, "root"]).select(
        *group_cols,
        "node.spelling",
        "n_spellings",
        F.col("root.spelling").alias("standard"),
    )
