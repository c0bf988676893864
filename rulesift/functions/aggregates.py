"""Aggregates over frequency tables. All use map-side aggregation to scale to any group size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def most_frequent(value: Column, count: Column) -> Column:
    """Return the non-null ``value`` with the highest ``count``, breaking ties by smallest value."""
    sort_key = F.struct((-count).alias("rank"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]


def total_entropy_bits(count: Column) -> Column:
    """Return the Shannon entropy in bits times the total count, or exactly 0 for a single count."""
    total = F.sum(count)
    bits = total * F.log2(total) - F.sum(count * F.log2(count))
    return F.when(F.count(count) > 1, bits).otherwise(0.0)
