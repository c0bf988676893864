"""Levenshtein distance expressions. An edit inserts, deletes or substitutes one code point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_UNHASHED_KEY_LENGTH = 64


def bounded_edit_distance(left: Column, right: Column, delta: int) -> Column:
    """Return the edit distance between two strings, capped at ``delta + 1``."""
    if delta < 0:
        raise ValueError(f"delta must not be negative, got {delta}")
    # Spark returns -1 when the distance exceeds the threshold; pmod maps that to delta + 1.
    return F.pmod(F.levenshtein(left, right, delta), F.lit(delta + 2))


def max_edit_distance(left_values: Column, right_values: Column, delta: int) -> Column:
    """Return the maximum pairwise bounded edit distance between two small string arrays."""

    def max_distance_from(left: Column) -> Column:
        return F.array_max(
            F.transform(
                right_values, lambda right: bounded_edit_distance(left, right, delta)
            )
        )

    return F.array_max(F.transform(left_values, max_distance_from))


def one_edit_keys(value: Column) -> Column:
    """Return blocking keys that distinct strings share if and only if they are one edit apart.

    Each key combines a position with the string, either unchanged (for an insertion there) or
    with the character at that position deleted. Long strings are replaced by their SHA-256 hash
    so that total key size grows linearly with string length rather than quadratically.
    """

    def build_key(index: Column) -> Column:
        position = F.shiftright(index, 1)
        n_deleted = index % 2
        variant = F.concat(
            F.left(value, position), F.substr(value, position + n_deleted + 1)
        )
        key_text = F.when(
            F.length(variant) < _MAX_UNHASHED_KEY_LENGTH, variant
        ).otherwise(F.sha2(variant, 256))
        return F.concat_ws(":", position, key_text)

    return F.transform(F.sequence(F.lit(0), 2 * F.length(value)), build_key)
