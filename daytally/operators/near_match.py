"""Fuzzy join on strings within edit distance 1, without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.operators.skew import broadcast_if_small
from daytally.session import fits_broadcast, materialize

_MAX_BROADCAST_LOOKUPS = 250_000


def one_edit_join(
    left: DataFrame,
    right: DataFrame,
    groups: Sequence[str],
    left_col: str,
    right_col: str,
) -> DataFrame:
    """Join rows within each group whose strings are equal or differ by one insertion, deletion or substitution.

    Adds `distance`, the Levenshtein distance (0 or 1). Each right string is indexed by the blocking key
    (n, the string without its nth character) for every n, where n = 0 removes nothing. Each left string
    probes only the keys reachable by one edit, so the cost scales with the number of input characters
    and matches, regardless of how similar the strings are. Blocking keys are joined as hashes; the
    strings are joined back and compared only for candidate pairs.

    Strings should be unique, or nearly so, within a group, and `left` should be the smaller side.
    """
    left = materialize(left)
    position = F.col("_position")
    no_deletion = F.lit(0)
    text = F.col(left_col)
    substitution_key = F.xxhash64(position, _delete_char_at(text, position))
    insertion_key = F.xxhash64(position + 1, text)
    deletion_key = F.xxhash64(no_deletion, _delete_char_at(text, position))
    probe_df = _explode_positions(left, left_col).select(
        *groups,
        F.xxhash64(text).alias("_left"),
        F.explode(F.array(substitution_key, insertion_key, deletion_key)).alias(
            "_entry"
        ),
    )
    index_df = _explode_positions(right, right_col).select(
        *groups,
        F.xxhash64(right_col).alias("_right"),
        F.xxhash64(position, _delete_char_at(F.col(right_col), position)).alias(
            "_entry"
        ),
    )
    probe_df = (
        broadcast_if_small(probe_df, _MAX_BROADCAST_LOOKUPS)
        if fits_broadcast(left)
        else probe_df.hint("merge")
    )
    candidate_pairs = (
        index_df.join(probe_df, ["_entry", *groups])
        .select(*groups, "_left", "_right")
        .distinct()
    )
    return (
        candidate_pairs.join(
            left.withColumn("_left", F.xxhash64(left_col)), ["_left", *groups]
        )
        .join(right.withColumn("_right", F.xxhash64(right_col)), ["_right", *groups])
        .withColumn("distance", F.levenshtein(left_col, right_col, 1))
        .filter(F.col("distance") >= 0)
        .drop("_left", "_right")
    )


def _explode_positions(df: DataFrame, text_col: str) -> DataFrame:
    return df.withColumn(
        "_position", F.explode(F.sequence(F.lit(0), F.length(text_col)))
    )


def _delete_char_at(text: Column, position: Column) -> Column:
    return F.concat(F.left(text, position - 1), F.substr(text, position + 1))
