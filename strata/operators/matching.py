"""Nearest known keys for mistyped ones, by edit distance, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shortened(text: Column) -> Column:
    """All strings that ``text`` becomes without one of its characters."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1))),
                       lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))))


def _remains(text: Column, edits: int) -> Column:
    """``text`` without any choice of up to ``edits`` characters."""
    found = step = F.array(text)
    for _ in range(edits):
        step = F.array_distinct(F.flatten(F.transform(step, _shortened)))
        found = F.array_union(found, step)
    return found


def nearest_keys(unknown: DataFrame, known: DataFrame, max_distance: int = 2) -> DataFrame:
    """key, suggestion and distance: for each key of ``unknown``, the keys of ``known`` with the
    fewest characters to insert, delete or replace, if those are at most ``max_distance``.

    Both have one text column. All equally near keys appear; a key without a near one has a row
    with NULLs. Two strings so near have a string in common that is left of each after taking
    out at most as many characters, so only those that share one meet, and their distance is
    then measured. A key of n characters has about n ** max_distance / max_distance! of them.
    """
    u, k = unknown.toDF("key").dropna().distinct(), known.toDF("suggestion").dropna().distinct()
    left = u.select("key", F.explode(_remains(F.col("key"), max_distance)).alias("left_over"))
    right = k.select("suggestion", F.explode(_remains(F.col("suggestion"), max_distance)).alias("left_over"))
    near = left.join(right, "left_over").select("key", "suggestion").distinct().withColumn(
        "distance", F.levenshtein("key", "suggestion", max_distance)).filter("distance >= 0")
    best = near.groupBy("key").agg(F.min("distance").alias("distance"))
    return u.join(near.join(best, ["key", "distance"]), "key", "left").select("key", "suggestion", "distance")
