"""Fuzzy string matching by edit distance, without an all-pairs comparison.

If a word is split into `k + 1` segments, `k` edits leave at least one intact and near its original
position. Strings are therefore joined on segments, and only pairs that share one are compared (Li,
Deng, Wang and Feng, "Pass-Join", VLDB 2011). No match within `k` edits is missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    levenshtein,
    lit,
    lower,
    sequence,
    struct,
    substr,
)

from skytally.operators.lookup import broadcast_if_small


def find_closest_matches(
    texts: DataFrame, vocabulary: DataFrame, max_edits: int
) -> DataFrame:
    """Return the closest `word` in `vocabulary` and its `edit_distance` for each `text`.

    Matching is case-insensitive, and ties go to the lexicographically smallest word. Texts with no
    match within `max_edits` are omitted.
    """
    num_segments = max_edits + 1
    segment = col("segment")
    shift = col("shift")
    length = col("length")
    segment_indices = explode(sequence(lit(0), lit(max_edits)))
    text, word = lower("text"), lower("word")

    indexed = vocabulary.select("word", F.length(word).alias("length"))
    indexed = indexed.withColumn("segment", segment_indices)
    indexed = indexed.withColumn(
        "piece", _segment_substring(word, num_segments, lit(0))
    )

    text_length = F.length(text)
    min_length = greatest(text_length - max_edits, lit(0))
    max_length = text_length + max_edits
    probes = (
        texts.select("text", explode(sequence(min_length, max_length)).alias("length"))
        .withColumn("segment", segment_indices)
        # Some intact segment i has at most i edits before it and at most max_edits - i after it.
        .withColumn("shift", explode(sequence(-segment, segment)))
        .filter(F.abs(text_length - length - shift) <= max_edits - segment)
        .withColumn("piece", _segment_substring(text, num_segments, shift))
    )

    candidates = probes.join(
        broadcast_if_small(indexed), ["length", "segment", "piece"]
    )
    matches = candidates.withColumn("edit_distance", levenshtein(text, word, max_edits))
    matches = matches.filter(col("edit_distance") >= 0)
    best_matches = matches.groupBy("text").agg(
        F.min(struct("edit_distance", "word")).alias("nearest")
    )
    return best_matches.select("text", "nearest.word", "nearest.edit_distance")


def _segment_substring(text: Column, num_segments: int, shift: Column) -> Column:
    """Slice `text` at the bounds given by the row's `length` and `segment`, offset by `shift`."""
    start = (col("length") * col("segment") / num_segments).cast("int")
    end = (col("length") * (col("segment") + 1) / num_segments).cast("int")
    return substr(text, start + shift + 1, end - start)
