"""Jaccard similarity self-join that finds near-duplicate sets without comparing all pairs."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.joins import join_endpoints, lookup, skew_safe_join
from linkloom.storage.workspace import materialize

# Maximum items per signature. A higher value yields fewer false-positive candidates but many more signatures.
_ITEMS_PER_SIGNATURE = 4


def find_similar_sets(df: DataFrame, threshold: Fraction) -> DataFrame:
    """Find row pairs in ``df`` ``(id, items)`` whose non-empty sorted sets have Jaccard similarity >= ``threshold``.

    Returns ``id_a < id_b`` with the exact ``n_shared`` and ``similarity``. Identical sets are deduplicated before the
    search and always match. Distinct sets are compared only if they share a signature, which is guaranteed for every
    similar pair regardless of set size.
    """
    if not 0 < threshold < 1:
        raise ValueError(
            f"threshold must lie strictly between 0 and 1, not {threshold}"
        )
    hashed_sets = materialize(
        df.withColumn("set", F.unhex(F.md5(F.to_json("items"))))
    ).filter(F.size("items") > 0)
    sets = materialize(_tokenize_by_frequency(hashed_sets))

    exact_matches = sets.filter(F.col("copies") > 1).select(
        "set", "set", F.size("tokens"), F.size("tokens")
    )
    set_pairs = materialize(_find_similar_pairs(sets, threshold).union(exact_matches))
    pairs = join_endpoints(
        set_pairs,
        hashed_sets.select("set", "id"),
        "set",
        {"set_a": "a", "set_b": "b"},
        "inner",
    )
    return pairs.filter(
        (F.col("set_a") != F.col("set_b")) | (F.col("a.id") < F.col("b.id"))
    ).select(
        F.least("a.id", "b.id").alias("id_a"),
        F.greatest("a.id", "b.id").alias("id_b"),
        "n_shared",
        (F.col("n_shared") / F.col("n_union")).alias("similarity"),
    )


def _find_similar_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs of distinct sets that meet the similarity threshold."""
    larger = _generate_signatures(sets, threshold, as_larger=True).toDF(
        "signature", "set_a", "size_a", "sketch_a"
    )
    smaller = _generate_signatures(sets, threshold, as_larger=False).toDF(
        "signature", "set_b", "size_b", "sketch_b"
    )
    size_a, size_b = F.col("size_a"), F.col("size_b")

    def meets_threshold(n_shared: Column) -> Column:
        return (
            n_shared * threshold.denominator
            >= (size_a + size_b - n_shared) * threshold.numerator
        )

    # The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
    min_difference = F.greatest(
        size_a - size_b, F.bit_count(F.col("sketch_a").bitwiseXOR(F.col("sketch_b")))
    )
    is_ordered = (size_a > size_b) | (
        (size_a == size_b) & (F.col("set_a") > F.col("set_b"))
    )
    matches = skew_safe_join(larger, smaller, ["signature"]).filter(
        is_ordered & meets_threshold((size_a + size_b - min_difference) / 2)
    )
    candidates = matches.select("set_a", "set_b", "size_a", "size_b").distinct()
    with_tokens = join_endpoints(
        candidates,
        sets.select("set", "tokens"),
        "set",
        {"set_a": "a", "set_b": "b"},
        "inner",
    )
    n_shared = F.size(F.array_intersect("a.tokens", "b.tokens"))
    n_union = (size_a + size_b - n_shared).alias("n_union")
    return with_tokens.filter(meets_threshold(n_shared)).select(
        "set_a", "set_b", n_shared.alias("n_shared"), n_union
    )


def _tokenize_by_frequency(df: DataFrame) -> DataFrame:
    """Return each distinct ``set`` with its ``copies`` count and items hashed to 64-bit ``tokens``, rarest first."""
    distinct_sets = df.groupBy("set", "items").agg(F.count("*").alias("copies"))
    members = distinct_sets.select("set", "copies", F.explode("items").alias("item"))
    frequencies = (
        df.select(F.explode("items").alias("item"))
        .groupBy("item")
        .agg(F.count("*").alias("frequency"))
    )
    ranked = F.sort_array(
        F.collect_list(F.struct("frequency", F.xxhash64("item").alias("token")))
    )
    return (
        lookup(members, frequencies, ["item"])
        .groupBy("set", "copies")
        .agg(ranked["token"].alias("tokens"))
    )


def _generate_signatures(
    sets: DataFrame, threshold: Fraction, as_larger: bool
) -> DataFrame:
    """Generate ``(signature, set, size, sketch)`` rows, treating each set as the larger or smaller side of a pair.

    Items are hashed into buckets (counted by the ``colours`` column), whose number grows with the smaller set's size.
    By the pigeonhole principle, any ``(k - 1) * colours + 1`` shared items include ``k`` in the same bucket. A set with
    at most ``max_unmatched`` items missing from the other set has that many shared items in a prefix of its rarest
    tokens, so every combination of ``k`` prefix tokens from one bucket is a signature.
    """
    size = F.size("tokens")
    odds = threshold / (1 - threshold)
    k = min(math.ceil(odds), _ITEMS_PER_SIGNATURE)
    # The larger set of a similar pair can have about twice the fraction of unmatched items that the smaller one can.
    unmatched_ratio = 1 - threshold if as_larger else (1 - threshold) / (1 + threshold)
    max_unmatched = F.floor(
        size * unmatched_ratio.numerator / unmatched_ratio.denominator
    ).cast("int")
    min_match_size = (
        F.ceil(size * threshold.numerator / threshold.denominator)
        if as_larger
        else size
    )

    def bucket_exponent(smaller_size: Column) -> Column:
        return F.length(F.bin(F.floor(smaller_size / math.ceil(2 * odds)))) - 1

    def get_bucket_tokens(bucket: Column) -> Column:
        prefix = F.slice("tokens", 1, max_unmatched + (k - 1) * F.col("colours") + 1)
        return F.filter(prefix, lambda token: F.pmod(token, F.col("colours")) == bucket)

    sketch = F.expr(
        "aggregate(tokens, 0L, (bits, token) -> bits ^ shiftleft(1L, int(shiftrightunsigned(token, 58))))"
    )
    bucket_counts = F.transform(
        F.sequence(bucket_exponent(min_match_size), bucket_exponent(size)),
        lambda n: F.pow(2, n).cast("int"),
    )
    bucketed = sets.withColumns({"size": size, "sketch": sketch}).withColumn(
        "colours", F.explode(bucket_counts)
    )
    tokens_by_bucket = F.transform(
        F.sequence(F.lit(0), F.col("colours") - 1), get_bucket_tokens
    )
    set_cols = ["set", "size", "sketch"]
    signatures = bucketed.select(
        *set_cols,
        F.col("colours").alias("signature"),
        F.explode(tokens_by_bucket).alias("rest"),
    )
    for _ in range(k):
        exploded = signatures.select("*", F.posexplode("rest").alias("at", "token"))
        remaining = F.slice("rest", F.col("at") + 2, F.size("rest"))
        signatures = exploded.select(
            *set_cols,
            F.xxhash64("signature", "token").alias("signature"),
            remaining.alias("rest"),
        )
    return signatures.select("signature", *set_cols)
