"""Exact deduplication by a tree-merge of sorted digest runs, in built-in functions only.

Texts are read once and never shuffled. Their digests are dealt to lanes, and each lane holds them as sorted runs, one
per range of digests. At every level a lane takes over the runs of its next neighbours, as in a binomial tree, and
merges them. A run holds each text once, so even a text that makes up a third of the corpus adds one entry to a merge.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.binding import let
from linkloom.llm.corpus import WHITE_SPACE, deduplicate_by_id, filter_by_doc_ids
from linkloom.operators.joins import lookup
from linkloom.storage.workspace import materialize_with_count


def find_exact_duplicates(
    docs: DataFrame, lanes: int = 16, fan_in: int = 4, run_length: int = 128
) -> DataFrame:
    """Group the documents whose texts are equal once all white space is deleted.

    Returns per document ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. The document with the
    most code points in its original text stays, and the smallest id settles a tie. A null text is an empty one, ids
    follow ``corpus.identified``, other columns are ignored, and no documents give no rows.

    ``lanes`` partitions start the tree, ``fan_in`` runs meet in a merge, and a finished run has about ``run_length``
    entries. None of them changes the result.
    """
    if lanes < 1 or fan_in < 2:
        raise ValueError("a merge tree needs at least one lane and a fan-in of two")
    text = F.coalesce("text", F.lit(""))
    digests, n_docs = materialize_with_count(
        deduplicate_by_id(docs).select(
            "doc_id",
            _content_signature(text).alias("identity"),
            (-F.length(text)).alias("brevity"),
        )
    )
    runs = _build_sorted_runs(
        digests, lanes, n_ranges=max(1, math.ceil(n_docs / run_length))
    )
    while lanes > 1:
        received = runs.groupBy("range", F.floor(F.col("lane") / fan_in).alias("lane"))
        runs = received.agg(
            let(
                F.sort_array(F.flatten(F.collect_list("run"))), _collapse_duplicates
            ).alias("run")
        )
        lanes = math.ceil(lanes / fan_in)

    groups = runs.select(F.inline("run")).filter("group_size > 1")
    matched = lookup(
        digests,
        groups.select("identity", F.col("doc_id").alias("keep_id"), "group_size"),
        ["identity"],
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return matched.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        F.lower(F.hex("identity.digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that ``find_exact_copies`` keeps, with all their columns."""
    return filter_by_doc_ids(docs, find_exact_duplicates(docs).filter("kept"))


def _content_signature(text: Column) -> Column:
    """The SHA-256 of the text without white space, and two independent witnesses that a merge verifies it against."""
    bare = reduce(lambda rest, space: F.replace(rest, F.lit(space)), WHITE_SPACE, text)
    return let(
        bare,
        lambda bound: F.struct(
            F.unhex(F.sha2(bound, 256)).alias("digest"),
            F.octet_length(bound).alias("n_bytes"),
            F.xxhash64(bound).alias("checksum"),
        ),
    )


def _build_sorted_runs(digests: DataFrame, lanes: int, n_ranges: int) -> DataFrame:
    """Each lane's sorted ``run`` for each ``range``. Lanes follow from ids, so a retried task deals alike."""
    by_lane = digests.groupBy(
        "identity", F.pmod(F.xxhash64("doc_id"), F.lit(lanes)).alias("lane")
    )
    entries = by_lane.agg(
        F.min(F.struct("brevity", "doc_id")).alias("best"),
        F.count("*").alias("group_size"),
    )
    position = (
        F.conv(F.hex(F.substring("identity.digest", 1, 6)), 16, 10).cast("double")
        / 2**48
    )
    entry = F.struct("identity", "best.brevity", "best.doc_id", "group_size")
    by_range = entries.groupBy(F.floor(position * n_ranges).alias("range"), "lane")
    return by_range.agg(F.sort_array(F.collect_list(entry)).alias("run"))


def _collapse_duplicates(merged: Column) -> Column:
    """Fold neighbours whose digest and witnesses all agree into the first, which sorts as the one to keep."""
    size = F.size(merged)
    starts = F.filter(
        F.sequence(F.lit(0), size - 1),
        lambda i: ~merged[i]["identity"].eqNullSafe(F.get(merged, i - 1)["identity"]),
    )

    def folded(start: Column, end: Column) -> Column:
        equals = F.slice(merged, start + 1, F.coalesce(end, size) - start)
        total = F.aggregate(
            equals,
            F.lit(0).cast("long"),
            lambda so_far, entry: so_far + entry["group_size"],
        )
        return merged[start].withField("group_size", total)

    return let(starts, lambda bound: F.zip_with(bound, F.slice(bound, 2, size), folded))
