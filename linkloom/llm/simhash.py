"""Near-duplicate detection with SimHash (Charikar, 2002). Texts are scanned once; only fingerprints are shuffled."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.batches import iter_text_bytes, map_texts
from linkloom.llm.corpus import deduplicate_by_id, filter_by_doc_ids
from linkloom.llm.vantage_trees import find_pairs_within_radius
from linkloom.operators.graphs import connected_components
from linkloom.operators.joins import lookup
from linkloom.storage.workspace import materialize

# Matches the seed of Spark's xxhash64, so fingerprints can be reproduced in SQL.
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_BYTES_PER_SLICE = 1 << 22


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit fingerprint: a bit is set if it is set in over half of its XXH64 shingle hashes.

    Words are split on whitespace, with A-Z lowercased. Repeated shingles count each time. A text with too few words
    forms a single shingle, and a null text or one without words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text, shingle_words)
                for text in iter_text_bytes(texts)
            ],
            pa.int64(),
        )

    return map_texts(text, fingerprint_batch, "long", _BYTES_PER_SLICE)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, **tree_options
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns each document's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest ID in its component. Each
    distinct fingerprint is searched only once. Texts without words all share fingerprint 0. IDs follow
    ``corpus.deduplicate_by_id``, other columns are ignored, and empty input returns no rows. ``tree_options`` are
    passed to ``find_pairs_within_radius``.
    """
    hashed_df = materialize(
        deduplicate_by_id(docs).select(
            "doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    components = connected_components(
        find_pairs_within_radius(hashed_df, max_distance, spanning=True, **tree_options)
    )
    joined_df = lookup(
        hashed_df, components.toDF("fingerprint", "component"), ["fingerprint"]
    )
    clustered_df = materialize(
        joined_df.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    stats_df = clustered_df.groupBy("component").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("size")
    )
    labelled_df = lookup(
        clustered_df, stats_df.filter("size > 1").drop("size"), ["component"]
    )
    return labelled_df.select(
        "doc_id", "fingerprint", F.coalesce("first_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest ID in each ``find_near_duplicates`` component, preserving all columns."""
    return filter_by_doc_ids(
        docs, find_near_duplicates(docs, **options).filter("doc_id = component_id")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )
