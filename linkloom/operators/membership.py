"""Prefilter a large table by a set of keys at scan time, before any expensive processing."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom import tuning
from linkloom.operators.joins import LookupTable

# Each key sets four bits in one 64-bit Bloom filter word. Four keys per word gives about 0.5% false positives.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4


def prefilter_by_keys(df: DataFrame, distinct_keys: DataFrame, key: str) -> DataFrame:
    """Keep all rows whose ``key`` is in ``distinct_keys``, with a false positive rate below 1%.

    If the keys are too large to broadcast, a Bloom filter is applied to the scan, which still avoids a shuffle. The
    rows that pass are shuffled for an exact semi-join only if the filter had to be capped at its size limit.
    """
    key_lookup = LookupTable(distinct_keys.select(key), [key], n=F.count("*"))
    if key_lookup.fits_broadcast:
        return key_lookup.attach(df, "inner")
    required_words = max(math.ceil(key_lookup.totals["n"] / _KEYS_PER_WORD), 1)
    n_words = min(required_words, max(tuning.matrix_limit(df.sparkSession) // 8, 1))
    candidates = df.filter(_passes_bloom_filter(key_lookup.rows, key, n_words))
    return (
        candidates
        if n_words == required_words
        else candidates.join(key_lookup.rows, key, "left_semi")
    )


def _passes_bloom_filter(keys: DataFrame, key: str, n_words: int) -> Column:
    word_idx = F.pmod(F.xxhash64(key), F.lit(n_words)).cast("int")
    one = F.lit(1).cast("long")
    bits = (
        F.call_function("shiftleft", one, F.hash(key, F.lit(seed)))
        for seed in range(_BITS_PER_KEY)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    nonzero_words = (
        keys.groupBy(word_idx.alias("word")).agg(F.bit_or(mask).alias("bits")).toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    bitmap = keys.sparkSession.createDataFrame(pa.table({"words": [words]})).scalar()
    return F.get(bitmap, word_idx).bitwiseAND(mask) == mask
