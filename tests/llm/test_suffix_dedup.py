"""Tests for suffix arrays and exact substring deduplication, checked against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import queries, suffix_dedup
from linkloom.llm.suffix_dedup import remove_repeated_bytes
from linkloom.llm.suffixes import permuted_lcp_array, suffix_array
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_corpus,
    make_edge_case_corpus,
    make_text,
    read_sample_texts,
)

repetitive_bytes = st.lists(
    st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"\0" * 20, b"abc" * 9]), max_size=40
)


@settings(deadline=None, max_examples=300)
@given(st.one_of(st.binary(max_size=80), repetitive_bytes.map(b"".join)))
def test_suffix_and_lcp_arrays_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    suffixes = [text[start:] for start in order]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert permuted_lcp_array(data, order)[order].tolist() == expected


def test_suffix_array_handles_text_too_long_for_packed_keys():
    symbols = np.random.default_rng(0).integers(0, 2**20, 2**21 + 1000)
    symbols[-50:] = symbols[np.argsort(symbols)[-1]]
    order = suffix_array(symbols)
    rank = np.r_[np.argsort(order), -1]
    assert (np.diff(symbols[order] * 2**22 + rank[order + 1]) > 0).all()


def brute_force_duplicate_spans(texts: dict, length: int) -> dict:
    seen, expected = set(), {}
    for doc_id, text in texts.items():
        data = (text or "").encode()
        removed = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [run.span() for run in re.finditer(b"\1+", removed)]
        expected[doc_id] = (
            len(data),
            spans,
            bytes(byte for byte, is_removed in zip(data, removed) if not is_removed),
        )
    return expected


def outcome(df) -> dict:
    return {
        key: (row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for key, row in index_by_id(df).items()
    }


@pytest.mark.parametrize(
    ("length", "alphabet"), [(1, "abcdefgé"), (7, "ab\0"), (12, "aé")]
)
def test_matches_brute_force_with_small_shards_and_split_buckets(
    cramped_spark, length, alphabet
):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices(alphabet, k=rng.choice([0, length, 40, 300])))
        for _ in range(40)
    ]
    deduped_df = remove_repeated_bytes(
        make_corpus(cramped_spark, texts), length, shard_bytes=120, bucket_windows=60
    )
    assert outcome(deduped_df) == brute_force_duplicate_spans(
        dict(enumerate(texts)), length
    )


def test_duplicates_require_100_bytes_and_do_not_span_document_boundaries(spark):
    passage = make_text("passage", 40)[:100]
    texts = [
        passage[:50],
        passage[50:],
        f"<{passage}>",
        f"[{passage[:99]}]",
        f"({passage})",
        passage * 2,
    ]
    spans = {
        doc_id: result[1]
        for doc_id, result in outcome(
            remove_repeated_bytes(make_corpus(spark, texts))
        ).items()
    }
    assert spans == {0: [], 1: [], 2: [], 3: [], 4: [(1, 101)], 5: [(0, 200)]}


def test_boilerplate_in_every_shard_does_not_cause_bucket_skew(spark, monkeypatch):
    original_merge = suffix_dedup._merge_bucket

    def bounded_merge(bucket, *args):
        if len(bucket) > 200:
            raise MemoryError(f"{len(bucket)} pieces in one bucket")
        return original_merge(bucket, *args)

    monkeypatch.setattr(suffix_dedup, "_merge_bucket", bounded_merge)
    texts = [
        f"{make_text(n, 4)} all rights are reserved {make_text(-n, 4)}"
        for n in range(500)
    ]
    deduped_df = remove_repeated_bytes(
        make_corpus(spark, texts), length=20, shard_bytes=100, bucket_windows=30
    )
    assert outcome(deduped_df) == brute_force_duplicate_spans(
        dict(enumerate(texts)), 20
    )


def test_handles_edge_cases_and_empty_input(spark):
    assert outcome(
        remove_repeated_bytes(make_edge_case_corpus(spark))
    ) == brute_force_duplicate_spans(EDGE_CASE_TEXTS, 100)
    assert remove_repeated_bytes(make_corpus(spark, [])).collect() == []


def test_repeated_bytes_query_matches_brute_force(spark, sample_dir):
    expected = {
        doc_id: (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, spans, kept_bytes) in brute_force_duplicate_spans(
            read_sample_texts(sample_dir), 100
        ).items()
    }
    assert index_by_id(queries.repeated_bytes(spark, sample_dir)) == expected
