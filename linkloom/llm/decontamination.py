"""Detect benchmark contamination in training documents using one FM-index per shard.

The benchmark is split into blocks by byte size and broadcast, so the corpus is never shuffled. Each task indexes one
shard of words at a time, backward-searches all benchmark phrases, locates their occurrences and merges them into spans.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.binding import let, with_column_once
from linkloom.llm.batches import (
    broadcast_object,
    concat_text_bytes,
    lists_by_row,
    map_texts,
)
from linkloom.llm.corpus import lower_ascii
from linkloom.llm.fm_index import NO_SYMBOL, FmIndex
from linkloom.llm.spans import (
    SPANS_SCHEMA,
    remove_word_spans,
    merge_spans,
    merge_spans_column,
)
from linkloom.storage.workspace import materialize_with_metrics, store

# Every non-alphanumeric ASCII character is a word delimiter.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or bytes([code]).isalnum() else ord(" ") for code in range(256)
).lower()

# Reserved symbols precede the word ids: 0 is the end-of-text sentinel, and 2 marks out-of-vocabulary benchmark words.
_DOCUMENT_END, _ABSENT_WORD, _FIRST_WORD = 1, 2, 3

# Size estimates: the per-word overhead in a phrase block, and a typical lower bound on bytes per word of text.
_BLOCK_BYTES_PER_WORD = 8
_TEXT_BYTES_PER_WORD = 5


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_words: int = 300_000,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Add a ``contamination`` struct with ``n_words``, the contaminated word ``spans`` and the sorted ``item_ids``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Each n-gram of ``window`` words
    in a ``benchmark`` item (``item_id``, ``text``) is a search phrase; a shorter item is used as a single phrase.
    A word is contaminated if it falls within any occurrence of a phrase.

    Rows are processed independently, so null and duplicate document ids have no effect. A null text has no words.
    Duplicate item ids are reported once; items with a null id produce spans but are omitted from ``item_ids``. An
    existing ``contamination`` column is overwritten. An empty corpus yields no rows, and an empty benchmark no matches.
    ``shard_words`` limits the index size and ``block_bytes`` the broadcast size; neither affects the result. Each
    broadcast block requires one pass over the corpus.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    phrase_bytes = (
        F.octet_length(F.array_join("words", "")) + _BLOCK_BYTES_PER_WORD * window
    )
    phrases, metrics = materialize_with_metrics(
        _extract_benchmark_phrases(benchmark, window), bytes=F.sum(phrase_bytes)
    )
    n_blocks = math.ceil((metrics["bytes"] or 1) / block_bytes)
    block_id_col = F.pmod(F.xxhash64("item_id", "words"), F.lit(n_blocks))
    result_schema = (
        f"struct<n_words: long, spans: {SPANS_SCHEMA}, item_ids: array<{id_type}>>"
    )

    def search_block(block_id: int) -> Column:
        block = broadcast_object(
            docs.sparkSession,
            _PhraseBlock.of(phrases.filter(block_id_col == block_id).toArrow(), window),
        )
        slice_bytes = _TEXT_BYTES_PER_WORD * shard_words
        return map_texts(
            F.col("text"),
            lambda texts: _search_phrases(texts, block.value, shard_words),
            result_schema,
            slice_bytes,
        )

    marked = with_column_once(docs, "contamination", search_block(0))
    for block_id in range(1, n_blocks):
        marked = with_column_once(
            store(marked),
            "contamination",
            _merge_contamination(F.col("contamination"), search_block(block_id)),
        )
    return marked


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows in which ``mark_contamination`` finds a match, preserving all columns."""
    return (
        _pack_and_mark_rows(docs, benchmark, options)
        .filter(F.size("contamination.spans") == 0)
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Remove the spans found by ``mark_contamination`` from ``text``, keeping all rows."""
    cleaned_text = remove_word_spans(
        F.col("text"), F.col("contamination.spans"), _SEPARATORS
    )
    cleaned_row = F.col("row").withField("text", cleaned_text)
    return (
        _pack_and_mark_rows(docs, benchmark, options)
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )


def _pack_and_mark_rows(
    docs: DataFrame, benchmark: DataFrame, options: dict
) -> DataFrame:
    return mark_contamination(
        docs.select("text", F.struct("*").alias("row")), benchmark, **options
    )


def _merge_contamination(previous: Column, current: Column) -> Column:
    def merge_pair(pair: Column) -> Column:
        item_ids = F.sort_array(F.array_distinct(F.flatten(pair["item_ids"])))
        return (
            pair[0]
            .withField("spans", merge_spans_column(F.flatten(pair["spans"])))
            .withField("item_ids", item_ids)
        )

    return let(F.array(previous, current), merge_pair)


def _extract_benchmark_phrases(benchmark: DataFrame, window: int) -> DataFrame:
    words = F.regexp_extract_all(
        lower_ascii(F.col("text")), F.lit(f"[^{_SEPARATORS}]+"), 0
    )
    items = benchmark.select("item_id", words.alias("words")).filter(
        F.size("words") > 0
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    ngrams = F.transform(starts, lambda start: F.slice("words", start, window))
    return items.select("item_id", F.explode(ngrams).alias("words")).distinct()


@dataclass(frozen=True)
class _PhraseBlock:
    """Distinct benchmark ``phrases``, encoded as rows of ``vocabulary`` indices, and the ``items`` containing each."""

    vocabulary: pa.Array
    phrases: np.ndarray
    items: pa.ListArray

    @classmethod
    def of(cls, table: pa.Table, window: int) -> _PhraseBlock:
        words = table["words"].combine_chunks()
        encoded = words.flatten().cast(pa.large_binary()).dictionary_encode()
        lengths = words.value_lengths().to_numpy()
        padded = np.full((len(words), window), NO_SYMBOL, np.int32)
        padded[np.arange(window) >= window - lengths[:, None]] = encoded.indices
        phrases, phrase_ids = np.unique(padded, axis=0, return_inverse=True)
        order = np.argsort(phrase_ids)
        items = lists_by_row(
            phrase_ids[order],
            table["item_id"].combine_chunks().take(order),
            len(phrases),
        )
        return cls(encoded.dictionary, phrases, items)

    def in_symbols_of(self, vocabulary: pa.Array) -> np.ndarray:
        """Re-encode the phrases using a shard's ``vocabulary``."""
        indices = pc.index_in(vocabulary, self.vocabulary)
        symbols = np.append(np.full(len(self.vocabulary), _ABSENT_WORD), NO_SYMBOL)
        symbols[indices.drop_null().to_numpy()] = (
            np.flatnonzero(indices.is_valid()) + _FIRST_WORD
        )
        return symbols[self.phrases]


def _encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize ``texts`` and return the symbols (with an end marker per text), the text offsets and the vocabulary."""
    data, offsets = concat_text_bytes(texts)
    normalized = np.frombuffer(
        np.insert(data, offsets, ord(" ")).tobytes().translate(_NORMALIZATION_TABLE),
        np.uint8,
    )
    in_word = normalized != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    word_offsets = np.r_[0, np.cumsum(boundaries[1::2] - boundaries[::2])]
    buffers = [
        None,
        pa.py_buffer(word_offsets),
        pa.py_buffer(normalized.compress(in_word)),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(word_offsets) - 1, buffers
    ).dictionary_encode()
    first_word_indices = np.searchsorted(
        boundaries[::2], offsets + np.arange(len(offsets))
    )
    symbols = np.insert(
        words.indices.to_numpy() + _FIRST_WORD, first_word_indices[1:], _DOCUMENT_END
    )
    return symbols, first_word_indices + np.arange(len(offsets)), words.dictionary


def _search_phrases(
    texts: pa.Array, block: _PhraseBlock, shard_words: int
) -> pa.StructArray:
    """Return each text's word count, matched spans and item ids. Shards overlap so boundary matches are not missed."""
    symbols, doc_offsets, vocabulary = _encode_texts(texts)
    phrases = block.in_symbols_of(vocabulary)
    starts, ends, items = [], [], []
    for shard_start in range(0, len(symbols), shard_words):
        shard = symbols[shard_start : shard_start + shard_words + phrases.shape[1] - 1]
        phrase_ids, positions = FmIndex(shard, len(vocabulary) + _FIRST_WORD).find(
            phrases
        )
        starts.append(shard_start + positions)
        ends.append(
            shard_start + positions + (phrases != NO_SYMBOL).sum(axis=1)[phrase_ids]
        )
        hits = np.unique(
            [np.searchsorted(doc_offsets, starts[-1], side="right") - 1, phrase_ids],
            axis=1,
        )
        hit_items = block.items.take(hits[1])
        items.append(
            pa.table(
                {
                    "row": hits[0][hit_items.value_parent_indices()],
                    "item": hit_items.flatten(),
                }
            )
        )

    start, end = merge_spans(np.concatenate(starts), np.concatenate(ends))
    rows = np.searchsorted(doc_offsets, start, side="right") - 1
    spans = pa.StructArray.from_arrays(
        [start - doc_offsets[rows], end - doc_offsets[rows]], ["start", "end"]
    )
    distinct_items = (
        pa.concat_tables(items)
        .drop_null()
        .group_by(["row", "item"], use_threads=False)
        .aggregate([])
    )
    distinct_items = distinct_items.sort_by(
        [("row", "ascending"), ("item", "ascending")]
    )
    item_ids = lists_by_row(
        distinct_items["row"].to_numpy(),
        distinct_items["item"].combine_chunks(),
        len(texts),
    )
    fields = [np.diff(doc_offsets) - 1, lists_by_row(rows, spans, len(texts)), item_ids]
    return pa.StructArray.from_arrays(fields, ["n_words", "spans", "item_ids"])
