"""Flatten JSON trees of arbitrary depth into one row per node.

Spark has no recursive type, so it only validates and tokenizes each document. The nesting is then reconstructed for a
batch of documents at once using cumulative sums and sorts, with no recursion or depth-specific handling.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linkloom.functions.json_text import is_json_object, json_tokens
from linkloom.operators.trees import TreeLayout

_NODE_COLUMNS = (
    "tree string, depth int, label string, parent string, n_children int, n_leaves long"
)
_TRACE_TYPES = {"path": "string", "lineage": "array<string>"}

_DOCUMENTS_PER_BATCH = 1024
_ANCESTORS_PER_BATCH = 1 << 20

# Sentinel index for a missing token. Per-token arrays reserve an extra trailing slot for it.
_ABSENT = -1


def walk_trees(
    documents: DataFrame,
    id_col: str,
    json_col: str,
    root_key: str,
    layout: TreeLayout,
    only: Literal["forks", "leaves"] | None = None,
    traces: Sequence[Literal["path", "lineage"]] = (),
) -> DataFrame:
    """Return one row per node of the tree under ``root_key`` in each valid JSON object.

    The output has ``id_col``, ``depth``, ``label``, ``parent`` (the parent's label), ``n_children`` and ``n_leaves``
    (the leaf count at or below the node). ``only`` filters to nodes with multiple children, or to leaves.
    ``traces`` adds columns whose size grows with depth: ``path``, the dot-separated child positions, and
    ``lineage``, the labels from the root to the node.
    """

    def flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DOCUMENTS_PER_BATCH):
                ids, tokens = batch.slice(start, _DOCUMENTS_PER_BATCH).columns
                yield from _Forest(
                    ids, _TokenizedDocuments(tokens), root_key, layout
                ).rows(only, traces)

    tokenized = documents.filter(is_json_object(json_col)).select(
        id_col, json_tokens(json_col).alias("tokens")
    )
    schema = ", ".join(
        [_NODE_COLUMNS, *(f"{name} {_TRACE_TYPES[name]}" for name in traces)]
    )
    return tokenized.mapInArrow(flatten_batches, schema).withColumnRenamed(
        "tree", id_col
    )


def _last_at_level(
    levels: np.ndarray,
    candidates: np.ndarray,
    target_levels: np.ndarray,
    positions: np.ndarray,
) -> np.ndarray:
    """Find each position's enclosing element: the last candidate on the target level at or before that position."""
    size = len(levels)
    sort_keys = np.sort(levels[candidates] * size + candidates)
    return (
        sort_keys[
            np.searchsorted(sort_keys, target_levels * size + positions, side="right")
            - 1
        ]
        % size
    )


class _TokenizedDocuments:
    """Tokens of valid JSON objects, with each value's nesting ``level``, ``container`` and ``end`` token index."""

    def __init__(self, lists: pa.ListArray):
        self.tokens = lists.flatten()
        self.starts = lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()
        self.is_object, self.is_list = self._equal_to("{"), self._equal_to("[")
        is_open = self.is_object | self.is_list
        is_close = self._equal_to("}") | self._equal_to("]")
        is_key = np.append(pc.ends_with(self.tokens, ":"), False)
        self.level = np.cumsum(is_open) - np.cumsum(is_close) - is_open

        open_indices = np.flatnonzero(is_open)
        close_indices = np.flatnonzero(is_close)
        value_indices = np.flatnonzero(
            ~(is_close | is_key | self._equal_to(",")) & (self.level > 0)
        )
        self.container = np.full(len(is_open), _ABSENT)
        self.end = np.arange(len(is_open))
        self.container[value_indices] = _last_at_level(
            self.level, open_indices, self.level[value_indices] - 1, value_indices
        )
        self.end[
            _last_at_level(
                self.level, open_indices, self.level[close_indices], close_indices
            )
        ] = close_indices

        self._keys = np.flatnonzero(is_key)
        self._spellings = self.tokens.take(self._keys).dictionary_encode()
        self._key_names = [
            json.loads(raw_key[:-1])
            for raw_key in self._spellings.dictionary.to_pylist()
        ]

    def _equal_to(self, token: str) -> np.ndarray:
        return np.append(pc.equal(self.tokens, token), False)

    def members(self, key: str) -> np.ndarray:
        """Map each object's opening token to the index of its value for ``key``. Duplicate keys use the last value."""
        is_match = np.array([name == key for name in self._key_names], bool)
        value_indices = self._keys[is_match[self._spellings.indices.to_numpy()]] + 1
        member_indices = np.full(len(self.level), _ABSENT)
        np.maximum.at(member_indices, self.container[value_indices], value_indices)
        return member_indices

    def as_text(self, value_indices: np.ndarray) -> pa.Array:
        """Decode values as text: unquote and unescape strings, preserve nulls, and return other values as JSON."""
        tokens = self.tokens.take(
            pa.array(value_indices, mask=value_indices == _ABSENT)
        )
        tokens = pc.if_else(pc.equal(tokens, "null"), None, tokens)
        needs_fallback = pc.or_(
            pc.invert(pc.starts_with(tokens, '"')), pc.match_substring(tokens, "\\")
        ).fill_null(False)
        raw_values = (
            "".join(self.tokens[i : self.end[i] + 1].to_pylist())
            for i in value_indices[np.asarray(needs_fallback)]
        )
        texts = [
            (json.loads(raw) if raw[0] == '"' else raw).encode(errors="replace")
            for raw in raw_values
        ]
        return pc.replace_with_mask(
            pc.ascii_trim(tokens, '"'), needs_fallback, pa.array(texts, tokens.type)
        )


class _Forest:
    """The tree nodes of a batch of documents in document order, each with its parent's index."""

    def __init__(
        self,
        ids: pa.Array,
        documents: _TokenizedDocuments,
        root_key: str,
        layout: TreeLayout,
    ):
        nodes = self._node_tokens(documents, root_key, layout.children)
        self.depth = documents.level[nodes] // 2
        parent_tokens = documents.container[documents.container[nodes]]
        self.parent = np.where(
            self.depth > 0, np.searchsorted(nodes, parent_tokens), _ABSENT
        )
        self.n_children = np.bincount(self.parent + 1, minlength=len(nodes) + 1)[1:]
        leaves_before = np.r_[0, np.cumsum(self.n_children == 0)]
        self.n_leaves = (
            leaves_before[np.searchsorted(nodes, documents.end[nodes], side="right")]
            - leaves_before[:-1]
        )
        self.tree = ids.take(np.searchsorted(documents.starts, nodes, side="right") - 1)
        label_tokens = nodes
        for key in layout.label.split("."):
            label_tokens = documents.members(key)[label_tokens]
        self.label = documents.as_text(label_tokens)

    @staticmethod
    def _node_tokens(
        documents: _TokenizedDocuments, root_key: str, children_key: str
    ) -> np.ndarray:
        """Return the token indices of roots and child list elements, excluding any nested in non-tree values."""
        roots = documents.members(root_key)[documents.starts]
        child_lists = documents.members(children_key)
        is_child_list, is_node = np.zeros((2, len(child_lists)), bool)
        is_child_list[child_lists[documents.level > 0]] = True
        is_child_list &= documents.is_list
        is_node[roots[documents.is_object[roots]]] = True
        is_node |= is_child_list[documents.container]
        is_non_tree = (documents.container != _ABSENT) & ~is_child_list & ~is_node
        non_tree_end = np.maximum.accumulate(
            np.where(is_non_tree, documents.end, _ABSENT)
        )
        return np.flatnonzero(is_node & (non_tree_end < np.arange(len(is_node))))

    def rows(self, only: str | None, traces: Sequence[str]) -> Iterator[pa.RecordBatch]:
        is_selected = {
            None: self.n_children >= 0,
            "forks": self.n_children > 1,
            "leaves": self.n_children == 0,
        }[only]
        trace_builders = {"path": self._paths, "lineage": self._lineages}
        selected = np.flatnonzero(is_selected)
        batch_ids = (
            np.cumsum(self.depth[selected] * bool(traces) + 1) // _ANCESTORS_PER_BATCH
        )
        for nodes in filter(
            len, np.split(selected, np.flatnonzero(np.diff(batch_ids)) + 1)
        ):
            columns = {
                "tree": self.tree.take(nodes),
                "depth": self.depth[nodes].astype(np.int32),
                "label": self.label.take(nodes),
                "parent": self.label.take(
                    pa.array(self.parent[nodes], mask=self.depth[nodes] == 0)
                ),
                "n_children": self.n_children[nodes].astype(np.int32),
                "n_leaves": self.n_leaves[nodes],
            }
            yield pa.record_batch(
                columns | {name: trace_builders[name](nodes) for name in traces}
            )

    def _paths(self, nodes: np.ndarray) -> pa.Array:
        siblings = np.argsort(self.parent, kind="stable")
        positions = np.empty(len(siblings), np.int32)
        positions[siblings] = np.arange(len(siblings)) - np.searchsorted(
            self.parent[siblings], self.parent[siblings]
        )
        return pc.binary_join(
            self._along_the_way(
                pa.array(positions).cast(pa.string()), nodes, first_depth=1
            ),
            ".",
        )

    def _lineages(self, nodes: np.ndarray) -> pa.Array:
        return self._along_the_way(self.label, nodes, first_depth=0)

    def _along_the_way(
        self, values: pa.Array, nodes: np.ndarray, first_depth: int
    ) -> pa.ListArray:
        """Collect ``values`` along each node's ancestor path, from ``first_depth`` down to and including the node."""
        lengths = self.depth[nodes] + 1 - first_depth
        offsets = np.r_[0, np.cumsum(lengths)]
        depths = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - first_depth, lengths)
        ancestors = _last_at_level(
            self.depth, np.arange(len(self.depth)), depths, np.repeat(nodes, lengths)
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), values.take(ancestors)
        )
