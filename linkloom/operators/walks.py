"""Stationary distribution of a random walk, computed by repeated squaring of its block transition matrix."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.joins import LookupTable, join_link_lookup
from linkloom.operators.ordering import with_global_position
from linkloom.storage.workspace import (
    materialize,
    materialize_iteration,
    materialize_with_metrics,
)

_BLOCK_SCHEMA = "row long, column long, cells array<double>"


def personalized_pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float,
    tolerance: float = 1e-12,
    block_size: int = 512,
) -> DataFrame:
    """Compute personalized PageRank, returning each ``node`` with its stationary probability ``mass``.

    ``nodes`` holds ``(node, prior)`` with priors that sum to 1, and ``edges`` holds ``(src, dst, share)``. The walk
    follows an edge with probability ``damping * share`` and otherwise restarts from the prior distribution, so a
    node's outgoing shares may sum to less than 1.

    A virtual source node injects the priors at every step, so its row of the n-th matrix power accumulates the visits
    over n steps, and eight squarings are equivalent to 256 iterations. Matrix powers become dense, so this suits dense
    graphs such as group-level graphs. Each task multiplies blocks of ``block_size`` by ``block_size`` entries.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie strictly between 0 and 1, not {damping}")
    node_index = LookupTable(
        with_global_position(nodes.select("node", "prior"), ["node"]),
        ["node"],
        n=F.count("*"),
    )
    size = min(block_size, node_index.totals["n"] + 1)
    indexed_edges = join_link_lookup(edges, ["src", "dst"], node_index)
    transitions = indexed_edges.select(
        "position_1", "position_2", damping * F.col("share")
    ).toDF("src", "dst", "value")
    source_edges = node_index.rows.select(
        F.lit(0), F.explode(F.array(F.lit(0), "position")), "prior"
    )

    matrix_power = materialize(_to_block_matrix(transitions.union(source_edges), size))
    for iteration in range(
        1, math.ceil(math.log2(math.log(tolerance, damping) + 1)) + 1
    ):
        matrix_power, _ = materialize_iteration(
            _square_block_matrix(matrix_power, size), iteration, n=F.count("*")
        )

    source_row = matrix_power.filter("row = 0").select(
        "column", F.posexplode(F.slice("cells", 1, size)).alias("offset", "visits")
    )
    visits = source_row.select(
        (F.col("column") * size + F.col("offset")).alias("position"), "visits"
    )
    node_visits, totals = materialize_with_metrics(
        node_index.rows.join(visits, "position"), visits=F.sum("visits")
    )
    return node_visits.select(
        "node", (F.col("visits") / F.lit(totals["visits"])).alias("mass")
    )


def _build_block(group: pa.Table, cells: np.ndarray) -> pa.Table:
    return group.select(["row", "column"])[:1].append_column(
        "cells", pa.array([cells.ravel()])
    )


def _to_block_matrix(entries: DataFrame, size: int) -> DataFrame:
    def to_dense_block(group: pa.Table) -> pa.Table:
        return _build_block(
            group, np.bincount(group["cell"], group["value"], size * size)
        )

    block_entries = entries.selectExpr(
        f"src DIV {size} AS row",
        f"dst DIV {size} AS column",
        f"src % {size} * {size} + dst % {size} AS cell",
        "value",
    )
    return block_entries.groupBy("row", "column").applyInArrow(
        to_dense_block, _BLOCK_SCHEMA
    )


def _square_block_matrix(blocks: DataFrame, size: int) -> DataFrame:
    def multiply_blocks(group: pa.Table) -> pa.Table:
        left, right = (
            group[side].combine_chunks().flatten().to_numpy()
            for side in ("left", "right")
        )
        return _build_block(
            group,
            sum(
                map(
                    np.matmul,
                    left.reshape(-1, size, size),
                    right.reshape(-1, size, size),
                )
            ),
        )

    pairs = blocks.toDF("row", "middle", "left").join(
        blocks.toDF("middle", "column", "right").hint("merge"), "middle"
    )
    return pairs.groupBy("row", "column").applyInArrow(multiply_blocks, _BLOCK_SCHEMA)
