"""Fixed-depth trees stored as nested structs, one per row. For JSON trees of arbitrary depth, see ``tree_walk``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.arrays import (
    array_length,
    get_nested_field,
    flatten_pluck,
    nested_length,
    coalesce_to_empty,
)


@dataclass(frozen=True)
class TreeLayout:
    """Field names for a tree node's ``children`` and ``label``. The label may be a dotted path."""

    children: str
    label: str

    def fanout(self, root: Column) -> tuple[Column, Column]:
        """Return the child counts of ``root`` and of its first child."""
        children = root[self.children]
        return array_length(children), array_length(F.get(children, 0)[self.children])

    def count_nodes(self, root: Column, levels: int) -> Column:
        """Count the nodes in the first ``levels`` levels. A null child counts as a node, but a null root does not."""

        def count_subtree(node: Column, remaining_levels: int) -> Column:
            if remaining_levels == 1:
                return F.lit(1)
            children = coalesce_to_empty(node[self.children])
            return F.aggregate(
                children,
                F.lit(1),
                lambda acc, child: acc + count_subtree(child, remaining_levels - 1),
            )

        return F.when(root.isNull(), 0).otherwise(count_subtree(root, levels))

    def cut(self, root: Column, levels: int) -> Column:
        """Truncate a tree to its first ``levels`` levels. Its schema must be nested deeper than that."""
        if levels == 1:
            return root.dropFields(self.children)
        children = F.transform(
            root[self.children], lambda child: self.cut(child, levels - 1)
        )
        return root.withField(self.children, children)

    def edges(self, root: Column, depth: int) -> Column:
        """Return an array of ``(src, dst)`` labels for all parent-child edges up to ``depth`` levels below ``root``."""
        children = coalesce_to_empty(root[self.children])
        direct_edges = F.transform(
            children,
            lambda child: F.struct(
                get_nested_field(root, self.label).alias("src"),
                get_nested_field(child, self.label).alias("dst"),
            ),
        )
        if depth == 1:
            return direct_edges
        return F.concat(
            direct_edges,
            F.flatten(
                F.transform(children, lambda child: self.edges(child, depth - 1))
            ),
        )

    def level_pairs(self, trees: DataFrame, root_col: str) -> DataFrame:
        """Pair the root with each child, and each child with every grandchild, including its siblings' children.

        Replaces ``root_col`` with ``level``, ``src``, ``dst`` and ``in_tree``, which flags actual parent-child edges.
        """
        other_cols = [name for name in trees.columns if name != root_col]
        children = F.col(root_col)[self.children]
        grandchild_arrays = children[self.children]
        per_child = trees.select(
            *other_cols,
            get_nested_field(F.col(root_col), self.label).alias("_root"),
            grandchild_arrays.alias("_broods"),
            flatten_pluck(grandchild_arrays, self.label).alias("_grandchildren"),
            get_nested_field(children, self.label).alias("_children"),
        ).select("*", F.posexplode("_children").alias("_at", "_child"))

        # Position 0 is the child itself; its own children come after those of its preceding siblings.
        per_child = per_child.withColumns(
            {
                "_first_own": nested_length(F.slice("_broods", 1, F.col("_at"))) + 1,
                "_n_own": array_length(F.get("_broods", F.col("_at"))),
            }
        )
        pairs = per_child.select(
            "*",
            F.posexplode(F.concat(F.array("_child"), "_grandchildren")).alias(
                "_to", "dst"
            ),
        )
        is_root_edge = F.col("_to") == 0
        is_direct_child = (F.col("_to") - F.col("_first_own")).between(
            0, F.col("_n_own") - 1
        )
        return pairs.select(
            *other_cols,
            F.when(is_root_edge, 1).otherwise(2).alias("level"),
            F.when(is_root_edge, F.col("_root"))
            .otherwise(F.col("_child"))
            .alias("src"),
            "dst",
            (is_root_edge | is_direct_child).alias("in_tree"),
        )
