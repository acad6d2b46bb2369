"""Evolution graph jobs that traverse chain documents to any depth and handle species shared between chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators.graphs import connected_components, shortest_paths
from linkloom.operators.joins import LookupTable, lookup
from linkloom.operators.tree_walk import walk_trees
from linkloom.plans import terms
from linkloom.plans.stat_gains import top_gains
from linkloom.sources.documents import is_ok, read_documents
from linkloom.sources.tables import read_table
from linkloom.storage.workspace import materialize


def _read_nodes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    responses = read_table(spark, data_dir, "chain_docs").filter(is_ok())
    return walk_trees(responses, "url", "body", "chain", terms.EVOLUTION, **options)


def _read_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ``src``, ``dst`` edge for every evolution step where both species names are non-null."""
    return (
        _read_nodes(spark, data_dir)
        .select("parent", "label")
        .toDF("src", "dst")
        .dropna()
    )


def tree_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every parent-child edge in the chain documents, with the child's path and depth."""
    children = _read_nodes(spark, data_dir, traces=["path"]).filter(F.col("depth") > 0)
    return children.select(
        "url",
        "path",
        "depth",
        F.col("parent").alias("src"),
        F.col("label").alias("dst"),
    )


def branching_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every node with more than one child, at any depth, with the number of leaves in its subtree."""
    nodes = _read_nodes(spark, data_dir, only="forks", traces=["path"])
    return nodes.select(
        "url", "path", F.col("label").alias("species"), "n_children", "n_leaves"
    )


def largest_stat_gains_exact(
    spark: SparkSession, data_dir: str, k: int = terms.DEFAULT_TOP_K
) -> DataFrame:
    """Return the largest single-stat gains over parent-child evolution edges between default forms, at any depth."""
    documents = read_documents(
        spark, data_dir, "entity", "name", "is_default", terms.BASE_STATS
    )
    forms = materialize(
        documents.filter("is_default").select(
            "name", terms.stat_vector().alias("vector")
        )
    )
    return top_gains(_read_steps(spark, data_dir).toDF("pre_evo", "evolve"), forms, k)


def evolution_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every root-to-leaf evolution path, with its gain in total stats."""
    paths = _read_nodes(
        spark, data_dir, only="leaves", traces=["path", "lineage"]
    ).select(
        "url",
        "path",
        F.col("depth").alias("n_steps"),
        F.array_join("lineage", ">", null_replacement="?").alias("lineage"),
        F.get("lineage", 0).alias("root"),
        F.col("label").alias("leaf"),
    )
    forms = read_documents(
        spark, data_dir, "entity", "name", "is_default", terms.BASE_STATS
    ).filter("is_default")
    totals = LookupTable(
        forms.groupBy("name").agg(F.max(terms.stat_total()).alias("total")).dropna(),
        ["name"],
    )
    for endpoint in ("root", "leaf"):
        paths = totals.attach(
            paths, rename={"name": endpoint, "total": f"{endpoint}_total"}
        )
    total_gain = F.col("leaf_total") - F.col("root_total")
    return paths.select(
        "url", "path", "n_steps", "lineage", total_gain.alias("total_gain")
    )


def species_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each species' descendants across all chains, with the shortest path length to each."""
    return shortest_paths(_read_steps(spark, data_dir)).toDF(
        "ancestor", "descendant", "n_steps"
    )


def evolution_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each species to a family: a connected component of chains linked by shared species.

    The graph's nodes are chains, and its edges come only from species that occur in more than one chain, so most
    chains are excluded from the connected components iteration.
    """
    occurrences = materialize(
        _read_nodes(spark, data_dir)
        .select("url", F.col("label").alias("species"))
        .dropna()
    )
    url_bounds = materialize(
        occurrences.groupBy("species").agg(
            F.min("url").alias("home"), F.max("url").alias("last")
        )
    )
    shared_species = url_bounds.filter(F.col("home") != F.col("last")).select(
        "species", "home"
    )
    edges = (
        lookup(occurrences, shared_species, ["species"], "inner")
        .select("url", "home")
        .toDF("src", "dst")
    )
    components = LookupTable(connected_components(edges), ["node"])

    assignments = components.attach(url_bounds, rename={"node": "home"})
    assignments = assignments.select(
        "species", F.coalesce("component", "home").alias("component")
    )
    families = assignments.groupBy("component").agg(
        F.min("species").alias("family"), F.count("*").alias("n_species")
    )
    chain_counts = components.rows.groupBy("component").agg(
        F.count("*").alias("n_chains")
    )
    families = families.join(chain_counts, "component", "left").fillna({"n_chains": 1})
    return lookup(assignments, families, ["component"]).drop("component")
