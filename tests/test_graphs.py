"""Tests for arbitrary-depth tree traversal and for graph algorithms against brute-force references."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from linkloom.operators.graphs import connected_components, shortest_paths
from linkloom.operators.walks import personalized_pagerank
from linkloom.plans import advantage, lineages
from tests.support.building import write_catalog
from tests.support.compare import run_sql_with_shared_definitions, tuples


def reference_distances(edges) -> list[tuple]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        if None not in (src, dst):
            adjacency[src].add(dst)
    distances = []
    for start in list(adjacency):
        visited, frontier, distance = {start}, {start}, 0
        while frontier:
            frontier, distance = (
                set().union(*(adjacency[node] for node in frontier)) - visited,
                distance + 1,
            )
            visited |= frontier
            distances += [(start, node, distance) for node in frontier]
    return sorted(distances)


def random_edges(seed: int, n_nodes: int, n_edges: int) -> list[tuple]:
    rng = random.Random(seed)
    return [(rng.randrange(n_nodes), rng.randrange(n_nodes)) for _ in range(n_edges)]


GRAPHS = {
    "long path": [(n, n + 1) for n in range(130)],
    "ring through a hub": [(0, n) for n in range(1, 30)]
    + [(n, 0) for n in range(1, 30)]
    + [(29, 30), (30, 31)],
    "sparse with odd edges": random_edges(1, 60, 55)
    + [(7, 7), (None, 3), (3, None), (1, 2), (1, 2)],
}


@pytest.mark.parametrize("shape", GRAPHS)
def test_shortest_paths(spark, shape):
    assert tuples(
        shortest_paths(spark.createDataFrame(GRAPHS[shape], "src int, dst int"))
    ) == reference_distances(GRAPHS[shape])


@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components(spark, shape):
    edges = GRAPHS[shape]
    labels = dict(
        tuples(connected_components(spark.createDataFrame(edges, "src int, dst int")))
    )
    connected_pairs = {
        (a, b)
        for a, b, _ in reference_distances(edges + [edge[::-1] for edge in edges])
    }
    assert {
        (a, b) for a in labels for b in labels if a != b and labels[a] == labels[b]
    } == connected_pairs


def test_long_path_forms_single_component(spark):
    labels_df = connected_components(
        spark.range(200_000).selectExpr("id AS src", "id + 1 AS dst")
    )
    assert tuples(labels_df.groupBy("component").count().select("count")) == [
        (200_001,)
    ]


def test_deeply_nested_tree_is_fully_traversed(spark, tmp_path):
    depth = 10_000
    nested_prefix = "".join(
        f'{{"species":{{"name":"s{n}"}},"evolves_to":[' for n in range(depth)
    )
    body = '{"chain":' + nested_prefix + "]}" * depth + "}"
    # The body of unclosed brackets is synthetic malformed input.
    responses = [
        {"url": "deep", "status": 200, "body": body},
        {"url": "junk", "status": 200, "body": "[" * 100_000},
    ]
    edges_df = lineages.tree_edges(spark, write_catalog(tmp_path, chain_docs=responses))
    assert tuples(edges_df.select("depth", "src", "dst")) == [
        (n, f"s{n - 1}", f"s{n}") for n in range(1, depth)
    ]


@pytest.mark.parametrize("padding", ["", " " * 5000], ids=len)
def test_traversal_visits_only_tree_nodes_regardless_of_json_formatting(
    spark, tmp_path, padding
):
    decoy = '{"species": {"name": "decoy"}, "evolves_to": [{}]}'
    children = [
        r'{"evolves_to": [null, {"species": {"name": "a\"]\u00e9"}}], "species": {"name": 1.50}}',
        f"[{decoy}]",
        f'{{"species": {{"name": {{"x": [1, 2]}}}}, "details": [{decoy}], "evolves_to": {decoy}}}',
    ]
    root = rf'{{"evolves_to": [{decoy}], "species": {{"name": ""}}, "\u0065volves_to" : [{", ".join(children)}]}}'
    body = f'{{"id": {"9" * 1100}, "evolves_to": [{decoy}],{padding} "chain": {root}}}'
    data_dir = write_catalog(
        tmp_path, chain_docs=[{"url": "odd", "status": 200, "body": body}]
    )
    assert tuples(
        lineages.tree_edges(spark, data_dir).select("path", "src", "dst")
    ) == [
        ("0", "", "1.50"),
        ("0.0", "1.50", None),
        ("0.1", "1.50", 'a"]é'),
        ("1", "", None),
        ("2", "", '{"x":[1,2]}'),
    ]
    assert tuples(lineages.branching_nodes(spark, data_dir).drop("url")) == [
        ("", "", 3, 4),
        ("0", "1.50", 2, 2),
    ]


def test_multi_block_pagerank_matches_closed_form_solution(spark):
    rng = np.random.default_rng(0)
    priors = rng.dirichlet(np.ones(7))
    weights = rng.dirichlet(np.ones(7), 7) * (rng.random((7, 7)) < 0.5)
    visits = np.linalg.solve(np.eye(7) - 0.85 * weights.T, priors)
    nodes_df = spark.createDataFrame(
        list(enumerate(priors.tolist())), "node int, prior double"
    )
    edge_rows = [
        (*pair, float(weight)) for pair, weight in np.ndenumerate(weights) if weight
    ]
    edges_df = spark.createDataFrame(edge_rows, "src int, dst int, share double")
    scores = [
        score
        for _, score in tuples(
            personalized_pagerank(nodes_df, edges_df, damping=0.85, block_size=3)
        )
    ]
    assert scores == pytest.approx(visits / visits.sum(), rel=1e-9)


@pytest.mark.parametrize(
    "catalog", ["handmade_dir", "awkward_dir", "sample_dir", "empty_dir"]
)
def test_advantage_walk_rank_matches_entity_level_pagerank(spark, request, catalog):
    data_dir = request.getfixturevalue(catalog)
    targets = {
        row["url"]: row["targets"]
        for row in run_sql_with_shared_definitions(
            "SELECT url, targets FROM categories", data_dir
        )
    }
    forms = run_sql_with_shared_definitions(
        "SELECT id, type_urls[1:2] AS urls, type_names[1:2] AS names FROM forms ORDER BY id",
        data_dir,
    )
    target_sets = [
        {name for url in form["urls"] for name in targets.get(url, [])} - {None}
        for form in forms
    ]

    n = len(forms)
    adjacency = np.array(
        [
            [not target_set.isdisjoint(form["names"]) for form in forms]
            for target_set in target_sets
        ],
        float,
    ).reshape(n, n)
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    expected = np.linalg.solve(
        np.eye(n) - 0.85 * adjacency / adjacency.sum(axis=0), np.full(n, 0.15) / n
    )

    scores = tuples(advantage.advantage_walk_rank(spark, data_dir))
    assert [entity_id for entity_id, _ in scores] == [form["id"] for form in forms]
    assert [score for _, score in scores] == pytest.approx(expected.tolist(), rel=1e-9)
