import random
from itertools import pairwise, permutations

import numpy as np
import pytest

from celscope.operators import network
from tests.support import make_catalog, make_df, collect_sorted_rows


def generate_studio_lists():
    """Return studio lists with a hub, a long path, overlapping cliques, duplicates, isolated nodes and placeholders."""
    rng = random.Random(1)
    path_nodes = rng.sample([f"Chain {n}" for n in range(60)], 60)
    return [
        *(
            ["Hub", f"Spoke {rng.randint(0, 80)}", f"Spoke {rng.randint(0, 200)}"]
            for _ in range(150)
        ),
        *map(list, pairwise(path_nodes)),
        [f"Crowd {n}" for n in range(40)],
        [f"Crowd {n}" for n in range(25, 65)],
        ["Crowd 0", "Crowd 1", "Crowd 30", "Crowd 64", "Guest"],
        *[["b", "B"], ["B", "b", "b"]] * 20,
        ["Loner"],
        ["Alone", "Unknown"],
        ["Unknown", "Ünd"],
        [],
    ]


def compute_edge_weights(studio_lists):
    names = sorted({name for studios in studio_lists for name in studios} - {"Unknown"})
    weights = np.zeros((len(names), len(names)))
    for studios in studio_lists:
        for src, dst in permutations(set(studios) - {"Unknown"}, 2):
            weights[names.index(src), names.index(dst)] += 1
    return names, weights


def test_connected_components_match_transitive_closure(spark, either_path):
    studio_lists = generate_studio_lists()
    names, weights = compute_edge_weights(studio_lists)
    reachable = np.linalg.matrix_power((weights + np.eye(len(names))) > 0, len(names))
    expected = [
        (name, names[row.argmax()], row.sum()) for name, row in zip(names, reachable)
    ]
    assert (
        collect_sorted_rows(
            network.find_studio_components(
                make_catalog(spark, [{"studios": studios} for studios in studio_lists])
            )
        )
        == expected
    )


def assert_exact_pagerank(spark, studio_lists):
    names, weights = compute_edge_weights(studio_lists)
    num_nodes = len(names)
    transition_matrix = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    expected = [
        (name, np.count_nonzero(row), pytest.approx(rank, rel=1e-7))
        for name, row, rank in zip(names, weights, ranks)
    ]
    assert (
        collect_sorted_rows(
            network.compute_studio_pagerank(
                make_catalog(spark, [{"studios": studios} for studios in studio_lists])
            )
        )
        == expected
    )


def test_pagerank_matches_exact_solution(spark, either_path):
    assert_exact_pagerank(spark, generate_studio_lists())


def test_pagerank_does_not_stop_early_when_consecutive_iterations_match(spark):
    """On this graph, every second iteration repeats the previous one long before the ranks converge."""
    assert_exact_pagerank(
        spark, [["A", "X"], ["A", "Y"], *[["B", "X"], ["B", "Y"]] * 2]
    )


def test_large_overlapping_cliques_are_not_expanded_into_pairs(spark):
    names = [f"S{n:05d}" for n in range(45_000)]
    catalog = make_catalog(
        spark, [{"studios": names[:30_000]}, {"studios": names[15_000:]}]
    )
    assert collect_sorted_rows(
        network.find_studio_components(catalog).drop("studio").distinct()
    ) == [("S00000", 45_000)]
    assert collect_sorted_rows(
        network.compute_studio_pagerank(catalog).groupBy("partners").count()
    ) == [(29_999, 30_000), (44_999, 15_000)]


def test_large_cliques_are_not_expanded_when_each_studio_has_a_unique_neighbor(spark):
    names = [f"S{n:05d}" for n in range(45_000)]
    studio_lists = [
        names[:30_000],
        names[15_000:],
        *([name, f"Friend of {name}"] for name in names),
    ]
    pagerank_df = network.compute_studio_pagerank(
        make_df(spark, "studios_list array<string>", zip(studio_lists)), tolerance=1.0
    )
    assert collect_sorted_rows(pagerank_df.groupBy("partners").count()) == [
        (1, 45_000),
        (30_000, 30_000),
        (45_000, 15_000),
    ]


def test_graph_without_edges(spark):
    catalog = make_catalog(spark, [{"studios": ["A"]}, {"studios": ["B"]}])
    assert collect_sorted_rows(network.find_studio_components(catalog)) == [
        ("A", "A", 1),
        ("B", "B", 1),
    ]
    assert collect_sorted_rows(network.compute_studio_pagerank(catalog)) == [
        ("A", 0, 0.5),
        ("B", 0, 0.5),
    ]
