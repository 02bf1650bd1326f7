import random

import pytest

from martwright.operators.components import connected_components
from tests.support.rows import collect_by_key, make_df


def brute_force_components(edges: list[tuple[int, int]]) -> set[frozenset[int]]:
    components: set[frozenset[int]] = set()
    for edge in (edge for edge in edges if edge[0] != edge[1]):
        overlapping = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def compute_components(spark, edges: list[tuple[int, int]]) -> set[frozenset[int]]:
    labels = collect_by_key(
        connected_components(make_df(spark, edges, "a int, b int")), "node", "component"
    )
    assert all(labels[label] == label for label in labels.values())
    return {
        frozenset(node for node in labels if labels[node] == label)
        for label in set(labels.values())
    }


def test_long_chain_forms_one_component(spark):
    assert compute_components(spark, [(node, node + 1) for node in range(200)]) == {
        frozenset(range(201))
    }


def test_matches_brute_force_with_hubs_duplicate_edges_and_self_loops(
    spark, either_size
):
    rng = random.Random(1)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(150)]
    edges += [(7, 1_000 + leaf) for leaf in range(100)] + [
        (5_000, 2_000 + leaf) for leaf in range(100)
    ]
    edges += [(9_000, 9_000), *edges[:20]]
    assert compute_components(spark, edges) == brute_force_components(edges)


@pytest.mark.parametrize("edges", [[], [(1, 1)]], ids=["no_edges", "only_a_loop"])
def test_excludes_isolated_nodes(spark, edges):
    assert compute_components(spark, edges) == set()
