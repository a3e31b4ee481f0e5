"""Tests for graph algorithms against dense matrix implementations on small synthetic food webs."""

import logging
from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from preyweb.operators.graph.components import connected_components
from preyweb.operators.graph.loops import strongly_connected_components
from tests.support import (
    make_eats_interaction,
    create_df,
    make_export_records,
    collect_rows,
    write_inputs,
)


def generate_random_links(
    seed: int, n_nodes: int, n_links: int
) -> set[tuple[str, str]]:
    rng = Random(seed)
    return {
        tuple(f"n{node_id}" for node_id in rng.sample(range(n_nodes), 2))
        for _ in range(n_links)
    }


def make_cycle_links(prefix: str, size: int) -> set[tuple[str, str]]:
    return set(pairwise(f"{prefix}{i % size}" for i in range(size + 1)))


def build_adjacency_matrix(links) -> tuple[list[str], np.ndarray]:
    nodes = sorted({node for link in links for node in link})
    return nodes, np.array([[(a, b) in links for b in nodes] for a in nodes], float)


def compute_reachability(adjacency: np.ndarray) -> np.ndarray:
    reachable = (adjacency + np.eye(len(adjacency))) > 0
    for k in range(len(adjacency)):
        reachable |= np.outer(reachable[:, k], reachable[k])
    return reachable


def groups(nodes: list[str], same_component: np.ndarray) -> set[tuple]:
    return {
        (node, nodes[row.argmax()], row.sum())
        for node, row in zip(nodes, same_component)
    }


# A random graph, plus a clique with one outgoing link, a closed cycle, and a predator of that cycle.
LINKS = {
    *generate_random_links(1, 30, 55),
    *((f"leaky{a}", f"leaky{b}") for a, b in product(range(5), repeat=2) if a != b),
    ("leaky0", "alga"),
    *make_cycle_links("closed", 3),
    ("visitor", "closed0"),
    ("visitor", "alga"),
}


@pytest.fixture(scope="module")
def web_dir(tmp_path_factory):
    ignored_interactions = [
        make_eats_interaction("alga", "alga"),
        make_eats_interaction("visitor", "alga"),
        make_eats_interaction("n1", ""),
        make_eats_interaction(None, "n2"),
    ]
    export_records = make_export_records(
        [
            *(make_eats_interaction(*link) for link in sorted(LINKS)),
            *ignored_interactions,
        ]
    )
    return write_inputs(
        tmp_path_factory.mktemp("web"), interaction_export=export_records
    )


def compute_exact_trophic_levels() -> dict[str, float]:
    nodes, adjacency = build_adjacency_matrix(LINKS)
    reaches_basal = compute_reachability(adjacency)[:, adjacency.sum(axis=1) == 0].any(
        axis=1
    )
    diet_matrix = (
        adjacency * reaches_basal / np.maximum(adjacency @ reaches_basal, 1)[:, None]
    )
    levels = np.linalg.solve(np.eye(len(nodes)) - diet_matrix, np.ones(len(nodes)))
    return {
        node: level
        for node, level, has_level in zip(nodes, levels, reaches_basal)
        if has_level
    }


def test_strongly_connected_components_match_mutual_reachability(spark):
    chained_cycles = {
        link for i in range(6) for link in make_cycle_links(f"ring{i}-", 2)
    }
    chained_cycles |= set(pairwise(f"ring{i}-0" for i in range(6)))
    links = LINKS | make_cycle_links("long", 120) | chained_cycles
    nodes, adjacency = build_adjacency_matrix(links)
    reachable = compute_reachability(adjacency)
    components_df = strongly_connected_components(
        create_df(spark, "pred_name, prey_name", links)
    )
    assert collect_rows(components_df) == Counter(
        row for row in groups(nodes, reachable & reachable.T) if row[2] > 1
    )


def test_connected_components_handle_long_paths(spark):
    links = generate_random_links(2, 80, 50) | set(
        pairwise(f"chain{i}" for i in range(150))
    )
    links |= {("hub", f"spoke{i}") for i in range(40)} | {("own", "own")}
    nodes, adjacency = build_adjacency_matrix(links | {("lone", "lone")})
    components_df = connected_components(
        create_df(spark, "a, b", [*links, (None, "lone"), (None, None)])
    )
    assert collect_rows(components_df) == Counter(
        groups(nodes, compute_reachability(adjacency + adjacency.T))
    )
