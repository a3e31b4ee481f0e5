"""Test diet and name similarity search against brute-force comparison of synthetic data."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from preyweb.operators.banding import find_band_collisions, likely_similar_diets
from preyweb.operators.screens import build_parity_filter
from preyweb.operators.similarity import find_prefix_candidates, find_similar_diets
from preyweb.plans.estimates import approx_similar_diets
from tests.support import (
    make_eats_interaction,
    create_df,
    make_export_records,
    collect_rows,
    get_shuffle_keys,
    write_inputs,
    written_plans,
)


def generate_random_diets(seed: int) -> dict[str, set[str]]:
    """Generate variations of a few base diets that all share one prey, plus two identical diets."""
    rng = Random(seed)
    prey = [f"prey {i}" for i in range(90)]
    base_diets = [rng.sample(prey, size) for size in (5, 8, 14, 25, 70)]
    diets = {"twin a": set(prey[:10]), "twin b": set(prey[:10])}
    for i in range(100):
        sampled_prey = {name for name in rng.choice(base_diets) if rng.random() < 0.7}
        diets[f"fish {i}"] = {
            "favourite",
            *sampled_prey,
            *rng.sample(prey, rng.randrange(4)),
        }
    return diets


def find_similar_pairs_brute_force(
    diets: dict, min_prey: int, min_jaccard: Fraction
) -> set[tuple]:
    eligible_diets = sorted(
        (name, diet) for name, diet in diets.items() if len(diet) >= min_prey
    )
    return {
        (name_a, name_b, len(a & b), len(a & b) / len(a | b))
        for (name_a, a), (name_b, b) in combinations(eligible_diets, 2)
        if Fraction(len(a & b), len(a | b)) >= min_jaccard
    }


def diets_to_links(diets: dict) -> list[tuple[str, str]]:
    return [(name, prey) for name, diet in diets.items() for prey in sorted(diet)]


@pytest.mark.parametrize("min_jaccard", [Fraction(1, 5), Fraction(1, 2), Fraction(1)])
def test_exact_search_matches_brute_force(spark, min_jaccard):
    diets = generate_random_diets(1)
    pairs_df = find_similar_diets(
        create_df(spark, "pred_name, prey_name", diets_to_links(diets)), 5, min_jaccard
    )
    assert collect_rows(pairs_df) == Counter(
        find_similar_pairs_brute_force(diets, 5, min_jaccard)
    )


def test_approximate_search_has_high_recall_and_no_false_positives(spark, tmp_path):
    diets = generate_random_diets(2)
    records = make_export_records(
        make_eats_interaction(*link) for link in diets_to_links(diets)
    )
    data_dir = write_inputs(tmp_path, interaction_export=records)
    actual = set(collect_rows(approx_similar_diets(spark, data_dir)))
    expected = {
        (a, b, jaccard)
        for a, b, _, jaccard in find_similar_pairs_brute_force(
            diets, 10, Fraction(3, 10)
        )
    }
    assert ("twin a", "twin b", 1.0) in actual
    assert actual <= expected
    assert len(actual) >= 0.98 * len(expected) > 100


def test_lsh_yields_far_fewer_candidates_than_prefix_filter_when_all_prey_are_common(
    spark,
):
    rng = Random(4)
    prey = [f"prey {i}" for i in range(200)]
    diets = {f"fish {i}": set(rng.sample(prey, 15)) for i in range(400)}
    links_df = create_df(spark, "pred_name, prey_name", diets_to_links(diets))
    n_prefix_candidates = find_prefix_candidates(
        links_df, 10, Fraction(3, 10), build_parity_filter()
    ).count()
    assert (
        find_band_collisions(links_df, Fraction(3, 10)).count()
        < n_prefix_candidates / 10
    )


def test_band_keys_are_computed_without_shuffling_by_band(spark):
    links_df = create_df(
        spark, "pred_name, prey_name", diets_to_links(generate_random_diets(3))
    )
    with written_plans() as plans:
        find_band_collisions(links_df, Fraction(3, 10))
    assert get_shuffle_keys(*plans) and not any(
        "band" in keys for keys in get_shuffle_keys(*plans)
    )


def test_lsh_matches_identical_single_prey_diets(spark):
    links_df = create_df(spark, "pred_name, prey_name", map(tuple, ["ax", "bx", "cy"]))
    assert list(collect_rows(likely_similar_diets(links_df, 1, Fraction(1, 2)))) == [
        ("a", "b", 1, 1.0)
    ]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def find_nearest_brute_force(names, known_names) -> set[tuple]:
    matches = set()
    for name in names:
        distances = {
            candidate: edit_distance(name, candidate) for candidate in known_names
        }
        min_distance = min(distances.values())
        nearest_names = [
            candidate
            for candidate, distance in distances.items()
            if distance == min_distance
        ]
        if min_distance <= 2:
            matches.add((name, min(nearest_names), min_distance, len(nearest_names)))
    return matches


def add_typos(rng: Random, name: str, alphabet: str) -> str:
    for _ in range(rng.randrange(4)):
        position = rng.randrange(len(name) + 1)
        name = (
            name[:position]
            + rng.choice(["", *alphabet])
            + name[position + rng.randrange(2) :]
        )
    return name
