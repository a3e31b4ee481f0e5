"""Tests of jobs against hand-calculated results, to catch bugs shared by a job and its reference SQL."""

import math

import pytest
from pytest import approx

from preyweb.catalog import JOBS
from tests import golden_web
from tests.golden_web import FISH_A, FISH_B, FISH_C, INTERACTIONS
from tests.support import (
    make_timestamp,
    make_eats_interaction,
    make_export_records,
    collect_rows,
    write_inputs,
)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a job runner that returns sorted rows for the golden dataset, with optional table overrides."""

    def run_job(job_name: str, condition: str = "true", **overrides) -> list[tuple]:
        result_df = JOBS[job_name](
            spark, write_inputs(tmp_path, **golden_web.TABLES | overrides)
        )
        return sorted(collect_rows(result_df.filter(condition)).elements(), key=repr)

    return run_job


def test_one_row_per_link(run):
    rows = run(
        "one_row_per_link", "rank_label = 'order' AND prey_name IN ('krill', 'Morus')"
    )
    assert [row[2:] for row in rows] == [
        ("krill", "X:10", "krill", *FISH_B, "X:o1", "Euphausiacea"),
        ("krill", "Y:10", "krill", *FISH_B, "Y:o1", "Euphausiacea"),
        ("krill", "Z:10", "krill", *FISH_B, "Z:o2", "Decapoda"),
        ("Morus", "Y:14", "Morus", *FISH_B, "Y:o6", "Suliformes"),
    ]


def test_load_taxonomy(run):
    links = [
        ("a", "", "X:1"),
        ("a", None, "X:1"),
        ("b", "", "X:2"),
        ("c", "", ""),
        ("", "", "X:1"),
    ]
    taxa = [("X:1", "cod"), ("X:1", "cod"), ("X:1", "Cod")]
    assert run("load_taxonomy", taxon_map=links, taxon_cache=taxa) == [
        ("a", None, "X:1", 2, "usable"),
        ("b", None, "X:2", 0, "dangling"),
        ("c", None, None, 0, "no_target"),
        (None, None, "X:1", 2, "no_key"),
    ]


def test_taxonomy_health(run):
    taxa = [
        ("X:1", "cod", "", "A|B", "1"),
        ("X:1", "eel"),
        ("X:2", "cod", "", "A"),
        ("Y", "cod"),
    ]
    assert run("taxonomy_health", taxon_map=[("a", "", "X:2")], taxon_cache=taxa) == [
        ("X", 2, 1, 1, 1, 2, 1),
        ("Y", 1, 0, 1, 0, 0, 1),
    ]


def test_link_evidence(run):
    eats_records = make_export_records(
        [make_eats_interaction("cod", "krill")],
        citation="Smith",
        observed_at=make_timestamp(5),
    )
    overrides = {
        "dataset_name": "gut",
        "citation": "",
        "observed_at": make_timestamp(2),
    }
    eaten_by_records = make_export_records(
        [(None, "krill", "eatenBy", None, "cod")], first_id=1, **overrides
    )
    assert run(
        "link_evidence",
        interaction_export=eats_records + eats_records + eaten_by_records,
    ) == [("cod", "krill", 2, 2, 1, True, make_timestamp(2), make_timestamp(5))]


def test_diet_diversity(run):
    assert run("diet_diversity", "rank_label = 'class'") == [
        (
            "class",
            *FISH_B,
            4,
            3,
            approx(1.5 * math.log(2)),
            approx(8 / 3),
            "Malacostraca",
        ),
        ("class", *FISH_A, 3, 3, approx(math.log(3)), approx(3), "Bivalvia"),
    ]


def test_breadth_by_latitude(run):
    latitudes = {0: -21.0, 1: -3.0, 2: 40.0, 5: 50.0, 8: 95.0}
    records = [
        row | {"latitude": latitudes.get(row["record_id"])}
        for row in make_export_records(INTERACTIONS)
    ]
    bands = run("breadth_by_latitude", interaction_export=records)
    assert bands == [(-10, 1, 3, 3), (None, 1, 4, 4)]


def test_rarefied_prey_richness(run):
    interactions = [
        *39 * [make_eats_interaction("cod", "krill")],
        make_eats_interaction("cod", "crab"),
        *19 * [make_eats_interaction("eel", "worm")],
    ]
    # A sample of 20 of the 40 records includes the single crab record with probability 0.5.
    assert run(
        "rarefied_prey_richness", interaction_export=make_export_records(interactions)
    ) == [("cod", 40, 2, approx(1.5))]


def test_richness_effort_model(run):
    diets = {"a": "x", "b": "xxxx", "c": "wxyz"}
    interactions = [
        make_eats_interaction(predator, prey)
        for predator, diet in diets.items()
        for prey in diet
    ]
    assert [
        row[1:]
        for row in run(
            "richness_effort_model",
            interaction_export=make_export_records(interactions),
        )
    ] == [
        approx((1, 1, 0.5, 1, 1)),
        approx((4, 1, 0.5, 2, 0.5)),
        approx((4, 4, 0.5, 2, 2)),
    ]


def test_category_association_rules(run):
    interactions = [
        make_eats_interaction("Fish a", "crab"),
        make_eats_interaction("Fish b", "crab"),
        make_eats_interaction("Fish b", "nut clam"),
    ]
    records = make_export_records(
        [*interactions, make_eats_interaction("Fish c", "worm")]
    )
    assert run("category_association_rules", interaction_export=records) == [
        ("Bivalvia", "Malacostraca", 1, 1.0, 1.5)
    ]


def test_custom_category_presence(run):
    rules = [(1, "s", "Decapoda"), (2, "s", "Shells", ["Mollusca", None], ["Bivalvia"])]
    rules += [(3, "s", "Malacostraca", [], ["Aves"])]
    assert run("custom_category_presence", category_rules=rules) == [
        (*FISH_B, 1, "s", "Decapoda", 2),
        (*FISH_A, 1, "s", "Decapoda", 1),
        (*FISH_A, 2, "s", "Shells", 2),
    ]


def with_fish_lineages(*lineages: tuple) -> list[tuple]:
    lineage_rows = [
        (*fish, "species", path, "", "class|order|family|genus")
        for *fish, path in lineages
    ]
    return [*golden_web.TAXON_CACHE, *lineage_rows]


def test_category_rollup(run):
    cache_rows = with_fish_lineages((*FISH_A, "Bony|Cods"), (*FISH_B, "Bony"))
    assert run("category_rollup", "category = 'Aves'", taxon_cache=cache_rows) == [
        ("all", None, None, "Aves", 2, 1, 0.5),
        ("class", "Bony", None, "Aves", 2, 1, 0.5),
        ("order", "Bony", "Cods", "Aves", 1, 0, 0.0),
        ("order", "Bony", None, "Aves", 1, 1, 1.0),
    ]


def test_infer_unstudied_diets(run):
    same_order_fish = ("FBC:FB:SpecCode:4", "Cousin")
    other_order_fish = ("FBC:FB:SpecCode:5", "Stranger")
    cache_rows = with_fish_lineages(
        (*FISH_A, "Bony|Cods|Gadidae|Gadus"),
        (*FISH_B, "Bony|Cods||"),
        (*FISH_C, "Bony|Cods|Gadidae|Pollachius"),
        (*same_order_fish, "Bony|Cods||"),
        (*other_order_fish, "Bony|Eels"),
    )
    assert run(
        "infer_unstudied_diets", "category = 'Aves'", taxon_cache=cache_rows
    ) == [
        (FISH_B[0], "Aves", "observed", 1, 1.0),
        (FISH_A[0], "Aves", "observed", 1, 0.0),
        (FISH_C[0], "Aves", "family", 1, 0.0),
        (same_order_fish[0], "Aves", "order", 2, 0.5),
        (other_order_fish[0], "Aves", "none", 0, None),
    ]


def test_prey_taxonomic_distinctness(run):
    # Among Fish a's prey, the taxonomic distance is 6 from krill to chiton and 4 from each to the worm.
    assert run("prey_taxonomic_distinctness", f"pred_id = '{FISH_A[0]}'") == [
        (FISH_A[0], "X", 3, 8, approx(14 / 3)),
        (FISH_A[0], "Y", 3, 9, approx(16 / 3)),
        (FISH_A[0], "Z", 1, 4, None),
    ]
