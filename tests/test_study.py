"""Test diet breadth and the category matrix against hand-computed results."""

from dataclasses import replace

import pytest

from preyweb.operators import voting
from preyweb.operators.homonyms import (
    MAX_WINDOW_ROWS,
    find_ambiguous_ids,
    mark_homonyms,
)
from preyweb.operators.interactions import explode_copies
from preyweb.plans.outputs import SHARED_TABLES
from preyweb.plans.study import DietStudy
from preyweb.rules import FISH_STUDY, PREY_CATEGORIES, Category
from tests.golden_web import FISH_A, FISH_B, FISH_C, make_taxon
from tests.support import (
    make_eats_interaction,
    create_df,
    get_physical_plan,
    make_export_records,
    collect_rows,
    get_shuffle_keys,
    write_inputs,
)


@pytest.fixture(scope="module")
def study(spark, golden_dir):
    return DietStudy.from_tables(spark, golden_dir, stored=SHARED_TABLES)


def collect_order_rank_rows(df, *columns) -> set[tuple]:
    return set(collect_rows(df.filter("rank_label = 'order'").select(*columns)))


def test_edges_count_forward_and_inverse_records_but_not_duplicates(study):
    edge_counts = collect_rows(explode_copies(study.edges))
    assert edge_counts.total() == 10
    assert edge_counts[("P:1", "krill", *FISH_A)] == 2


def test_unmatched_prey_are_routed_to_unmatched_edges(study):
    assert list(collect_rows(study.unmatched_edges)) == [
        (None, "detritus", *FISH_C, "NONE")
    ]
    assert study.ranks.unmatched_edges.columns == study.ranks.matched_edges.columns


def test_homonym_is_dropped_only_within_its_own_taxonomy(study):
    assert collect_order_rank_rows(
        study.ranks.homonyms, "prey_id", "prey_name", "resolved_id"
    ) == {
        (None, "Morus", "X:14"),
        (None, "Morus", "X:15"),
    }


def test_diet_rows_are_deduplicated_without_post_join_shuffle(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("preyweb.operators.salting.ROWS_PER_SLICE", 2)
    ranks = DietStudy.from_tables(spark, odd_dir, stored=["named_ancestors"]).ranks
    assert get_shuffle_keys(get_physical_plan(ranks.unaliased_diet)) == [
        {"_key"},
        {"_key"},
    ]
    assert collect_rows(ranks.unaliased_diet) == collect_rows(
        ranks.diet_rows.distinct()
    )


@pytest.fixture(scope="module")
def odd_ranks(spark, odd_dir):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("preyweb.operators.salting.ROWS_PER_SLICE", 2)
        stored_options = (SHARED_TABLES, ["named_ancestors"])
        return [
            DietStudy.from_tables(spark, odd_dir, stored=stored).ranks
            for stored in stored_options
        ]


@pytest.mark.parametrize(
    "name", ["matched_edges", "unmatched_edges", "links", "homonyms", "unaliased_diet"]
)
def test_published_tables_reuse_materialized_join_without_shuffle(odd_ranks, name):
    reused_df, recomputed_df = (getattr(ranks, name) for ranks in odd_ranks)
    assert not get_shuffle_keys(get_physical_plan(reused_df))
    assert collect_rows(reused_df) == collect_rows(recomputed_df)


def test_frequency_counts_aliased_rows_with_or_without_id(study):
    assert collect_order_rank_rows(
        study.ranks.prey_frequency, "line_no", "prey_name", "rank_name", "n"
    ) == {
        (1, "krill", "Euphausiacea", 4),
        (2, "krill", "Decapoda", 2),
        (3, "nut clam", "Nuculoida", 1),
        (4, "crab", "Decapoda", 1),
        (5, "chiton", "Neoloricata", 1),
        (6, "chiton", "Chitonida", 1),
        (7, "Veneroidae", "Veneroida", 1),
        (8, "Morus", "Suliformes", 1),
    }


def test_vote_assigns_one_order_per_prey(study):
    assert collect_order_rank_rows(study.ranks.winners, "prey_name", "rank_name") == {
        ("krill", "Euphausiacea"),
        ("crab", "Decapoda"),
        ("chiton", "Chitonida"),
        ("Morus", "Suliformes"),
        ("Veneroidae", "Veneroida"),
    }
    assert list(collect_rows(study.ranks.minority)) == [("order", "Neoloricata")]


def test_vote_aggregation_reads_materialized_diet_instead_of_edges(study):
    assert not set(study.ranks.standings.inputFiles()) & set(study.edges.inputFiles())


def test_breadth_counts_majority_names_even_for_prey_assigned_another_name(study):
    ranks = study.ranks
    assert set(collect_rows(ranks.breadth)) == {
        ("order", *FISH_A, 3, 5),
        ("order", *FISH_B, 4, 5),
        ("class", *FISH_A, 3, 4),
        ("class", *FISH_B, 3, 4),
    }
    strict_breadth_df = voting.count_strict_breadth(
        ranks.choices, ranks.winners, ranks.majority
    )
    assert collect_order_rank_rows(strict_breadth_df, "pred_name", "n_ranks") == {
        ("Fish a", 2),
        ("Fish b", 4),
    }


def test_matrix_ignores_ambiguous_ids(study):
    categories_by_predator = {
        row.id: {category.name for category in PREY_CATEGORIES if row[category.name]}
        for row in study.categories.matrix.collect()
    }
    assert categories_by_predator == {
        2: {
            "Annelida_other",
            "Polyplacophora",
            "Bivalvia",
            "Mollusca_other",
            "Malacostraca",
        },
        10: {"Bivalvia", "Malacostraca", "Aves"},
    }


def test_study_applies_custom_rules(spark, golden_dir):
    categories = (
        Category("Crustaceans", includes=("Malacostraca",)),
        Category("Bivalvia"),
    )
    rules = replace(
        FISH_STUDY, predator_prefix="X:", species_prefix="X:", categories=categories
    )
    matrix_df = DietStudy.from_tables(spark, golden_dir, rules).categories.matrix
    assert matrix_df.columns[2:4] == ["Crustaceans", "Bivalvia"]
    assert set(collect_rows(matrix_df)) == {
        (1, "Fish a", 1, 1, 2, 2),
        (2, "Seal", 1, 0, 2, 1),
    }


def test_alias_ancestors_only_preserves_prey_names(spark, golden_dir):
    rules = replace(FISH_STUDY, alias_ancestors_only=True)
    winners_df = DietStudy.from_tables(spark, golden_dir, rules).ranks.winners
    assert ("Veneridae", "Veneroida") in collect_order_rank_rows(
        winners_df, "prey_name", "rank_name"
    )


def test_votes_are_combined_for_prey_merged_by_alias(spark, tmp_path):
    predators = [FISH_A, FISH_B, FISH_C]
    data_dir = write_inputs(
        tmp_path,
        interaction_export=make_export_records(
            [
                make_eats_interaction("Fish a", "Veneridae"),
                *(make_eats_interaction(name, "Veneroidae") for _, name in predators),
            ]
        ),
        taxon_map=[
            *((None, name, taxon_id) for taxon_id, name in predators),
            (None, "Veneridae", "X:1"),
            (None, "Veneridae", "Y:1"),
            (None, "Veneroidae", "Z:1"),
        ],
        taxon_cache=[
            *predators,
            make_taxon("X:1", "clam", "|||Named twice", "", "X:o"),
            make_taxon("Y:1", "clam", "|||Named twice", "", "Y:o"),
            make_taxon("Z:1", "clam", "|||Widely eaten", "", "Z:o"),
        ],
    )
    winners_df = DietStudy.from_tables(spark, data_dir).ranks.winners
    assert collect_order_rank_rows(winners_df, "prey_name", "rank_name") == {
        ("Veneroidae", "Widely eaten")
    }


def test_only_rows_that_aliases_may_merge_are_deduplicated_again(
    spark, tmp_path, monkeypatch
):
    class_by_taxon_id = {"X:1": "Actinopteri", "Y:1": "Actinopterygii", "Z:1": "Pisces"}
    data_dir = write_inputs(
        tmp_path,
        interaction_export=make_export_records(
            [make_eats_interaction("Fish a", "sprat")]
        ),
        taxon_map=[
            (None, "Fish a", FISH_A[0]),
            *((None, "sprat", taxon_id) for taxon_id in class_by_taxon_id),
        ],
        taxon_cache=[
            FISH_A,
            *(
                make_taxon(taxon_id, "sprat", f"||{name}|", "c", "")
                for taxon_id, name in class_by_taxon_id.items()
            ),
        ],
    )
    ranks = DietStudy.from_tables(spark, data_dir, stored=["unaliased_diet"]).ranks
    original_as_diet, captured_dfs = ranks.as_diet, []
    monkeypatch.setattr(
        ranks, "as_diet", lambda df: captured_dfs.append(df) or original_as_diet(df)
    )
    assert collect_rows(ranks.diet.select("rank_name")) == {
        ("Actinopterygii",): 1,
        ("Pisces",): 1,
    }
    assert [df.count() for df in captured_dfs] == [2]


def test_vote_breaks_ties_by_smallest_name_in_code_point_order(spark):
    votes = [
        ("order", None, "tie", "medusae", 1),
        ("order", None, "tie", "Nuda", 1),
        ("order", None, None, "A", 1),
        ("order", None, None, "B", 2),
    ]
    votes_df = create_df(
        spark, "rank_label, prey_id, prey_name, rank_name, n_votes bigint", votes
    )
    winners_df = voting.pick_winners(votes_df)
    assert collect_order_rank_rows(winners_df, "prey_name", "rank_name") == {
        ("tie", "Nuda"),
        (None, "B"),
    }


@pytest.mark.parametrize("max_taxa_per_term", [2, MAX_WINDOW_ROWS + 1])
def test_distinguishes_homonyms_from_ambiguous_ids(spark, max_taxa_per_term):
    links = [
        ("renamed", "X:1", "a"),
        ("renamed", "X:1", None),
        ("two schemes", "X:2", "b"),
        ("two schemes", "Y:2", "b"),
        ("one scheme", "FBC:FB:3", "c"),
        ("one scheme", "FBC:INV:3", "d"),
        ("namesake", "X:4", "b"),
        ("namesake", "X:4", "b"),
    ]
    links_df = create_df(
        spark,
        "rank_label, prey_id, prey_name, resolved_id, resolved_name",
        [("order", None, *link) for link in links],
    )
    homonyms_df = mark_homonyms(links_df, max_taxa_per_term).filter("is_homonym")
    assert collect_order_rank_rows(homonyms_df, "prey_name") == {
        ("renamed",),
        ("one scheme",),
    }
    ambiguous_df = find_ambiguous_ids(links_df, "resolved_id", "resolved_name")
    assert set(collect_rows(ambiguous_df)) == {("X:2",), ("X:4",)}


@pytest.mark.parametrize(
    ("aliases", "prey", "order", "unified"),
    [
        (FISH_STUDY.aliases, "Mysidae", "Mysidaceacea", "Mysidacea"),
        (
            {"order": (("Decapod", "Decapoda"),)},
            "Decapod larvae",
            "Decapod",
            "Decapoda",
        ),
    ],
)
def test_vote_applies_each_alias_once(spark, tmp_path, aliases, prey, order, unified):
    data_dir = write_inputs(
        tmp_path,
        interaction_export=make_export_records([make_eats_interaction("Fish a", prey)]),
        taxon_map=[(None, "Fish a", FISH_A[0]), (None, prey, "X:1")],
        taxon_cache=[FISH_A, make_taxon("X:1", prey, f"||Crustacea|{order}", "c", "o")],
    )
    ranks = DietStudy.from_tables(
        spark, data_dir, replace(FISH_STUDY, aliases=aliases)
    ).ranks
    assert collect_rows(ranks.winners) == collect_rows(
        voting.pick_winners(voting.count_votes(ranks.diet))
    )
    assert collect_order_rank_rows(ranks.majority, "rank_name") == {(unified,)}
    assert ranks.minority.isEmpty()
    assert collect_order_rank_rows(ranks.breadth, "n_ranks") == {(1,)}
