"""Tests for term resolution against a small synthetic taxonomy."""

from collections import Counter

import pytest

from preyweb.operators.taxonomy import TERM_COLUMNS, Taxonomy
from preyweb.scratch import scratch_scope
from preyweb.sources.schemas import INPUT_SCHEMAS
from tests.support import create_df, collect_rows

TERM_MAP = [
    ("P:1", "cod", "X:1"),
    ("P:1", "cod", "X:1"),
    ("P:2", "hake", "Y:2"),
    ("P:3", "ling", "X:gone"),
    ("", "ling", "Y:3"),
    (None, None, "X:1"),
    *((None, "fish", taxon_id) for taxon_id in ("A:gone", "Y:3", "X:1", "X:1", "Y:2")),
]
TAXON_CACHE = [
    ("X:1", "Gadus"),
    ("X:1", "Gadus"),
    ("Y:2", "Merluccius"),
    ("Y:2", ""),
    ("Y:3", "Molva"),
]

EXPECTED_IDS = {
    ("P:1", "hake"): ["X:1"],
    ("LOCAL:9", "hake"): ["Y:2"],
    ("P:3", "ling"): [],
    (None, "ling"): ["Y:3"],
    (None, "fish"): ["X:1", "Y:2"],
    (None, "Cod"): [],
    (None, "P:1"): [],
    ("cod", None): [],
    (None, None): [],
}


def build_taxonomy(spark) -> Taxonomy:
    term_map_df = create_df(spark, INPUT_SCHEMAS["taxon_map"], TERM_MAP)
    return Taxonomy(
        term_map_df,
        create_df(spark, INPUT_SCHEMAS["taxon_cache"], TAXON_CACHE),
        max_links=2,
    )


@pytest.fixture(scope="module")
def taxonomy(spark):
    return build_taxonomy(spark)


@pytest.fixture(scope="module")
def terms(spark):
    return create_df(spark, "term_id, term_name", EXPECTED_IDS)


def test_match_prefers_known_id_and_counts_only_cached_ids_toward_max_links(
    taxonomy, terms
):
    assert collect_rows(taxonomy.match(terms)) == Counter(
        (*term, taxon_id)
        for term, ids in EXPECTED_IDS.items()
        for taxon_id in ids or [None]
    )


def test_match_within_does_not_fall_back_to_name(taxonomy, terms):
    assert set(collect_rows(taxonomy.match_within(terms, TERM_COLUMNS, "Y:"))) == {
        ("LOCAL:9", "hake", "Y:2"),
        (None, "ling", "Y:3"),
        (None, "fish", "Y:2"),
    }


def test_match_kind_returns_one_row_per_term(taxonomy, terms):
    kind_counts = Counter(
        kind for *_, kind in collect_rows(taxonomy.match_kind(terms)).elements()
    )
    assert kind_counts == {"id": 1, "name": 3, None: 5}
    assert set(collect_rows(taxonomy.unmatched(terms))) == {
        term for term, ids in EXPECTED_IDS.items() if not ids
    }


def test_resolve_returns_all_distinct_cache_rows(spark, taxonomy):
    terms_df = create_df(
        spark, "term_id, term_name", [("P:1", None), ("P:2", None), (None, "SAME_AS")]
    )
    resolved_df = taxonomy.resolve(terms_df).select(
        "term_id", "relation", "resolved_name"
    )
    assert collect_rows(resolved_df) == {
        ("P:1", "SAME_AS", "Gadus"): 1,
        ("P:2", "SAME_AS", "Merluccius"): 1,
        ("P:2", "SAME_AS", None): 1,
        (None, "NONE", None): 1,
    }


def test_index_lookup_returns_same_taxa_as_resolve(taxonomy, terms):
    matched_df = taxonomy.resolve(terms).filter("relation = 'SAME_AS'").drop("relation")
    assert collect_rows(
        taxonomy.index(taxonomy.taxa).describe(terms, TERM_COLUMNS)
    ) == collect_rows(matched_df)


def test_max_taxa_per_term_accounts_for_ids_with_multiple_cache_rows(taxonomy):
    assert taxonomy.max_taxa_per_term == 4


def test_capped_keys_reports_dropped_links(taxonomy):
    assert list(collect_rows(taxonomy.capped_keys())) == [("name", "fish", 3, 1, "Y:2")]


def test_lookup_tables_remain_usable_after_scratch_scope_exits(spark, terms):
    taxonomy = build_taxonomy(spark)
    with scratch_scope(spark):
        rows_in_scope = collect_rows(taxonomy.match(terms))
    assert collect_rows(taxonomy.match(terms)) == rows_in_scope
