"""Tests for column expressions, using synthetic ids, names and lineages."""

from datetime import UTC, date, datetime

import pytest

from preyweb.functions.categories import category_mask
from preyweb.functions.dates import utc_date
from preyweb.functions.identifiers import id_scheme, species_code
from preyweb.functions.lineage import delimited_path
from preyweb.functions.text import contains_any, rewrite, split_name_words
from preyweb.operators.lineage import get_ancestors_at_ranks
from preyweb.operators.matrix import add_category_mask
from preyweb.plans.inputs import read_cache
from preyweb.rules import ORDER_ALIASES, PREY_CATEGORIES, Category
from tests.support import create_df, get_physical_plan, collect_rows


def assert_expression_results(
    spark, expression, expected: dict, input_type: str = "string"
) -> None:
    input_df = create_df(spark, f"value {input_type}", [(value,) for value in expected])
    results = [result for (result,) in input_df.select(expression).collect()]
    assert dict(zip(expected, results)) == expected


def get_categories_by_path(spark, paths, categories=PREY_CATEGORIES) -> dict:
    masks_df = add_category_mask(
        create_df(spark, "path_names", [(path,) for path in paths]), categories
    )
    return {
        path: {
            category.name for bit, category in enumerate(categories) if mask >> bit & 1
        }
        for path, mask in masks_df.collect()
    }


def test_id_scheme_returns_text_before_first_colon(spark):
    expected = {"FBC:FB:SpecCode:2": "FBC", "plain": "plain", ":1": "", None: None}
    assert_expression_results(spark, id_scheme("value"), expected)


def test_species_code_parses_only_valid_int32_strings(spark):
    codes = {"2": 2, "+10": 10, "-3": -3, "007": 7, str(2**31 - 1): 2**31 - 1}
    codes |= dict.fromkeys([" 7", "7\n", "1.0", "1e3", "x", "", str(2**31)])
    expected = {f"FBC:FB:SpecCode:{text}": code for text, code in codes.items()}
    assert_expression_results(
        spark, species_code("value"), expected | {"FBC:FB:5": None}
    )


def test_delimited_path_trims_control_characters_but_not_no_break_spaces(spark):
    expected = {
        "A | B": "|A|B|",
        "\tA b\r|\0| \n": "|A b|||",
        "A\N{NO-BREAK SPACE}|B": "|A\N{NO-BREAK SPACE}|B|",
        None: None,
    }
    assert_expression_results(spark, delimited_path("value"), expected)


def test_ancestor_lookup_uses_first_exact_rank_match(spark):
    taxa = [
        ("first", "a|b|c", "1|2|3", "order|class|order"),
        ("padded", "ä | b\r", " 1 | 2 ", "überordnung | order"),
        ("inexact", "a|b", "1|2", "Order|superorder"),
        ("short", "a|b|c", "1|2", "||order"),
        ("empty", "a| ", "1|2", "class|order"),
        ("unlabelled", "a", "1", None),
    ]
    lineages_df = create_df(spark, "case, path_names, path_ids, path_ranks", taxa)
    assert set(
        collect_rows(get_ancestors_at_ranks(lineages_df, ["order"]).drop("rank_label"))
    ) == {
        ("first", "1", "a"),
        ("padded", "2", "b"),
        ("inexact", None, None),
        ("short", None, "c"),
        ("empty", "2", None),
        ("unlabelled", None, None),
    }


def test_aliases_apply_sequentially_and_match_substrings(spark):
    expected = {
        "Nuculanida": "Nuculoida",
        "Veneridae": "Veneroidae",
        "Mysidacea and Mysidacea": "Mysida and Mysida",
        "venerida": "venerida",
        None: None,
    }
    assert_expression_results(spark, rewrite("value", ORDER_ALIASES), expected)


def test_quotes_and_backslashes_in_rules_are_treated_as_literals(spark):
    assert_expression_results(
        spark, rewrite("value", [("d'Orb\\", "'")]), {"x d'Orb\\ y": "x ' y"}
    )
    assert_expression_results(
        spark,
        contains_any(["value"], ["\\n"]),
        {"a\\n": True, "a\n": False, None: False},
    )


def test_standard_categories_match_whole_tokens_and_may_overlap(spark):
    expected = {
        "Animalia | Mollusca | Polyplacophora": {"Polyplacophora", "Mollusca_other"},
        "Animalia|Mollusca|Bivalvia\r": {"Bivalvia"},
        "Animalia|Brachiopoda": {"Brachiopoda", "Animalia_other"},
        "Animalia|Chordata|Actinopteri": {"Chordata_other"},
        "Avesx|aves|Aves\N{NO-BREAK SPACE}": set(),
        "Plantae": {"Plantae"},
        None: set(),
    }
    assert get_categories_by_path(spark, expected) == expected


def test_category_with_only_exclusions_never_matches(spark):
    categories = [
        Category("A", excludes=("B",)),
        Category("Either", includes=("A", "B")),
    ]
    assert get_categories_by_path(spark, ["A", "C"], categories) == {
        "A": {"Either"},
        "C": set(),
    }


def test_mask_filter_does_not_duplicate_trim_expression(spark, odd_dir):
    unclassified_df = add_category_mask(
        read_cache(spark, odd_dir), PREY_CATEGORIES
    ).filter("mask = 0")
    assert get_physical_plan(unclassified_df).count("regexp_replace") == 1


def test_category_mask_rejects_too_many_categories_and_invalid_tokens(spark):
    with pytest.raises(ValueError, match="rule table"):
        category_mask("path", [Category(str(i)) for i in range(64)])
    with pytest.raises(ValueError, match="token"):
        category_mask("path", [Category("A|B")])


def test_names_are_split_on_regular_and_no_break_spaces(spark):
    assert_expression_results(
        spark,
        split_name_words("value"),
        {" a \N{NO-BREAK SPACE}b\tc ": ["a", "b\tc"], " ": []},
    )


def test_dates_are_extracted_in_utc(spark):
    expected = {
        datetime(2023, 12, 31, 23, 59, 59, 999_999, UTC): date(2023, 12, 31),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC): date(1969, 12, 31),
    }
    assert_expression_results(spark, utc_date("value"), expected, "timestamp")
