"""Test that hash-based prefiltering reduces shuffled data without changing results."""

from collections import Counter
from hashlib import sha256

import pytest

from preyweb.operators import sieve
from preyweb.plans import study
from tests.golden_web import FISH_A
from tests.support import (
    make_eats_interaction,
    create_df,
    make_export_records,
    collect_rows,
    measure_shuffle_bytes,
    write_inputs,
)

WIDE_ROWS = [(sha256(bytes(n)).hexdigest(), "krill") for n in range(2000)]


@pytest.mark.parametrize("n_words", [1, sieve._WORDS])
def test_removes_duplicates_and_keeps_distinct_rows_on_hash_collision(
    spark, monkeypatch, n_words
):
    monkeypatch.setattr(sieve, "_WORDS", n_words)
    rows = [
        *WIDE_ROWS,
        *WIDE_ROWS[:200],
        ("cod", None),
        (None, "cod"),
        (None, None),
        (None, None),
    ]
    deduplicated_df = sieve.drop_rare_duplicates(
        create_df(spark, "pred_name, prey_name", rows)
    )
    assert collect_rows(deduplicated_df) == Counter(set(rows))


def test_drop_rare_duplicates_shuffles_fewer_bytes_than_distinct(spark):
    df = create_df(spark, "pred_name, prey_name", [*WIDE_ROWS, *WIDE_ROWS[:5]])
    assert 10 * measure_shuffle_bytes(
        sieve.drop_rare_duplicates(df)
    ) < measure_shuffle_bytes(df.distinct())


def test_edges_of_out_of_scope_predators_are_filtered_before_aggregation(
    spark, tmp_path, monkeypatch
):
    data_dir = write_inputs(
        tmp_path,
        interaction_export=make_export_records(
            [
                make_eats_interaction(name, "krill")
                for name in ("Fish a", "Seal", "Gull")
            ]
        ),
        taxon_map=[(None, "Fish a", FISH_A[0]), (None, "Seal", "X:2")],
        taxon_cache=[FISH_A, ("X:2", "Seal")],
    )
    original_replace_predators = study.replace_predators
    captured_predators = []

    def replace_predators_spy(edges_df, *args):
        captured_predators.append(collect_rows(edges_df.select("pred_name")))
        return original_replace_predators(edges_df, *args)

    monkeypatch.setattr(study, "replace_predators", replace_predators_spy)
    edges_df = study.DietStudy.from_tables(spark, data_dir).edges
    assert captured_predators == [{("Fish a",): 1}]
    assert collect_rows(edges_df) == {(None, "krill", *FISH_A, 1): 1}
