"""Test model invariants and evaluate the models on held-out records."""

from hashlib import md5

import numpy as np
import pytest

from preyweb.operators.models.guilds import find_guilds
from preyweb.operators.models.missing_prey import predict_prey_groups
from preyweb.operators.models.ordination import project_onto_principal_axes
from preyweb.statements import get_statement
from tests.support import (
    create_df,
    make_export_records,
    collect_rows,
    get_sample_dir,
    fetch_sql_rows,
)


@pytest.fixture(scope="module")
def data_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="module")
def flags(data_dir) -> dict[tuple, tuple]:
    return {
        row[:2]: row[2:-2]
        for row in fetch_sql_rows(get_statement("prey_category_matrix"), data_dir)
    }


def digest(text: str) -> str:
    return md5(text.encode()).hexdigest()


def test_guilds_are_independent_of_partitioning(spark):
    masks_df = create_df(
        spark, "id int, mask bigint", [(n, n * n % 61) for n in range(100)]
    )
    baseline_df, repartitioned_df = (
        find_guilds(df, 6, 4).members for df in (masks_df, masks_df.repartition(5))
    )
    assert collect_rows(baseline_df) == collect_rows(repartitioned_df)


def test_guild_fit_continues_after_initial_iteration_limit(spark, monkeypatch):
    masks_df = create_df(
        spark, "id int, mask bigint", [(n, n * n % 1021) for n in range(400)]
    )
    converged = collect_rows(find_guilds(masks_df, 10, 4).members)
    monkeypatch.setattr("preyweb.operators.models.guilds._FIRST_STEPS", 1)
    assert collect_rows(find_guilds(masks_df, 10, 4).members) == converged


def test_each_distinct_diet_gets_own_guild_when_fewer_than_k(spark):
    masks_df = create_df(spark, "id int, mask bigint", [(1, 5), (2, 0), (3, 5)])
    assert set(collect_rows(find_guilds(masks_df, 3, 8).members)) == {
        (1, 1, 0.0),
        (2, 0, 0.0),
        (3, 1, 0.0),
    }


def test_projection_onto_zero_variance_axis_is_zero(spark):
    projected_df = project_onto_principal_axes(
        create_df(spark, "id int, mask bigint", [(1, 0b01), (2, 0b10)]), 3
    )
    expected = [[1, 0.5**0.5, 0], [2, -(0.5**0.5), 0]]
    assert np.array(sorted(projected_df.collect())) == pytest.approx(np.array(expected))


def test_all_candidates_are_eligible_for_top_n_predictions(spark):
    pairs = map(tuple, ["ax", "ay", "bx", "by", "bz", "cx", "cw", "dv"])
    predictions_df = predict_prey_groups(
        create_df(spark, "pred_id, rank_name", pairs), limit=2
    )
    assert set(collect_rows(predictions_df.drop("score"))) == {
        ("a", 1, "z"),
        ("a", 2, "w"),
        ("b", 1, "w"),
        ("b", 2, "v"),
        ("c", 1, "y"),
        ("c", 2, "z"),
        ("d", 1, "x"),
        ("d", 2, "y"),
    }


def test_predicts_rarest_of_thousands_of_prey_groups(spark):
    pairs = [
        (f"fish {n}", f"order {(n + offset) % 2500}")
        for n in range(2500)
        for offset in range(3)
    ]
    pairs += [("expert", "rare"), ("expert", "rarest"), ("novice", "rare")]
    predictions_df = predict_prey_groups(
        create_df(spark, "pred_id, rank_name", pairs), limit=1
    )
    (top_prediction,) = predictions_df.filter("pred_id = 'novice'").collect()
    assert (top_prediction.rank_name, top_prediction.score) == (
        "rarest",
        pytest.approx(1 / 4, abs=1e-5),
    )
