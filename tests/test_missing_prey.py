"""Test block-wise predator scoring against a dense-matrix reference of the random walk."""

import numpy as np
import pytest

from preyweb.operators.models import missing_prey
from tests.support import create_df, get_physical_plan, get_shuffle_keys


def test_block_scoring_matches_random_walk_without_shuffling_all_scores(
    spark, monkeypatch
):
    adjacency = np.random.default_rng(0).random((40, 12)) < 0.3
    adjacency[:, 0] = adjacency[0] = True
    pred_degree = adjacency.sum(axis=1, keepdims=True)
    prey_degree = adjacency.sum(axis=0)
    walk_scores = (
        (adjacency / pred_degree)
        @ (adjacency / prey_degree).T
        @ (adjacency / pred_degree * prey_degree**-0.3)
    )
    scores = walk_scores + 1e-6 * np.log1p(prey_degree)
    expected = {
        (str(pred_id), rank): score
        for pred_id, row in enumerate(scores)
        for rank, score in enumerate(
            sorted(row[~adjacency[pred_id]], reverse=True)[:3], 1
        )
    }

    monkeypatch.setattr(missing_prey, "_PAIRS_PER_BLOCK", 30, raising=False)
    pairs_df = create_df(
        spark, "pred_id, rank_name", np.argwhere(adjacency).astype(str).tolist()
    )
    predictions_df = missing_prey.predict_prey_groups(pairs_df, limit=3)
    assert {"pred_id", "slot"} not in get_shuffle_keys(
        get_physical_plan(predictions_df)
    )
    assert {row[:2]: row.score for row in predictions_df.collect()} == pytest.approx(
        expected
    )
