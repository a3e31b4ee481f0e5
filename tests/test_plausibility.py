"""Test link surprise scores against hand-computed values for a small synthetic food web."""

from math import log

import pytest

from preyweb.operators.models.plausibility import score_links
from tests.support import create_df, get_shuffle_keys, written_plans


def test_score_links_does_not_shuffle_by_name_pair(spark):
    links_df = create_df(
        spark, "pred_name, prey_name", [("cod", "krill"), ("eel", "krill")]
    )
    taxonomy_df = create_df(
        spark, "name, family, `order`, class", [("krill", None, "Euphausiacea", None)]
    )
    with written_plans() as plans:
        scored_rows = score_links(links_df, taxonomy_df).collect()
    assert [(row.basis, row.surprise) for row in scored_rows] == 2 * [
        ("web", pytest.approx(log(1.5)))
    ]
    assert {"pred_name", "prey_name"} not in get_shuffle_keys(*plans)
