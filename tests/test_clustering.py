"""Tests for key lookups in tables sorted by a numeric clustering key."""

from preyweb.sources.clustering import CLUSTER_KEY_COLUMN, Clustering
from tests.support import get_physical_plan


def test_dense_key_lookup_uses_single_range_predicate(spark):
    clustering = Clustering(["id"], by_value=True)
    clustered_df = spark.range(30_000).selectExpr("id", f"id AS {CLUSTER_KEY_COLUMN}")
    matched_df = clustering.probe(spark.range(0, 20_000, 2)).find_in(
        clustered_df, ["id"]
    )
    assert " OR " not in get_physical_plan(matched_df)
    assert matched_df.count() == 10_000
