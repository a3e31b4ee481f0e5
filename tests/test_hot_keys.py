"""Tests that fan-out joins distribute hot keys across tasks when broadcast joins are disabled."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import spark_partition_id

from preyweb.operators import salting
from preyweb.operators.graph.chains import shared_prey
from preyweb.operators.similarity import orient_pairs_by_size, verify_candidates
from preyweb.plans.inputs import read_taxonomy
from preyweb.session import changed_settings
from tests.support import create_df, collect_rows

N_PREDATORS = 20_000
PREDATORS = [f"fish {i}" for i in range(N_PREDATORS)]
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(autouse=True)
def evenly_joined(spark, monkeypatch):
    """Assert that a salted join runs and each output partition holds less than half of the rows."""
    original_join = salting._join_slices
    max_partition_fractions = []

    def join_and_measure_skew(*args):
        joined_df = original_join(*args)
        partition_sizes = [
            n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        max_partition_fractions.append(max(partition_sizes) / sum(partition_sizes))
        return joined_df

    monkeypatch.setattr(salting, "_join_slices", join_and_measure_skew)
    with changed_settings(spark, FORCE_SHUFFLE_CONF):
        yield
    assert max_partition_fractions and max(max_partition_fractions) < 0.5


@pytest.fixture
def links(spark):
    """Build skewed links where every fish in PREDATORS eats herring and shares two prey with it."""
    pairs = [
        (predator, prey)
        for predator in PREDATORS
        for prey in ("herring", "krill", "sprat", "mud")
    ]
    pairs += [("herring", prey) for prey in ("krill", "sprat", "algae")]
    return create_df(spark, "pred_name, prey_name", pairs)


def test_shared_prey_salts_hot_prey_key(links):
    assert collect_rows(shared_prey(links)) == Counter(
        (predator, "herring", 2, 2 / 3) for predator in PREDATORS
    )


def test_verify_candidates_salts_hot_predator_key(spark, links):
    pairs = [("herring", predator, 3, 4) for predator in PREDATORS]
    candidates_df = create_df(spark, "pred_a, pred_b, n_a bigint, n_b bigint", pairs)
    similar_pairs_df = verify_candidates(
        orient_pairs_by_size(candidates_df, Fraction(2, 5)), links
    )
    assert collect_rows(similar_pairs_df) == Counter(
        (predator, "herring", 2, 0.4) for predator in PREDATORS
    )


def test_taxonomy_lookup_salts_hot_term_with_multiple_taxa(spark, golden_dir):
    taxonomy = read_taxonomy(spark, golden_dir)
    feeding_df = create_df(
        spark, "fish, id, name", [(predator, None, "krill") for predator in PREDATORS]
    )
    resolved_df = taxonomy.index(taxonomy.cache.select("taxon_id")).describe(
        feeding_df, ["id", "name"]
    )
    assert collect_rows(resolved_df.select("fish", "resolved_id")) == Counter(
        (predator, f"{scheme}:10") for predator in PREDATORS for scheme in "XYZ"
    )
