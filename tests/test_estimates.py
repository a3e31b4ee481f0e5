"""Tests that approximate aggregations match exact results within their stated error bounds."""

from collections import Counter, defaultdict

import pytest

from preyweb.plans import estimates
from preyweb.statements import prepend_dependencies
from tests.support import get_sample_dir, fetch_sql_rows


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else get_sample_dir("sf0.01")


def run_exact_query(sql: str, data_dir: str) -> list[tuple]:
    return fetch_sql_rows(
        prepend_dependencies(f"-- uses: feeding_records\n{sql}"), data_dir
    )


def test_link_counts_are_within_five_percent_at_every_grain(spark, data_dir, tmp_path):
    sql = """
        SELECT dataset_name, year(make_timestamp(epoch_us(indexed_at))) AS indexed_year,
               count(DISTINCT (pred_name, prey_name))
        FROM feeding_records GROUP BY CUBE (dataset_name, indexed_year)
    """
    exact_counts = {
        (dataset, year): n for dataset, year, n in run_exact_query(sql, data_dir)
    }
    result = estimates.approx_link_counts(spark, data_dir, str(tmp_path)).collect()
    approx_counts = {(dataset, year): n for dataset, year, n in result}
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)
    sketches_df = spark.read.parquet(str(tmp_path / "link_sketches.parquet"))
    assert sketches_df.count() == sum(None not in group for group in exact_counts)


def test_richness_quantiles_are_within_rank_error_bound(spark, data_dir):
    sql = """
        SELECT dataset_name, count(DISTINCT prey_name) AS richness
        FROM feeding_records GROUP BY dataset_name, pred_name
    """
    richness_by_dataset = defaultdict(list)
    for dataset, richness in sorted(run_exact_query(sql, data_dir)):
        richness_by_dataset[dataset].append(richness)
    result = estimates.approx_richness_quantiles(spark, data_dir).collect()
    assert len(result) == 5 * len(richness_by_dataset)
    for dataset, percentile, n_predators, richness in result:
        assert n_predators == len(richness_by_dataset[dataset])
        ranks = [
            rank
            for rank, value in enumerate(richness_by_dataset[dataset], 1)
            if value == richness
        ]
        rank_error = min(abs(rank - percentile * n_predators / 100) for rank in ranks)
        assert rank_error <= 1 + n_predators / 1000


def test_frequent_prey_match_exact_counts(spark, data_dir):
    sql = """
        SELECT if(interaction_type IN ('eats', 'preysOn'), target_name, source_name)
        FROM interaction_export
        WHERE interaction_type IN ('eats', 'preysOn', 'eatenBy', 'preyedUponBy')
    """
    counts = Counter(name for (name,) in fetch_sql_rows(sql, data_dir) if name)
    expected = {name: n for name, n in counts.items() if 500 * n >= counts.total()}
    assert dict(estimates.approx_frequent_prey(spark, data_dir).collect()) == expected
