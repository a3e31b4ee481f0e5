"""End-to-end job tests covering equivalence with reference SQL and the CLI."""

import duckdb
import pytest

from preyweb.llm import jobs
from preyweb.llm.__main__ import parse_args, run_job
from preyweb.llm.statements import NEAR_DUPLICATE_GROUPS_SQL, REPEATED_PASSAGES_SQL
from preyweb.llm.token_shards import checksum_token_shards
from tests.support import collect_rows, get_sample_dir


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            jobs.near_copy_groups, NEAR_DUPLICATE_GROUPS_SQL, id="near_copy_groups"
        ),
        pytest.param(
            jobs.repeated_passages, REPEATED_PASSAGES_SQL, id="repeated_passages"
        ),
    ],
)
def test_job_matches_reference_sql(spark, job, sql):
    data_dir = get_sample_dir("sf0.01")
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    expected = connection.sql(sql)
    result = job(spark, data_dir)
    assert result.columns == expected.columns
    assert sorted(collect_rows(result).elements()) == sorted(expected.fetchall())


def test_cli_writes_token_shards_and_manifest(spark, tmp_path):
    argv = ["token_files", "--data", get_sample_dir("sf0.001"), "--out", str(tmp_path)]
    run_job(spark, parse_args(argv))
    manifest = collect_rows(spark.read.parquet(f"{tmp_path}/token_files.parquet"))
    assert manifest and manifest == collect_rows(
        checksum_token_shards(spark, f"{tmp_path}/tokens")
    )
