"""End-to-end job tests: compare results with reference SQL in DuckDB and check physical plans."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from preyweb.catalog import JOBS
from preyweb.scratch import materialize
from preyweb.statements import get_statement_names
from tests.support import (
    FILE_BASED_JOBS,
    get_physical_plan,
    get_sample_dir,
    write_inputs,
)

JOBS_WITH_SQL = [name for name in JOBS if name in get_statement_names()]
MAIN_JOBS = [
    "full_run",
    "diet_breadth",
    "prey_category_matrix",
    "resolve_terms",
    "diet_overlap",
]
JOBS_WITHOUT_SQL = sorted(JOBS.keys() - {*JOBS_WITH_SQL, *FILE_BASED_JOBS})

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.fixture(scope="module")
def folders(odd_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = write_inputs(tmp_path_factory.mktemp("empty"))
    return {"odd": odd_dir, "sample": get_sample_dir("sf0.01"), "empty": empty_dir}


@pytest.fixture(scope="module")
def checked_plans():
    """Fail any job that writes a scratch or published table using an unscalable operator."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer: DataFrameWriter, df: DataFrame) -> None:
        assert not UNSCALABLE_OPERATOR_PATTERN.search(get_physical_plan(df))
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield


@pytest.fixture(scope="module")
def runs(request, spark, folders, checked_plans):
    """Run the selected tests' jobs concurrently, since a single job leaves most cores idle."""

    def run_job(name: str, tables: str) -> DataFrame:
        return materialize(JOBS[name](spark, folders[tables]), "result")

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_sql_returns_distinct_rows_on_edge_case_data(runs, name, tables):
    rows = runs[name, tables].result().collect()
    assert len(rows) == len(set(rows)) > 0


def test_forward_edges_prunes_columns_and_pushes_down_filter(spark, odd_dir):
    plan = get_physical_plan(JOBS["forward_edges"](spark, odd_dir))
    assert "PushedFilters: [In(interaction_type, [eats,preysOn])]" in plan
    assert re.search("ReadSchema: (.*)", plan).group(1).count(":string") == 5


def test_top_prey_applies_partial_limit_before_shuffle(spark, odd_dir):
    plan = get_physical_plan(JOBS["top_prey_per_predator"](spark, odd_dir))
    assert "row_number(), 5, Partial" in plan
