"""Tests that unordered tables are written without a sort, so they never spill."""

from collections import Counter
from contextlib import ExitStack

import pytest

from preyweb.session import files_kept_open
from preyweb.sources.release import Release
from preyweb.sources.tsv import Layout
from tests.support import create_df, collect_rows, written_plans

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.mark.parametrize("header", [None, ["name"]])
def test_write_skips_sort_even_if_first_row_is_quarantined(spark, tmp_path, header):
    # The malformed names are synthetic test data.
    names = [("a\tb",), ("\ufeffeel",), ("c\nd",), ("\ufeffcod",), ("ling",)]
    df = create_df(spark, "name", names).coalesce(1)
    layout = Layout(header=header, gzip=True)
    release = Release(spark, str(tmp_path))
    original_limit = spark.conf.get(MAX_CONCURRENT_WRITERS_KEY)
    with written_plans() as plans:
        assert release.publish("names", df, layout).n_quarantined == 2
    assert not any("Sort" in plan for plan in plans)
    assert collect_rows(release.read("names", df.schema, layout)) == Counter(names)
    assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == original_limit


def test_writer_limit_is_restored_only_after_last_overlapping_context_exits(spark):
    original_limit = spark.conf.get(MAX_CONCURRENT_WRITERS_KEY)
    with ExitStack() as first_context:
        first_context.enter_context(files_kept_open(spark, 2))
        with files_kept_open(spark, 2):
            first_context.close()
            assert int(spark.conf.get(MAX_CONCURRENT_WRITERS_KEY)) > 2
    assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == original_limit
