"""Test scratch tables and concurrent actions."""

from functools import partial
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from preyweb.parallel import run_concurrently
from preyweb.plans.breadth import prey_rank_frequency
from preyweb.scratch import (
    SCRATCH_DIR_CONF_KEY,
    IterationCheckpoint,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from tests.support import collect_rows


def get_first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_materialize_writes_to_configured_scratch_dir(spark):
    df = materialize(spark.range(3), "numbers")
    assert get_first_input_file(df).is_relative_to(spark.conf.get(SCRATCH_DIR_CONF_KEY))


def test_scratch_tables_use_zstd_compression(spark):
    metadata = pq.read_metadata(
        get_first_input_file(materialize(spark.range(0, 3, 1, 1), "numbers"))
    )
    assert metadata.row_group(0).column(0).compression == "ZSTD"


def test_cluster_without_shared_scratch_dir_raises():
    sc = SimpleNamespace(
        applicationId="other", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match=SCRATCH_DIR_CONF_KEY):
        create_scratch_folder(SimpleNamespace(sparkContext=sc, conf={}), "numbers")


def test_result_survives_loss_of_shuffle_outputs_and_cached_rdds(spark, golden_dir):
    result_df = prey_rank_frequency(spark, golden_dir)
    expected = collect_rows(result_df)
    jsc = spark.sparkContext._jsc
    jsc.env().mapOutputTracker().removeOutputsOnExecutor(jsc.env().executorId())
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert collect_rows(result_df) == expected


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_file = get_first_input_file(materialize(spark.range(3), "outside"))
    with scratch_scope(spark):
        (df,) = run_concurrently(spark, [lambda: materialize(spark.range(3), "inside")])
        scoped_file = get_first_input_file(df)
        assert scoped_file.exists()
    assert unscoped_file.exists()
    assert not scoped_file.exists()


def test_iteration_checkpoint_keeps_only_latest_state(spark):
    checkpoint = IterationCheckpoint("numbers")
    first_df, _ = checkpoint.save(spark.range(4), "count(*)")
    previous_file = get_first_input_file(first_df)
    second_df, total = checkpoint.save(first_df.filter("id > 1"), "sum(id)")
    assert (second_df.count(), total) == (2, 5)
    assert not previous_file.exists()


def test_concurrent_actions_have_isolated_local_properties(spark):
    barrier = Barrier(2, timeout=30)

    def set_and_get_label(label: str) -> str:
        spark.sparkContext.setLocalProperty("label", label)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("label")

    assert run_concurrently(
        spark, [partial(set_and_get_label, label) for label in "ab"]
    ) == ["a", "b"]


def test_pending_actions_are_skipped_after_failure(spark):
    started = []
    actions = [lambda: started.append(1), lambda: 1 / 0, lambda: started.append(3)]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, actions, max_running=1)
    assert started == [1]
