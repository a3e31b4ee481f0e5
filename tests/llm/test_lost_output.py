"""Test that operators return the same rows when Spark recomputes tasks, as after executor loss."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from preyweb.llm import jobs
from preyweb.llm.jaccard_join import BlockingConfig, jaccard_components
from preyweb.llm.kneser_ney import score_documents
from preyweb.llm.kneser_ney_training import train_kneser_ney
from preyweb.llm.mixing import MixConfig, cyclic_weights, plan_mix
from preyweb.llm.substring_dedup import remove_repeated_passages
from preyweb.session import changed_settings
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_text,
    with_edge_case_rows,
)
from tests.support import collect_rows

SMALL_BLOCKING = BlockingConfig(
    block_bytes=8_000, shard_bytes=16_000, block_rows=8, block_ones=1024
)
MANY_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "12",
}


def near_copies(docs: DataFrame) -> DataFrame:
    return jaccard_components(docs, blocking=SMALL_BLOCKING).drop("doc_key")


def passages(docs: DataFrame) -> DataFrame:
    return remove_repeated_passages(docs, 20, sizing=SMALL_BLOCKING).drop("removed")


def scores(docs: DataFrame) -> DataFrame:
    return score_documents(docs, train_kneser_ney(docs, records_per_shard=4000))


def mix(docs: DataFrame) -> DataFrame:
    docs_with_source = docs.withColumn("source", col("doc_id") % 4)
    return plan_mix(
        docs_with_source, MixConfig(cyclic_weights(1, 2, 3), docs_per_range=8)
    )


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Once per job, unregister every second map output of each shuffle created in this context."""
    spark_env = spark.sparkContext._jsc.env()
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    baseline_shuffle_id = spark.sparkContext._jsc.sc().newShuffleId()
    finished = Event()

    def remove_map_outputs() -> int:
        shuffles = map_output_tracker.shuffleStatuses().iterator()
        n_lost = 0
        while shuffles.hasNext():
            entry = shuffles.next()
            if entry._1() > baseline_shuffle_id:
                shuffle_status = entry._2()
                n_lost += shuffle_status.numAvailableMapOutputs() > 0
                for map_index in range(0, len(shuffle_status.mapStatuses()), 2):
                    shuffle_status.removeMapOutput(map_index, block_manager_id)
        map_output_tracker.incrementEpoch()
        return n_lost

    def poll_jobs() -> int:
        seen_job_ids, n_lost = set(), 0
        while not finished.wait(0.02):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - seen_job_ids:
                seen_job_ids |= new_job_ids
                n_lost += remove_map_outputs()
        return n_lost

    with ThreadPoolExecutor(1) as pool:
        n_lost_future = pool.submit(poll_jobs)
        try:
            yield
        finally:
            finished.set()
    assert n_lost_future.result() > 0


@pytest.mark.parametrize(
    "operator", [near_copies, passages, scores, mix, jobs.export_tokens]
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, tmp_path, operator):
    texts = [generate_text(seed, 150) for seed in range(40)]
    rows = with_edge_case_rows(
        [
            *texts,
            *(replace_random_words(texts[seed % 3], 1, seed) for seed in range(30)),
        ]
    )
    documents(spark, rows + rows[:1] * 20).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    expected = collect_rows(operator(docs))
    with changed_settings(spark, MANY_TASKS_CONF), losing_shuffle_output(spark):
        assert collect_rows(operator(docs)) == expected
