"""Five-stage pipeline that converts raw documents into token files for training.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every
stage except the last returns the `documents` schema.

    spark-submit corpus_pipeline.py --data IN --out OUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from preyweb.llm.decontamination import remove_leaks
from preyweb.llm.jaccard_join import SimilarityConfig, deduplicate_by_component
from preyweb.llm.jobs import TRAINING_MIX, export_tokens, read_corpus_table
from preyweb.llm.mixing import mix_documents
from preyweb.llm.quality import filter_by_quality
from preyweb.scratch import create_scratch_folder, scratch_scope, write_table
from preyweb.session import build_session
from preyweb.sources.release import Release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or classified as junk by vote."""
    return filter_by_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    return deduplicate_by_component(
        docs, SimilarityConfig(shingle_words=5, min_percent=80)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return remove_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source reaches its target share of words."""
    return mix_documents(docs, TRAINING_MIX).withColumn(
        "n_chars", length("text").cast("long")
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the token shards, then read back and return each document's location and checksum."""
    return export_tokens(docs, out_dir)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", drop_near_copies),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet.

    Token files are written to `<out_dir>/tokens`, or to a scratch directory if `out_dir` is unset.
    """
    docs = read_corpus_table(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = create_scratch_folder(spark, name)
        options = {"out_dir": out_dir} if stage is write_tokens else {}
        docs = write_table(stage(spark, docs, sf_dir, **options), stage_dir)
        if previous_dir is not None:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


def main() -> None:
    """Write token files to `OUT/tokens` and one row per document to `OUT/tokens.parquet`."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with `documents` and `benchmark`"
    )
    parser.add_argument("--out", required=True, help="folder for the output")
    arguments = parser.parse_args()
    with build_session("corpus pipeline") as spark, scratch_scope(spark):
        Release(spark, arguments.out).store(
            "tokens", run(spark, arguments.data, arguments.out)
        )


if __name__ == "__main__":
    main()
