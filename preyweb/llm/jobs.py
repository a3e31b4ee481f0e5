"""Corpus jobs. Each runs one operator with production settings on a directory of tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, expr, lit, sha2

from preyweb.llm.corpus import text_or_empty, words_of
from preyweb.llm.decontamination import flag_leaks
from preyweb.llm.encoders import WordEncoder
from preyweb.llm.html_extraction import extract_main_text
from preyweb.llm.jaccard_join import SimilarityConfig, jaccard_components
from preyweb.llm.kneser_ney import score_documents
from preyweb.llm.kneser_ney_training import train_kneser_ney
from preyweb.llm.licenses import scan_licenses
from preyweb.llm.line_dedup import remove_boilerplate_lines, visible_text
from preyweb.llm.mixing import MixConfig, cyclic_weights, plan_mix
from preyweb.llm.quality import score_quality
from preyweb.llm.substring_dedup import remove_repeated_passages
from preyweb.llm.token_shards import checksum_token_shards, write_token_shards
from preyweb.scratch import resolve_output_folder

TRAINING_MIX = MixConfig(cyclic_weights(1, 2, 3), scale=1.0, max_epochs=3)
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `pages` or `benchmark` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and report the matching items."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return flag_leaks(read_corpus_table(spark, data_dir), benchmark_df)


def pages_without_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text and remove boilerplate lines repeated across its site.

    Large sites have dozens of templates, so a line on just 1% of pages counts as boilerplate.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    text = visible_text(text_or_empty("html")).alias("text")
    return remove_boilerplate_lines(
        pages.select("page_id", "url", text), max_share=0.01
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality filter decision, with the underlying metrics and votes."""
    return score_quality(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "p_good",
        "objections",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity over three-word shingles."""
    similarity = SimilarityConfig(shingle_words=3, min_percent=90)
    components = jaccard_components(read_corpus_table(spark, data_dir), similarity)
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of words each document contributes to the training mix."""
    return plan_mix(read_corpus_table(spark, data_dir), TRAINING_MIX)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 35-word passages and return per-document counts and a hash of the kept words."""
    deduped_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir), window_words=35
    )
    kept_sha256 = sha2(array_join(words_of(col("text")), " "), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", kept_sha256.alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model with one seventh of the documents held out, then score them all."""
    docs = read_corpus_table(spark, data_dir)
    held_out = expr("crc32(string(doc_id)) % 7 <=> 2")
    model = train_kneser_ney(docs.filter(~held_out), order=3)
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license texts and notices in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_blocks",
        "n_template_blocks",
    )


def token_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents as token shards, then read the shards back and return their checksums."""
    return export_tokens(read_corpus_table(spark, data_dir), out_dir)


def export_tokens(
    docs: DataFrame, out_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write and checksum token shards for `docs`. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    spark = docs.sparkSession
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokens_dir = f"{resolve_output_folder(spark, out_dir)}/tokens"
    write_token_shards(
        docs, WordEncoder(f"{tokenizer_dir}/{TOKENIZER_FILE}"), END_ID, tokens_dir
    )
    return checksum_token_shards(spark, tokens_dir)
