from collections import Counter

from pyspark.sql.functions import spark_partition_id

from preyweb.llm import html_extraction, jobs, substring_dedup
from preyweb.llm.blocks import PartitionSizing
from preyweb.llm.copies import expand_copies, number_copies
from preyweb.session import changed_settings
from tests.llm.corpora import documents, generate_text, with_edge_case_rows
from tests.support import create_df, collect_rows

TEXT = generate_text(1, 60)


def test_number_copies_preserves_rows_and_limits_duplicates(spark):
    rows = (
        with_edge_case_rows([TEXT])
        + [(0, TEXT)] * 500
        + [(None, None)] * 40
        + [(0, "another")]
    )
    numbered = number_copies(documents(spark, rows), "doc_id", max_alike=2)
    assert collect_rows(numbered.select("doc_id", "text")) == Counter(rows)
    assert max(collect_rows(numbered).values()) <= 2
    assert number_copies(documents(spark, []), "doc_id").isEmpty()


def test_expand_copies_distributes_copies_across_tasks(spark):
    copy_counts = create_df(
        spark, "name, copies long", [("many", 1005), ("even", 10), ("one", 1)]
    )
    copies = expand_copies(copy_counts, per_bundle=10)
    actual = copies.withColumn("task", spark_partition_id()).collect()
    expected = [
        (name, index)
        for name, n_copies in copy_counts.collect()
        for index in range(n_copies)
    ]
    assert sorted((row.name, row["copy"]) for row in actual) == sorted(expected)
    assert max(Counter(row.task for row in actual).values()) < 300


def test_duplicate_documents_are_split_across_blocks(spark, monkeypatch):
    remove_spans = substring_dedup._without_spans

    def remove_spans_with_size_check(docs, *args):
        assert len(docs) < 200
        return remove_spans(docs, *args)

    monkeypatch.setattr(substring_dedup, "_without_spans", remove_spans_with_size_check)
    docs = documents(spark, [(1, TEXT)] * 600 + [(2, generate_text(2, 60))])
    result = substring_dedup.remove_repeated_passages(
        docs, sizing=PartitionSizing(block_bytes=30_000)
    )
    assert collect_rows(result.select("doc_id", "n_removed")) == {
        (1, 60): 600,
        (2, 0): 1,
    }


def test_duplicate_pages_are_split_across_cohorts(spark, monkeypatch):
    extract = html_extraction._extract

    def extract_with_size_check(cohort, search):
        assert len(cohort) < 2 * search.cohort_pages
        return extract(cohort, search)

    monkeypatch.setattr(html_extraction, "_extract", extract_with_size_check)
    pages = create_df(
        spark, "page_id long, url, html", [(1, "http://a.test", "<p>Same")] * 2000
    )
    texts = html_extraction.extract_main_text(pages).select("page_id", "text")
    assert collect_rows(texts) == {(1, "Same"): 2000}


def test_export_tokens_splits_duplicate_documents_across_shards(spark, tmp_path):
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        exported = jobs.export_tokens(
            documents(spark, [(1, TEXT)] * 400), str(tmp_path)
        ).collect()
    n_tokens = exported[0].n_tokens
    assert sorted(row.start for row in exported) == list(
        range(0, 400 * n_tokens, n_tokens)
    )
    assert len({(row.doc_id, row.ids_crc32) for row in exported}) == 1
    assert len(list(tmp_path.glob("tokens/shard-*.arrow"))) > 3
