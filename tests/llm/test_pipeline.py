import corpus_pipeline
from tests.llm.corpora import (
    replace_random_words,
    generate_text,
    add_conflicting_columns,
    words,
)
from tests.support import create_df

SCHEMA = "doc_id long, text, lang, source, n_chars long"
BENCHMARK_ITEM = generate_text(500, 30)


def write_tables(spark, data_dir, texts: list[str | None]):
    sources = ["a", "b", None]
    rows = [
        (n, text, None, sources[n % 3], len(text or "")) for n, text in enumerate(texts)
    ]
    docs = add_conflicting_columns(
        create_df(spark, SCHEMA, rows + rows[:1]), "row", "doc_key", "size"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, "item_id long, text", [(0, BENCHMARK_ITEM)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return docs


def test_each_stage_removes_only_the_documents_it_targets(spark, tmp_path):
    clean = [generate_text(seed, 200) for seed in range(30)]
    contaminated = f"{generate_text(30, 100)} {BENCHMARK_ITEM} {generate_text(31, 100)}"
    low_quality = [
        None,
        "too short",
        " ".join(f"{word}###" for word in words(generate_text(32, 200))),
    ]
    docs = write_tables(
        spark,
        tmp_path,
        [
            *clean,
            contaminated,
            clean[1],
            replace_random_words(clean[2], 2, 1),
            *low_quality,
        ],
    )
    results, input_dtypes = [], docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        results.append(docs.collect())

    filtered, deduplicated, decontaminated, mixed, written = (
        sorted(r.doc_id for r in rows) for rows in results
    )
    assert (filtered, deduplicated, decontaminated) == (
        [0, *range(33)],
        [*range(31)],
        [*range(30)],
    )
    assert written == mixed
    for source, target in {"a": 1000, "b": 2000, None: 3000}.items():
        assert (
            sum(len(words(row.text)) for row in results[3] if row.source == source)
            == target
        )
    assert all(row.n_chars == len(row.text) for row in results[3])


def test_output_is_empty_when_all_documents_are_filtered_out(spark, tmp_path):
    write_tables(spark, tmp_path, [None, "too short"])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
