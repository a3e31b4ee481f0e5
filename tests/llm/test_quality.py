import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from preyweb.llm import jobs
from preyweb.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from preyweb.llm.quality import filter_by_quality, compute_text_metrics, score_quality
from tests.llm.corpora import (
    documents,
    generate_text,
    sliding_windows,
    add_conflicting_columns,
    with_edge_case_rows,
    words,
)
from tests.support import create_df, get_physical_plan, collect_rows, get_sample_dir

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def compute_base_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = sliding_windows(tokens, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def test_metrics_match_python_reference(spark):
    half_repeated = " ".join(
        [*map(str, range(15)), *map(str, range(15)), *map(str, range(50, 80))]
    )
    texts = [
        generate_text(1, 49),
        generate_text(2, 50),
        generate_text(3, 60_000),
        half_repeated,
        "a <b> a <b> a\n#\n#\n",
    ]
    rows = with_edge_case_rows(texts)
    scored_df = score_quality(
        add_conflicting_columns(documents(spark, rows), "words", "kept", "votes")
    )
    assert collect_rows(scored_df.select(BASE_COLUMNS)) == Counter(
        (doc_id, *compute_base_metrics(text)) for doc_id, text in rows
    )
    assert scored_df.filter("kept AND base_failed OR p_good IS NULL").isEmpty()


def test_tolerates_single_negative_vote_but_rejects_low_quality_text(spark):
    good_texts = [generate_text(seed, 200) for seed in range(60)]
    repeated_lines_text = generate_text(70, 200) + "\nRefrain." * 6
    bad_texts = [
        " ".join(f"{word}###" for word in words(generate_text(seed, 200)))
        for seed in range(80, 90)
    ]
    rows = list(enumerate([repeated_lines_text, *good_texts, *bad_texts]))
    scored_by_id = {
        row.doc_id: row for row in score_quality(documents(spark, rows)).collect()
    }
    assert scored_by_id[0].objections == ["repeated_lines"]
    assert {doc_id for doc_id, row in scored_by_id.items() if row.kept} == set(
        range(61)
    )


def test_filter_preserves_clean_rows_and_input_columns(spark):
    rows = with_edge_case_rows(generate_text(seed, 120) for seed in range(30))
    filtered_df = filter_by_quality(
        add_conflicting_columns(documents(spark, rows), "doc_key", "row")
    )
    clean_rows = [row for row in rows if not compute_base_metrics(row[1])[-1]]
    assert collect_rows(filtered_df) == Counter(
        (*row, "clutter", "clutter") for row in clean_rows
    )


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = random.Random(5)
    accuracy = {GOOD: (0.95, 0.9, 0.8, 0.97, 0.7), BAD: (0.9, 0.6, 0.75, 0.5, 0.85)}
    true_labels = rng.choices([GOOD, BAD], [0.7, 0.3], k=30_000)
    votes = [
        (
            [
                rng.choices([label, -label, ABSTAIN], [p_correct, 1 - p_correct, 0.3])[
                    0
                ]
                for p_correct in accuracy[label]
            ],
        )
        for label in true_labels
    ]
    model = fit_label_model(create_df(spark, "votes array<int>", votes), 5)
    assert model.parameters() == pytest.approx(
        (0.7, *accuracy[GOOD], *accuracy[BAD]), abs=0.03
    )


def test_predictions_match_held_out_labels(spark):
    data_dir = get_sample_dir("sf0.01")
    labels_df = jobs.read_corpus_table(spark, data_dir, "labels")
    predictions_df = (
        jobs.document_quality(spark, data_dir)
        .join(labels_df, "doc_id")
        .filter("NOT base_failed")
    )
    assert predictions_df.agg(expr("avg(int(kept = (quality = 1)))")).first()[0] > 0.98


def test_empty_table(spark):
    assert score_quality(documents(spark, [])).isEmpty()


def test_metrics_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_physical_plan(
        compute_text_metrics(jobs.read_corpus_table(spark, get_sample_dir("sf0.001")))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
