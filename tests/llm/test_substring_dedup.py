import hashlib
from collections import Counter

import numpy as np
import pytest

from preyweb.llm import jobs
from preyweb.llm.blocks import PartitionSizing
from preyweb.llm.substring_dedup import CountMinConfig, remove_repeated_passages
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_text,
    sliding_windows,
    add_conflicting_columns,
    with_edge_case_rows,
    words,
)
from tests.support import get_physical_plan, collect_rows, get_sample_dir

PASSAGE = generate_text(100, 30)
ROWS = with_edge_case_rows(
    [
        *(generate_text(seed, 60) for seed in range(10)),
        *(
            f"{generate_text(seed, 15)} {PASSAGE}\n{generate_text(seed + 50, 15)}"
            for seed in range(10, 40)
        ),
        PASSAGE,
        PASSAGE.upper(),
        replace_random_words(generate_text(5, 60), 2, 1),
        f"{generate_text(41, 8)} between {generate_text(41, 8)}",
        f"{generate_text(42, 7)} between {generate_text(42, 7)}",
        f"{generate_text(43, 100_000)} {PASSAGE}",
    ]
)


def find_duplicate_positions(rows: list[tuple], window_size: int) -> list[set[int]]:
    windows_per_doc = [sliding_windows(words(text), window_size) for _, text in rows]
    counts = Counter(window for windows in windows_per_doc for window in windows)
    return [
        {
            start + offset
            for start, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(window_size)
        }
        for windows in windows_per_doc
    ]


def remove_words_at(text: str | None, positions: set[int]) -> str:
    return " ".join(
        word for index, word in enumerate(words(text)) if index not in positions
    )


@pytest.mark.parametrize(
    "sketch", [CountMinConfig(), CountMinConfig(depth=1, counters_per_key=0.01)]
)
def test_matches_brute_force_despite_sketch_collisions(spark, sketch):
    docs_df = add_conflicting_columns(
        documents(spark, ROWS), "block", "shard", "removed"
    )
    actual = Counter()
    for row in remove_repeated_passages(
        docs_df, 8, sketch, PartitionSizing(50_000, 90_000)
    ).collect():
        removed_positions = frozenset(
            position for span in row.removed for position in range(*span)
        )
        assert len(removed_positions) == row.n_removed
        actual[
            row.doc_id, row.n_words, removed_positions, " ".join(words(row.text))
        ] += 1
    assert actual == Counter(
        (
            doc_id,
            len(words(text)),
            frozenset(positions),
            remove_words_at(text, positions),
        )
        for (doc_id, text), positions in zip(ROWS, find_duplicate_positions(ROWS, 8))
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "Title\n\na b c\n  end"), (2, "a b c")]
    deduplicated_df = remove_repeated_passages(documents(spark, rows), 3).select(
        "doc_id", "text"
    )
    assert dict(deduplicated_df.collect()) == {1: "Title\n\n\n  end", 2: ""}


def test_sketch_never_underestimates_and_has_low_false_positive_rate():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**32, 200_000, np.uint64))
    estimates = CountMinConfig().estimate(np.concatenate([keys, keys[:1000]]))
    assert (estimates[:1000] == 2).all()
    assert (estimates[1000 : len(keys)] == 2).mean() < 0.02


def test_job_matches_brute_force_on_sample_with_single_scan(spark):
    data_dir = get_sample_dir("sf0.001")
    rows = jobs.read_corpus_table(spark, data_dir).select("doc_id", "text").collect()
    result_df = jobs.repeated_passages(spark, data_dir)
    assert collect_rows(result_df) == Counter(
        (
            doc_id,
            len(words(text)),
            len(positions),
            hashlib.sha256(remove_words_at(text, positions).encode()).hexdigest(),
        )
        for (doc_id, text), positions in zip(rows, find_duplicate_positions(rows, 35))
    )
    assert (
        get_physical_plan(result_df)
        .split("== Initial Plan ==")[0]
        .count("Scan parquet")
        == 1
    )


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
