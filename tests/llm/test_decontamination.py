import math
import re
from collections import Counter

import numpy as np
import pytest

from preyweb.llm.decontamination import (
    LeakSearchConfig,
    find_leaks,
    flag_leaks,
    remove_leaks,
)
from preyweb.llm.simhash import HammingIndex
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_text,
    sliding_windows,
    add_conflicting_columns,
    with_edge_case_rows,
    words,
)
from tests.support import create_df, collect_rows

PROMPT = "Read the passage below and then answer the question"
BENCHMARK_ITEMS = [
    *((number, generate_text(500 + number, 14 + 3 * number)) for number in range(16)),
    *(
        (number, f"{PROMPT} {generate_text(500 + number, 20)}")
        for number in range(16, 20)
    ),
    (20, "again " * 12),
    (21, "Two words"),
    (22, None),
]
ROWS = with_edge_case_rows(
    [
        *(
            f"{generate_text(n, 20)} {replace_random_words(text, n % 3, n)} {generate_text(50 + n, 20)}"
            for n, text in BENCHMARK_ITEMS[:20]
        ),
        *(" ".join(words(BENCHMARK_ITEMS[15][1])[:length]) for length in (55, 42, 39)),
        f"{BENCHMARK_ITEMS[1][1].upper()}### {BENCHMARK_ITEMS[2][1].replace(' ', ',  ')}",
        f"“{BENCHMARK_ITEMS[3][1].replace(' ', '—')}”",
        f"{PROMPT} {generate_text(70, 40)}",
    ]
)


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_df(spark, "item_id long, text", items)


def normalize_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\W_]+", (text or "").lower()))


def shingles(text: str | None) -> list[tuple]:
    return sliding_windows(normalize_words(text), 5)


def brute_force(rows: list[tuple]) -> Counter:
    """Find leaks by comparing each benchmark item with every document window of the same length."""
    items = [(item_id, Counter(shingles(text))) for item_id, text in BENCHMARK_ITEMS]
    item_frequency = Counter(shingle for _, counts in items for shingle in counts)

    def total_weight(counts: Counter) -> int:
        idf_counts = (
            (math.log1p(len(BENCHMARK_ITEMS) / (item_frequency[s] or 1)), n)
            for s, n in counts.items()
        )
        return sum(math.ceil(16 * idf) * n for idf, n in idf_counts)

    leaks = Counter()
    for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in rows):
        for item_id, item in (item for item in items if item[1] and doc_shingles):
            windows = map(
                Counter,
                sliding_windows(doc_shingles, min(len(doc_shingles), item.total())),
            )
            max_similarity = max(
                2 * total_weight(window & item) / total_weight(window + item)
                for window in windows
            )
            if max_similarity >= 0.8:
                leaks[doc_id, item_id, max_similarity] += 1
    for item_id, item in (
        (item_id, normalize_words(text)) for item_id, text in BENCHMARK_ITEMS
    ):
        for doc_id, text in rows if 0 < len(item) < 5 else ():
            if item in sliding_windows(normalize_words(text), len(item)):
                leaks[doc_id, item_id, 1.0] += 1
    return leaks


def test_full_radius_search_matches_brute_force(spark):
    leaks = find_leaks(
        documents(spark, ROWS),
        make_benchmark_df(spark),
        LeakSearchConfig(radius=64, n_blocks=8),
    )
    assert collect_rows(leaks.drop("doc_key")) == brute_force(ROWS)


def test_sharded_benchmark_uses_global_weights(spark):
    rows = [*ROWS, (99, f"{' '.join(words(BENCHMARK_ITEMS[15][1])[9:])} {PROMPT}")]
    config = LeakSearchConfig(radius=64, n_blocks=8, max_index_bytes=2000)
    leaks = find_leaks(documents(spark, rows), make_benchmark_df(spark), config)
    assert collect_rows(leaks.drop("doc_key")) == brute_force(rows)


def test_items_shorter_than_a_shingle_use_exact_matching(spark):
    # The items and documents are synthetic.
    question = "小鱼吃什么，大鱼吃什么？"
    items = [
        "Krill",
        "Who eats sand eels?",
        "WHO EATS SAND-EELS",
        question,
        "?!",
        "eels fast",
    ]
    texts = [
        "krill, krill",
        "So who eats sand eels",
        "fast krills",
        f"问：{question}",
        "who eats",
    ]
    leaks = find_leaks(
        documents(spark, enumerate(texts)), make_benchmark_df(spark, enumerate(items))
    )
    expected = [(0, 0, 1.0), (1, 1, 1.0), (1, 2, 1.0), (3, 3, 1.0)]
    assert collect_rows(leaks.drop("doc_key")) == Counter(expected)


def test_default_radius_finds_all_verbatim_and_nearly_all_edited_items(spark):
    actual = collect_rows(
        find_leaks(documents(spark, ROWS), make_benchmark_df(spark)).drop("doc_key")
    )
    expected = brute_force(ROWS)
    assert actual <= expected
    assert all(similarity < 0.9 for _, _, similarity in expected - actual)
    assert actual.total() >= 0.9 * expected.total() > 10


def test_flags_and_removes_leaks_with_sharded_benchmark(spark):
    rows = with_edge_case_rows(
        [
            generate_text(1, 90),
            f"{generate_text(2, 200_000)} {BENCHMARK_ITEMS[3][1]}",
            generate_text(600, 30),
        ]
    )
    docs = add_conflicting_columns(
        documents(spark, rows), "item_id", "similarity", "doc_key"
    )
    items = make_benchmark_df(
        spark,
        [*BENCHMARK_ITEMS[:20], BENCHMARK_ITEMS[3], (None, generate_text(600, 30))],
    )
    config = LeakSearchConfig(max_index_bytes=2000)
    flags = flag_leaks(docs, items, config).collect()
    assert len(flags) == len(rows)
    assert sorted((f.doc_id, f.item_ids) for f in flags if f.contaminated) == [
        (1, [3]),
        (2, []),
    ]
    decontaminated = remove_leaks(docs, items, config).select("doc_id", "text")
    assert collect_rows(decontaminated) == Counter([rows[0], *rows[3:]])


@pytest.mark.parametrize(("radius", "n_blocks"), [(19, 5), (3, 4), (5, 2)])
def test_hamming_index_finds_all_fingerprints_within_radius(radius, n_blocks):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 400, np.uint64)
    kinds = rng.integers(0, 3, 400)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: n % 22]) for n in range(400)
    ]
    queries = fingerprints ^ np.array(flip_masks, np.uint64)
    within_radius = np.bitwise_count(queries[:, None] ^ fingerprints) <= radius
    actual = HammingIndex(fingerprints, kinds, radius, n_blocks).neighbours(
        queries, kinds
    )
    assert np.array_equal(
        actual, np.argwhere(within_radius & (kinds[:, None] == kinds))
    )


def test_empty_tables(spark):
    assert flag_leaks(documents(spark, []), make_benchmark_df(spark)).isEmpty()
    assert find_leaks(documents(spark, ROWS), make_benchmark_df(spark, [])).isEmpty()
