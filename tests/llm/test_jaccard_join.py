from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest

from preyweb.llm.jaccard_join import (
    BlockingConfig,
    SimilarityConfig,
    jaccard_components,
    deduplicate_by_component,
)
from preyweb.llm.sparse_product import overlap_counts
from tests.llm.corpora import (
    documents,
    replace_random_words,
    split_lowercase_words,
    generate_text,
    sliding_windows,
    add_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import collect_rows

NUMBERS = [str(number) for number in range(22)]
ROWS = with_edge_case_rows(
    [
        *(
            f"{generate_text(100, 60)} {generate_text(seed, 3 * seed)}"
            for seed in range(20)
        ),
        *(
            replace_random_words(generate_text(101, 130), seed % 6, seed)
            for seed in range(80)
        ),
        *accumulate(
            range(25),
            lambda text, seed: replace_random_words(text, 1, seed),
            initial=generate_text(102, 70),
        ),
        *[generate_text(103, 40)] * 30,
        generate_text(103, 40).replace("a", "A").replace(" ", "\t "),
        *(" ".join(NUMBERS[:length]) for length in (22, 20, 17)),
        "two WORDS",
        generate_text(104, 60_000),
        replace_random_words(generate_text(104, 60_000), 500, 1),
    ]
)


def brute_force(rows: list[tuple], similarity: SimilarityConfig) -> Counter:
    token_lists = [split_lowercase_words(text) for _, text in rows]
    shingle_sets = [
        set(sliding_windows(t, min(len(t), similarity.shingle_words))) if t else set()
        for t in token_lists
    ]
    components = [{i} for i in range(len(rows))]
    degrees = Counter()
    for a, b in combinations(range(len(rows)), 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        union_size = len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        if (
            intersection_size
            and 100 * intersection_size >= similarity.min_percent * union_size
        ):
            degrees.update([a, b])
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    member_ids = [
        [rows[i][0] for i in component if rows[i][0] is not None]
        for component in components
    ]
    return Counter(
        (row[0], len(shingle_sets[i]), min(member_ids[i], default=None), degrees[i])
        for i, row in enumerate(rows)
    )


@pytest.mark.parametrize(
    ("similarity", "blocking"),
    [
        (SimilarityConfig(3, 90), BlockingConfig(40_000, 70_000, 8, 512)),
        (SimilarityConfig(), BlockingConfig()),
    ],
)
def test_matches_brute_force(spark, similarity, blocking):
    docs = add_conflicting_columns(
        documents(spark, ROWS), "row", "size", "block", "copies"
    )
    components = jaccard_components(docs, similarity, blocking).drop(
        "is_first", "doc_key"
    )
    assert collect_rows(components) == brute_force(ROWS, similarity)


def test_keeps_one_row_per_component(spark):
    text = generate_text(1, 200)
    other = generate_text(2, 200)
    rows = [
        (None, text),
        (3, replace_random_words(text, 1, 1)),
        (5, text),
        (3, other),
        (3, other),
        (8, None),
    ]
    deduplicated = deduplicate_by_component(
        add_conflicting_columns(documents(spark, rows), "doc_key")
    )
    assert collect_rows(deduplicated) == Counter(
        (*rows[i], "clutter") for i in (1, 3, 5)
    )


def test_overlap_counts_sums_dense_and_sparse_columns():
    rng = np.random.default_rng(3)
    matrix = rng.random((300, 6000)) < np.where(np.arange(6000) < 2500, 0.5, 0.01)
    rows = [np.flatnonzero(row) for row in matrix]
    expected = matrix[:120].astype(float) @ matrix[120:].T
    assert np.array_equal(overlap_counts(rows[:120], rows[120:]), expected)
    assert overlap_counts(rows[:2], []).shape == (2, 0)


def test_empty_table(spark):
    assert jaccard_components(documents(spark, [])).isEmpty()
