from collections import Counter
from dataclasses import replace

import pytest

from preyweb.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_documents,
    named_weights,
    plan_mix,
)
from tests.llm.corpora import (
    generate_text,
    add_conflicting_columns,
    with_edge_case_rows,
    words,
)
from tests.support import create_df, collect_rows

SCHEMA = "doc_id long, text, source"
RECIPE = MixConfig(cyclic_weights(1, 2, 3), docs_per_range=7)
SOURCES = ("big", "big", "big", "Zed", "é", None)
ROWS = [
    *(
        (doc_id, text, SOURCES[(doc_id or 0) % 6])
        for doc_id, text in with_edge_case_rows(
            generate_text(seed, 20 + seed) for seed in range(150)
        )
    ),
    *[(500, generate_text(500, 30), "big")] * 20,
    (501, generate_text(501, 30_000), "long"),
    (502, "just three words", "tiny"),
    (503, None, "wordless"),
]


def expected_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(
        add_conflicting_columns(create_df(spark, SCHEMA, ROWS), "size", "key"), RECIPE
    ).collect()


def test_each_source_meets_its_target_word_count(plan):
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += len(words(text))
    assert Counter((r.doc_id, r.size) for r in plan) == Counter(
        (doc_id, len(words(text))) for doc_id, text, _ in ROWS
    )
    targets = expected_targets(sizes)
    assert targets["tiny"] == 9
    for source, target in targets.items():
        rows = [row for row in plan if row.source == source]
        assert all(r.target == pytest.approx(target) for r in rows)
        assert all(
            r.source_size == sizes[source] and r.taken <= 3 * r.size for r in rows
        )
        assert abs(sum(row.taken for row in rows) - target) <= 0.5
        epochs = [row.taken / row.size for row in rows if row.size] or [0]
        assert max(epochs) - min(epochs) <= 1
        assert sum(epoch % 1 > 0 for epoch in epochs) <= 1


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(spark, plan):
    shuffled = create_df(spark, SCHEMA, ROWS[::-1]).repartition(5)
    baseline = Counter(map(tuple, plan))
    assert (
        collect_rows(plan_mix(shuffled, replace(RECIPE, docs_per_range=1000)))
        == baseline
    )
    assert collect_rows(plan_mix(shuffled, replace(RECIPE, seed=1))) != baseline


def test_mixed_documents_match_planned_word_counts(spark, plan):
    docs = add_conflicting_columns(
        create_df(spark, SCHEMA, ROWS), "size", "row", "taken"
    )
    mixed = mix_documents(docs, RECIPE)
    assert mixed.dtypes == docs.dtypes
    planned_counts = Counter()
    actual_counts = Counter()
    for row in plan:
        planned_counts[row.doc_id, row.source] += row.taken
    for row in mixed.collect():
        actual_counts[row.doc_id, row.source] += len(words(row.text))
        assert any(
            i == row.doc_id and (text or "").startswith(row.text) for i, text, _ in ROWS
        )
    assert actual_counts == planned_counts


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [
        (n, "w " * 10, source) for n, source in enumerate(["a", "b", "c", None] * 5)
    ]
    config = MixConfig(named_weights({"a": 3, None: 1}), scale=0.5)
    words_per_source = (
        plan_mix(create_df(spark, SCHEMA, rows), config).groupBy("source").sum("taken")
    )
    assert dict(words_per_source.collect()) == {"a": 75, "b": 0, "c": 0, None: 25}


def test_empty_table(spark):
    assert plan_mix(create_df(spark, SCHEMA, []), RECIPE).isEmpty()
