import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark import SparkFiles

from preyweb.llm import array_files, jobs
from preyweb.llm.hash_arrays import ShardedHashTable
from preyweb.llm.kneser_ney import _Scorer, load_model, score_documents
from preyweb.llm.kneser_ney_training import train_kneser_ney
from preyweb.llm.packets import assign_shards
from tests.llm.corpora import (
    documents,
    split_lowercase_words,
    generate_text,
    sliding_windows,
    add_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import get_sample_dir

START, END = 0, 1
TRAINING_ROWS = with_edge_case_rows(generate_text(seed, 150) for seed in range(60))
HELD_OUT_ROWS = [
    (100, generate_text(100, 20_000)),
    (101, "utterly NEW words of the"),
    (102, generate_text(3, 40)),
]


class ReferenceModel:
    """Textbook recursive implementation of modified Kneser-Ney smoothing using dictionaries."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        ngram_counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.counts = Counter()
        self.discount = {}
        self.total = Counter()
        self.spare = Counter()
        for _ in range(order):
            n = Counter(ngram_counts.values())
            ratio = n[1] / (n[1] + 2 * n[2])
            for ngram, count in ngram_counts.items():
                k = min(count, 3)
                self.counts[ngram] = count
                self.discount[ngram] = k - (k + 1) * ratio * n[k + 1] / n[k]
                self.total[ngram[:-1]] += count
                self.spare[ngram[:-1]] += self.discount[ngram]
            self.vocabulary, ngram_counts = list(ngram_counts), Counter(
                ngram[1:] for ngram in ngram_counts
            )

    def grams(self, text: str | None) -> list[tuple]:
        return sliding_windows(
            [START] * (self.order - 1) + [*split_lowercase_words(text), END], self.order
        )

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.vocabulary) + 1)
        )
        if not self.total[ngram[:-1]]:
            return lower_order_prob
        discounted_count = self.counts[ngram] - self.discount.get(ngram, 0)
        return (
            discounted_count + self.spare[ngram[:-1]] * lower_order_prob
        ) / self.total[ngram[:-1]]


@pytest.mark.parametrize(("order", "records_per_shard"), [(2, 1 << 20), (3, 700)])
def test_scores_match_reference_model(spark, tmp_path, order, records_per_shard):
    docs = add_conflicting_columns(documents(spark, TRAINING_ROWS), "shard", "score")
    train_kneser_ney(docs, order, str(tmp_path / "a model"), records_per_shard)
    model = load_model(spark, str((tmp_path / "a model").rename(tmp_path / "moved")))
    rows = TRAINING_ROWS + HELD_OUT_ROWS
    scores = score_documents(
        add_conflicting_columns(documents(spark, rows), "score"), model
    )

    reference = ReferenceModel([text for _, text in TRAINING_ROWS], order)
    counts = Counter(
        ngram[-1] for _, text in TRAINING_ROWS for ngram in reference.grams(text)
    )
    add_one_total = counts.total() + len(counts) + 1
    expected = [
        (
            -1 if doc_id is None else doc_id,
            len(ngrams),
            sum(ngram[-1] in counts for ngram in ngrams),
            sum(
                math.log10((counts[ngram[-1]] + 1) / add_one_total) for ngram in ngrams
            ),
            sum(math.log10(reference.probability(ngram)) for ngram in ngrams),
        )
        for doc_id, ngrams in ((doc_id, reference.grams(text)) for doc_id, text in rows)
    ]
    assert (model.n_tokens, model.n_words) == (counts.total(), len(counts))
    actual = sorted(scores.drop("perplexity").fillna(-1).collect())
    np.testing.assert_allclose(actual, sorted(expected), rtol=1e-5)
    history = ("of", "the")[3 - order :]
    vocabulary_with_oov = [*reference.vocabulary, ("unknown",)]
    assert sum(
        reference.probability(history + word) for word in vocabulary_with_oov
    ) == pytest.approx(1)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    held_out = jobs.language_model_scores(spark, get_sample_dir("sf0.01")).filter(
        "held_out"
    )
    score, base_score = held_out.groupBy().sum("score", "base_score").first()
    assert base_score < score < 0


def test_workers_fetch_and_cache_model_from_remote_storage(
    spark, tmp_path, monkeypatch
):
    model = train_kneser_ney(
        documents(spark, TRAINING_ROWS), 2, str(tmp_path / "model"), 700
    )
    docs = documents(spark, [(1, "of the")])
    expected = score_documents(docs, model).drop("perplexity").first().asDict()

    # Spark cannot open this fake store, so only the worker code can read the model.
    remote_model = replace(model, folder="store:model")
    original_locate = array_files._locate
    store = SubTreeFileSystem(str(tmp_path), LocalFileSystem())

    def locate_in_store(location: str) -> tuple:
        scheme, _, path = location.partition(":")
        return (store, path) if scheme == "store" else original_locate(location)

    def score_and_list_cached_files() -> dict:
        scores = _Scorer(remote_model).score(
            pa.record_batch({"doc_id": [1], "text": ["of the"]})
        )
        assert scores.to_pylist() == [expected]
        return {path: path.stat().st_ino for path in tmp_path.glob("*.arrow")}

    score_documents(docs, remote_model)
    monkeypatch.setattr(array_files, "_locate", locate_in_store)
    monkeypatch.setattr(SparkFiles, "getRootDirectory", lambda: str(tmp_path))
    cached_files = score_and_list_cached_files()
    assert 0 < len(cached_files) < len(list(tmp_path.glob("model/*.arrow")))
    assert score_and_list_cached_files() == cached_files


def test_empty_tables(spark):
    model = train_kneser_ney(documents(spark, []), order=2)
    assert score_documents(documents(spark, []), model).isEmpty()
    assert tuple(score_documents(documents(spark, [(1, "a")]), model).first()) == (
        1,
        2,
        0,
        0,
        0,
        1,
    )


@pytest.mark.parametrize("whole_hashes", [False, True])
@pytest.mark.parametrize("size", [0, 2, 5000])
def test_hash_table_returns_stored_values_and_zero_for_missing_keys(
    tmp_path, size, whole_hashes
):
    hashes = np.random.default_rng(size).integers(0, 2**64, size + 500, np.uint64)
    values = np.zeros((2, len(hashes)), np.uint64)
    values[:, :size] = [hashes[:size] % 7 + 1, hashes[:size] >> 20]
    table = ShardedHashTable(f"{tmp_path.as_uri()}/table", 3, whole_hashes)
    for shard in range(3):
        indices = np.flatnonzero(assign_shards(hashes[:size], 3) == shard)
        table.write_shard(shard, hashes[indices], values[:, indices])
    assert np.array_equal(table.look_up(hashes, 2), values)
