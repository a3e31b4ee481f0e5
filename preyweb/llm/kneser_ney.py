"""Text scoring with an interpolated modified Kneser-Ney model (Chen and Goodman 1999).

    p(w | h) = (c(hw) - D(c(hw)) + backoff(h) * p(w | h without its first word)) / total(h)

At the highest order, c is the raw n-gram count; at lower orders, it is the continuation count (the
number of distinct preceding words). D is one of three discounts. total(h) sums c over the words
that follow h, and backoff(h) sums their discounts. An unseen context backs off to the next lower
order, and the lowest order is interpolated with a uniform distribution over the vocabulary plus one
unknown word. The model is not pruned.

The model is stored as a directory of sorted hash arrays. Workers memory-map the files and share
their pages, so documents are scored map-side, without a join.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from preyweb.llm.arrays import hash_rows, segment_sums, split_text_batches, utf8_list
from preyweb.llm.corpus import select_id_and_text
from preyweb.llm.hash_arrays import ShardedHashTable
from preyweb.llm.words import ASCII_LOWER, split_words, window_starts
from preyweb.sources.files import StorePath

# Word ids start at 2. Out-of-vocabulary words map to 0.
START_ID, FIRST_WORD_ID = 1, 2

# Discounts are fixed-point multiples of this unit, so their sums are exact.
DISCOUNT_UNIT = 2.0**-20

_EOS_HASH = 0
_METADATA_FILE = "model.json"
_SLICE_BYTES = 3 << 20
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class KneserNeyModel:
    """Model metadata: the location of the tables and the global statistics.

    The tables are `words` (id, count) and, for each order k, `grams<k>` (c) and `contexts<k>`
    (total, backoff). `root` holds (total, backoff) for the empty context. `discounts` has one row
    per order, indexed by count from 0 to 3.
    """

    folder: str
    n_tokens: int
    n_words: int
    discounts: Sequence[Sequence[int]]
    root: Sequence[int]
    n_shards: dict[str, int]


def save_model(spark: SparkSession, model: KneserNeyModel) -> None:
    """Finalize the model directory by writing its metadata file."""
    (StorePath(spark, model.folder) / _METADATA_FILE).write_text(
        json.dumps(asdict(model))
    )


def load_model(spark: SparkSession, folder: str) -> KneserNeyModel:
    """Load a trained model from `folder`, which may have been moved since training."""
    path = StorePath(spark, folder)
    metadata = json.loads((path / _METADATA_FILE).read_text())
    return KneserNeyModel(**metadata | {"folder": path.qualified()})


def model_table(folder: str, name: str, n_shards: int) -> ShardedHashTable:
    """Return a handle to the named model table."""
    return ShardedHashTable(f"{folder}/{name}", n_shards, whole_hashes=name == "words")


def token_hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of ASCII-lowercased words, with EOS after each text, and the text offsets."""
    words = split_words(utf8_list(batch["text"]), ASCII_LOWER)
    hashes = np.insert(words.hashes, words.bounds[1:], _EOS_HASH)
    return hashes, words.bounds + np.arange(len(words.bounds))


def ngram_columns(
    token_ids: np.ndarray, offsets: np.ndarray, order: int
) -> list[np.ndarray]:
    """Return the n-gram ending at each token as columns, left-padding each text with `START_ID`."""
    padded = np.insert(token_ids, np.repeat(offsets[:-1], order - 1), START_ID)
    starts, _ = window_starts(offsets + (order - 1) * np.arange(len(offsets)), order)
    return [padded[starts + position] for position in range(order)]


def score_documents(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each row.

    `score` is the log10 probability of the full text, including EOS. `base_score` is the same under
    an add-one unigram baseline. A null or blank text is scored as a single EOS token. Rows are
    scored independently, so ids may be null or duplicated. Empty input produces an empty result.

    A model on a mounted file system is memory-mapped in place, regardless of size. For any other
    store, tasks download the files they need to the executor's disk and memory-map those.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_Scorer(model).score, split_text_batches(batches, _SLICE_BYTES))

    scores = select_id_and_text(docs).mapInArrow(score_batches, _SCORE_SCHEMA)
    return scores.selectExpr("*", "pow(10, -score / n_tokens) AS perplexity")


class _Scorer:
    """Scores record batches against the model tables on a worker."""

    def __init__(self, model: KneserNeyModel):
        self._model, folder = model, model.folder
        self._tables = {
            name: model_table(folder, name, n) for name, n in model.n_shards.items()
        }

    def score(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, offsets = token_hashes(batch)
        token_ids, counts = self._tables["words"].look_up(hash_rows([hashes]), 2)
        baseline_probs = (counts + 1) / (self._model.n_tokens + self._model.n_words + 1)
        probs = self._probabilities(
            ngram_columns(token_ids, offsets, len(self._model.discounts))
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": segment_sums(counts > 0, offsets),
                "base_score": np.add.reduceat(np.log10(baseline_probs), offsets[:-1]),
                "score": np.add.reduceat(np.log10(probs), offsets[:-1]),
            }
        )

    def _probabilities(self, ngrams: list[np.ndarray]) -> np.ndarray:
        """Interpolate from the lowest order up, looking up only n-grams whose suffix was seen."""
        probs = np.full(len(ngrams[0]), 1 / (self._model.n_words + 1))
        idx, counts = np.arange(len(probs)), np.ones(len(probs), np.uint64)
        for order, discounts in enumerate(self._model.discounts, 1):
            total, backoff = self._contexts(
                [column[idx] for column in ngrams[-order:-1]], idx
            )
            idx, counts, backoff, total = (
                a[total > 0] for a in (idx, counts, backoff, total)
            )
            candidates = np.flatnonzero(counts)
            hashes = hash_rows([column[idx[candidates]] for column in ngrams[-order:]])
            counts[candidates] = self._tables[f"grams{order}"].look_up(hashes, 1)[0]
            adjustment = (
                backoff * probs[idx] - np.array(discounts)[np.minimum(counts, 3)]
            )
            probs[idx] = (counts + adjustment * DISCOUNT_UNIT) / total
        return probs

    def _contexts(self, history: list[np.ndarray], token_idx: np.ndarray) -> np.ndarray:
        if not history:
            return np.repeat([self._model.root], len(token_idx), axis=0).T
        return self._tables[f"contexts{len(history) + 1}"].look_up(
            hash_rows(history), 2
        )
