"""Exact n-gram Jaccard similarity self-join, implemented as a blocked sparse matrix product.

Given a matrix with one row per distinct text and one column per shingle, multiplying it by its
transpose yields all pairwise overlaps. Two filters based on set size prune nearly all pairs:

- Prefix filter: at threshold t, a row of n shingles needs an overlap of t * n. With columns sorted
  by ascending frequency, matching rows must share one of their first (1 - t) * n + 1 columns
  (Chaudhuri, Ganti and Kaushik 2006). Most rows have only unique prefix shingles and are pruned.
- Length filter: the sizes of two matching rows are within a factor of t.

The remaining rows are partitioned into bounded-size blocks that co-locate likely matches. A row is
assigned to a tile (a pair of blocks) only if the filters leave it a candidate there. Each tile
computes its overlaps and emits one row per matched text instead of one per pair, so a large cluster
of near-duplicates is spread over many tiles and its pairs are never shuffled.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, monotonically_increasing_id

from preyweb.llm.arrays import segment_offsets, concat_ranges, run_starts, utf8_list
from preyweb.llm.blocks import (
    ShardRequest,
    PartitionSizing,
    TextBlocks,
    build_short_key_request,
)
from preyweb.llm.corpus import (
    digest,
    doc_key,
    select_id_and_text,
    keyed_rows,
    workspace,
)
from preyweb.llm.sparse_product import overlap_counts
from preyweb.llm.words import ASCII_LOWER, hash_windows, split_words, window_starts
from preyweb.operators.graph.components import connected_components
from preyweb.operators.relational import null_safe_join, add_row_numbers
from preyweb.operators.salting import join_salted
from preyweb.scratch import (
    materialize,
    materialize_with_metric,
    create_scratch_folder,
    write_table,
)

_MATRIX_ROW_SCHEMA = "row long, text_key binary, copies long, size long, leading array<long>, shingles binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their shingle sets have a Jaccard similarity of at least `min_percent`."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingles need a word, and min_percent must be from 1 to 100"
            )


@dataclass(frozen=True)
class BlockingConfig(PartitionSizing):
    """Adds row and nonzero limits per matrix block. An oversized row gets its own block."""

    block_rows: int = 1024
    block_ones: int = 1 << 19


def jaccard_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns `doc_id`, `n_shingles`, `component_id`, `n_links`, `is_first` and `doc_key` for each
    input row. Empty input produces an empty result.

    Words are ASCII-lowercased and shingles are compared by 64-bit hash. A text shorter than the
    shingle length has one shingle. A null or blank text has none and never matches.
    `component_id` is the smallest id in the component, and `is_first` flags that document. Ties
    are broken by `doc_key`, and null ids sort last. Duplicate rows match each other and get the
    same result.
    """
    result_folder = create_scratch_folder(docs.sparkSession, "jaccard-components")
    with workspace(docs.sparkSession):
        matrix = _build_matrix_rows(select_id_and_text(docs), similarity, blocking)
        tiles = _assign_tiles(matrix, similarity, blocking).groupBy(
            "low_block", "high_block"
        )
        links = tiles.applyInArrow(
            lambda tile: _find_tile_links(tile, similarity),
            "row long, root long, n_links long",
        )
        components = _label_documents(docs, matrix, materialize(links, "links"))
        return write_table(components, result_folder)


def deduplicate_by_component(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row of each near-duplicate component, preserving all input columns."""
    representatives = jaccard_components(docs, similarity).filter("is_first")
    distinct_rows = keyed_rows(docs, doc_key()).dropDuplicates(["doc_key"])
    return distinct_rows.join(representatives, "doc_key", "left_semi").select("row.*")


def _build_matrix_rows(
    docs: DataFrame, similarity: SimilarityConfig, sizing: PartitionSizing
) -> DataFrame:
    """Build one row per distinct text, with its potentially shared prefix shingles in `leading`."""
    distinct_texts = docs.groupBy("text").agg(count("*").alias("copies"))
    indexed_texts = distinct_texts.withColumns(
        {"row": monotonically_increasing_id(), "text_key": digest("text")}
    )
    texts, n_bytes = materialize_with_metric(
        indexed_texts, "texts", "sum(octet_length(text))"
    )
    blocks = TextBlocks(texts, n_bytes or 0, sizing)
    shingler = _Shingler(similarity, blocks.n_shards)
    buckets = blocks.ask(shingler.question, [4], _frequency_buckets)
    return materialize(
        blocks.apply(shingler.matrix_rows, _MATRIX_ROW_SCHEMA, buckets), "matrix"
    )


@dataclass(frozen=True)
class _Shingler:
    similarity: SimilarityConfig
    n_shards: int

    def question(self, texts: pa.Table) -> ShardRequest:
        return build_short_key_request(np.concatenate(self._sets(texts)), self.n_shards)

    def matrix_rows(self, texts: pa.Table, responses: np.ndarray) -> pa.Table:
        sets = self._sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        record_idx = build_short_key_request(
            np.concatenate(sets), self.n_shards
        ).record_of
        buckets = np.split(
            responses[record_idx].astype(np.uint8), segment_offsets(sizes)[1:-1]
        )
        prefixes = list(map(self._shared_leading, sets, buckets))
        serialized = [
            s.tobytes() if len(prefix) else None for s, prefix in zip(sets, prefixes)
        ]
        return pa.table(
            {name: texts[name] for name in ("row", "text_key", "copies")}
            | {
                "size": sizes,
                "leading": pa.array(prefixes, pa.list_(pa.int64())),
                "shingles": pa.array(serialized, pa.binary()),
            }
        )

    def _shared_leading(
        self, shingles: np.ndarray, freq_buckets: np.ndarray
    ) -> np.ndarray:
        prefix_length = len(shingles) * (100 - self.similarity.min_percent) // 100 + 1
        prefix_idx = np.argsort(freq_buckets, kind="stable")[:prefix_length]
        return shingles[prefix_idx[freq_buckets[prefix_idx] > 0]].view(np.int64)

    def _sets(self, texts: pa.Table) -> list[np.ndarray]:
        """Return each text's sorted distinct shingle hashes, padding short texts to one shingle."""
        words = split_words(utf8_list(texts["text"]), ASCII_LOWER)
        n_words = np.diff(words.bounds)
        shingle_length = self.similarity.shingle_words
        offsets = segment_offsets(
            np.where(n_words > 0, np.maximum(n_words, shingle_length), 0)
        )
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], n_words)] = words.hashes
        starts, shingle_offsets = window_starts(offsets, shingle_length)
        hashes = hash_windows(padded, starts, shingle_length)
        sorted_shingles = (
            np.sort(hashes[start:end]) for start, end in pairwise(shingle_offsets)
        )
        return [shingles[run_starts(shingles)] for shingles in sorted_shingles]


def _frequency_buckets(keys: np.ndarray) -> np.ndarray:
    """Return each shingle's log-scale document frequency bucket, 0 if it occurs in one text."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return np.minimum(np.ceil(8 * np.log2(counts)), 255).astype(np.uint8)[inverse]


def _assign_tiles(
    matrix: DataFrame, similarity: SimilarityConfig, blocking: BlockingConfig
) -> DataFrame:
    """Replicate each row, with its `block`, to every tile where it has a candidate match."""
    entries = matrix.select("row", "size", explode("leading").alias("shingle"))
    anchors = entries.groupBy("shingle").agg(
        F.min("row").alias("anchor"), count("*").alias("n")
    )
    shared = materialize(
        null_safe_join(entries, anchors.filter("n > 1").drop("n"), ["shingle"]),
        "shared",
    )
    blocked = materialize(
        shared.drop("anchor").join(_assign_blocks(shared, blocking), "row"), "placed"
    )

    size_ranges = blocked.groupBy("shingle", col("block").alias("other")).agg(
        F.min("size").alias("least"), F.max("size").alias("most")
    )
    threshold = similarity.min_percent
    tile_assignments = (
        join_salted(blocked, size_ranges, ["shingle"])
        .filter(
            f"100 * size >= {threshold} * least AND 100 * most >= {threshold} * size"
        )
        .selectExpr(
            "row",
            "block",
            "least(block, other) AS low_block",
            "greatest(block, other) AS high_block",
        )
        .distinct()
    )
    shingle_sets = matrix.select("row", "copies", "shingles").filter(
        "shingles IS NOT NULL"
    )
    return tile_assignments.join(shingle_sets, "row")


def _assign_blocks(shared_entries: DataFrame, blocking: BlockingConfig) -> DataFrame:
    """Assign each `row` to a `block`, bucketing by size and ordering by smallest neighbour id."""
    rows = shared_entries.groupBy("row", "size").agg(F.min("anchor").alias("anchor"))
    min_size = blocking.block_ones // blocking.block_rows
    bucketed = rows.withColumn(
        "size_bits", expr(f"int(ceil(log2(greatest(size, {min_size}))))")
    )
    numbered = add_row_numbers(
        bucketed, ["anchor", "size", "row"], "place", ["size_bits"]
    )
    block_rows = f"greatest(1, shiftright({blocking.block_ones}L, size_bits))"
    return numbered.selectExpr(
        "row", f"((place - 1) div {block_rows}) * 64 + size_bits AS block"
    )


def _find_tile_links(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return each matched row's component root and matching document count within a tile."""
    sets = [
        np.frombuffer(shingles, np.uint64) for shingles in tile["shingles"].to_pylist()
    ]
    row_ids, copies, blocks = (
        tile[name].to_numpy() for name in ("row", "copies", "block")
    )
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    low = np.flatnonzero(blocks == low_block)
    high = np.flatnonzero(blocks == high_block)
    sizes = np.array([len(shingles) for shingles in sets])

    overlaps = overlap_counts([sets[i] for i in low], [sets[i] for i in high])
    threshold = similarity.min_percent
    is_match = (100 + threshold) * overlaps >= threshold * np.add.outer(
        sizes[low], sizes[high]
    )
    low_idx, high_idx = np.nonzero(
        np.triu(is_match, 1) if low_block == high_block else is_match
    )
    src = np.concatenate([low[low_idx], high[high_idx]])
    dst = np.roll(src, len(low_idx))

    n_links = np.zeros(len(row_ids), np.int64)
    np.add.at(n_links, src, copies[dst])
    roots = row_ids[_component_labels(len(row_ids), src, dst)]
    return pa.table({"row": row_ids, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _component_labels(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    labels = np.arange(n_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, labels[src], labels[dst])
        labels = labels[labels]
    return labels


def _label_documents(docs: DataFrame, matrix: DataFrame, links: DataFrame) -> DataFrame:
    """Merge per-tile components into global ones and join the labels back to the documents."""
    components = connected_components(links.select("row", "root").filter("row != root"))
    texts = (
        matrix.select("row", "text_key", "copies", "size")
        .join(
            links.groupBy("row").agg(F.sum("n_links").alias("n_links")), "row", "left"
        )
        .join(components.selectExpr("name AS row", "group_name"), "row", "left")
        .selectExpr(
            "text_key",
            "size AS n_shingles",
            "coalesce(group_name, row) AS component",
            "if(size = 0, 0, coalesce(n_links, 0) + copies - 1) AS n_links",
        )
    )
    doc_keys = select_id_and_text(docs).select(
        "doc_id", doc_key(), digest("text").alias("text_key")
    )
    members = materialize(
        null_safe_join(doc_keys, texts, ["text_key"]).drop("text_key"), "members"
    )
    sort_key = "struct(doc_id IS NULL AS is_null, doc_id, doc_key)"
    representatives = members.groupBy("component").agg(
        expr(f"min({sort_key}) AS first")
    )
    return null_safe_join(members, representatives, ["component"]).selectExpr(
        "doc_id",
        "n_shingles",
        "if(n_shingles = 0, doc_id, first.doc_id) AS component_id",
        "n_links",
        "n_shingles = 0 OR doc_key = first.doc_key AS is_first",
        "doc_key",
    )
