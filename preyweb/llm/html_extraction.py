"""Extract the main text of web pages using a suffix array per host.

Each page is converted to a token stream: for each block, its element label followed by its words.
A host's streams are concatenated, and a suffix array finds the long n-grams shared by many distinct
pages. These form the site template, regardless of markup; the unique text in between is the content.
Hosts too large for a single suffix array get the same counts from n-gram fingerprints.

Repetition cannot detect ads and comments that vary between pages, or any boilerplate on a
single-page host. The page's own markup is also used, to cover those cases.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    greatest,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
)

from preyweb.llm.arrays import (
    segment_offsets,
    concat_ranges,
    segment_sums,
    split_text_batches,
)
from preyweb.llm.copies import number_copies
from preyweb.llm.corpus import text_or_empty
from preyweb.llm.markup import extract_host
from preyweb.llm.page_blocks import Block, extract_blocks
from preyweb.llm.page_elements import ARTICLE, PAGE, ElementCache
from preyweb.llm.run_counts import (
    COHORT_KEY,
    count_frequent_ngrams,
    assign_variants_to_cohorts,
    fingerprint_ngrams,
)
from preyweb.llm.suffix_array import shared_ngram_support
from preyweb.llm.words import TokenizedTexts, split_words
from preyweb.operators.relational import null_safe_join
from preyweb.scratch import materialize_with_metric

_RESULT_SCHEMA = (
    "page_id long, url string, text string, n_blocks long, n_template_blocks long"
)
_PARSED_SCHEMA = """
    page_id long, url string, host string, cohort long,
    stream binary, n_bytes long, kinds binary, owner long, variant long, n_tokens long
"""
_SLICE_BYTES = 2 << 20

# Bit flags for a block's kind.
_IS_CONTENT, _IN_ARTICLE = 1, 2


@dataclass(frozen=True)
class TemplateDetectionConfig:
    """Thresholds for template detection. Support is the number of distinct pages with an n-gram.

    An n-gram of `min_tokens` tokens is template text if it occurs on `min_share` of a host's distinct
    pages and on at least `min_pages`, unless two pages make up half of the host. Articles quote and
    copy each other, so `min_article_share` and `min_article_pages` apply inside a declared article.
    A page that shares over `near_copy_share` of its content with a minority of the host's pages is a
    near-duplicate. Its blocks count as template only if they occur on half of the host's pages, or
    on more than twice as many pages as that shared content.

    A host that exceeds `cohort_pages` or `cohort_bytes` is hash-partitioned into cohorts of about
    that size. All cohorts use host-wide counts, so these two settings do not affect the result.
    """

    min_tokens: int = 6
    min_share: float = 0.01
    min_pages: int = 3
    min_article_share: float = 0.1
    min_article_pages: int = 6
    near_copy_share: float = 0.9
    cohort_pages: int = 256
    cohort_bytes: int = 4 << 20

    def pages_needed(self, host_pages: int) -> tuple[int, int]:
        """Return the minimum support for a template n-gram outside and inside an article."""
        min_support = max(self.min_pages, math.ceil(self.min_share * host_pages))
        min_article_support = max(
            self.min_article_pages, math.ceil(self.min_article_share * host_pages)
        )
        return min(min_support, _half_host_threshold(host_pages)), min_article_support


class _ParsedPage(NamedTuple):
    """A parsed page. Each block has a line in `stream` (element label first) and a byte in `kinds`.

    `stream` is compressed because the shuffle codec does little for prose; `n_bytes` is its
    uncompressed size. `owner` is a hash of the page's content, and `variant` a hash of all its blocks.
    """

    stream: bytes
    n_bytes: int
    kinds: bytes
    owner: int
    variant: int
    n_tokens: int


def extract_main_text(
    pages: DataFrame, search: TemplateDetectionConfig = TemplateDetectionConfig()
) -> DataFrame:
    """Return `page_id`, `url`, the main `text`, `n_blocks` and `n_template_blocks` per input row.

    The text has one line per block, in page order. A block is dropped if template n-grams cover over
    half of its words, if the markup identifies it as boilerplate or places it outside the main
    content, or if it is mostly links and not in an article. Pages with identical content, including
    duplicate rows, count once so that their content is not mistaken for template. Pages without a
    host are filtered on markup alone. Null HTML yields empty text, ids may be null, and an empty
    input yields an empty result.
    """
    pages_with_host = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        make_valid_utf8(text_or_empty("html")).alias("text"),
        extract_host(col("url")).alias("host"),
    )
    n_cohorts = greatest(
        count("*") / search.cohort_pages,
        F.sum(octet_length("text")) / search.cohort_bytes,
    )
    cohort_counts = pages_with_host.groupBy("host").agg(
        ceil(n_cohorts).alias("n_cohorts")
    )
    large_hosts, n_large_hosts = materialize_with_metric(
        cohort_counts.filter("n_cohorts > 1"), "large-hosts", "count(host)"
    )
    pages_with_counts = null_safe_join(
        number_copies(pages_with_host, "page_id"), large_hosts, ["host"], "left"
    )
    cohort = expr("pmod(xxhash64(page_id, url, text, copy), coalesce(n_cohorts, 1))")
    pages_with_cohort = pages_with_counts.withColumn("cohort", cohort)
    in_large_host = expr("host IS NOT NULL AND n_cohorts IS NOT NULL")
    independent_cohorts = _parse_pages(
        pages_with_cohort.filter(~in_large_host)
    ).groupBy(*COHORT_KEY)
    texts = independent_cohorts.applyInArrow(
        lambda cohort: _extract(cohort, search), _RESULT_SCHEMA
    )
    if not n_large_hosts:
        return texts
    return texts.union(
        _extract_large_hosts(
            _parse_pages(pages_with_cohort.filter(in_large_host)), large_hosts, search
        )
    )


def _extract_large_hosts(
    pages: DataFrame, large_hosts: DataFrame, search: TemplateDetectionConfig
) -> DataFrame:
    """Extract each cohort's text using its host's distinct page count and frequent n-grams.

    A host has at most 1 / `min_share` times as many frequent n-grams as its average page has n-grams.
    """
    assignments = assign_variants_to_cohorts(
        pages, min(search.min_share, search.min_article_share, 0.5)
    )
    # Keep counting and extraction in one query plan so that they reuse this shuffle's output.
    pages = pages.repartition(*COHORT_KEY)
    frequent_ngrams = (
        count_frequent_ngrams(pages, assignments, _tokenize, search.min_tokens)
        .groupBy("host")
        .agg(sort_array(collect_list(struct("run", "n_pages"))).alias("runs"))
    )
    hosts = large_hosts.join(
        assignments.select("host", "host_pages").distinct(), "host"
    )
    templates = null_safe_join(hosts, frequent_ngrams, ["host"], "left").selectExpr(
        "host",
        "explode(sequence(0L, n_cohorts - 1)) AS cohort",
        "host_pages",
        "coalesce(runs, array()) AS runs",
    )

    def extract_cohort(cohort: pa.Table, template: pa.Table) -> pa.Table:
        return _extract(
            pa.concat_tables([cohort, template], promote_options="default"), search
        )

    return (
        pages.groupBy(*COHORT_KEY)
        .cogroup(templates.groupBy(*COHORT_KEY))
        .applyInArrow(extract_cohort, _RESULT_SCHEMA)
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", "url", *COHORT_KEY, "text").mapInArrow(
        _parse_batches, _PARSED_SCHEMA
    )


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each page's HTML with the fields of a `_ParsedPage`."""
    element_cache = ElementCache()
    for pages in split_text_batches(batches, _SLICE_BYTES):
        columns = zip(
            *(
                _build_page(extract_blocks(html.as_py(), element_cache))
                for html in pages["text"]
            )
        )
        pages = pages.drop_columns("text")
        for name, values in zip(_ParsedPage._fields, columns):
            pages = pages.append_column(name, pa.array(values))
        yield pages


def _build_page(blocks: list[Block]) -> _ParsedPage:
    content = _declared_content(blocks)
    stream = "\n".join(f"<{block.label}> {block.text}" for block in blocks).encode()
    kinds = bytes(
        _IS_CONTENT * (index in content) | _IN_ARTICLE * (block.scope == ARTICLE)
        for index, block in enumerate(blocks)
    )
    return _ParsedPage(
        stream=pa.compress(stream, "zstd", asbytes=True),
        n_bytes=len(stream),
        kinds=kinds,
        owner=_hash("\n".join(content.values()).encode()),
        variant=_hash(kinds + stream),
        n_tokens=stream.count(b" ") + len(blocks),
    )


def _hash(data: bytes) -> int:
    return int.from_bytes(blake2b(data, digest_size=8).digest(), signed=True)


def _tokenize(pages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    words, page_bounds = _tokenize_streams(_decompress_lines(pages))
    return words.hashes, page_bounds


def _decompress_lines(pages: pa.Table) -> list[list[bytes]]:
    streams = zip(pages["stream"].to_pylist(), pages["n_bytes"].to_pylist())
    return [
        pa.decompress(*stream, "zstd", asbytes=True).splitlines() for stream in streams
    ]


def _tokenize_streams(pages: list[list[bytes]]) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the tokens of all blocks and the token offsets of the page boundaries."""
    words = split_words([line for lines in pages for line in lines])
    return words, words.bounds[segment_offsets(list(map(len, pages)))]


def _get_content_lines(lines: list[bytes], kinds: bytes) -> dict[int, bytes]:
    """Return the text of a parsed page's content blocks, keyed by block index."""
    indices = (index for index, kind in enumerate(kinds) if kind & _IS_CONTENT)
    return {index: lines[index].partition(b" ")[2] for index in indices}


def _extract(cohort: pa.Table, search: TemplateDetectionConfig) -> pa.Table:
    """Extract each page's main text. A large host's cohort has an extra row of host-wide counts."""
    host_stats = cohort.filter(cohort["stream"].is_null())
    cohort = cohort.filter(cohort["stream"].is_valid())
    pages = _decompress_lines(cohort)
    page_kinds = cohort["kinds"].to_pylist()
    contents = list(map(_get_content_lines, pages, page_kinds))
    words, page_bounds = _tokenize_streams(pages)
    if len(host_stats):
        host_pages = host_stats["host_pages"][0].as_py()
        token_support = _token_support_in_host(
            words.hashes, page_bounds, host_stats["runs"][0].values, search
        )
    else:
        content_to_id: dict[tuple[bytes, ...], int] = {}
        content_ids = [
            content_to_id.setdefault(tuple(c.values()), len(content_to_id))
            for c in contents
        ]
        if not cohort["host"][0].is_valid:
            content_ids = [0] * len(pages)
        host_pages = max(content_ids) + 1
        token_support = _token_support_in_cohort(
            words.hashes, page_bounds, content_ids, search
        )

    token_support[token_support < min(search.pages_needed(host_pages))] = 0
    block_support = _block_support(token_support, words.bounds)
    word_counts = np.diff(words.bounds) - 1
    block_stats = zip(block_support.tolist(), word_counts.tolist())
    template_masks = [
        _template_flags(
            kinds, content, list(islice(block_stats, len(kinds))), host_pages, search
        )
        for kinds, content in zip(page_kinds, contents)
    ]
    texts = [
        b"\n".join(text for index, text in content.items() if not is_template[index])
        for content, is_template in zip(contents, template_masks)
    ]
    return pa.table(
        {
            "page_id": cohort["page_id"],
            "url": cohort["url"],
            "text": pa.array(texts, pa.string()),
            "n_blocks": pa.array(map(len, pages), pa.int64()),
            "n_template_blocks": pa.array(map(sum, template_masks), pa.int64()),
        }
    )


def _declared_content(blocks: list[Block]) -> dict[int, str]:
    """Return the text of the blocks not excluded by the page's markup, keyed by block index."""
    scope = max(
        (block.scope for block in blocks if not block.is_furniture), default=PAGE
    )
    return {
        index: block.text
        for index, block in enumerate(blocks)
        if block.scope == scope
        and not block.is_furniture
        and (scope == ARTICLE or not block.is_mostly_links)
    }


def _token_support_in_cohort(
    tokens: np.ndarray,
    page_bounds: np.ndarray,
    content_ids: list[int],
    search: TemplateDetectionConfig,
) -> np.ndarray:
    """Return, per token, the maximum number of distinct pages sharing an n-gram that covers it."""
    # A unique sentinel token after each page stops n-grams from matching across page boundaries.
    sentinel_positions = page_bounds[1:] + np.arange(len(content_ids))
    tokens = np.insert(tokens, page_bounds[1:], np.arange(len(content_ids)))
    token_support = shared_ngram_support(
        tokens, np.repeat(content_ids, np.diff(page_bounds) + 1), search.min_tokens
    )
    return np.delete(token_support, sentinel_positions)


def _token_support_in_host(
    tokens: np.ndarray,
    page_bounds: np.ndarray,
    ngram_counts: pa.StructArray,
    search: TemplateDetectionConfig,
) -> np.ndarray:
    """Return, per token, the maximum `n_pages` among the n-grams in `ngram_counts` that cover it."""
    ngrams, starts, _ = fingerprint_ngrams(tokens, page_bounds, search.min_tokens)
    indices = pc.index_in(ngrams, ngram_counts.field("run")).fill_null(-1).to_numpy()
    starts = starts[indices >= 0]
    n_pages = ngram_counts.field("n_pages").to_numpy()[indices[indices >= 0]]
    token_support = np.zeros(len(tokens), np.int64)
    for offset in range(search.min_tokens):
        token_support[starts + offset] = np.maximum(
            token_support[starts + offset], n_pages
        )
    return token_support


def _block_support(token_support: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the lower median of each block's token support, excluding its element label."""
    token_support = np.delete(token_support, bounds[:-1])
    bounds = bounds - np.arange(len(bounds))
    word_counts = np.diff(bounds)
    block_support = np.zeros(len(bounds) - 1, np.int64)
    shared = np.flatnonzero(2 * segment_sums(token_support > 0, bounds) > word_counts)
    values = token_support[concat_ranges(bounds[shared], word_counts[shared])]
    values = values[np.lexsort([values, np.repeat(shared, word_counts[shared])])]
    block_support[shared] = values[
        segment_offsets(word_counts[shared])[:-1] + (word_counts[shared] - 1) // 2
    ]
    return block_support


def _template_flags(
    kinds: bytes,
    content: dict[int, bytes],
    block_stats: list[tuple[int, int]],
    host_pages: int,
    search: TemplateDetectionConfig,
) -> list[bool]:
    """Flag a page's template blocks, given each block's support and word count."""
    half_host = _half_host_threshold(host_pages)
    content_stats = sorted(
        block_stats[index] for index in content if block_stats[index][0] < half_host
    )
    remaining_words = total_words = sum(word_count for _, word_count in content_stats)
    n_near_duplicates = 0
    for support, word_count in content_stats:
        if remaining_words > search.near_copy_share * total_words:
            n_near_duplicates = support
        remaining_words -= word_count
    near_duplicate_threshold = min(2 * n_near_duplicates + 1, half_host)
    min_support, min_article_support = search.pages_needed(host_pages)
    return [
        support
        >= max(
            near_duplicate_threshold,
            min_article_support if kind & _IN_ARTICLE else min_support,
        )
        for kind, (support, _) in zip(kinds, block_stats)
    ]


def _half_host_threshold(host_pages: int) -> int:
    return max(2, math.ceil(host_pages / 2))
