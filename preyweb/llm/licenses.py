"""Detect license texts and notices by Dice similarity, using only built-in Spark functions.

A notice is a small part of a document, so candidate passages include every sentence, line and
paragraph as well as the full text, plus every run of consecutive license-like lines (such as a
source file header). Within each passage, every maximal run of template bigrams is also scored,
which isolates a notice from the surrounding text. Two sets can reach a Dice coefficient of t only
if neither exceeds (2 - t) / t times the size of their intersection. A passage is therefore compared
only with templates of similar size, and only if enough of its bigrams occur in some template.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    floor,
    inline,
    lit,
    log,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from preyweb.llm.corpus import doc_key, select_id_and_text, words_of
from preyweb.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from preyweb.operators.relational import with_column_no_pushdown

# Broadcast the templates up to this total size. Above it, Spark chooses the join strategy.
_MAX_BROADCAST_CHARS = 2_000_000

_SENTENCE_END = "[\t\n]"
_LINE_END = "\n"
_PARAGRAPH_END = "\n[ \t]*\n"

# Shorter runs of lines are treated as separate one-line notices and scored individually.
_MIN_RUN_WORDS = 25

# Prevents floating-point error from pruning a pair that is exactly at the threshold.
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return `doc_id`, the best `license`, its `dice` score and the sorted `licenses` for each row.

    Each passage matches only its most similar template, with ties broken by smallest identifier.
    Unmatched documents, including null or blank ones, get a null license and score and an empty
    list. Duplicate rows are preserved, ids may be null, and empty input returns an empty result.
    """
    if not templates or not 0 < min_dice <= 1:
        raise ValueError(
            "give at least one template, and a min_dice above 0 and up to 1"
        )
    keyed_docs = select_id_and_text(docs).select("doc_id", doc_key(), "text")
    max_ratio = (2 - min_dice) / min_dice + _EPSILON
    template_bands = _banded_templates(docs.sparkSession, templates, max_ratio)
    passages = _candidate_passages(
        keyed_docs, _known_bigrams_sql(template_bands), max_ratio
    )
    if sum(len(text) for _, text in templates) <= _MAX_BROADCAST_CHARS:
        template_bands = broadcast(template_bands)
    passage_matches = (
        _score_candidates(passages, template_bands, max_ratio)
        .filter(col("dice") >= min_dice)
        .groupBy("doc_key", "place", "part")
        .agg(F.min(struct((-col("dice")).alias("negated"), "license")).alias("best"))
    )
    doc_matches = passage_matches.groupBy("doc_key").agg(
        F.min("best").alias("best"),
        sort_array(collect_set("best.license")).alias("licenses"),
    )
    return keyed_docs.join(doc_matches, "doc_key", "left").selectExpr(
        "doc_id",
        "best.license",
        "-best.negated AS dice",
        "coalesce(licenses, array()) AS licenses",
    )


def _candidate_passages(
    keyed_docs: DataFrame, known_sql: str, max_ratio: float
) -> DataFrame:
    """Return the `bigrams` of each candidate passage. Lines that cannot match are masked with `|`."""
    n_known = f"size(filter(bigrams, bigram -> bigram IN {known_sql}))"
    is_candidate = f"size(bigrams) <= {n_known} * {max_ratio}D"
    with_lines = _normalize_text(keyed_docs).withColumn(
        "lines", split("text", _LINE_END)
    )
    hashed = with_lines.withColumn(
        "sets", transform(transform("lines", words_of), _distinct_bigrams)
    )
    mask_sql = (
        f"zip_with(lines, sets, (line, bigrams) -> if({is_candidate}, line, '|'))"
    )
    masked = hashed.withColumn("lines", expr(mask_sql))

    runs = split(array_join("lines", " "), r"\|[| ]*")
    long_runs = F.filter(runs, lambda run: F.size(words_of(run)) >= _MIN_RUN_WORDS)
    segments = (
        split("text", delimiter) for delimiter in (_SENTENCE_END, _PARAGRAPH_END)
    )
    passages = array_distinct(concat(*segments, "lines", long_runs, array("text")))
    exploded = masked.select("doc_key", posexplode(passages).alias("place", "text"))
    return _with_known_runs(exploded, known_sql).filter(is_candidate)


def _with_known_runs(passages: DataFrame, known_sql: str) -> DataFrame:
    """Replace `text` with `bigrams` per `part`: the full passage and each run of template bigrams."""
    tokenized = passages.withColumn("words", words_of(col("text")))
    hashed = tokenized.withColumn("chain", _bigram_hashes(col("words"))).drop(
        "text", "words"
    )
    hashed = with_column_no_pushdown(hashed, "chain", col("chain"))
    positions = expr(
        f"transform(chain, (bigram, n) -> if(bigram IN {known_sql}, n + 1, 0))"
    )
    matched = with_column_no_pushdown(
        hashed, "hits", array_remove(positions, 0)
    ).filter("size(hits) > 0")
    starts = "filter(hits, (hit, n) -> NOT get(hits, n - 1) <=> hit - 1)"
    ends = "filter(hits, (hit, n) -> NOT get(hits, n + 1) <=> hit + 1)"
    runs = expr(
        f"zip_with({starts}, {ends}, (low, high) -> slice(chain, low, high - low + 1))"
    )
    parts = posexplode(transform(concat(array("chain"), runs), array_distinct))
    return matched.select("doc_key", "place", parts.alias("part", "bigrams"))


def _score_candidates(
    passages: DataFrame, template_bands: DataFrame, max_ratio: float
) -> DataFrame:
    """Join on the size band and compute `dice` only for pairs within the exact size bound."""
    size = F.size("bigrams")
    template_size = F.size("wording")
    within_bounds = (size <= template_size * max_ratio) & (
        template_size <= size * max_ratio
    )
    dice = try_divide(
        2 * F.size(array_intersect("bigrams", "wording")), size + template_size
    )
    pairs = (
        passages.filter(size > 0)
        .withColumn("band", _size_band(size))
        .join(template_bands, "band")
    )
    return pairs.withColumn("dice", when(within_bounds, dice))


def _banded_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate], max_ratio: float
) -> DataFrame:
    """Return each template's `license` and `wording` once per passage size `band` it could match."""
    rows = (
        struct(lit(name).alias("license"), lit(text).alias("text"))
        for name, text in templates
    )
    df = _with_bigrams(
        _normalize_text(spark.range(0, 1, 1, 1).select(inline(array(*rows))))
    )
    size = F.size("bigrams")
    bands = sequence(_size_band(size / max_ratio), _size_band(size * max_ratio))
    return df.withColumn("band", explode(bands)).withColumnRenamed("bigrams", "wording")


def _known_bigrams_sql(template_bands: DataFrame) -> str:
    """Collect the distinct template bigram hashes into a SQL `IN` list."""
    bigrams = template_bands.select(explode("wording")).distinct().collect()
    literals = ", ".join(f"{bigram}L" for (bigram,) in bigrams) or "NULL"
    return f"({literals})"


def _size_band(size: Column) -> Column:
    return coalesce(floor(log(1.25, size + 1)), lit(0))


def _normalize_text(df: DataFrame) -> DataFrame:
    """Lowercase `text`, mark sentence boundaries with tabs and replace other punctuation with spaces."""
    normalized = replace(lower("text"), lit("licenc"), lit("licens"))
    delimited = regexp_replace(normalized, "[.!?|] ", "\t")
    return df.withColumn(
        "text", regexp_replace(delimited, r"[^a-z \t\n\p{L}\p{N}]", " ")
    )


def _with_bigrams(df: DataFrame) -> DataFrame:
    """Replace normalized `text` with `bigrams`, the distinct hashes of its word bigrams."""
    tokenized = df.withColumn("words", words_of(col("text")))
    hashed = tokenized.withColumn("bigrams", _distinct_bigrams(col("words"))).drop(
        "text", "words"
    )
    return with_column_no_pushdown(hashed, "bigrams", col("bigrams"))


def _distinct_bigrams(words: Column) -> Column:
    return array_distinct(_bigram_hashes(words))


def _bigram_hashes(words: Column) -> Column:
    positions = when(F.size(words) > 1, sequence(lit(1), F.size(words) - 1)).otherwise(
        array()
    )
    return transform(positions, lambda pos: xxhash64(words[pos - 1], words[pos]))
