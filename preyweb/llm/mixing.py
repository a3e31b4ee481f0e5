"""Mix data sources to target weights with exact word budgets.

Each source is read in a seeded random order, over multiple epochs if needed, until its word budget
is reached. A source does not have to fit in one task: it is partitioned into key ranges, and each
range's offset is computed from the per-range totals alone.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    size,
    split,
    try_divide,
    when,
)

from preyweb.llm.copies import expand_copies
from preyweb.llm.corpus import digest, keyed_rows, text_or_empty, words_of
from preyweb.operators.relational import null_safe_join, add_row_numbers
from preyweb.scratch import materialize

# Adds a non-negative `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]

_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    _validate_weights(list(weights.values()))

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (when(col("source").eqNullSafe(name), w) for name, w in weights.items())
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))

    return add_weights


def cyclic_weights(*weights: float) -> Weighting:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""
    _validate_weights(weights)

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = add_row_numbers(sources, [col("source").asc_nulls_last()], "place")
        index = ((col("place") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", lit([float(w) for w in weights])[index]
        ).drop("place")

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. The target is `scale` times the corpus word count, capped by `max_epochs`."""

    weighting: Weighting
    scale: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    docs_per_range: int = 10_000


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return `doc_id`, `size` in words, `source_size`, `target`, `taken` and `source` for each row.

    `taken` is the number of words the document contributes, including repeats, and sums to the
    rounded target for each source. Null is a valid source, and null or blank text has size 0. Rows
    with the same id, source and text are preserved and ordered consecutively, so ties do not affect
    the result. Empty input returns an empty result.
    """
    copies = expand_copies(_allocate_word_budgets(docs, config))
    taken_sql = "epochs * size + least(size, greatest(0, last_epoch_words - copy * size)) AS taken"
    return copies.selectExpr(
        "doc_id", "size", "source_size", "target", taken_sql, "source"
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix from `plan_mix` with the schema of `docs`, one row per sampled occurrence.

    For each source, the occurrence that exhausts the budget is truncated at the last budgeted word.
    Documents with no words are never sampled.
    """
    taken_sql = "epochs * size * copies + last_epoch_words AS taken"
    allocations = (
        _allocate_word_budgets(docs, config)
        .selectExpr("key", "size", taken_sql)
        .filter("taken > 0")
    )
    sampled_docs = (
        keyed_rows(docs, _random_key(config))
        .dropDuplicates(["key"])
        .join(allocations, "key")
    )
    occurrences = sampled_docs.withColumn(
        "words_left", explode(expr("sequence(taken, 1, -size)"))
    )
    prefix_words = F.slice(
        split("row.text", _WORD_END), 1, col("words_left").cast("int")
    )
    truncated_text = when(expr("words_left < size"), array_join(prefix_words, ""))
    row = col("row").withField("text", truncated_text.otherwise(col("row.text")))
    return occurrences.select(row.alias("row")).select("row.*")


def _random_key(config: MixConfig) -> Column:
    return digest(lit(config.seed), "doc_id", "source", "text").alias("key")


def _allocate_word_budgets(docs: DataFrame, config: MixConfig) -> DataFrame:
    """For each distinct row, compute its source's full `epochs` and its copies' `last_epoch_words`."""
    doc_sizes = docs.select(
        _random_key(config),
        col("doc_id").cast("long"),
        col("source").cast("string"),
        size(words_of(text_or_empty())).cast("long").alias("size"),
    )
    unique_docs = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("copies")), "sizes"
    )
    with_offsets = _with_word_offsets(
        null_safe_join(unique_docs, _source_targets(unique_docs, config), ["source"])
    )
    budget = "bigint(round(target))"
    epoch_size = "greatest(source_size, 1)"
    remaining_words = f"greatest(0, {budget} % {epoch_size} - words_before)"
    return with_offsets.selectExpr(
        "*",
        f"{budget} div {epoch_size} AS epochs",
        f"least(size * copies, {remaining_words}) AS last_epoch_words",
    )


def _source_targets(unique_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weight, redistributing the shortfall of capped sources."""
    source_sizes = unique_docs.groupBy("source").agg(
        expr("sum(size * copies) AS source_size"),
        ceil(count("*") / config.docs_per_range).alias("n_ranges"),
    )
    sources = materialize(config.weighting(source_sizes), "sources")
    capacity = col("source_size") * config.max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight > capacity
        capped_words = F.sum(when(is_capped, capacity).otherwise(0))
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        rate_expr = try_divide(
            config.scale * F.sum("source_size") - capped_words, uncapped_weight
        )
        next_rate = sources.agg(rate_expr).first()[0]
        if next_rate is None or next_rate <= words_per_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, capacity)
            )
        words_per_weight = next_rate


def _with_word_offsets(unique_docs: DataFrame) -> DataFrame:
    """Add `words_before`, the total word count of rows in the same source with smaller keys.

    Keys are uniformly distributed, so equal-width ranges are balanced without sampling boundaries.
    """
    key_fraction = "bigint(conv(hex(substring(key, 1, 6)), 16, 10)) / pow(256, 6)"
    with_ranges = unique_docs.selectExpr(
        "*", f"floor({key_fraction} * n_ranges) AS key_range", "size * copies AS words"
    )

    def sum_preceding_words(partition_cols: Sequence[str], order_col: str) -> Column:
        return F.sum("words").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col("words")

    range_cols = ["source", "key_range"]
    totals = with_ranges.groupBy(*range_cols).agg(F.sum("words").alias("words"))
    offsets = totals.select(
        *range_cols, sum_preceding_words(["source"], "key_range").alias("offset")
    )
    joined = null_safe_join(with_ranges, offsets, range_cols)
    return joined.withColumn(
        "words_before", col("offset") + sum_preceding_words(range_cols, "key")
    )


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or min(weights) < 0:
        raise ValueError("give at least one weight, and no negative one")
