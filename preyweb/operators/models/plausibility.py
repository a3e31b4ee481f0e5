"""Score the surprisal of a feeding link, given the links of taxa related to the predator.

The model estimates the fraction of the related taxa's links in which they eat the prey's order,
and likewise its class. The denominator includes links in which they are the prey, so a typical prey
recorded as a predator scores high. Estimates are smoothed hierarchically: family toward order,
order toward class, and class toward the whole food web, which is also the fallback for a predator
with no known relatives. The predator's own links are excluded at every level, so an incorrect
record can't inflate its own probability.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    stddev_pop,
    when,
)

from preyweb.functions.text import split_name_words
from preyweb.operators.interactions import LINK_KEY
from preyweb.operators.lineage import get_most_common_ancestors
from preyweb.operators.relational import null_safe_join
from preyweb.scratch import materialize

CLASSIFICATION_RANKS = ("family", "order", "class")

# A link is unusual if its surprisal is this many standard deviations above the mean for its basis.
OUTLIER_STDDEVS = 2

# A link with above-average surprisal is likely reversed if its reverse is this many times likelier.
REVERSAL_ODDS = 100

# Taxonomic backoff levels from broadest to narrowest, each with its grouping columns.
_BACKOFF_LEVELS = {
    "web": [],
    "class": ["class"],
    "order": ["order"],
    "family": ["family"],
}

# Pseudocount: the broader level's estimate is weighted as this many links at the narrower level.
_SMOOTHING = 5

_PREY_GROUP_COLUMNS = ("food_rank", "food_group")


def classify_names(terms: DataFrame, lineages: DataFrame) -> DataFrame:
    """Return the most common family, order and class in each `term_name`'s resolved lineages.

    Unresolved names, such as "Gadus sp.", fall back to the names that share their first word.
    """
    first_word = lower(get(split_name_words("term_name"), 0))

    def classify_by(key: str) -> DataFrame:
        ancestors = get_most_common_ancestors(
            lineages.withColumn("genus", first_word), [key], CLASSIFICATION_RANKS
        )
        return (
            ancestors.groupBy(key)
            .pivot("rank_label", list(CLASSIFICATION_RANKS))
            .agg(F.min("rank_name"))
        )

    resolved = materialize(classify_by("term_name"), "placed-names")
    unresolved = (
        terms.select("term_name").distinct().join(resolved, "term_name", "left_anti")
    )
    inferred = null_safe_join(
        unresolved.withColumn("genus", first_word), classify_by("genus"), ["genus"]
    )
    return resolved.unionByName(inferred.drop("genus")).withColumnRenamed(
        "term_name", "name"
    )


def score_links(links: DataFrame, classifications: DataFrame) -> DataFrame:
    """Add `surprise`, `reverse_surprise`, `basis` and `verdict` to each link.

    `classifications` maps names to their family, order and class. `surprise` is the negative log of
    the estimated probability. `basis` is the predator's narrowest backoff level that has other
    links. If the prey is unclassified, `basis` is 'prey_not_placed' and `surprise` is null.
    """
    # Encode links, names and groups as integer ids, which are much cheaper to shuffle than strings.
    links = materialize(
        links.withColumn("_link", monotonically_increasing_id()), "links"
    )
    names = _index_names(links, classifications)
    directed_links = materialize(_expand_link_directions(links, names), "readings")
    by_link = (
        null_safe_join(
            directed_links,
            _compute_surprisal(directed_links, names),
            ["eater", *_PREY_GROUP_COLUMNS],
        )
        .groupBy("_link")
        .agg(
            expr("avg(surprise) FILTER (WHERE as_stated) AS surprise"),
            expr("avg(surprise) FILTER (WHERE NOT as_stated) AS reverse_surprise"),
            expr("max(closeness) FILTER (WHERE as_stated) AS closeness"),
        )
    )
    surprisals = materialize(by_link, "surprises")
    level_stats = surprisals.groupBy("closeness").agg(
        avg("surprise").alias("mean"), stddev_pop("surprise").alias("deviation")
    )
    scores = null_safe_join(surprisals, broadcast(level_stats), ["closeness"])
    surprisal = col("surprise")
    mean = col("mean")
    stddev = col("deviation")
    is_reversed = surprisal - col("reverse_surprise") > math.log(REVERSAL_ODDS)
    verdict = (
        when(surprisal.isNull(), "unassessed")
        .when(is_reversed & (surprisal > mean), "likely_reversed")
        .when(surprisal > mean + OUTLIER_STDDEVS * stddev, "unusual_prey")
        .otherwise("plausible")
    )
    basis = coalesce(
        get(lit(list(_BACKOFF_LEVELS)), "closeness"), lit("prey_not_placed")
    )
    scored_links = links.join(scores, "_link", "left").drop("_link")
    return scored_links.withColumns({"basis": basis, "verdict": verdict}).drop(
        "closeness", "mean", "deviation"
    )


def _index_names(links: DataFrame, classifications: DataFrame) -> DataFrame:
    """Assign integer ids to each linked `name` (as `eater`) and to its family, order and class."""
    surrogate_key = monotonically_increasing_id()
    groups = (
        classifications.select(explode(array(*CLASSIFICATION_RANKS)))
        .dropna()
        .distinct()
    )
    groups = materialize(groups.withColumn("number", surrogate_key), "group-numbers")
    names = links.select(explode(array(*LINK_KEY)).alias("name")).distinct()
    names = materialize(names.withColumn("eater", surrogate_key), "name-numbers")
    classified = null_safe_join(names, classifications, ["name"], "left")
    for rank in CLASSIFICATION_RANKS:
        classified = null_safe_join(
            classified, groups.toDF(rank, "number"), [rank], "left"
        )
        classified = classified.withColumn(rank, col("number")).drop("number")
    return materialize(classified, "names")


def _expand_link_directions(links: DataFrame, names: DataFrame) -> DataFrame:
    """Expand each link to a row per direction (stated, reversed) and known prey order or class."""
    endpoints = links.select("_link", *LINK_KEY)
    for role in ("pred", "prey"):
        join_key = f"{role}_name"
        name_ids = names.selectExpr(
            f"name AS {join_key}", f"struct(eater, `order`, class) AS {role}"
        )
        endpoints = null_safe_join(endpoints, name_ids, [join_key]).drop(join_key)
    return (
        endpoints.selectExpr(
            "_link",
            "stack(2, true, pred.eater, prey, false, prey.eater, pred) AS (as_stated, eater, food)",
        )
        .selectExpr(
            "_link",
            "as_stated",
            "eater",
            "stack(2, 1, food.`order`, 2, food.class) AS (food_rank, food_group)",
        )
        .filter("food_group IS NOT NULL")
    )


def _compute_surprisal(directed_links: DataFrame, names: DataFrame) -> DataFrame:
    counts = directed_links.groupBy("eater", *_PREY_GROUP_COLUMNS).agg(
        count_if("as_stated").alias("eating"), count("*").alias("linked")
    )
    # The window stays small: an `eater` has at most one row per prey group, however many links.
    own_link_count = F.sum("linked").over(Window.partitionBy("eater", "food_rank"))
    classified = counts.repartition("eater").join(names.drop("name"), "eater", "left")
    predator_counts = materialize(
        classified.withColumn("own_linked", own_link_count), "cells"
    )

    # Predators with the same classification share all totals, so a single join attaches them.
    group_keys = [*CLASSIFICATION_RANKS, *_PREY_GROUP_COLUMNS]
    sums = (
        F.sum(count_column).alias(count_column) for count_column in ("eating", "linked")
    )
    totals = group_counts = materialize(
        predator_counts.groupBy(*group_keys).agg(*sums), "kin-cells"
    )

    def add_level_total(
        df: DataFrame, count_column: str, keys: list[str], level: str
    ) -> DataFrame:
        level_totals = (
            group_counts.groupBy(*keys)
            .agg(F.sum(count_column).alias(f"{level}_{count_column}"))
            .dropna()
        )
        return null_safe_join(df, level_totals, keys, "left")

    for level, level_keys in reversed(_BACKOFF_LEVELS.items()):
        totals = add_level_total(
            totals, "eating", [*level_keys, *_PREY_GROUP_COLUMNS], level
        )
        totals = add_level_total(totals, "linked", [*level_keys, "food_rank"], level)
    joined = null_safe_join(
        predator_counts, totals.drop("eating", "linked"), group_keys
    )

    probability = "(web_eating - eating + 1) / (web_linked - own_linked + 2)"
    closeness = "0"
    for depth, level in list(enumerate(_BACKOFF_LEVELS))[1:]:
        peer_feeding_count = f"coalesce({level}_eating - eating, 0)"
        peer_link_count = f"coalesce({level}_linked - own_linked, 0)"
        probability = f"({peer_feeding_count} + {_SMOOTHING} * {probability}) / ({peer_link_count} + {_SMOOTHING})"
        closeness = f"IF({peer_link_count} > 0, {depth}, {closeness})"
    return joined.selectExpr(
        "eater",
        *_PREY_GROUP_COLUMNS,
        f"-ln({probability}) AS surprise",
        f"{closeness} AS closeness",
    )
