"""Find pairs of predators with similar diets without a full self-join on prey.

This is a prefix-filtered similarity join (Xiao, Wang, Lin and Yu 2008). With each diet sorted by
ascending prey frequency, two similar diets must have overlapping prefixes. A prey common to all
predators always sorts last, so it generates no candidate pairs but still counts toward similarity.
Diets are never collected into arrays, so no diet has to fit in a single task.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, expr

from preyweb.operators.interactions import LINK_KEY
from preyweb.operators.relational import null_safe_join, add_row_numbers
from preyweb.operators.salting import join_salted
from preyweb.operators.screens import SketchFilter, build_parity_filter
from preyweb.scratch import materialize


def find_similar_diets(
    links: DataFrame, min_prey: int, min_jaccard: Fraction
) -> DataFrame:
    """Return all predator pairs whose diets have a Jaccard similarity of at least `min_jaccard`.

    Only predators with at least `min_prey` prey are compared. `links` must be distinct.
    """
    links = materialize(links, "links")
    sketch_filter = build_parity_filter()
    candidates = find_prefix_candidates(links, min_prey, min_jaccard, sketch_filter)
    filtered = candidates.filter("least(left_a, left_b) >= needed").filter(
        sketch_filter.passes
    )
    return verify_candidates(filtered, links)


def find_prefix_candidates(
    links: DataFrame, min_prey: int, min_jaccard: Fraction, sketch_filter: SketchFilter
) -> DataFrame:
    """Return candidate pairs, with one row per prey that appears in both diets' prefixes."""
    prefixes = _extract_prefixes(
        _order_prey_by_frequency(links, min_prey), min_jaccard, sketch_filter
    )
    # The other diet is at least as large, so more overlap is needed and a shorter prefix suffices.
    short_prefixes = prefixes.filter(
        f"n_left >= {_ceil_share_sql(min_jaccard / (1 + min_jaccard), '2 * n')}"
    )
    prefix_matches = join_salted(
        short_prefixes.toDF("pred_a", "prey_name", "n_a", "left_a", "sketch_a"),
        prefixes.toDF("pred_b", "prey_name", "n_b", "left_b", "sketch_b"),
        ["prey_name"],
    )
    return orient_pairs_by_size(prefix_matches, min_jaccard)


def orient_pairs_by_size(pairs: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Keep pairs where `pred_a` has the smaller diet and add the minimum overlap as `needed`."""
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    min_overlap = expr(_ceil_share_sql(min_jaccard / (1 + min_jaccard), "n_a + n_b"))
    return pairs.filter("n_a < n_b OR (n_a = n_b AND pred_a < pred_b)").withColumn(
        "needed", min_overlap
    )


def _order_prey_by_frequency(links: DataFrame, min_prey: int) -> DataFrame:
    """Keep diets with at least `min_prey` prey and rank those in `n_left`, most frequent first."""
    eligible_predators = (
        links.groupBy("pred_name").count().filter(f"count >= {min_prey}")
    )
    prey_frequency = links.groupBy("prey_name").agg(count("*").alias("n_predators"))
    eligible_links = null_safe_join(
        links, eligible_predators, ["pred_name"], "left_semi"
    )
    frequency_order = [desc("n_predators"), "prey_name"]
    links_with_frequency = null_safe_join(eligible_links, prey_frequency, ["prey_name"])
    return add_row_numbers(
        links_with_frequency, frequency_order, "n_left", group=["pred_name"]
    )


def _extract_prefixes(
    diets: DataFrame, min_jaccard: Fraction, sketch_filter: SketchFilter
) -> DataFrame:
    """Return each diet's prefix: the prey that could be the rarest shared with a similar diet."""
    summaries = diets.groupBy("pred_name").agg(
        count("*").alias("n"), sketch_filter.sketch.alias("sketch")
    )
    in_prefix = f"n_left >= {_ceil_share_sql(min_jaccard, 'n')}"
    prefixes = null_safe_join(diets, summaries, ["pred_name"]).filter(in_prefix)
    return materialize(prefixes.select(*LINK_KEY, "n", "n_left", "sketch"), "prefixes")


def verify_candidates(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Score the distinct pairs from `orient_pairs_by_size`, keeping those with enough overlap."""
    distinct_pairs = pairs.select("pred_a", "pred_b", "n_a", "n_b", "needed").distinct()
    candidates = materialize(distinct_pairs, "candidates")
    candidate_prey = join_salted(
        candidates, links.toDF("pred_a", "prey_name"), ["pred_a"]
    )
    return (
        null_safe_join(
            candidate_prey,
            links.toDF("pred_b", "prey_name"),
            ["pred_b", "prey_name"],
            "left_semi",
        )
        .groupBy(*candidates.columns)
        .agg(count("*").alias("n_shared"))
        .filter("n_shared >= needed")
        .selectExpr(
            "least(pred_a, pred_b) AS pred_a",
            "greatest(pred_a, pred_b) AS pred_b",
            "n_shared",
            "n_shared / (n_a + n_b - n_shared) AS jaccard",
        )
    )


def _ceil_share_sql(ratio: Fraction, count_sql: str) -> str:
    """Return SQL that computes `ceil(ratio * count_sql)` using integer arithmetic."""
    return f"(({count_sql}) * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator}"
