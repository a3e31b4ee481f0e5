"""Predict the prey groups missing from a predator's recorded diet.

The model is a three-step random walk (Paudel et al. 2016): from a predator to one of its prey
groups, to another predator of that group, and on to one of that predator's groups. The transition
weights are a sparse table with one row per pair of groups that co-occur in a diet.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    desc,
    expr,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from preyweb.operators.relational import null_safe_join, add_row_numbers
from preyweb.operators.salting import join_salted
from preyweb.scratch import materialize, materialize_with_metric

# Corrects popularity bias: weights are divided by the target group's predator count to this power.
_DAMPING = 0.3

# Weight of the popularity prior, which ranks the groups that no walk reaches.
_PRIOR_WEIGHT = 1e-6

_PAIRS_PER_BLOCK = 50_000
_RANKING_SCHEMA = "pred_id string, place int, slot long, score double"


def hold_out_one_pair(pairs: DataFrame, min_pairs: int = 4) -> DataFrame:
    """Mark one of each well-known predator's distinct (pred_id, rank_name) as `is_hidden`."""
    hashed = pairs.withColumn("draw", expr("md5(pred_id || '|' || rank_name)"))
    holdouts = hashed.groupBy("pred_id").agg(
        expr(f"IF(count(*) >= {min_pairs}, min(draw), NULL) AS pick")
    )
    return null_safe_join(hashed, holdouts, ["pred_id"]).selectExpr(
        *pairs.columns, "draw <=> pick AS is_hidden"
    )


def predict_prey_groups(pairs: DataFrame, limit: int) -> DataFrame:
    """Return each `pred_id`'s top `limit` `rank_name`s among those recorded only for others.

    Predators are scored in blocks of bounded size, and each block receives the outgoing weights of
    its groups once. This avoids materializing the full predator-by-group score matrix.
    """
    popularity = pairs.groupBy("rank_name").agg(count("*").alias("n_eaters"))
    ranked_groups = add_row_numbers(popularity, [desc("n_eaters"), "rank_name"], "slot")
    groups = materialize(ranked_groups, "groups")
    diet_sizes = pairs.groupBy("pred_id").agg(count("*").alias("n_eaten"))
    enriched = null_safe_join(
        null_safe_join(pairs, groups, ["rank_name"]), diet_sizes, ["pred_id"]
    )
    edges, n_pairs = materialize_with_metric(
        enriched.select("pred_id", "n_eaten", "slot", "n_eaters"), "diets", "count(*)"
    )
    n_blocks = max(1, math.ceil(n_pairs / _PAIRS_PER_BLOCK))
    block = pmod(xxhash64("pred_id"), lit(n_blocks)).alias("block")

    # Of the groups that no walk reaches, only the most popular can rank in the top `limit`.
    max_diet_sizes = edges.groupBy(block).agg(F.max("n_eaten").alias("n_eaten"))
    popular_slots = max_diet_sizes.selectExpr(
        "block", f"explode(sequence(1, n_eaten + {limit})) AS slot"
    )
    required_slots = edges.select(block, "slot").union(popular_slots).distinct()
    weights = required_slots.join(
        _compute_transition_weights(edges), "slot"
    ).withColumnRenamed("block", "for_block")
    diets = edges.groupBy("pred_id").agg(
        sort_array(collect_list("slot")).alias("slots")
    )
    blocks = (
        diets.withColumn("block", block).repartition(n_blocks, "block").groupBy("block")
    )
    cogrouped = blocks.cogroup(
        weights.repartition(n_blocks, "for_block").groupBy("for_block")
    )
    predictions = cogrouped.applyInArrow(_make_block_scorer(limit), _RANKING_SCHEMA)
    return null_safe_join(predictions, groups, ["slot"]).select(
        "pred_id", "place", "rank_name", "score"
    )


def _compute_transition_weights(edges: DataFrame) -> DataFrame:
    """Return each `slot`'s reachable `next_slots`, with their `priors` and damped `weights`.

    Self-transitions are included.
    """
    targets = edges.selectExpr(
        "pred_id",
        "slot AS next_slot",
        f"{_PRIOR_WEIGHT}D * ln(1 + n_eaters) AS prior",
        f"pow(n_eaters, -{_DAMPING}) / n_eaten AS step",
    )
    weights = (
        join_salted(edges, targets, ["pred_id"])
        .groupBy("slot", "next_slot", "prior")
        .agg(expr("sum(step / n_eaters) AS weight"))
        .groupBy("slot")
        .agg(expr("sort_array(collect_list(struct(next_slot, prior, weight))) AS ends"))
        .selectExpr(
            "slot",
            "ends.next_slot AS next_slots",
            "ends.prior AS priors",
            "ends.weight AS weights",
        )
    )
    return materialize(weights, "walk-weights")


def _make_block_scorer(limit: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build an Arrow function that returns the top `limit` predictions for each diet in a block.

    The function is a closure so that executors don't need to import this module.
    """

    def score_block(diets: pa.Table, transitions: pa.Table) -> pa.Table:
        next_slots, priors, weights = (
            transitions[name].combine_chunks()
            for name in ("next_slots", "priors", "weights")
        )
        offsets = np.cumsum(next_slots.value_lengths().to_numpy())[:-1]
        slots, first_indexes, target_indexes = np.unique(
            next_slots.flatten().to_numpy(), return_index=True, return_inverse=True
        )
        priors = priors.flatten().to_numpy()[first_indexes]
        source_slots = transitions["slot"].to_pylist()
        target_indexes = dict(zip(source_slots, np.split(target_indexes, offsets)))
        weights = dict(
            zip(source_slots, np.split(weights.flatten().to_numpy(), offsets))
        )

        predictions = []
        for pred_id, diet in zip(
            diets["pred_id"].to_pylist(), diets["slots"].to_pylist()
        ):
            weight_sums = np.zeros(len(slots))
            for slot in diet:
                weight_sums[target_indexes[slot]] += weights[slot]
            scores = np.round(weight_sums / len(diet) + priors, 12)
            scores[np.searchsorted(slots, diet)] = -np.inf
            # Scores are rounded so that ties break by slot, regardless of summation order.
            for position in range(1, min(limit, len(slots) - len(set(diet))) + 1):
                best_index = scores.argmax()
                predictions.append(
                    dict(
                        pred_id=pred_id,
                        place=position,
                        slot=slots[best_index],
                        score=scores[best_index],
                    )
                )
                scores[best_index] = -np.inf
        types = dict(
            pred_id=pa.string(), place=pa.int32(), slot=pa.int64(), score=pa.float64()
        )
        return pa.Table.from_pylist(predictions, pa.schema(types))

    return score_block
