"""Resolve taxonomy conflicts over a prey's ancestor by vote, and compute diet breadth.

Each distinct diet row whose ancestor has an id counts as one vote for that ancestor's name. All
tables include `rank_label`, so every rank is processed in the same shuffles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, collect_set, count, count_if, expr

from preyweb.operators.relational import null_safe_join, get_mode_per_group
from preyweb.sources.schemas import PREDATOR_COLUMNS, PREY_COLUMNS

RANKED_PREY_COLUMNS = ("rank_label", *PREY_COLUMNS)
RANKED_PREDATOR_COLUMNS = ("rank_label", *PREDATOR_COLUMNS)
RANK_NAME_COLUMNS = ("rank_label", "rank_name")

# String aggregates use sort-based aggregation, fastest with the highest-cardinality key first.
_PREY_FIRST_COLUMNS = ("prey_name", "prey_id", "rank_label")


def filter_voting_rows(df: DataFrame) -> DataFrame:
    """Keep the rows that count as votes: those whose ancestor has an id."""
    return df.filter("rank_id IS NOT NULL")


def count_votes(diet: DataFrame) -> DataFrame:
    """Count the votes per prey and `rank_name` in the distinct diet rows."""
    return (
        filter_voting_rows(diet)
        .groupBy(*RANKED_PREY_COLUMNS, "rank_name")
        .agg(count("*").alias("n_votes"))
    )


def candidates(prey_ranks: DataFrame) -> DataFrame:
    """Collect the distinct `rank_ids` per prey and `rank_name`. Each prey has only a few taxa.

    Every predator of the prey contributes one vote per id, so the number of ids determines the
    winner without scanning the edges.
    """
    grouped = filter_voting_rows(prey_ranks).groupBy(*_PREY_FIRST_COLUMNS, "rank_name")
    return grouped.agg(collect_set("rank_id").alias("rank_ids"))


def pick_winners(votes: DataFrame) -> DataFrame:
    """Return each prey's most-voted `rank_name`, breaking ties in ascending code point order."""
    winners = get_mode_per_group(votes, _PREY_FIRST_COLUMNS, "rank_name", "n_votes")
    return winners.select(*RANKED_PREY_COLUMNS, "rank_name")


def add_winning_name(df: DataFrame, winners: DataFrame) -> DataFrame:
    """Add each prey's `winning_name` and a `won` flag for rows whose `rank_name` matches it."""
    winning_names = winners.withColumnRenamed("rank_name", "winning_name")
    return null_safe_join(df, winning_names, RANKED_PREY_COLUMNS).withColumn(
        "won", expr("rank_name <=> winning_name")
    )


def get_distinct_names(df: DataFrame) -> DataFrame:
    """Return the distinct names at each rank."""
    return df.select(*RANK_NAME_COLUMNS).distinct()


def get_minority_names(votes: DataFrame, majority: DataFrame) -> DataFrame:
    """Return the names that receive votes but never win."""
    return null_safe_join(
        get_distinct_names(votes), majority, RANK_NAME_COLUMNS, "left_anti"
    )


def filter_majority_names(df: DataFrame, majority: DataFrame) -> DataFrame:
    """Keep the rows whose name wins for any prey, even if it lost for the row's own prey."""
    return null_safe_join(df, majority, RANK_NAME_COLUMNS, "left_semi")


def names_eaten(predator_votes: DataFrame, majority: DataFrame) -> DataFrame:
    """Return the distinct majority names that each predator votes for."""
    return filter_majority_names(
        predator_votes.select(*RANKED_PREDATOR_COLUMNS, "rank_name").distinct(),
        majority,
    )


def count_breadth(prey_groups: DataFrame, majority: DataFrame) -> DataFrame:
    """Count the majority names in each predator's diet and add the total for the rank."""
    counts = prey_groups.groupBy(*RANKED_PREDATOR_COLUMNS).agg(
        count("*").alias("n_ranks")
    )
    return _add_majority_total(counts, majority)


def count_strict_breadth(
    predator_votes: DataFrame, winners: DataFrame, majority: DataFrame
) -> DataFrame:
    """Compute breadth from each prey's own winner, alongside breadth from all majority names."""
    prey_groups = (
        add_winning_name(predator_votes, winners)
        .groupBy(*RANKED_PREDATOR_COLUMNS, "rank_name")
        .agg(bool_or("won").alias("won"))
    )
    counts = (
        filter_majority_names(prey_groups, majority)
        .groupBy(*RANKED_PREDATOR_COLUMNS)
        .agg(count_if("won").alias("n_ranks"), count("*").alias("n_ranks_global"))
    )
    return _add_majority_total(counts, majority)


def count_losing_names(votes: DataFrame, winners: DataFrame) -> DataFrame:
    """Count prey per losing and winning name. Names that consistently lose are likely aliases."""
    outcomes = (
        add_winning_name(votes, winners)
        .groupBy(*RANK_NAME_COLUMNS, "winning_name", "won")
        .agg(count("*").alias("n_prey"))
    )
    name_stats = outcomes.groupBy(*RANK_NAME_COLUMNS).agg(
        F.sum("n_prey").alias("n_contests"), bool_or("won").alias("ever_wins")
    )
    return null_safe_join(
        outcomes.filter("NOT won"), name_stats, RANK_NAME_COLUMNS
    ).selectExpr(
        "rank_label",
        "rank_name AS losing_name",
        "winning_name",
        "n_prey",
        "n_prey / n_contests AS share",
        "NOT ever_wins AS never_wins",
    )


def _add_majority_total(counts: DataFrame, majority: DataFrame) -> DataFrame:
    totals_by_rank = majority.groupBy("rank_label").agg(
        count("rank_name").alias("n_ranks_total")
    )
    return counts.join(broadcast(totals_by_rank), "rank_label")
