"""Jobs that compute diet breadth (prey orders or classes per fish) and its intermediate tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from preyweb.operators import voting
from preyweb.operators.homonyms import deduplicate_prey_links
from preyweb.plans import outputs
from preyweb.plans.outputs import expand_outputs_by_rank, publish_outputs
from preyweb.plans.study import DietStudy
from preyweb.rules import FISH_STUDY, StudyRules
from preyweb.scratch import materialize
from preyweb.sources.release import Release


def resolve_prey_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fish edges joined to each prey taxon and that taxon's order and class."""
    return DietStudy.from_tables(spark, data_dir).ranks.matched_edges


def unmatched_prey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fish edges whose prey matches no taxon, to estimate name mismatches."""
    return DietStudy.from_tables(spark, data_dir).unmatched_edges


def unmatched_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched edges in the `resolve_prey_rank` schema, so the two can be unioned."""
    return DietStudy.from_tables(spark, data_dir).ranks.unmatched_edges


def prey_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from provided prey terms to resolved taxa used by the homonym check."""
    return DietStudy.from_tables(spark, data_dir).ranks.links


def likely_homonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links of prey terms that resolve to multiple taxa within one taxonomy."""
    return DietStudy.from_tables(spark, data_dir).ranks.homonyms


def remove_homonyms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each fish's prey with their orders and classes, plus the excluded homonyms."""
    study = DietStudy.from_tables(
        spark, data_dir, stored=["named_ancestors", "unaliased_diet"]
    )
    tables = expand_outputs_by_rank(
        [outputs.HOMONYMS_OUTPUT, outputs.UNALIASED], study.rules
    )
    publish_outputs(Release(spark, out_dir), study, tables)
    return study.ranks.unaliased_diet


def one_row_per_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-homonym prey link with a single example predator."""
    study = DietStudy.from_tables(spark, data_dir)
    return deduplicate_prey_links(study.ranks.clear_ancestors, study.edges)


def apply_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fish's prey with their orders and classes, normalizing alternative spellings."""
    return DietStudy.from_tables(spark, data_dir).ranks.diet


def prey_rank_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (prey name, order or class) pairs by descending frequency, to spot suspicious prey."""
    return DietStudy.from_tables(spark, data_dir).ranks.prey_frequency


def voting_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diet rows that count as votes, to trace where a name's votes come from."""
    return voting.filter_voting_rows(DietStudy.from_tables(spark, data_dir).ranks.diet)


def rank_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the votes for each prey term's candidate orders and classes, and flag the winners."""
    diet = DietStudy.from_tables(spark, data_dir).ranks.diet
    votes = materialize(voting.count_votes(diet), "votes")
    return voting.add_winning_name(votes, voting.pick_winners(votes)).drop(
        "winning_name"
    )


def rank_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winning order and class for each prey term."""
    return DietStudy.from_tables(spark, data_dir).ranks.winners


def majority_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order and class names that win the vote for at least one prey."""
    return DietStudy.from_tables(spark, data_dir).ranks.majority


def minority_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order and class names that get votes but never win, which diet breadth excludes."""
    return DietStudy.from_tables(spark, data_dir).ranks.minority


def keep_majority_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prey-level diet rows that count toward each fish's order and class breadth."""
    ranks = DietStudy.from_tables(spark, data_dir, stored=["named_ancestors"]).ranks
    return voting.filter_majority_names(
        voting.filter_voting_rows(ranks.diet), ranks.majority
    )


def predator_ranks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the prey orders and classes that each fish eats, along with the vote results."""
    study = DietStudy.from_tables(spark, data_dir, stored=["names_eaten"])
    publish_outputs(
        Release(spark, out_dir),
        study,
        expand_outputs_by_rank(outputs.VOTE_OUTPUTS, study.rules),
    )
    return study.ranks.names_eaten


def diet_breadth(
    spark: SparkSession, data_dir: str, rules: StudyRules = FISH_STUDY
) -> DataFrame:
    """Count each predator's prey groups at every rank in the study, without publishing files."""
    return DietStudy.from_tables(spark, data_dir, rules).ranks.breadth


def diet_breadth_order(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the number of prey orders per fish, along with all intermediate tables."""
    return _publish_rank(spark, data_dir, out_dir, "order")


def diet_breadth_class(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the number of prey classes per fish, along with all intermediate tables."""
    return _publish_rank(spark, data_dir, out_dir, "class")


def diet_breadth_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prey families that each fish eats."""
    return diet_breadth(spark, data_dir, replace(FISH_STUDY, ranks=("family",))).drop(
        "rank_label"
    )


def diet_breadth_per_prey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute breadth from each prey's own winning name, alongside the looser default count."""
    ranks = DietStudy.from_tables(spark, data_dir, stored=["winners"]).ranks
    return voting.count_strict_breadth(ranks.choices, ranks.winners, ranks.majority)


def diet_breadth_one_per_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute breadth with one predator per prey link, to compare with counts made that way."""
    study = DietStudy.from_tables(spark, data_dir)
    deduped_links = deduplicate_prey_links(study.ranks.clear_ancestors, study.edges)
    vote_rows = materialize(
        voting.filter_voting_rows(study.ranks.as_diet(deduped_links)), "ballots"
    )
    winners = voting.pick_winners(voting.count_votes(vote_rows))
    majority = materialize(voting.get_distinct_names(winners), "majority")
    return voting.count_breadth(voting.names_eaten(vote_rows, majority), majority)


def _publish_rank(
    spark: SparkSession, data_dir: str, out_dir: str | None, rank: str
) -> DataFrame:
    rules = replace(FISH_STUDY, ranks=(rank,))
    study = DietStudy.from_tables(spark, data_dir, rules, stored=outputs.SHARED_TABLES)
    tables = [
        outputs.UNRANKED_OUTPUT,
        *expand_outputs_by_rank(outputs.RANK_OUTPUTS, study.rules),
    ]
    publish_outputs(Release(spark, out_dir), study, tables)
    return study.ranks.breadth.drop("rank_label")
