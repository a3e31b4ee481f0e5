"""Jobs that build the fish-by-prey-category matrix, its inputs and its statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from preyweb.operators import category_stats, kinship, matrix
from preyweb.operators.custom_categories import count_rule_matches
from preyweb.operators.homonyms import drop_ambiguous_ids
from preyweb.plans import outputs
from preyweb.plans.inputs import read_cache
from preyweb.plans.outputs import build_matrix_output, publish_outputs
from preyweb.plans.study import DietStudy
from preyweb.rules import FISH_STUDY, PREY_CATEGORIES, StudyRules
from preyweb.scratch import materialize
from preyweb.sources.release import Release
from preyweb.sources.schemas import PREY_COLUMNS
from preyweb.sources.tables import read_table
from preyweb.sources.text import read_numbered_lines


def prey_hierarchy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the fish edges with each prey taxon's lineage, and unmatched prey separately."""
    study = DietStudy.from_tables(spark, data_dir)
    publish_outputs(
        Release(spark, out_dir),
        study,
        [outputs.HIERARCHY_OUTPUT, outputs.UNMATCHED_PREY_OUTPUT],
    )
    return study.categories.hierarchy


def ambiguous_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prey ids excluded from the matrix because their name is not unique in a taxonomy."""
    return DietStudy.from_tables(spark, data_dir).categories.ambiguous_ids.toDF(
        "prey_id"
    )


def remove_ambiguous_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unambiguous `prey_hierarchy` rows from which the matrix flags are derived."""
    study = DietStudy.from_tables(spark, data_dir, stored=["prey_taxa"])
    return study.categories.with_lineages(drop_ambiguous_ids(study.prey_taxa))


def category_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every known taxon's lineage with a 0/1 column for each prey category."""
    lineages = read_cache(spark, data_dir).select("taxon_id", "path_names").distinct()
    masks = matrix.add_category_mask(lineages, PREY_CATEGORIES)
    return matrix.expand_mask_to_flags(masks, PREY_CATEGORIES).drop("Categories_total")


def prey_category_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: StudyRules = FISH_STUDY,
) -> DataFrame:
    """Publish the fish-by-prey-category presence matrix, the study's main result."""
    study = DietStudy.from_tables(spark, data_dir, rules, stored=["masks"])
    publish_outputs(Release(spark, out_dir), study, [build_matrix_output(rules)])
    return study.categories.matrix


def matrix_report_file(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the matrix as a single file sorted by species code, and return its lines."""
    release = Release(spark, out_dir)
    prey_category_matrix(spark, data_dir, release.folder)
    return read_numbered_lines(
        spark, release.text_folder(build_matrix_output(FISH_STUDY).folder)
    )


def matrix_input_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that distort the matrix: bad species codes, and prey not in exactly one category."""
    study = DietStudy.from_tables(spark, data_dir)
    return matrix.find_input_errors(
        study.edges, _materialize_prey_lineages(study), study.rules
    )


def matrix_cell_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prey terms supporting each set matrix flag. A count of one is weak evidence."""
    study = DietStudy.from_tables(spark, data_dir)
    return matrix.count_cell_support(study.categories.classified_edges, study.rules)


def custom_category_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify fish diets with user-defined category rules and count the prey matching each."""
    study = DietStudy.from_tables(spark, data_dir)
    rule_table = read_table(spark, data_dir, "category_rules")
    prey = drop_ambiguous_ids(_materialize_prey_lineages(study))
    edges = study.with_predators(prey.select(*PREY_COLUMNS, "resolved_id"))
    return count_rule_matches(edges, prey, rule_table)


def category_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often prey categories co-occur in fish diets."""
    study = DietStudy.from_tables(spark, data_dir)
    return category_stats.cooccurrence(study.categories.masks, study.rules.categories)


def category_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules where up to three prey categories imply another in a fish's diet."""
    study = DietStudy.from_tables(spark, data_dir)
    return category_stats.association_rules(
        study.categories.masks, study.rules.categories
    )


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of fish eating each prey category, overall and by fish class and order."""
    study = DietStudy.from_tables(spark, data_dir)
    fish_taxa = study.taxonomy.cache.filter(
        col("taxon_id").startswith(study.rules.predator_prefix)
    )
    diet_masks = matrix.merge_masks(study.categories.classified_edges, ["pred_id"])
    return category_stats.shares_by_lineage(
        diet_masks, fish_taxa, study.rules.categories
    )


def infer_unstudied_diets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed species' prey categories, imputed from closest relatives if unstudied."""
    study = DietStudy.from_tables(spark, data_dir)
    species = study.taxonomy.cache.filter(
        col("taxon_id").startswith(study.rules.species_prefix)
    )
    diet_masks = matrix.merge_masks(study.categories.classified_edges, ["pred_id"])
    return kinship.impute_diets_from_relatives(
        diet_masks.toDF("taxon_id", "mask"), species, PREY_CATEGORIES
    )


def prey_taxonomic_distinctness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the taxonomic distinctness of prey per fish and taxonomy to find true generalists."""
    study = DietStudy.from_tables(spark, data_dir)
    prey = kinship.with_lineage(drop_ambiguous_ids(_materialize_prey_lineages(study)))
    edges = study.with_predators(
        prey.select(*PREY_COLUMNS, "scheme", "lineage").distinct()
    )
    return kinship.taxonomic_distinctness(edges)


def _materialize_prey_lineages(study: DietStudy) -> DataFrame:
    lineages = study.prey_taxa.select(
        *PREY_COLUMNS, "resolved_id", "resolved_name", "path_names"
    )
    return materialize(lineages, "prey-lineages")
