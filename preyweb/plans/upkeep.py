"""Maintenance jobs that apply taxonomy revisions and new record deliveries to stored tables."""

from pyspark.sql import DataFrame, SparkSession

from preyweb.operators import revisions
from preyweb.operators.interactions import counted_edges
from preyweb.operators.matrix import find_changed_cells
from preyweb.operators.taxonomy import Taxonomy, build_salted_edges, replace_predators
from preyweb.parallel import run_concurrently
from preyweb.plans.inputs import read_export, read_taxonomy, build_revised_taxonomy
from preyweb.plans.stored_tables import RecordCounts, StoredCache
from preyweb.plans.study import DietStudy
from preyweb.rules import FISH_PREFIX, PREY_CATEGORIES
from preyweb.sources.release import Release
from preyweb.sources.schemas import INTERACTION_COLUMNS
from preyweb.sources.tables import read_table


def merge_delivery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the export into the stored table of distinct interactions as a new batch."""
    table = RecordCounts(
        spark, Release(spark, out_dir).path("merged_interactions"), INTERACTION_COLUMNS
    )
    table.merge(read_export(spark, data_dir))
    return table.read()


def upsert_taxon_cache(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the revision feed into the stored taxon cache and return the full cache.

    The first run initializes the cache. Revisions with no id or an unknown type are quarantined.
    """
    release = Release(spark, out_dir)
    revision_feed = read_table(spark, data_dir, "taxon_revisions")
    cache = StoredCache(spark, release.path("taxon_cache"))
    cache.load(read_table(spark, data_dir, "taxon_cache"))
    cache.merge(revision_feed)
    release.quarantine(
        "taxon_revisions", revisions.get_invalid_revisions(revision_feed)
    )
    return cache.read()


def follow_replaced_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each replaced taxon id to its current id, following chains of any length."""
    revision_feed = read_table(spark, data_dir, "taxon_revisions")
    return revisions.resolve_replacement_chains(
        revisions.get_latest_revisions(revision_feed)
    )


def matrix_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category matrix cells that change when the taxonomy revisions are applied."""
    edges = build_salted_edges(counted_edges(read_export(spark, data_dir)))
    current_taxonomy = read_taxonomy(spark, data_dir)
    revised_taxonomy = build_revised_taxonomy(current_taxonomy, data_dir)

    def build_masks(taxonomy: Taxonomy) -> DataFrame:
        resolved_edges = replace_predators(edges, taxonomy, FISH_PREFIX)
        return DietStudy(resolved_edges, taxonomy).categories.masks

    old_masks, new_masks = run_concurrently(
        spark,
        [lambda: build_masks(current_taxonomy), lambda: build_masks(revised_taxonomy)],
    )
    return find_changed_cells(old_masks, new_masks, PREY_CATEGORIES)
