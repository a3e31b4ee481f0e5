"""Readers for the inputs shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from preyweb.operators.interactions import provided_terms
from preyweb.operators.revisions import get_latest_revisions, apply_latest_revisions
from preyweb.operators.taxonomy import Taxonomy, filter_taxa_with_id
from preyweb.rules import MAX_LINKS_PER_TERM
from preyweb.scratch import materialize
from preyweb.sources.files import StorePath
from preyweb.sources.tables import read_table
from preyweb.sources.text import read_file_lines


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide export table, which has one row per delivered record."""
    return read_table(spark, data_dir, "interaction_export")


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw export lines from the `export_files` folder, or else the `export_lines` table."""
    export_path = StorePath(spark, f"{data_dir}/export_files")
    if export_path.exists():
        return read_file_lines(spark, str(export_path))
    return read_table(spark, data_dir, "export_lines")


def read_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the taxon cache rows that have an id, keeping duplicates."""
    return filter_taxa_with_id(read_table(spark, data_dir, "taxon_cache"))


def read_taxonomy(
    spark: SparkSession, data_dir: str, max_links: int = MAX_LINKS_PER_TERM
) -> Taxonomy:
    """Read the term map and taxon cache into a `Taxonomy` for resolving terms."""
    taxon_map = read_table(spark, data_dir, "taxon_map")
    return Taxonomy(taxon_map, read_table(spark, data_dir, "taxon_cache"), max_links)


def build_revised_taxonomy(taxonomy: Taxonomy, data_dir: str) -> Taxonomy:
    """Return a new taxonomy with the pending revisions applied to its cache."""
    latest_revisions = get_latest_revisions(
        read_table(taxonomy.cache.sparkSession, data_dir, "taxon_revisions")
    )
    revised_cache = materialize(
        apply_latest_revisions(taxonomy.cache, latest_revisions), "revised"
    )
    return Taxonomy(taxonomy.term_map, revised_cache, taxonomy.max_links)


def get_unmatched_names(export: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return the distinct `term_name` values of the export terms that match no taxon."""
    named_terms = provided_terms(export).filter("term_name IS NOT NULL")
    return taxonomy.unmatched(named_terms).select("term_name").distinct()
