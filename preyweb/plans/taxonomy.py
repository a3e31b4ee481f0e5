"""Jobs that load and audit the taxonomies and resolve terms against them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from preyweb.functions.text import blanks_as_null
from preyweb.operators.graph.components import connected_components
from preyweb.operators.interactions import provided_terms
from preyweb.operators.lineage import get_ancestors_at_ranks, explode_lineages
from preyweb.operators.taxonomy import add_mapping_status
from preyweb.operators.taxonomy_audit import (
    count_defects_by_scheme,
    count_disagreements,
)
from preyweb.parallel import run_concurrently
from preyweb.plans.inputs import read_cache, read_export, read_taxonomy
from preyweb.rules import FISH_STUDY
from preyweb.sources.release import Release
from preyweb.sources.tables import read_table


def load_taxonomy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated term map and cache to Parquet, and return each map row's status.

    The status is 'no_key', 'no_target', 'dangling' (id missing from the cache) or 'usable'.
    """
    release = Release(spark, out_dir)

    def store_deduplicated(table_name: str) -> DataFrame:
        df = read_table(spark, data_dir, table_name)
        return release.store(
            table_name, df.select(blanks_as_null(df.columns)).distinct()
        )

    write_tasks = [
        partial(store_deduplicated, "taxon_map"),
        partial(store_deduplicated, "taxon_cache"),
    ]
    return add_mapping_status(*run_concurrently(spark, write_tasks))


def resolve_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each provided term to its taxa. Unmatched terms get the relation 'NONE'."""
    return read_taxonomy(spark, data_dir).resolve(
        provided_terms(read_export(spark, data_dir))
    )


def cap_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup table used to resolve terms, capped at 125 resolved ids per id or name."""
    return read_taxonomy(spark, data_dir).links.filter("resolved_id IS NOT NULL")


def capped_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids and names with more than 125 links, and the number of links the cap drops."""
    return read_taxonomy(spark, data_dir).capped_keys()


def path_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each taxon's three lineage strings into one row per ancestor."""
    return explode_lineages(read_cache(spark, data_dir))


def ancestor_at_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each taxon's ancestors at the order and class ranks."""
    taxa = read_cache(spark, data_dir).distinct()
    return get_ancestors_at_ranks(taxa, FISH_STUDY.ranks).drop("taxon_rank")


def taxonomy_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ids per taxonomy with conflicting rows, broken lineages, shared names or no mapping."""
    taxonomy = read_taxonomy(spark, data_dir)
    return count_defects_by_scheme(taxonomy.cache, taxonomy.term_map)


def taxonomy_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often two taxonomies assign the same name to different orders or classes."""
    return count_disagreements(read_cache(spark, data_dir), FISH_STUDY.ranks)


def taxon_id_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of ids in the term map. Large ones signal over-merged concepts."""
    id_edges = read_table(spark, data_dir, "taxon_map").select(
        blanks_as_null(["provided_id", "resolved_id"])
    )
    return connected_components(id_edges).toDF("taxon_id", "cluster_id", "cluster_size")
