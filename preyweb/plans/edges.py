"""Jobs that transform the export into interactions and predator-to-prey edges."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from preyweb.operators.interactions import (
    counted_edges,
    distinct_interactions,
    extract_interactions,
    interaction_types,
    explode_copies,
)
from preyweb.operators.taxonomy import replace_predators
from preyweb.parallel import run_concurrently
from preyweb.plans.inputs import read_export, read_taxonomy
from preyweb.plans.outputs import BY_TYPE_LAYOUT, CANONICAL_LAYOUT, GZIP_LAYOUT
from preyweb.plans.study import DietStudy
from preyweb.rules import FISH_STUDY
from preyweb.scratch import materialize
from preyweb.sources.release import Release


def ingest_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the five interaction columns from every export row, without deduplicating."""
    return extract_interactions(read_export(spark, data_dir))


def build_interaction_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the sorted, deduplicated pairwise interactions along with their source extract."""
    export = read_export(spark, data_dir)
    interactions = materialize(distinct_interactions(export), "interactions")
    release = Release(spark, out_dir)
    write_tasks = [
        partial(
            release.publish,
            "ingest_interactions",
            extract_interactions(export),
            GZIP_LAYOUT,
        ),
        partial(
            release.publish, "build_interaction_table", interactions, CANONICAL_LAYOUT
        ),
    ]
    run_concurrently(spark, write_tasks)
    return interactions


def interaction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all interaction types in the export, to check which ones the feeding filter misses."""
    return interaction_types(read_export(spark, data_dir))


def forward_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges recorded in the predator-to-prey direction."""
    rules = replace(FISH_STUDY, inverse_types=())
    return explode_copies(counted_edges(read_export(spark, data_dir), rules))


def inverse_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges recorded as prey-to-predator, reversed to run from predator to prey."""
    rules = replace(FISH_STUDY, forward_types=())
    return explode_copies(counted_edges(read_export(spark, data_dir), rules))


def trophic_edges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all feeding interactions as predator-to-prey edges, with the list of all types."""
    export = read_export(spark, data_dir)
    edges = explode_copies(materialize(counted_edges(export), "edges"))
    release = Release(spark, out_dir)
    write_tasks = [
        partial(
            release.publish,
            "interaction_labels",
            interaction_types(export),
            BY_TYPE_LAYOUT,
        ),
        partial(release.publish, "trophic_edges", edges, GZIP_LAYOUT),
    ]
    run_concurrently(spark, write_tasks)
    return edges


def resolve_predators(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the edges with each predator replaced by every taxon it resolves to."""
    edges = counted_edges(read_export(spark, data_dir))
    resolved_edges = explode_copies(
        replace_predators(edges, read_taxonomy(spark, data_dir))
    )
    Release(spark, out_dir).publish("resolve_predators", resolved_edges, GZIP_LAYOUT)
    return resolved_edges


def fish_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved edges whose predator is a fish, the input to all diet jobs."""
    return explode_copies(DietStudy.from_tables(spark, data_dir).edges)
