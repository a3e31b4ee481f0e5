"""Incrementally update the matrix of fish species by prey category as records arrive."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType, LongType

from preyweb.operators.homonyms import find_ambiguous_ids
from preyweb.operators.interactions import feeding_edges
from preyweb.operators.matrix import (
    SPECIES_COLUMNS,
    expand_mask_to_flags,
    get_taxon_masks,
    merge_masks,
    add_species_columns,
)
from preyweb.operators.relational import null_safe_join
from preyweb.operators.taxonomy import Taxonomy
from preyweb.parallel import run_concurrently
from preyweb.plans.inputs import read_export, read_taxonomy
from preyweb.rules import FISH_STUDY, StudyRules
from preyweb.scratch import materialize, scratch_scope
from preyweb.sources.clustering import Clustering
from preyweb.sources.incremental import BatchLog, KeyedTable
from preyweb.sources.schemas import (
    INTERACTION_COLUMNS,
    PREDATOR_COLUMNS,
    PREY_COLUMNS,
    build_schema,
)
from preyweb.streaming.inbox import InboxJob, replay

_COLUMN_TYPES = {"id": IntegerType(), "mask": LongType()}


class LiveMatrix(InboxJob):
    """Maintains the category matrix, upserting only the species affected by each batch.

    A later record can make a prey id ambiguous, which retracts the flags derived from it. To
    support this, logs are stored alongside the matrix, each clustered for one lookup: ids by name,
    prey by species, and predators by prey id. A batch looks up only its own names, species and
    newly ambiguous ids.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        out_dir: str | None,
        taxonomy: Taxonomy,
        rules: StudyRules = FISH_STUDY,
    ):
        super().__init__(spark, inbox, out_dir)
        self._rules = rules
        predator_taxa = taxonomy.cache.filter(
            col("taxon_id").startswith(rules.predator_prefix)
        )
        self._predators = taxonomy.index(
            predator_taxa.select("taxon_id", "taxon_name").distinct()
        )
        self._prey = taxonomy.index(get_taxon_masks(taxonomy.cache, rules.categories))
        self._names = self._log("names", ["resolved_name"], "resolved_id")
        self._meals = self._log("meals", SPECIES_COLUMNS, "resolved_id", "mask")
        self._eaters = self._log("eaters", ["resolved_id"], *SPECIES_COLUMNS)
        self._ambiguous = self._log("ambiguous", ["resolved_id"])
        self._masks = KeyedTable(
            spark,
            f"{self.folder}/masks",
            build_schema(*SPECIES_COLUMNS, "mask", **_COLUMN_TYPES),
            SPECIES_COLUMNS,
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "matrix": self.arriving_records().writeStream.foreachBatch(self._absorb)
        }

    def table(self) -> DataFrame:
        return expand_mask_to_flags(
            self._masks.read().filter("mask IS NOT NULL"), self._rules.categories
        )

    def _log(self, name: str, key: Sequence[str], *value_columns: str) -> BatchLog:
        schema = build_schema(*key, *value_columns, **_COLUMN_TYPES)
        return BatchLog(self.spark, f"{self.folder}/{name}", schema, Clustering(key))

    def _absorb(self, records: DataFrame, batch: int) -> None:
        with scratch_scope(self.spark):
            edges = materialize(
                self._meals_in(records).drop(*PREY_COLUMNS).distinct(), "meals"
            )
            logs = (self._names, self._meals, self._eaters)
            append_tasks = (partial(log.add_unseen, edges, batch) for log in logs)
            new_names, new_edges, _ = run_concurrently(self.spark, append_tasks)

            same_name_taxa = self._names.look_up(new_names, batch)
            newly_ambiguous = self._ambiguous.add_unseen(
                find_ambiguous_ids(same_name_taxa, "resolved_id", "resolved_name"),
                batch,
            )
            invalidated_edges = self._eaters.look_up(newly_ambiguous, batch)
            affected_species = new_edges.select(*SPECIES_COLUMNS).union(
                invalidated_edges.select(*SPECIES_COLUMNS)
            )
            diets = self._meals.look_up(affected_species, batch)
            self._masks.upsert(
                _aggregate_unambiguous_masks(diets, self._ambiguous.read(batch)), batch
            )

    def _meals_in(self, records: DataFrame) -> DataFrame:
        edges = feeding_edges(records, self._rules).distinct()
        study_edges = self._predators.describe(edges, PREDATOR_COLUMNS).selectExpr(
            *PREY_COLUMNS, "resolved_id AS pred_id", "resolved_name AS pred_name"
        )
        return self._prey.describe(
            add_species_columns(study_edges, self._rules), PREY_COLUMNS
        )


def _aggregate_unambiguous_masks(
    edges: DataFrame, ambiguous_ids: DataFrame
) -> DataFrame:
    """Merge the masks of each species' unambiguous prey; the mask is null if there are none."""
    flagged_ids = ambiguous_ids.withColumn("barred", lit(True))
    flagged_edges = null_safe_join(edges, flagged_ids, ["resolved_id"], "left")
    return merge_masks(
        flagged_edges.selectExpr(*SPECIES_COLUMNS, "IF(barred, NULL, mask) AS mask"),
        SPECIES_COLUMNS,
    )


def stream_category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all records in batches and return the resulting category matrix."""
    records = read_export(spark, data_dir).select(*INTERACTION_COLUMNS)
    return replay(LiveMatrix, records, taxonomy=read_taxonomy(spark, data_dir))
