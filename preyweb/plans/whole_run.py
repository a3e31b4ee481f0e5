"""End-to-end study job that builds every published table from the export and the taxonomies."""

from collections.abc import Callable, Iterator
from functools import cached_property, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from preyweb.operators.interactions import (
    counted_edges,
    distinct_interactions,
    feeding_edges,
    interaction_types,
    explode_copies,
)
from preyweb.operators.taxonomy import replace_predators
from preyweb.parallel import MAX_CONCURRENCY, run_concurrently
from preyweb.plans import outputs
from preyweb.plans.inputs import read_export, read_taxonomy
from preyweb.plans.study import DietStudy
from preyweb.rules import FISH_STUDY, StudyRules
from preyweb.scratch import materialize, materialize_partitioned
from preyweb.sources.progress import ProgressTracker
from preyweb.sources.release import Release
from preyweb.sources.schemas import (
    INTERACTION_COLUMNS,
    PREDATOR_COLUMNS,
    PREY_COLUMNS,
    build_schema,
)
from preyweb.sources.tables import locate_table
from preyweb.sources.tsv import Layout

_INPUT_TABLES = ("interaction_export", "taxon_map", "taxon_cache")

# Most diet rows are read from the ranked edges, so only those affected by aliases are materialized.
_MATERIALIZED_TABLES = (
    "prey_taxa",
    "named_ancestors",
    "ranked_edges",
    "merged_diet",
    "names_eaten",
)

# Partition by rank so that each rank's outputs can skip the rows of the other ranks.
_RANK_PARTITIONED_TABLES = {
    "named_ancestors": ["is_homonym"],
    "ranked_edges": ["in_diet", "may_merge"],
    "merged_diet": [],
    "candidates": [],
    "names_eaten": [],
}


def full_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: StudyRules = FISH_STUDY,
) -> DataFrame:
    """Publish all study tables, overwriting previous output, and return their row counts."""
    return StudyRun(data_dir, Release(spark, out_dir), rules).publish().drop("reused")


def full_run_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: StudyRules = FISH_STUDY,
) -> DataFrame:
    """Resume an interrupted `full_run`. Completed tables are kept and flagged as `reused`.

    If the inputs or rules have changed since that run, all tables are rewritten.
    """
    return StudyRun(data_dir, Release(spark, out_dir), rules, resume=True).publish()


class _Table(NamedTuple):
    folder: str
    build: Callable[[], DataFrame]
    layout: Layout

    def manifest_row(self, n_rows: int, reused: bool) -> dict:
        rank, _, name = self.folder.rpartition("/")
        return dict(
            output_name=name, rank_label=rank or "none", n_rows=n_rows, reused=reused
        )


class StudyRun:
    """A single run of the full study, writing to a release folder.

    A resumed run builds only the dependencies of its incomplete tables. Where possible, it reads
    completed tables back from the release instead of recomputing them from the export.
    """

    def __init__(
        self,
        data_dir: str,
        release: Release,
        rules: StudyRules = FISH_STUDY,
        resume: bool = False,
    ):
        spark = release.spark
        paths = {name: locate_table(spark, data_dir, name) for name in _INPUT_TABLES}
        fingerprints = {
            name: f"{path}: {path.fingerprint()}" for name, path in paths.items()
        }
        self._progress = ProgressTracker(
            release, {**fingerprints, "rules": repr(rules)}, resume
        )
        self._export = read_export(spark, data_dir)
        self._taxonomy = read_taxonomy(spark, data_dir, rules.max_links)
        self._release = release
        self._rules = rules

    def publish(self, max_writers: int = MAX_CONCURRENCY) -> DataFrame:
        """Write the incomplete tables and return a manifest of all tables. Fails fast on error."""
        spark = self._release.spark
        manifest = run_concurrently(
            spark, map(self._prepare, self._tables()), max_writers
        )
        return spark.createDataFrame(pa.Table.from_pylist(manifest))

    def _tables(self) -> Iterator[_Table]:
        yield _Table(
            "build_interaction_table",
            lambda: self._interactions,
            outputs.CANONICAL_LAYOUT,
        )
        yield _Table("interaction_labels", self._labels, outputs.BY_TYPE_LAYOUT)
        yield _Table("trophic_edges", self._edges, outputs.GZIP_LAYOUT)
        yield _Table("resolve_predators", self._resolved_edges, outputs.GZIP_LAYOUT)
        for output in outputs.get_study_outputs(self._rules):
            yield _Table(output.folder, partial(self._rows_of, output), output.layout)

    def _prepare(self, table: _Table) -> Callable[[], dict]:
        """Build a table unless it is complete. Return a callable that produces its manifest row."""
        n_rows = self._progress.finished_rows(table.folder)
        if n_rows is not None:
            return partial(table.manifest_row, n_rows, reused=True)
        return partial(self._write, table, table.build())

    def _write(self, table: _Table, rows: DataFrame) -> dict:
        n_rows = self._release.publish(table.folder, rows, table.layout).n_rows
        self._progress.mark_finished(table.folder, n_rows)
        return table.manifest_row(n_rows, reused=False)

    def _is_finished(self, folder: str) -> bool:
        return self._progress.finished_rows(folder) is not None

    @cached_property
    def _interactions(self) -> DataFrame:
        if self._is_finished("build_interaction_table"):
            return self._release.read(
                "build_interaction_table", build_schema(*INTERACTION_COLUMNS)
            )
        return materialize(distinct_interactions(self._export), "interactions")

    def _labels(self) -> DataFrame:
        return interaction_types(self._interactions)

    def _edges(self) -> DataFrame:
        return feeding_edges(self._interactions, self._rules)

    def _resolved_edges(self) -> DataFrame:
        return explode_copies(self._resolved.drop("is_studied"))

    @cached_property
    def _resolved(self) -> DataFrame:
        """Counted edges for all predators, with `is_studied` flagging those in the study."""
        is_studied = col("pred_id").startswith(self._rules.predator_prefix)
        if self._is_finished("resolve_predators"):
            edges = self._release.read(
                "resolve_predators", build_schema(*PREY_COLUMNS, *PREDATOR_COLUMNS)
            )
            return edges.withColumns({"n_copies": lit(1), "is_studied": is_studied})
        edges = counted_edges(self._interactions, self._rules)
        resolved_edges = replace_predators(edges, self._taxonomy).withColumn(
            "is_studied", is_studied
        )
        return materialize_partitioned(
            resolved_edges, "resolved", ["is_studied"], n_parts=2
        )

    @cached_property
    def _study(self) -> DietStudy:
        edges = self._resolved.filter("is_studied").drop("is_studied")
        return DietStudy(
            edges,
            self._taxonomy,
            self._rules,
            _MATERIALIZED_TABLES,
            _RANK_PARTITIONED_TABLES,
        )

    def _rows_of(self, output: outputs.Output) -> DataFrame:
        return output.rows(self._study)
