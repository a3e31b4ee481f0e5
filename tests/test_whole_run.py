"""Tests for publishing a full study and resuming an interrupted run."""

import os
import re
from pathlib import Path

import pytest

from preyweb.catalog import JOBS
from preyweb.operators.aliases import may_merge, apply_aliases
from preyweb.plans.whole_run import StudyRun, full_run, full_run_resume
from preyweb.scratch import materialize_partitioned
from preyweb.session import changed_settings
from preyweb.sources.progress import ProgressTracker
from preyweb.sources.release import Release
from tests.support import (
    create_df,
    list_part_files,
    get_physical_plan,
    read_published_lines,
    collect_rows,
    written_plans,
)

STAGES_BEFORE_HIERARCHY = [
    "build_interaction_table",
    "interaction_labels",
    "trophic_edges",
    "resolve_predators",
    "unmatched_prey",
]


class DiskFullRelease(Release):
    """Release that simulates a full disk after writing one row of the prey hierarchy."""

    def publish(self, name, df, layout):
        if name != "prey_hierarchy":
            return super().publish(name, df, layout)
        super().publish(name, df.limit(1), layout)
        raise OSError("no space left")


@pytest.fixture
def release(spark, tmp_path):
    """Return a release with one table marked as finished for input version 1."""
    release = Release(spark, str(tmp_path))
    release.publish("names", create_df(spark, "name", [("cod",)]))
    ProgressTracker(release, {"version": "1"}, resume=False).mark_finished("names", 1)
    return release


@pytest.mark.parametrize(
    ("version", "resume", "n_rows"),
    [("1", True, 1), ("2", True, None), ("1", False, None)],
)
def test_table_is_reused_only_when_resuming_with_same_inputs(
    release, version, resume, n_rows
):
    assert (
        ProgressTracker(release, {"version": version}, resume).finished_rows("names")
        == n_rows
    )


def test_modified_part_file_invalidates_finished_table(release):
    list_part_files(Path(release.path("names")))[0].write_text("")
    assert (
        ProgressTracker(release, {"version": "1"}, resume=True).finished_rows("names")
        is None
    )


def test_same_size_part_file_rewrite_invalidates_finished_table(release):
    (part_file,) = list_part_files(Path(release.path("names")))
    original_mtime = part_file.stat().st_mtime
    part_file.write_text("eel\n")
    os.utime(part_file, (original_mtime, original_mtime + 1))
    assert (
        ProgressTracker(release, {"version": "1"}, resume=True).finished_rows("names")
        is None
    )


def test_full_run_scans_edges_at_most_six_times(spark, golden_dir):
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        with written_plans() as plans:
            full_run(spark, golden_dir)
    assert 0 < len(re.findall(r"Location: .*/edges-\w+\]", "\n".join(plans))) <= 6


class RecordingRelease(Release):
    """Release that records the source DataFrame of each published table."""

    def __init__(self, spark):
        super().__init__(spark)
        self.tables = {}

    def publish(self, name, df, layout):
        self.tables[name] = df
        return super().publish(name, df, layout)


@pytest.fixture(scope="module")
def odd_run(spark, odd_dir):
    """Return the tables and query plans from a run on inputs with nulls, blanks and duplicates."""
    release = RecordingRelease(spark)
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        with written_plans() as plans:
            StudyRun(odd_dir, release).publish()
    return release.tables, plans


def get_partition_filters(plans: list[str], table_name: str) -> list[str]:
    """Return the partition filter for each scan of a table, or an empty string if it has none."""
    scan_pattern = rf"Location: .*/{table_name}[-.]\w+\]\n(?:PartitionFilters: (.*))?"
    return re.findall(scan_pattern, "\n".join(plans))


@pytest.mark.parametrize(
    "name",
    [
        "resolve_prey_rank",
        "prey_links",
        "apply_aliases",
        "minority_ranks",
        "predator_ranks",
    ],
)
def test_single_rank_table_prunes_partitions_by_rank(odd_run, name):
    tables, _ = odd_run
    plan = get_physical_plan(tables[f"order/{name}"])
    assert re.search(r"PartitionFilters: .*rank_label#\d+ = order", plan)


def test_study_prunes_edge_partitions_to_studied_predators(odd_run):
    _, plans = odd_run
    filters = get_partition_filters(plans, "resolved")
    assert sorted("is_studied" in predicate for predicate in filters) == [False, True]


def test_diet_is_aliased_once_without_copying_unaffected_rows(odd_run):
    tables, plans = odd_run
    filters = get_partition_filters(plans, "ranked_edges")
    assert (
        sum(
            "may_merge" in predicate and "NOT may_merge" not in predicate
            for predicate in filters
        )
        == 1
    )
    (passthrough_filter,) = get_partition_filters(
        [get_physical_plan(tables["order/apply_aliases"])], "ranked_edges"
    )
    assert "in_diet" in passthrough_filter and "NOT may_merge" in passthrough_filter


def test_taxon_cache_is_scanned_once_each_for_links_predators_and_prey(odd_run):
    _, plans = odd_run
    assert len(get_partition_filters(plans, "taxon_cache")) == 3


def test_may_merge_is_unchanged_by_aliasing(spark):
    aliases = {
        "order": (("Veneroida", "Clams"), ("Clams", "Myida")),
        "class": (("Aves", "Birds"),),
    }
    names = [None, "", "cod", "Vener", "Veneroida sp.", "Clams", "Myida", "Aves"]
    terms_df = create_df(
        spark, "rank_label, name", [(rank, name) for rank in aliases for name in names]
    )
    may_merge_expr = may_merge(["name"], aliases)
    aliased_df = apply_aliases(
        terms_df.withColumn("before", may_merge_expr), aliases, ["name"]
    )
    assert set(collect_rows(aliased_df.select("before", may_merge_expr))) == {
        (False, False),
        (True, True),
    }


@pytest.mark.parametrize(
    "rows", [[], 2 * [("a/b", True, ""), ("01", False, None), (None,) * 3]]
)
def test_partitioned_table_round_trips(spark, rows):
    df = create_df(spark, "rank_label, flag boolean, name", rows)
    materialized_df = materialize_partitioned(
        df, "split", ["rank_label", "flag"], n_parts=5
    )
    assert materialized_df.dtypes == df.dtypes
    assert collect_rows(materialized_df) == collect_rows(df)


VOTE_FILES = ("majority_ranks", "minority_ranks", "predator_ranks")


@pytest.mark.parametrize(
    ("job", "n_lines"),
    [
        (
            "build_interaction_table",
            {"ingest_interactions": 13, "build_interaction_table": 12},
        ),
        ("remove_homonyms", {"order/likely_homonyms": 2, "class/remove_homonyms": 12}),
        (
            "predator_ranks",
            {f"order/{name}": n for name, n in zip(VOTE_FILES, [5, 1, 7])}
            | {"order/diet_breadth_order": 2, "class/diet_breadth_class": 2},
        ),
        (
            "diet_breadth_order",
            {
                "unmatched_terms": 1,
                "order/resolve_prey_rank": 17,
                "order/prey_links": 11,
            }
            | {"order/prey_rank_frequency": 8, "order/diet_breadth_order": 2},
        ),
        (
            "diet_breadth_class",
            {f"class/{name}": n for name, n in zip(VOTE_FILES, [4, 0, 6])}
            | {"class/apply_aliases": 12, "class/diet_breadth_class": 2},
        ),
    ],
)
def test_standalone_job_publishes_expected_files(
    spark, golden_dir, tmp_path, job, n_lines
):
    JOBS[job](spark, golden_dir, str(tmp_path))
    assert all(list_part_files(tmp_path / name) for name in n_lines)
    assert {
        name: len(read_published_lines(tmp_path / name)) for name in n_lines
    } == n_lines
