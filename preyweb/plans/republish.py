"""Jobs that read published files to rerun one step after an edit or to compare two releases."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, split

from preyweb.operators import matrix, voting
from preyweb.operators.aliases import DIET_COLUMNS
from preyweb.operators.homonyms import drop_ambiguous_ids
from preyweb.operators.interactions import counted_edges
from preyweb.operators.sieve import drop_rare_duplicates
from preyweb.operators.taxonomy import Taxonomy, replace_predators
from preyweb.parallel import run_concurrently
from preyweb.plans import outputs
from preyweb.plans.inputs import read_export, read_taxonomy, build_revised_taxonomy
from preyweb.plans.study import DietStudy
from preyweb.rules import FISH_STUDY, StudyRules
from preyweb.scratch import materialize, scratch_scope
from preyweb.session import SHUFFLE_CLEANUP_CONF, changed_settings
from preyweb.sources.release import Release
from preyweb.sources.schemas import PREDATOR_COLUMNS, build_schema
from preyweb.sources.text import (
    read_numbered_folders,
    limit_input_partition_size,
    write_lines,
)
from preyweb.sources.text_tables import HeaderMode, read_text_table

# Materialized because a sort scans its input twice, and each rank is sorted separately.
_COMPARED_TABLES = ("named_ancestors", "links", "unaliased_diet", "diet")


def vote_from_diet_files(
    spark: SparkSession,
    release_dir: str,
    out_dir: str | None = None,
    rules: StudyRules = FISH_STUDY,
) -> DataFrame:
    """Recompute the majority vote and diet breadth from a release's edited diet files.

    Reads only `RANK/apply_aliases` and does not modify it. Aliases are not reapplied. Lines
    with the wrong number of fields are quarantined.
    """
    source_release = Release(spark, release_dir)
    target_release = Release(spark, out_dir)

    def read_diet(output: outputs.Output) -> DataFrame:
        diet_path = source_release.text_folder(output.folder)
        parsed = read_text_table(
            spark, diet_path, build_schema(*DIET_COLUMNS), HeaderMode.ABSENT
        )
        write_lines(parsed.rejected, target_release.quarantine_path(output.folder))
        return parsed.rows.withColumn("rank_label", lit(output.rank))

    diet = reduce(
        DataFrame.union,
        map(read_diet, outputs.expand_outputs_by_rank([outputs.ALIASED], rules)),
    )
    voting_rows = drop_rare_duplicates(voting.filter_voting_rows(diet))
    vote_counts = materialize(voting.count_votes(voting_rows), "votes")
    majority = materialize(
        voting.get_distinct_names(voting.pick_winners(vote_counts)), "majority"
    )
    names_eaten = materialize(voting.names_eaten(voting_rows, majority), "names-eaten")
    breadth = voting.count_breadth(names_eaten, majority)

    tables = (
        majority,
        voting.get_minority_names(vote_counts, majority),
        names_eaten,
        breadth,
    )
    write_tasks = (
        partial(
            target_release.publish, output.folder, output.share_of(df), output.layout
        )
        for base_output, df in zip(outputs.VOTE_OUTPUTS, tables, strict=True)
        for output in outputs.expand_outputs_by_rank([base_output], rules)
    )
    run_concurrently(spark, write_tasks)
    return breadth


def matrix_from_hierarchy(
    spark: SparkSession,
    text_path: str,
    out_dir: str | None = None,
    rules: StudyRules = FISH_STUDY,
) -> DataFrame:
    """Rebuild and publish the category matrix from an edited prey hierarchy.

    `text_path` is a file or folder, which is parsed using its header and not modified. Lines with
    the wrong number of fields are quarantined. Ambiguous prey ids are detected within the parsed
    rows only.
    """
    release = Release(spark, out_dir)
    output = outputs.build_matrix_output(rules)
    schema = build_schema(*outputs.HIERARCHY_HEADER)
    parsed = read_text_table(spark, text_path, schema, HeaderMode.REQUIRED)
    write_lines(
        parsed.rejected, release.quarantine_path(outputs.HIERARCHY_OUTPUT.folder)
    )
    hierarchy = parsed.rows.toDF(
        *PREDATOR_COLUMNS, "resolved_id", "resolved_name", "path_ids", "path_names"
    )
    classified_edges = drop_ambiguous_ids(
        matrix.add_category_mask(hierarchy, rules.categories)
    )
    masks = materialize(
        matrix.aggregate_species_masks(classified_edges, rules), "masks"
    )
    category_matrix = matrix.expand_mask_to_flags(masks, rules.categories)
    release.publish(output.folder, category_matrix, output.layout)
    return category_matrix


def diff_releases(
    spark: SparkSession, releases_dir: str, rules: StudyRules = FISH_STUDY
) -> DataFrame:
    """Return the link and diet lines added or removed between the `old` and `new` releases."""
    curated_outputs = outputs.expand_outputs_by_rank(outputs.CURATED_OUTPUTS, rules)
    folders = [
        f"{version}/{output.folder}"
        for version in ("old", "new")
        for output in curated_outputs
    ]
    paths = {
        folder: Release(spark, releases_dir).text_folder(folder) for folder in folders
    }
    # Materialize inside the block: a later action would use the session's original partition size.
    with limit_input_partition_size(spark, paths.values()):
        return materialize(_diff_lines(read_numbered_folders(spark, paths)), "changes")


def _diff_lines(lines: DataFrame) -> DataFrame:
    """Return the numbered lines from `VERSION/RANK/NAME` folders that occur in only one version."""
    path_columns = {
        name: split("folder", "/")[index]
        for index, name in enumerate(["age", "rank_label", "output_name"])
    }
    return (
        lines.withColumns(path_columns)
        .groupBy("output_name", "rank_label", "line_text")
        .agg(
            expr("min(line_no) FILTER (WHERE age = 'old') AS old_no"),
            expr("min(line_no) FILTER (WHERE age = 'new') AS new_no"),
        )
        .filter("old_no IS NULL OR new_no IS NULL")
        .selectExpr(
            "output_name",
            "rank_label",
            "IF(new_no IS NULL, 'removed', 'added') AS change",
            "coalesce(old_no, new_no) AS line_no",
            "line_text",
        )
    )


def compare_releases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: StudyRules = FISH_STUDY,
) -> DataFrame:
    """Publish sorted link and diet files before and after the taxonomy revisions, and diff them."""
    releases_dir, rules = Release(spark, out_dir).folder, replace(
        rules, sorted_files=True
    )

    def publish_release(version: str, edges: DataFrame, taxonomy: Taxonomy) -> None:
        resolved_edges = replace_predators(edges, taxonomy, rules.predator_prefix)
        study = DietStudy(resolved_edges, taxonomy, rules, stored=_COMPARED_TABLES)
        curated_outputs = outputs.expand_outputs_by_rank(outputs.CURATED_OUTPUTS, rules)
        outputs.publish_outputs(
            Release(spark, f"{releases_dir}/{version}"), study, curated_outputs
        )

    # The diff reads only the published files, so all intermediate data can be cleaned up.
    with scratch_scope(spark), changed_settings(spark, SHUFFLE_CLEANUP_CONF):
        edges = materialize(counted_edges(read_export(spark, data_dir), rules), "edges")
        current_taxonomy = read_taxonomy(spark, data_dir, rules.max_links)
        taxonomies = {
            "old": current_taxonomy,
            "new": build_revised_taxonomy(current_taxonomy, data_dir),
        }
        run_concurrently(
            spark,
            (
                partial(publish_release, version, edges, taxonomies[version])
                for version in taxonomies
            ),
        )
    return diff_releases(spark, releases_dir, rules)
