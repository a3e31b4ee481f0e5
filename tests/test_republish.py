"""Test rerunning pipeline steps from edited files and comparing releases."""

import gzip
import re

from pyspark.sql.functions import spark_partition_id

from preyweb.operators.salting import SaltedTable
from preyweb.plans import republish
from preyweb.plans.categories import prey_hierarchy
from preyweb.plans.outputs import HIERARCHY_HEADER, SORTED_LINES_LAYOUT
from preyweb.session import changed_settings, get_shuffle_partitions
from preyweb.sources.tsv import RowCounts, write_tsv
from tests import golden_web
from tests.golden_web import FISH_A, FISH_B
from tests.support import (
    make_timestamp,
    create_df,
    list_part_files,
    get_physical_plan,
    read_published_lines,
    collect_rows,
    get_shuffle_keys,
    write_inputs,
    written_plans,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def test_releases_are_sorted_and_differ_only_in_revised_rows(spark, tmp_path):
    lineage = "Animalia|Arthropoda|Malacostraca|Crabs"
    crab_taxon = golden_web.make_taxon("X:11", "crab", lineage, "X:c1", "X:o2")
    revision = (1, crab_taxon[0], "put", None, *crab_taxon[1:], make_timestamp(0))
    data_dir = write_inputs(tmp_path, taxon_revisions=[revision], **golden_web.TABLES)
    output_dir = tmp_path / "out"
    with changed_settings(spark, NO_COALESCE_CONF):
        changes_df = republish.compare_releases(spark, data_dir, str(output_dir))

    table_dirs = [path.parent for path in output_dir.glob("*/*/*/status=published")]
    assert len(table_dirs) == 12
    assert all(
        read_published_lines(path) == sorted(set(read_published_lines(path)))
        for path in table_dirs
    )
    assert set(collect_rows(changes_df)) == {
        (name, "order", change, 5, "\t".join([*FISH_B, "P:2", "crab", "X:o2", order]))
        for name in ("remove_homonyms", "apply_aliases")
        for change, order in (("removed", "Decapoda"), ("added", "Crabs"))
    }
    # Decapoda won the vote only for the crab, so after the revision it no longer counts for krill either.
    breadth_df = republish.vote_from_diet_files(spark, str(output_dir / "new")).filter(
        "rank_label = 'order'"
    )
    assert set(collect_rows(breadth_df)) == {
        ("order", *FISH_A, 2, 5),
        ("order", *FISH_B, 4, 5),
    }


def test_write_tsv_sorts_and_deduplicates_in_one_shuffle(spark, tmp_path):
    df = create_df(spark, "name", [(name,) for name in 3 * ["eel", "cod", "ling"]])
    with changed_settings(spark, NO_COALESCE_CONF), written_plans() as plans:
        write_tsv(df, str(tmp_path), SORTED_LINES_LAYOUT)
    assert read_published_lines(tmp_path) == ["cod", "eel", "ling"]
    assert get_shuffle_keys(*plans) == [{"line_text"}]


def test_sorted_write_uses_one_sort_and_no_aggregate(spark, tmp_path):
    # The malformed name (with an embedded tab) is synthetic test data.
    rows = 2 * [
        ("eel", None),
        ("eel", ""),
        (None, None),
        ("a\tb", "c"),
        ("cod", "ling"),
    ]
    with written_plans() as plans:
        counts = write_tsv(
            create_df(spark, "name, prey", rows), str(tmp_path), SORTED_LINES_LAYOUT
        )
    assert read_published_lines(tmp_path) == ["\t", "cod\tling", "eel\t"]
    assert counts == RowCounts(n_rows=4, n_quarantined=1)
    assert re.findall(r"^\(\d+\) (Sort|\w+Aggregate)\b", plans[0], re.MULTILINE) == [
        "Sort"
    ]


def test_join_distinct_uses_one_sort_per_side_and_no_aggregate(spark):
    edges = [("krill", f"fish {i}") for i in range(1500)]
    edges += [
        (None, "cod"),
        (None, None),
        ("", "cod"),
        ("clam", ""),
        ("clam", None),
        ("weed", ""),
    ]
    orders = [
        ("krill", "a"),
        ("krill", "b"),
        (None, "c"),
        ("", None),
        ("clam", None),
        ("eel", "d"),
    ]
    salted_table = SaltedTable(
        create_df(spark, "prey, fish", 2 * edges), ["prey"], "edges"
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        ranks_df = create_df(spark, "prey, rank_name", 2 * orders)
        joined_df = salted_table.join_distinct(ranks_df, ["fish"])
        operators = re.findall(
            r"^\(\d+\) (Sort|\w+Aggregate)\b",
            get_physical_plan(joined_df),
            re.MULTILINE,
        )
        assert collect_rows(joined_df) == {
            (prey, fish, name): 1
            for prey, fish in edges
            for term, name in orders
            if term == prey
        }
        assert not collect_rows(salted_table.join_distinct(ranks_df.limit(0), ["fish"]))
    assert operators == ["Sort", "Sort"]


def test_diff_releases_bounds_task_size(spark, tmp_path, monkeypatch):
    common_lines = [f"prey {i:04}" for i in range(2000)]
    lines_by_release = {
        "old": ["", "gone", "gone", *common_lines],
        "new": [*common_lines, common_lines[-1], "sprat"],
    }
    for release, lines in lines_by_release.items():
        for rank in ("order", "class"):
            for name in ("prey_links", "remove_homonyms", "apply_aliases"):
                partition_dir = tmp_path / release / rank / name / "status=published"
                partition_dir.mkdir(parents=True)
                text = (
                    "\n".join(lines) if (rank, name) == ("order", "prey_links") else ""
                )
                (partition_dir / "part-0.gz").write_bytes(gzip.compress(text.encode()))
    original_read = republish.read_numbered_folders
    metrics = {}

    def read_with_metrics(*args):
        lines_df = original_read(*args)
        partition_counts = lines_df.groupBy(spark_partition_id()).count().collect()
        metrics.update(
            lines=max(n for _, n in partition_counts),
            partitions=get_shuffle_partitions(spark),
        )
        return lines_df

    monkeypatch.setattr(republish, "read_numbered_folders", read_with_metrics)
    monkeypatch.setattr("preyweb.sources.text._LINES_PER_TASK", 200)
    monkeypatch.setattr("preyweb.sources.text._PACKED_BYTES_PER_TASK", 500)
    original_partitions = get_shuffle_partitions(spark)

    assert collect_rows(republish.diff_releases(spark, str(tmp_path))) == {
        ("prey_links", "order", "removed", 1, ""): 1,
        ("prey_links", "order", "removed", 2, "gone"): 1,
        ("prey_links", "order", "added", 2002, "sprat"): 1,
    }
    assert metrics["lines"] == 200
    assert metrics["partitions"] > original_partitions == get_shuffle_partitions(spark)


def test_vote_reads_edited_diet_files_as_is(spark, tmp_path):
    lines = ["f\tcod\t\tclam\t1\tVenerida", "g\t\t\tclam\t1\tVenerida", "cut short"]
    lines += [*3 * ["h\teel\t\tclam\t2\tMyida"], "h\teel\t\tworm\t\tNo id"]
    content_by_rank = {"order": "\n".join(lines).encode(), "class": b""}
    for rank, content in content_by_rank.items():
        partition_dir = tmp_path / rank / "apply_aliases" / "status=published"
        partition_dir.mkdir(parents=True)
        (partition_dir / "part-0.gz").write_bytes(gzip.compress(content))

    breadth_df = republish.vote_from_diet_files(spark, str(tmp_path), str(tmp_path))

    assert set(collect_rows(breadth_df)) == {
        ("order", "f", "cod", 1, 1),
        ("order", "g", None, 1, 1),
    }
    assert read_published_lines(tmp_path / "order/majority_ranks") == [
        "order\tVenerida"
    ]
    assert read_published_lines(tmp_path / "order/minority_ranks") == ["order\tMyida"]
    assert read_published_lines(tmp_path / "order/diet_breadth_order") == [
        "f\tcod\t1\t1",
        "g\t\t1\t1",
    ]
    assert collect_rows(spark.read.text(f"{tmp_path}/quarantine/order/*")) == {
        ("cut short",): 1
    }
    (edited_file,) = list_part_files(tmp_path / "order/apply_aliases")
    assert gzip.decompress(edited_file.read_bytes()) == content_by_rank["order"]


def test_published_file_can_be_edited_in_place(spark, golden_dir, tmp_path):
    prey_hierarchy(spark, golden_dir, str(tmp_path))
    for part_file in list_part_files(tmp_path / "prey_hierarchy"):
        content = gzip.decompress(part_file.read_bytes())
        part_file.write_bytes(gzip.compress(content.replace(b"Aves", b"Mammalia")))
    matrix_df = republish.matrix_from_hierarchy(
        spark, f"{tmp_path}/prey_hierarchy/status=published"
    )
    assert set(collect_rows(matrix_df.select("id", "Aves", "Mammalia"))) == {
        (2, 0, 0),
        (10, 0, 1),
    }


def test_matrix_resolves_edited_hierarchy_columns_by_header(spark, tmp_path):
    rows = [
        HIERARCHY_HEADER,
        (*FISH_B, "X:1", "herring", "", "Chordata|Actinopterygii"),
        (*FISH_A, "", "weed", "", "Plantae"),
        (*FISH_A, "X:2", "Morus", "", "Aves"),
        (*FISH_B, "X:3", "Morus", "", "Plantae"),
    ]
    edited_file = tmp_path / "edited.tsv"
    edited_file.write_text(
        "".join("\t".join([*reversed(row), "note"]) + "\n" for row in rows)
    )
    matrix_df = republish.matrix_from_hierarchy(spark, str(edited_file), str(tmp_path))
    selected_df = matrix_df.select(
        "id", "Actinopterygii", "Plantae", "Categories_matched"
    )
    assert set(collect_rows(selected_df)) == {(2, 0, 1, 1), (10, 1, 0, 1)}
    lines = read_published_lines(tmp_path / "prey_category_matrix")
    assert [line.split("\t")[0] for line in lines] == ["id", "2", "10"]
