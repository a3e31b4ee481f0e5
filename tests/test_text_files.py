"""Tests for reading and writing TSV files. The edge-case values are synthetic."""

import gzip
from collections import Counter
from random import Random

import pytest
from preyweb.plans.categories import prey_category_matrix
from preyweb.session import changed_settings
from preyweb.sources.release import Release
from preyweb.sources.tables import read_table
from preyweb.sources.text import read_numbered_lines
from preyweb.sources.tsv import Layout, RowCounts
from preyweb.statements import get_statement
from tests import golden_web
from tests.support import (
    assert_matches_sql,
    create_df,
    list_part_files,
    read_published_lines,
    collect_rows,
    write_inputs,
)

EDGE_CASE_VALUES = [
    "\N{BYTE ORDER MARK}first",
    '"open quote',
    "back\\",
    " padded ",
    "NULL",
    "#",
    "ø",
    None,
]
UNWRITABLE_VALUES = ["a\tb", "a\nb", "a\r"]
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture
def release(spark, tmp_path):
    return Release(spark, str(tmp_path))


@pytest.mark.parametrize(
    "layout",
    [
        Layout(),
        Layout(["n"], gzip=True),
        Layout(header=["Name", "N"]),
        Layout(single_file=True),
    ],
)
def test_published_table_round_trips(spark, release, tmp_path, layout):
    rows = [(name, n) for n, name in enumerate(EDGE_CASE_VALUES + UNWRITABLE_VALUES)]
    df = create_df(spark, "name, n bigint", rows)
    assert release.publish("names", df, layout) == RowCounts(
        len(rows), len(UNWRITABLE_VALUES)
    )
    assert collect_rows(release.read("names", df.schema, layout)) == Counter(rows)
    assert '"open quote\t1' in read_published_lines(tmp_path / "names")


def test_sort_order_is_preserved_across_part_files(spark, release, tmp_path):
    numbers = Random(0).sample(range(3000), 3000)
    df = create_df(
        spark, "n int, note", [(n, "\t" if n % 7 == 0 else "x") for n in numbers]
    )
    with changed_settings(
        spark, NO_COALESCE_CONF | {"spark.sql.files.maxPartitionBytes": 1000}
    ):
        release.publish("sorted", df, Layout(["n"]))
        numbered_lines = collect_rows(
            read_numbered_lines(spark, release.text_folder("sorted"))
        )
    expected = [f"{n}\tx" for n in range(3000) if n % 7]
    assert len(list_part_files(tmp_path / "sorted")) > 1
    assert read_published_lines(tmp_path / "sorted") == expected
    assert sorted(numbered_lines) == list(enumerate(expected, 1))


def test_single_file_layout_writes_one_file_with_one_header(spark, release, tmp_path):
    df = create_df(
        spark, "id int, name", [(10, "b"), (1, "a\tb"), (2, "a"), (None, "c")]
    )
    layout = Layout(order_by=["id"], header=["id", "name"], single_file=True)
    release.publish("report", df.repartition(3), layout)
    assert len(list_part_files(tmp_path / "report")) == 1
    assert read_published_lines(tmp_path / "report") == [
        "id\tname",
        "\tc",
        "2\ta",
        "10\tb",
    ]


@pytest.mark.parametrize("rows", [[], [("a\tb",)]])
def test_header_is_written_when_no_rows_are_writable(spark, release, tmp_path, rows):
    layout = Layout(["name"], ["Name"], single_file=True)
    assert release.publish("t", create_df(spark, "name", rows), layout).n_rows == len(
        rows
    )
    assert read_published_lines(tmp_path / "t") == ["Name"]


def test_rerun_overwrites_table_and_quarantine(spark, release):
    old_df = create_df(spark, "name", [("old",), ("a\tb",)])
    new_df = create_df(spark, "name", [("new",)])
    with changed_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        release.publish("t", old_df)
        release.publish("t", new_df)
    assert list(collect_rows(release.read("t", new_df.schema))) == [("new",)]


def test_publish_does_not_overwrite_non_spark_files(spark, release, tmp_path):
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "thesis.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        release.publish("t", create_df(spark, "name", [("new",)]))
    assert (tmp_path / "t" / "thesis.txt").read_text() == "keep me"


def test_columns_are_mapped_by_file_header_with_positional_fallback(
    spark, tmp_path, caplog
):
    table_dir = tmp_path / "taxon_map.tsv"
    table_dir.mkdir()
    standard_tsv = b'provided_id\tprovided_name\tresolved_id\n\t"cod\tX:1\nP:2\n'
    (table_dir / "usual.gz").write_bytes(gzip.compress(standard_tsv))
    reordered_tsv = (
        b"resolved_id\tremark\tprovided_name\tprovided_id\r\nX:3\t\te\rel\t\r\n"
    )
    (table_dir / "reordered").write_bytes(reordered_tsv)
    (table_dir / "headerless").write_bytes(b"P:4\tNULL\tX:4\r\r\n")
    df = read_table(spark, str(tmp_path), "taxon_map")
    expected = [(None, '"cod', "X:1"), (None, "e\rel", "X:3"), ("P:4", "NULL", "X:4\r")]
    assert collect_rows(df) == Counter(expected)
    assert "1 broken lines left out" in caplog.text
    with pytest.raises(FileNotFoundError, match="taxon_cache"):
        read_table(spark, str(tmp_path), "taxon_cache")


def test_embedded_carriage_returns_in_tsv_do_not_change_matrix(
    spark, golden_dir, tmp_path
):
    data_dir = write_inputs(tmp_path, **golden_web.TABLES)
    (tmp_path / "taxon_cache.parquet").unlink()
    lines = ("\t".join([*row, "", "", ""][:6]) for row in golden_web.TAXON_CACHE)
    (tmp_path / "taxon_cache.tsv").write_bytes(
        "\r\n".join(lines).replace("|", "\r|").encode()
    )
    matrix_df = prey_category_matrix(spark, data_dir)
    assert_matches_sql(matrix_df, get_statement("prey_category_matrix"), golden_dir)
