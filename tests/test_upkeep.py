"""Tests for incremental batch updates to stored tables."""

from collections import Counter

from preyweb.operators import revisions
from preyweb.plans import upkeep
from preyweb.plans.stored_tables import RecordCounts, StoredCache
from preyweb.rules import PREY_CATEGORIES
from preyweb.session import changed_settings
from preyweb.sources.clustering import Probe
from preyweb.sources.incremental import BatchLog, KeyedTable
from preyweb.sources.schemas import INPUT_SCHEMAS, build_schema
from preyweb.statements import get_statement
from tests import odd_tables
from tests.support import (
    make_timestamp,
    make_eats_interaction,
    create_df,
    make_export_records,
    collect_rows,
    fetch_sql_rows,
    write_inputs,
    written_plans,
)

KEY_VALUE_SCHEMA = build_schema("key", "value")


def make_revision(revision_id: int, taxon_id: str, change_kind: str, **fields) -> dict:
    metadata = {"revision_id": revision_id, "revised_at": make_timestamp(revision_id)}
    return {**metadata, "taxon_id": taxon_id, "change_kind": change_kind, **fields}


def create_revisions_df(spark, *rows: dict):
    return create_df(spark, INPUT_SCHEMAS["taxon_revisions"], rows)


def test_keyed_table_keeps_latest_row_per_key_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_changes=2)
    expected = {}
    assert table.read().isEmpty()
    for batch_id, keys in enumerate(
        [["a", None], ["a", "b"], ["b"], [None, "c"], ["a"]]
    ):
        expected |= dict.fromkeys(keys, str(batch_id))
        table.upsert(
            create_df(spark, KEY_VALUE_SCHEMA, [(key, str(batch_id)) for key in keys]),
            batch_id,
        )
        assert collect_rows(table.read()) == Counter(expected.items())
    assert len(list(tmp_path.glob("*-snapshot"))) == 2


def test_keyed_table_ignores_replayed_and_uncommitted_batches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [("a", "first")]), 0)
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [("a", "repeated")]), 0)
    uncommitted_dir = tmp_path / f"{1:012d}-changes"
    create_df(spark, KEY_VALUE_SCHEMA, [("a", "uncommitted")]).write.parquet(
        str(uncommitted_dir)
    )
    (uncommitted_dir / "_SUCCESS").unlink()
    assert list(collect_rows(table.read())) == [("a", "first")]
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [("b", "retried")]), 1)
    assert set(collect_rows(table.read())) == {("a", "first"), ("b", "retried")}


def test_add_unseen_is_idempotent_for_replayed_batch(spark, tmp_path):
    batch_log = BatchLog(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    batch_log.add_unseen(create_df(spark, KEY_VALUE_SCHEMA, [(None, "old")]), 0)
    batch_df = create_df(
        spark, KEY_VALUE_SCHEMA, [(None, "old"), (None, "new"), (None, "new")]
    )
    for _ in range(2):
        assert collect_rows(batch_log.add_unseen(batch_df, 1)) == {(None, "new"): 1}
    assert batch_log.read(1).count() == 2


def test_batch_log_compaction_keeps_each_row_exactly_once(spark, tmp_path):
    batch_log = BatchLog(spark, str(tmp_path), KEY_VALUE_SCHEMA, max_parts=2)
    rows = [(str(i), None) for i in range(5)]
    for batch_id in (0, 1, 2, 3, 3, 4):
        unseen_df = batch_log.add_unseen(
            create_df(spark, KEY_VALUE_SCHEMA, rows[: batch_id + 1]), batch_id
        )
        assert collect_rows(unseen_df) == {rows[batch_id]: 1}
    assert list(tmp_path.glob("*-merged"))
    assert collect_rows(batch_log.read(4)) == Counter(rows)


def test_merge_delivery_deduplicates_records_across_batches(spark, tmp_path):
    first, second, third = make_export_records(
        [
            make_eats_interaction("cod", "krill"),
            make_eats_interaction("cod", "krill"),
            make_eats_interaction("cod", ""),
        ]
    )
    for batch_id, records in enumerate(
        [[second, second], [third], [first, second], [third]]
    ):
        data_dir = write_inputs(tmp_path / str(batch_id), interaction_export=records)
        merged_df = upkeep.merge_delivery(spark, data_dir, str(tmp_path))
    assert set(collect_rows(merged_df)) == {
        (
            *make_eats_interaction("cod", "krill"),
            2,
            make_timestamp(0),
            make_timestamp(1),
        ),
        (*make_eats_interaction("cod", None), 1, make_timestamp(2), make_timestamp(2)),
    }


def test_merging_small_batch_avoids_full_table_scan(spark, tmp_path, monkeypatch):
    def create_batch_df(start: int, end: int):
        ids_df = spark.range(start, end, 1, 1)
        return ids_df.selectExpr(
            "id AS record_id", "string(id) AS key", "now() AS indexed_at"
        )

    table = RecordCounts(spark, str(tmp_path), ["key"])
    n_stored = 600_000
    scanned_row_counts = []
    with changed_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        table.merge(create_batch_df(0, n_stored))
    original_find_in = Probe.find_in

    def find_in_with_metrics(*args):
        matched_df = original_find_in(*args)
        matched_df.collect()
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        scanned_row_counts.append(scan.metrics().apply("numOutputRows").value())
        return matched_df

    monkeypatch.setattr(Probe, "find_in", find_in_with_metrics)
    with changed_settings(spark, {"spark.sql.adaptive.enabled": False}):
        table.merge(create_batch_df(n_stored - 2, n_stored + 2))
    assert len(scanned_row_counts) == 2 and 0 < max(scanned_row_counts) < n_stored / 10
    assert table.read().groupBy().sum("n_records").first()[0] == n_stored + 2


def test_late_arriving_revision_does_not_overwrite_newer_revision(spark, tmp_path):
    taxa = [
        ("X:1", "a"),
        ("X:1", "b"),
        ("X:2", "c"),
        ("X:3", "d"),
        ("X:3", "e"),
        (None, "f"),
    ]
    cache = StoredCache(spark, str(tmp_path))
    cache.load(create_df(spark, INPUT_SCHEMAS["taxon_cache"], taxa))
    newer_df = create_revisions_df(
        spark,
        make_revision(5, "X:1", "put", taxon_name="new"),
        make_revision(6, "X:2", "delete"),
    )
    late_df = create_revisions_df(
        spark,
        *(make_revision(n, f"X:{n}", "put", taxon_name="late") for n in (1, 2, 4)),
    )
    for batch_df in (newer_df, late_df, newer_df):
        cache.merge(batch_df)
    assert collect_rows(cache.read().select("taxon_id", "taxon_name")) == Counter(
        [("X:1", "new"), ("X:3", "d"), ("X:3", "e"), ("X:4", "late")]
    )


def test_invalid_revisions_are_quarantined(spark, tmp_path):
    rows = [
        make_revision(1, "X:1", "put"),
        make_revision(2, "", "put"),
        make_revision(3, "X:3", None),
    ]
    upkeep.upsert_taxon_cache(
        spark, write_inputs(tmp_path, taxon_revisions=rows), str(tmp_path)
    )
    quarantined_df = spark.read.json(str(tmp_path / "quarantine" / "taxon_revisions"))
    assert {row.revision_id for row in quarantined_df.collect()} == {2, 3}


def test_replacement_resolution_handles_long_chains_and_cycles(spark):
    successors = {f"c{n}": f"c{n + 1}" for n in range(70)}
    successors |= {
        "own": "own",
        "in": "l1",
        "l1": "l2",
        "l2": "l1",
        "b1": "b2",
        "b2": "",
        "d": "x",
    }
    replacements = (
        make_revision(1, old, "replace", replaced_by=new)
        for old, new in successors.items()
    )
    latest_df = revisions.get_latest_revisions(
        create_revisions_df(spark, *replacements, make_revision(2, "x", "delete"))
    )
    assert set(collect_rows(revisions.resolve_replacement_chains(latest_df))) == {
        *((f"c{n}", "current", "c70", 70 - n) for n in range(70)),
        *((taxon_id, "loop", None, None) for taxon_id in ("own", "in", "l1", "l2")),
        *((taxon_id, "broken", None, None) for taxon_id in ("b1", "b2")),
        ("d", "deleted", "x", 1),
    }


def test_matrix_revision_changes_match_full_matrix_diff(spark, odd_dir, tmp_path):
    def fetch_matrix_cells(data_dir: str) -> dict[tuple, int]:
        return {
            (*row[:2], category.name): flag
            for row in fetch_sql_rows(get_statement("prey_category_matrix"), data_dir)
            for category, flag in zip(PREY_CATEGORIES, row[2:])
        }

    revised_tables = {
        "taxon_cache": fetch_sql_rows(get_statement("upsert_taxon_cache"), odd_dir)
    }
    old_cells = fetch_matrix_cells(odd_dir)
    new_cells = fetch_matrix_cells(
        write_inputs(tmp_path, **odd_tables.generate_tables() | revised_tables)
    )
    expected = Counter(
        (*cell, old_cells.get(cell), new_cells.get(cell))
        for cell in old_cells | new_cells
        if (old_cells.get(cell) == 1) != (new_cells.get(cell) == 1)
    )
    assert expected
    assert collect_rows(upkeep.matrix_revision_changes(spark, odd_dir)) == expected


def test_provided_edges_are_materialized_once_for_both_taxonomies(spark, golden_dir):
    with written_plans() as plans:
        upkeep.matrix_revision_changes(spark, golden_dir)
    assert sum("approx_top_k(xxhash64(pred_id" in plan for plan in plans) == 1
