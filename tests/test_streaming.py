"""Test streaming jobs, restarting them between input batches."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from preyweb.plans.inputs import read_taxonomy
from preyweb.sources.incremental import KeyedTable
from preyweb.statements import get_statement
from preyweb.streaming.edge_log import EdgeLog
from preyweb.streaming.live_matrix import LiveMatrix, stream_category_matrix
from preyweb.streaming.registers import DailyIntake, FirstReports, UnmatchedPrey
from tests.golden_web import FISH_A, FISH_B, FISH_C
from tests.support import (
    assert_matches_sql,
    make_timestamp,
    make_eats_interaction,
    make_export_records,
    collect_rows,
    write_inputs,
    write_table,
)


class StreamHarness:
    """Run a streaming job on fixed input and output directories, with a new instance per run."""

    def __init__(self, spark, folder: Path, job_cls, **options):
        self.inbox = folder / "inbox"
        self.out = folder / "out"
        self.inbox.mkdir()
        self.new_job = lambda: job_cls(spark, str(self.inbox), str(self.out), **options)

    def deliver(self, rows: list[dict]):
        file_index = len(list(self.inbox.iterdir()))
        write_table(self.inbox / f"{file_index}.parquet", "interaction_export", rows)
        return self.catch_up()

    def catch_up(self):
        job = self.new_job()
        job.catch_up()
        return job.table()


def fail_next_upsert(monkeypatch, after_writing: bool) -> None:
    original_upsert = KeyedTable.upsert

    def failing_upsert(table, df, batch):
        monkeypatch.setattr(KeyedTable, "upsert", original_upsert)
        if after_writing:
            original_upsert(table, df, batch)
        raise OSError("connection lost")

    monkeypatch.setattr(KeyedTable, "upsert", failing_upsert)


def test_late_arriving_earlier_record_updates_first_reports(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, FirstReports)
    earliest, middle, latest = make_export_records(
        3 * [make_eats_interaction("cod", "krill")]
    )
    assert stream.catch_up().isEmpty()
    assert list(collect_rows(stream.deliver([middle]))) == [
        ("cod", "krill", 1, "trawl", make_timestamp(1))
    ]
    assert list(collect_rows(stream.deliver([latest, earliest]))) == [
        ("cod", "krill", 0, "trawl", make_timestamp(0))
    ]


def test_running_stream_updates_table_as_files_arrive(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, FirstReports)
    job = stream.new_job()
    (query,) = job.start(state_partitions=2, processingTime="100 milliseconds")
    try:
        for n_records, record in enumerate(
            make_export_records(
                [
                    make_eats_interaction("cod", "krill"),
                    make_eats_interaction("seal", "cod"),
                ]
            ),
            1,
        ):
            write_table(tmp_path / "upload", "interaction_export", [record])
            (tmp_path / "upload").rename(stream.inbox / f"{n_records}.parquet")
            # The first call may return after a poll that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert job.table().count() == n_records
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize("after_writing", [False, True])
def test_failed_batch_is_counted_exactly_once(
    spark, tmp_path, monkeypatch, after_writing
):
    stream = StreamHarness(spark, tmp_path, DailyIntake)
    interactions = [
        make_eats_interaction("cod", "krill"),
        make_eats_interaction("cod", ""),
        (None, "cod", "hostOf", "X:1", None),
    ]
    first, second, third = make_export_records(
        interactions, indexed_at=make_timestamp(0)
    )
    stream.deliver([first])
    fail_next_upsert(monkeypatch, after_writing)
    with pytest.raises(StreamingQueryException, match="connection lost"):
        stream.deliver([first, second])
    assert list(collect_rows(stream.deliver([second, third]))) == [
        ("trawl", make_timestamp(0).date(), 3, 2, 1)
    ]


def test_matched_prey_store_no_state_and_failed_batch_is_counted_once(
    spark, golden_dir, tmp_path, monkeypatch
):
    stream = StreamHarness(
        spark, tmp_path, UnmatchedPrey, taxonomy=read_taxonomy(spark, golden_dir)
    )
    matched, first, second = make_export_records(
        [
            make_eats_interaction("cod", "krill"),
            *2 * [make_eats_interaction("cod", "gravel")],
        ]
    )
    stream.deliver([matched, first])
    fail_next_upsert(monkeypatch, after_writing=False)
    with pytest.raises(StreamingQueryException, match="connection lost"):
        stream.deliver([first, second])
    assert list(collect_rows(stream.catch_up())) == [
        (None, "gravel", 2, make_timestamp(1), make_timestamp(2))
    ]
    seen_ids_df = spark.read.parquet(f"{stream.out}/worklist/record_ids/*")
    assert sorted(row.record_id for row in seen_ids_df.collect()) == [1, 2]
    assert not list(stream.out.glob("checkpoints/*/state"))


def test_edge_log_deduplicates_edges_and_quarantines_short_lines(spark, tmp_path):
    def make_tsv_line(source: str, interaction_type: str, target: str) -> str:
        return "\t".join(["1", "", source, *9 * [""], interaction_type, "", "", target])

    stream = StreamHarness(spark, tmp_path, EdgeLog)
    (stream.inbox / "a.tsv").write_text(
        f"{make_tsv_line('cod', 'eats', 'krill')}\r\nshort\n"
    )
    assert collect_rows(stream.catch_up()) == {(None, "cod", None, "krill"): 1}
    lines = [
        make_tsv_line("krill", "eatenBy", "cod"),
        make_tsv_line("cod", "preyedUponBy", "seal"),
    ]
    (stream.inbox / "b.tsv").write_text("\n".join(lines))
    assert collect_rows(stream.catch_up()) == {
        (None, "cod", None, "krill"): 1,
        (None, "seal", None, "cod"): 1,
    }
    assert collect_rows(spark.read.text(str(stream.out / "quarantine"))) == {
        ("short",): 1
    }


def test_category_flags_are_retracted_when_prey_becomes_ambiguous(
    spark, tmp_path, monkeypatch
):
    predators = [FISH_A, FISH_B, FISH_C]
    prey = [("X:1", "gannet"), ("X:2", "mulberry"), ("X:3", "clam")]
    data_dir = write_inputs(
        tmp_path,
        taxon_map=[(None, name, taxon_id) for taxon_id, name in predators + prey],
        taxon_cache=[
            *predators,
            ("X:1", "Morus", "genus", "Aves"),
            ("X:2", "Morus", "genus", "Plantae"),
            ("X:3", "Venus", "genus", "Bivalvia"),
        ],
    )
    stream = StreamHarness(
        spark, tmp_path, LiveMatrix, taxonomy=read_taxonomy(spark, data_dir)
    )
    columns = ["name", "Aves", "Bivalvia", "Categories_matched"]
    records = make_export_records(
        [
            make_eats_interaction("Fish a", "gannet"),
            make_eats_interaction("Fish b", "gannet"),
            make_eats_interaction("Fish b", "clam"),
        ]
    )
    assert set(collect_rows(stream.deliver(records).select(columns))) == {
        ("Fish a", 1, 0, 1),
        ("Fish b", 1, 1, 2),
    }

    fail_next_upsert(monkeypatch, after_writing=False)
    with pytest.raises(StreamingQueryException, match="connection lost"):
        stream.deliver(
            make_export_records(
                [make_eats_interaction("Fish c", "mulberry")], first_id=3
            )
        )
    assert set(collect_rows(stream.catch_up().select(columns))) == {("Fish b", 0, 1, 1)}


def test_streaming_matrix_matches_batch_result(spark, odd_dir):
    matrix_df = stream_category_matrix(spark, odd_dir)
    assert_matches_sql(matrix_df, get_statement("prey_category_matrix"), odd_dir)
