"""Tests for the CLI and rule file loading."""

import inspect

import pytest

from preyweb import cli
from preyweb.catalog import JOBS, STREAMS
from preyweb.rules import FISH_STUDY, Category, load_rules
from tests.support import (
    make_eats_interaction,
    read_published_lines,
    make_export_records,
    write_table,
)

SEAL_RULES_TOML = """
predator_prefix = "X:2"
species_prefix = "X:"
aliases = { order = [["Decapoda", "Crabs"]] }
categories = [{ name = "Crabs", includes = ["Decapoda"] }, { name = "Aves" }]
"""


def run(spark, *argv) -> None:
    args = cli.parse_args([str(arg) for arg in argv])
    args.action(spark, args)


def test_list_prints_all_jobs_and_streams_with_descriptions(capsys):
    cli.main(["list"])
    entries = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[0] == " "
    ]
    assert [entry[0] for entry in entries] == [*JOBS, *STREAMS]
    assert all(len(entry) > 3 for entry in entries)


def test_jobs_require_only_spark_session_and_data_dir():
    for job in JOBS.values():
        assert (
            list(inspect.signature(job).bind("session", "folder").arguments)[0]
            == "spark"
        )


def test_run_applies_rules_from_file(spark, golden_dir, tmp_path):
    rules_path = tmp_path / "seals.toml"
    out_dir = tmp_path / "out"
    rules_path.write_text(SEAL_RULES_TOML)
    run(
        spark,
        "run",
        "prey_category_matrix",
        "--data",
        golden_dir,
        "--out",
        out_dir,
        "--rules",
        rules_path,
    )
    assert read_published_lines(out_dir / "prey_category_matrix") == [
        "id\tname\tCrabs\tAves\tCategories_total\tCategories_matched",
        "2\tSeal\t1\t0\t2\t1",
    ]
    assert (
        spark.read.parquet(f"{out_dir}/results/prey_category_matrix.parquet").count()
        == 1
    )


def test_watch_processes_available_files_and_prints_result(
    spark, golden_dir, tmp_path, capsys
):
    inbox_dir = tmp_path / "inbox"
    out_dir = tmp_path / "out"
    inbox_dir.mkdir()
    records = make_export_records(
        [
            make_eats_interaction("Fish a", "krill"),
            make_eats_interaction("Fish a", "gravel"),
        ]
    )
    write_table(inbox_dir / "monday.parquet", "interaction_export", records)
    run(
        spark,
        "watch",
        "unmatched_worklist",
        "--inbox",
        inbox_dir,
        "--out",
        out_dir,
        "--data",
        golden_dir,
    )
    stdout = capsys.readouterr().out
    assert "gravel" in stdout
    assert "krill" not in stdout


@pytest.mark.parametrize(
    "argv",
    [
        "run no_such_job --data d",
        "run full_run --data d --rules no_such_file.toml",
        "watch live_matrix --inbox i --out o",
    ],
)
def test_invalid_arguments_exit_before_spark_starts(argv):
    with pytest.raises(SystemExit):
        cli.parse_args(argv.split())


def test_rule_file_overrides_only_specified_keys(tmp_path):
    (tmp_path / "rules.toml").write_text(SEAL_RULES_TOML)
    rules = load_rules(tmp_path / "rules.toml")
    assert rules.aliases == {"order": (("Decapoda", "Crabs"),)}
    assert rules.categories == (Category("Crabs", ("Decapoda",)), Category("Aves"))
    assert rules.ranks == FISH_STUDY.ranks


@pytest.mark.parametrize(
    "text",
    [
        'rank = ["order"]',
        'ranks = "order"',
        "ranks = []",
        'inverse_types = ["eats"]',
        'categories = [{ title = "Aves" }]',
        'categories = [{ name = "Birds", includes = "Aves" }]',
        'aliases = { order = ["Decapoda", "Crabs"] }',
    ],
)
def test_rejects_invalid_rules(tmp_path, text):
    (tmp_path / "rules.toml").write_text(text)
    with pytest.raises(ValueError):
        load_rules(tmp_path / "rules.toml")
