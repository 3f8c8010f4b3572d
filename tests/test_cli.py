"""Tests for the command-line interface."""

import pytest

from keyloom import cli


@pytest.fixture
def run(workspace):
    path_args = ["--data", workspace.data_dir, "--output", workspace.output_dir]
    return lambda *args: cli.main(["run", *args, *path_args])


def test_lists_all_jobs_and_reports_with_descriptions(capsys):
    assert cli.main(["list"]) == 0
    listing = capsys.readouterr().out
    assert "backfill_days [first] [last]" in listing and "run_outcomes" in listing
    assert listing.count("\n") == 2 + 2 * (
        len(cli.get_entry_points()) + len(cli.reports())
    )


def test_numeric_partition_key_is_parsed_as_string(run, workspace, capsys):
    assert run("store_markets") == run("check_market", "--set", "key=1") == 0
    assert workspace.partitioned("checked_reviews").available_keys() == ["1"]
    assert run("check_market", "--set", "key=nowhere") == 1
    assert "UndeclaredKeyError" in capsys.readouterr().err


def test_accepts_json_option_values(run, capsys):
    assert (
        run(
            "count_good_reviews",
            "--set",
            'overrides={"period": {"first_day": "2024-03-01"}}',
        )
        == 0
    )
    assert "low_orbit" in capsys.readouterr().out


def count_rows(workspace, table: str):
    print(workspace.env, workspace.table(table).count())


def test_runs_custom_job_by_module_path(run, capsys):
    assert (
        run("tests.test_cli:count_rows", "--set", "table=job_runs", "--env", "dev") == 0
    )
    assert capsys.readouterr().out == "dev 124\n"


@pytest.mark.parametrize(
    "arguments", [["check_market"], ["prepare", "--set", "typo=1"], ["no_such_job"]]
)
def test_rejects_invalid_arguments(run, arguments):
    with pytest.raises(SystemExit):
        run(*arguments)


def test_writes_report_to_parquet(spark, workspace, tmp_path):
    output_path = str(tmp_path / "report")
    assert (
        cli.main(
            [
                "report",
                "run_outcomes",
                "--data",
                workspace.data_dir,
                "--to",
                output_path,
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(output_path).count() == workspace.table("job_runs").count()
    )
