"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from linkloom.cli import main
from linkloom.jobs import all_jobs
from linkloom.streaming.documents import LatestDocuments
from tests.support.building import fetch, write_table
from tests.support.compare import tuples


def test_list_prints_every_job(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("run stat_sheet --input somewhere --set colour=red", "colour"),
        ("run stat_sheet --input somewhere --set colour", "NAME=VALUE"),
        ("follow stream_advantage_scores --log here --output there", "needs --input"),
    ],
)
def test_rejects_invalid_arguments(capsys, command, complaint):
    with pytest.raises(SystemExit):
        main(command.split())
    assert complaint in capsys.readouterr().err.splitlines()[-1]


def test_run_passes_parameters_and_never_overwrites(spark, handmade_dir, tmp_path):
    command = [
        "run",
        "limit_rows",
        "--input",
        handmade_dir,
        "--set",
        "n=2",
        "--save",
        f"{tmp_path}/rows",
    ]
    main(command)
    assert tuples(
        spark.read.parquet(f"{tmp_path}/rows").select("position", "name")
    ) == [(1, "solo"), (2, "lin0")]
    with pytest.raises(Exception, match="already exists"):
        main(command)


@pytest.mark.usefixtures("spark")
def test_answer_publishes_only_selected_jobs(handmade_dir, tmp_path):
    main(
        [
            "answer",
            "--input",
            handmade_dir,
            "--output",
            str(tmp_path),
            "--jobs",
            "branching_chain_count",
        ]
    )
    assert [path.name for path in (tmp_path / "answers").iterdir()] == [
        "branching_chain_count"
    ]
    assert [path.name for path in (tmp_path / "decoded").iterdir()] == ["chain"]


def test_follow_processes_existing_log_files(spark, tmp_path):
    (tmp_path / "log").mkdir()
    write_table(tmp_path / "log/0.parquet", "fetch_log", [fetch(1, "a", 0, status=410)])
    main(
        [
            "follow",
            "stream_latest_documents",
            "--log",
            f"{tmp_path}/log",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert tuples(
        LatestDocuments(spark, f"{tmp_path}/out").result().select("url", "deleted")
    ) == [("a", True)]
