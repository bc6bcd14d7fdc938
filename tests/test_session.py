"""Tests for the shared scratch directory, concurrent execution and the CLI."""

import json
from types import SimpleNamespace

import pytest

from idlewatt.cli import main
from idlewatt.session import (
    run_concurrently,
    materialize,
    new_scratch_path,
    get_shared_dir,
)


def test_scratch_paths_are_under_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    checkpoint_dir = session.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(session).startswith(checkpoint_dir)
    assert new_scratch_path(session) != new_scratch_path(session)
    assert materialize(session.range(3)).count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_failing_step_does_not_cancel_concurrent_steps(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]


def test_cli_accepts_query_options(spark, fleet_dir, tmp_path, capsys):
    main(
        [
            "generator_failures",
            fleet_dir,
            "--limit",
            "1",
            "--json",
            str(tmp_path / "out"),
        ]
    )
    (line,) = (
        line for f in tmp_path.glob("out/*.json") for line in f.read_text().splitlines()
    )
    assert json.loads(line) == {
        "facilityName": "Alpha",
        "generator": 1,
        "failure_days": 4,
    }

    main(
        [
            "scan_table",
            fleet_dir,
            "--table",
            "us",
            "--columns",
            "period",
            "--start",
            "2026-01-04",
        ]
    )
    assert "2026-01-04" in capsys.readouterr().out


def test_cli_reports_invalid_options(spark, fleet_dir, capsys):
    with pytest.raises(SystemExit):
        main(["plant_summary", fleet_dir, "--limit", "500"])
    assert "limit must be" in capsys.readouterr().err
