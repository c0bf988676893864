"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from rulesift.cli import main, register_jobs
from tests.stated_jobs import SQL_BY_JOB


def test_clean_then_discover(spark, tmp_path, capsys):
    rows = ["1\t10\t Ashby\ta", "2\t10\tAshby\tb", "3\t11\tAshby\ta", "4\t12\tEly\ta"]
    (tmp_path / "raw.tsv").write_text("\n".join(["id\tzip\ttown\tnote", *rows]))
    output = tmp_path / "out"
    main(
        [
            "clean",
            str(tmp_path / "raw.tsv"),
            str(output),
            "--layout",
            "header",
            "--deny",
            "note",
        ]
    )
    assert "wrote 2 of 4 columns" in capsys.readouterr().out

    main(
        [
            "discover",
            str(output / "rows"),
            "--delta",
            "1",
            "--report",
            str(output / "found"),
        ]
    )
    assert capsys.readouterr().out.splitlines() == [
        "delta\ttown\tzip",
        "hard\tzip\ttown",
    ]
    assert spark.read.parquet(str(output / "found")).count() == 2


def test_unknown_denylist_column_is_usage_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["clean", str(tmp_path), str(tmp_path / "out"), "--deny", "shoe_size"])
    assert "unknown columns: ['shoe_size']" in capsys.readouterr().err


def test_runs_job_by_name(spark, data_root, tmp_path):
    main(["run", "malformed_rows", f"{data_root}/sf0.001", "--output", str(tmp_path)])
    result_df, saved_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("result", "tables")
    )
    assert result_df.count() == saved_df.count() > 0


def test_all_jobs_are_registered_and_documented():
    jobs = register_jobs()
    assert set(SQL_BY_JOB) < set(jobs.values())
    jobs_doc = (Path(__file__).parent.parent / "JOBS.md").read_text()
    assert all(
        f"| `{name}` | {job.__doc__} |" in jobs_doc for name, job in jobs.items()
    )
