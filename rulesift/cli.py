"""The command line: ``clean`` a file, ``discover`` its dependencies, or ``run`` a register job."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rulesift.jobs import (
    cleaning,
    discovery,
    learning,
    profiling,
    quality,
    scoring,
    streams,
    updates,
)
from rulesift.jobs.register import SNAPSHOT_LAYOUT
from rulesift.plans.cleaning import Layout, clean_file
from rulesift.plans.discovery import discover_file
from rulesift.sources.tables import write_report
from rulesift.sources.tsv import read_with_header

_JOB_MODULES = (
    cleaning,
    profiling,
    scoring,
    discovery,
    quality,
    updates,
    streams,
    learning,
)


def register_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in voter register jobs, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _clean(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.layout == "register":
        columns = SNAPSHOT_LAYOUT.columns
        denylist = SNAPSHOT_LAYOUT.deny
        profile_from = SNAPSHOT_LAYOUT.profile_from
    else:
        columns = Layout.of(read_with_header(spark, options.input)[1]).columns
        denylist = ()
        profile_from = 0
    if options.profile_from is not None:
        profile_from = options.profile_from
    layout = Layout(columns, [*denylist, *options.deny], profile_from)
    cleaned = clean_file(
        spark, options.input, options.output, layout, options.single_file
    )
    print(f"wrote {len(cleaned.columns)} of {len(columns)} columns to {cleaned.path}")


def _discover(spark: SparkSession, options: argparse.Namespace) -> None:
    dependencies = discover_file(
        spark,
        options.input,
        n_columns=options.columns,
        n_rows=options.rows,
        hard=options.hard,
        tau=options.tau,
        delta=options.delta,
        score=options.score,
        report=options.report,
    )
    for row in dependencies.orderBy("kind", "depth", "lhs", "rhs").toLocalIterator():
        print(f"{row.kind}\t{','.join(row.lhs)}\t{row.rhs}")


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job = register_jobs()[options.job]
    if options.output is None:
        job(spark, options.data_dir).show(truncate=False)
        return
    writes_tables = "output" in inspect.signature(job).parameters
    job_kwargs = {"output": f"{options.output}/tables"} if writes_tables else {}
    write_report(job(spark, options.data_dir, **job_kwargs), f"{options.output}/result")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rulesift", description=__doc__.replace("``", "")
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    input_help = "a TSV file, a folder of them, or a *.parquet table of lines"

    clean_parser = subparsers.add_parser(
        "clean", help="reject bad lines, trim, and drop useless columns"
    )
    clean_parser.set_defaults(command=_clean)
    clean_parser.add_argument("input", help=input_help)
    clean_parser.add_argument(
        "output", help="a new folder for the rows, the rejects and the profile"
    )
    clean_parser.add_argument(
        "--layout",
        choices=["register", "header"],
        default="register",
        help="expect the 90 fields of the register, or those that the first line names",
    )
    clean_parser.add_argument(
        "--deny", nargs="+", default=[], help="further columns to drop"
    )
    clean_parser.add_argument(
        "--profile-from", type=int, help="the first column to profile, from 0"
    )
    clean_parser.add_argument(
        "--single-file", action="store_true", help="write one TSV file"
    )

    discover_parser = subparsers.add_parser(
        "discover", help="find minimal dependencies"
    )
    discover_parser.set_defaults(command=_discover)
    discover_parser.add_argument("input", help=input_help)
    discover_parser.add_argument(
        "--columns", type=int, default=5, help="search this many leading columns"
    )
    discover_parser.add_argument(
        "--rows", type=int, help="search only this many leading rows"
    )
    discover_parser.add_argument(
        "--hard",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="find exact ones",
    )
    discover_parser.add_argument(
        "--tau", type=float, help="also find soft ones with at least this score"
    )
    discover_parser.add_argument(
        "--score", choices=["p_min", "p_peak"], default="p_min"
    )
    discover_parser.add_argument(
        "--delta", type=int, help="also find those that hold up to so many edits"
    )
    discover_parser.add_argument(
        "--report", help="a new folder for the findings as a Parquet table"
    )

    jobs = register_jobs()
    run_parser = subparsers.add_parser(
        "run",
        help="run a ready-made job on the register's tables",
        epilog="\n".join(
            f"{name}: {inspect.getdoc(job)}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    run_parser.set_defaults(command=_run)
    run_parser.add_argument("job", choices=jobs, metavar="job")
    run_parser.add_argument("data_dir", help="the folder of the Parquet tables")
    run_parser.add_argument(
        "--output", help="a new folder for the result and whatever the job writes"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. If the library rejects a setting, print the error and exit with code 2."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    builder = SparkSession.builder.appName("rulesift").config(
        "spark.ui.enabled", "false"
    )
    try:
        options.command(
            SparkSession.getActiveSession() or builder.getOrCreate(), options
        )
    except ValueError as exc:
        parser.error(str(exc))
