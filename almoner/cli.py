"""The command line: list the jobs, or run the migration, one job or one stream."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from almoner.catalog import BATCH_JOBS, STREAM_JOBS, get_job_summary
from almoner.plans.databases import migrate_between_databases
from almoner.plans.migration import ALL_STEPS, STEPS, migrate
from almoner.rules import DEFAULT_RULES, Rules, load_rules
from almoner.session import build_session
from almoner.sources.database import Database
from almoner.sources.export import BrokenExport
from almoner.sources.scratch import remove_scratch
from almoner.sources.store import StoredTable
from almoner.sources.tables import SchemaMismatch
from almoner.streaming.runner import Inbox


class UsageError(Exception):
    """Raised when the CLI options are invalid for the selected job."""


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, exiting with an error message on invalid options or input."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("almoner").setLevel(logging.INFO)
    owns_session = SparkSession.getActiveSession() is None
    try:
        options.command(options)
    except UsageError as error:
        parser.error(str(error))
    except (SchemaMismatch, BrokenExport, FileExistsError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    finally:
        if owns_session and (spark := SparkSession.getActiveSession()):
            remove_scratch(spark)


def _list(options: argparse.Namespace) -> None:
    for name, job in (BATCH_JOBS | STREAM_JOBS).items():
        print(f"{name:28} {get_job_summary(job)}")


def _migrate(options: argparse.Namespace) -> None:
    io_dirs = options.input, options.output
    progress_df = migrate(
        build_session(), *io_dirs, options.step, options.rules, options.stop_after
    )
    progress_df.orderBy("step_no").show(truncate=False)


def _run(options: argparse.Namespace) -> None:
    job = BATCH_JOBS[options.job]
    if options.save and not options.output:
        raise UsageError("--save needs --output")
    job_kwargs = _filter_supported_kwargs(
        job, out_dir=options.output, rules=options.rules
    )
    job_kwargs |= _parse_job_settings(job, options.set)

    spark = build_session()
    result_df = job(spark, options.input, **job_kwargs)
    if options.save:
        result_df = (
            StoredTable(spark, f"{options.output}/{options.save}")
            .replace(result_df)
            .read()
        )
    result_df.show()


def _stream(options: argparse.Namespace) -> None:
    job = STREAM_JOBS[options.job]
    job_kwargs = _filter_supported_kwargs(
        job, data_dir=options.input, out_dir=options.output, rules=options.rules
    )
    if None in job_kwargs.values():
        raise UsageError(f"{options.job} needs --input for the tables that stand still")
    stream_args = options.files_per_batch, options.interval, options.state_partitions
    source = Inbox(options.inbox, *stream_args)
    job(build_session(), source, **job_kwargs).awaitTermination()


def _databases(options: argparse.Namespace) -> None:
    spark = build_session()
    connections = json.loads(options.connections.read_text(encoding="utf-8"))
    legacy_db, crm_db = (
        Database(spark, **connections[name]) for name in ("legacy", "crm")
    )
    changes_df = migrate_between_databases(
        spark, legacy_db, crm_db, options.output, options.rules
    )
    changes_df.show(truncate=False)


def _filter_supported_kwargs(job: Callable, **kwargs: Any) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters
    return {name: value for name, value in kwargs.items() if name in parameters}


def _parse_job_settings(job: Callable, assignments: Sequence[str]) -> Mapping[str, Any]:
    """Parse ``name=value`` strings into job kwargs, casting each to the type of its default."""
    parameter_types = {
        name: type(parameter.default)
        for name, parameter in inspect.signature(job).parameters.items()
        if isinstance(parameter.default, int | float | str)
    }
    settings = {}
    for name, _, value in (assignment.partition("=") for assignment in assignments):
        if name not in parameter_types:
            valid_names = ", ".join(parameter_types) or "none"
            raise UsageError(
                f"{job.__name__} has no setting {name}; it has {valid_names}"
            )
        try:
            settings[name] = parameter_types[name](value)
        except ValueError as error:
            raise UsageError(f"setting {name}: {error}") from error
    return settings


def _rules_file(path: str) -> Rules:
    try:
        return load_rules(path)
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="almoner", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="name and describe every job").set_defaults(
        command=_list
    )

    def add_command(name: str, handler: Callable, help_text: str) -> Callable:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--rules",
            type=_rules_file,
            default=DEFAULT_RULES,
            help="JSON file of rule overrides",
        )
        return subparser.add_argument

    add_arg = add_command(
        "migrate", _migrate, "run one step of the migration, or all that are left"
    )
    add_arg("--input", required=True, help="folder of input tables")
    add_arg("--output", required=True, help="folder of output tables")
    add_arg(
        "--step",
        required=True,
        choices=[ALL_STEPS, *STEPS],
        metavar="STEP",
        help="%(choices)s",
    )
    add_arg(
        "--stop-after",
        choices=STEPS,
        metavar="STEP",
        help="end a run of all steps early",
    )

    add_arg = add_command("run", _run, "run one batch job and show its first rows")
    add_arg("job", choices=BATCH_JOBS, metavar="JOB")
    add_arg(
        "--input", required=True, help="folder of input tables, or of the files to read"
    )
    add_arg(
        "--output", help="folder of output tables; without it the job is a trial run"
    )
    add_arg(
        "--save",
        metavar="TABLE",
        help="also store the returned rows as this output table",
    )
    add_arg(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job's own setting",
    )

    add_arg = add_command("stream", _stream, "follow a folder of arriving files")
    add_arg("job", choices=STREAM_JOBS, metavar="JOB")
    add_arg("--inbox", required=True, help="folder in which Parquet files arrive")
    add_arg("--input", help="folder of the input tables that stand still")
    add_arg(
        "--output", required=True, help="folder of output tables and saved progress"
    )
    add_arg("--files-per-batch", type=int, default=Inbox.files_per_batch)
    add_arg("--interval", help="keep running and look this often, such as '5 minutes'")
    add_arg(
        "--state-partitions",
        type=int,
        help="tasks that share the state; fixed at first start",
    )

    add_arg = add_command(
        "databases", _databases, "migrate from a legacy database into a CRM database"
    )
    add_arg(
        "--connections",
        required=True,
        type=Path,
        help="JSON file describing both databases",
    )
    add_arg(
        "--output",
        required=True,
        help="folder for each run's tables and contribution files",
    )
    return parser
