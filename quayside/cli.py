"""Command-line interface: one subcommand per step of the import lifecycle, plus ``run`` for built-in jobs."""

from __future__ import annotations

import getpass
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quayside.functions import status
from quayside.jobs import all_jobs
from quayside.operators.frames import create_literal_df
from quayside.operators.steps import FILL, RECREATE, SET_FK, build_filter_sql
from quayside.plans.mapping import Mapping, mapping_rows
from quayside.session import build_session
from quayside.sinks.database import Database
from quayside.sinks.warehouse import Warehouse
from quayside.sinks.working_tables import WorkingTables
from quayside.sources.tables import MAPPING_TABLES, TableReader
from quayside.streaming import ingest
from quayside.streaming.queries import StreamRunner
from quayside.workflows import (
    deferred,
    delivery,
    importing,
    nightly,
    repair,
    retention,
    upkeep,
    withdrawal,
)


@dataclass
class CommandContext:
    """A command's parsed options and lazily created resources. Spark starts only if the command needs it."""

    options: Namespace

    @cached_property
    def spark(self) -> SparkSession:
        return build_session()

    @cached_property
    def tables(self) -> TableReader:
        return TableReader(self.spark, self.options.tables)

    @cached_property
    def mapping(self) -> Mapping:
        return self.tables.mapping().with_standard_types()

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse, self.options.prefix)

    @property
    def published(self) -> dict[str, DataFrame]:
        return self.warehouse.read_existing(self.mapping.lookup_tables)

    @property
    def tasks(self) -> DataFrame:
        return create_literal_df(self.spark, zip(self.options.tasks), "task_id bigint")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and write or show its result."""
    options = _build_parser().parse_args(argv)
    result = options.command(CommandContext(options))
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.rows, truncate=60)


def _list_jobs(_: CommandContext) -> None:
    """List the built-in jobs."""
    for name, job in all_jobs().items():
        print(f"{name:32}{job.__doc__}")


def _run_job(call: CommandContext) -> DataFrame:
    """Run a built-in job on the input tables."""
    return all_jobs()[call.options.job](call.spark, call.options.tables)


def _check_mapping(call: CommandContext) -> DataFrame:
    """Validate the mapping's path and filter expressions, then store and show the invalid ones."""
    check_results = upkeep.check_expressions(
        call.warehouse, *call.tables.named(*MAPPING_TABLES[:3]).values()
    )
    return check_results.filter("reason IS NOT NULL")


def _upload_files(call: CommandContext) -> DataFrame:
    """Import a file or every file in a directory, creating one task per file."""
    options = call.options
    user = options.user or getpass.getuser()
    return importing.import_files(
        call.warehouse,
        call.mapping,
        call.published,
        options.source,
        options.path,
        user,
        options.role or user,
    )


def _import_folder(call: CommandContext) -> DataFrame:
    """Import a source's large files from PATH/import_name=SOURCE/task_id=N/."""
    return importing.import_folder(
        call.warehouse,
        call.mapping,
        call.published,
        call.options.source,
        call.options.path,
    )


def _import_lines(call: CommandContext) -> DataFrame:
    """Import the deliveries in the raw_lines table."""
    lines = call.tables["raw_lines"]
    return importing.import_lines(
        call.warehouse, lines, call.mapping, call.published, call.options.source
    )


def _resume_tasks(call: CommandContext) -> DataFrame:
    """Resume interrupted tasks and finish staging them."""
    return importing.resume_imports(
        call.warehouse, call.tables["raw_lines"], call.mapping, call.published
    )


def _show_reports(call: CommandContext) -> DataFrame:
    """Show the stored error reports."""
    options = call.options
    return (
        WorkingTables(call.warehouse)
        .reports.read()
        .filter(build_filter_sql(options.task, options.source, options.target))
    )


def _refresh_reports(call: CommandContext) -> DataFrame:
    """Recompute and show the stored error reports."""
    options = call.options
    repair.refresh_reports(
        call.warehouse,
        call.mapping,
        call.published,
        options.task,
        options.source,
        options.target or "%",
    )
    return _show_reports(call)


def _publish(call: CommandContext) -> DataFrame:
    """Run the pending publish steps of the given type."""
    options = call.options
    return deferred.run_deferred_steps(
        call.warehouse, call.mapping, options.step, options.target or "%", options.task
    )


def _set_foreign_keys(call: CommandContext) -> DataFrame:
    """Run the pending foreign-key steps on the published tables."""
    return deferred.set_published_foreign_keys(
        call.warehouse, call.mapping, call.options.target or "%", call.options.task
    )


def _repair_deliveries(call: CommandContext) -> DataFrame:
    """Apply corrections to deliveries quarantined by the nightly run, and publish those that are now valid."""
    if call.options.corrections:
        repair.replace_values(
            call.warehouse,
            call.mapping,
            call.spark.read.parquet(call.options.corrections),
        )
    return repair.publish_repaired(
        call.warehouse, call.mapping, call.published, call.options.task
    )


def _roll_back_tasks(call: CommandContext) -> DataFrame:
    """Roll back the given tasks by deleting their appended rows from all targets."""
    return withdrawal.roll_back_tasks(
        call.warehouse, call.tasks, (target.name for target in call.mapping.targets)
    )


def _restore_backup(call: CommandContext) -> None:
    """Swap a recreated target with its backup."""
    call.warehouse.restore(call.options.table)


def _export_to_postgres(call: CommandContext) -> DataFrame:
    """Export each imported task once to its source's PostgreSQL database, using PGUSER and PGPASSWORD."""
    working_tables = WorkingTables(call.warehouse)
    credentials = (os.environ["PGUSER"], os.environ["PGPASSWORD"])
    databases = {
        row.import_name: Database.of_source(row, *credentials)
        for row in mapping_rows(call.tables["import_source"])
    }
    task_steps = working_tables.book("task_steps").filter(
        build_filter_sql(call.options.tasks)
    )
    batch = deferred.read_stored_batch(
        working_tables, call.mapping, task_steps, [status.STAGED, status.COMPLETED]
    )
    return delivery.deliver_tasks(
        batch, call.tasks, databases, recreate=call.options.mode == "recreate"
    )


def _cleanup(call: CommandContext) -> None:
    """Remove the raw records, staged rows and reports of a task or a source."""
    retention.clean(
        call.warehouse, call.options.task, call.options.source, call.options.target
    )


def _run_nightly(call: CommandContext) -> DataFrame:
    """Publish the valid deliveries of all sources that are due, and reset their schedule timers."""
    nightly.store_sources(call.warehouse, call.tables["import_source"])
    now = call.options.now or datetime.now(UTC)
    return nightly.run_due_imports(
        call.warehouse, call.tables["raw_lines"], call.mapping, call.published, now
    )


def _watch_folder(call: CommandContext) -> None:
    """Publish each file that is dropped into PATH/import_name=SOURCE/task_id=N/, once."""
    files = ingest.watch_folder(call.spark, call.options.path)
    runner = StreamRunner(call.options.state, call.options.every)
    ingest.publish_files(call.warehouse, files, call.mapping, runner).awaitTermination()


_ARGUMENTS = {
    "job": {
        "choices": all_jobs(),
        "metavar": "job",
        "help": "a name from the list that 'jobs' prints",
    },
    "source": {"help": "the source's import_name"},
    "path": {"help": "any path that Spark can read"},
    "step": {"choices": (RECREATE, FILL, SET_FK)},
    "table": {"help": "the target's name"},
    "mode": {"choices": ("append", "recreate")},
    "tasks": {"type": int, "nargs": "+", "help": "task ids"},
    "--corrections": {
        "help": "Parquet rows of the error reports, each with a new_value"
    },
    "state": {"help": "a shared folder in which the stream keeps its position"},
    "--source": {"help": "only this source"},
    "--task": {"type": int, "help": "only this task"},
    "--target": {"help": "only the targets that match this LIKE pattern"},
    "--user": {"help": "who opens the task (default: you)"},
    "--role": {"help": "the role under which they do so (default: their own name)"},
    "--now": {
        "type": datetime.fromisoformat,
        "help": "the time of the run (default: now, in UTC)",
    },
    "--every": {
        "help": "keep looking at this interval, such as '1 minute', instead of once"
    },
}
_COMMANDS: dict[
    str, tuple[Callable[[CommandContext], DataFrame | None], Sequence[str]]
] = {
    "jobs": (_list_jobs, ()),
    "run": (_run_job, ("job",)),
    "check": (_check_mapping, ()),
    "upload": (_upload_files, ("source", "path", "--user", "--role")),
    "import-folder": (_import_folder, ("source", "path")),
    "import-lines": (_import_lines, ("--source",)),
    "resume": (_resume_tasks, ()),
    "reports": (_show_reports, ("--task", "--source", "--target")),
    "refresh": (_refresh_reports, ("--task", "--source", "--target")),
    "publish": (_publish, ("step", "--task", "--target")),
    "set-keys": (_set_foreign_keys, ("--task", "--target")),
    "repair": (_repair_deliveries, ("--task", "--corrections")),
    "withdraw": (_roll_back_tasks, ("tasks",)),
    "restore": (_restore_backup, ("table",)),
    "deliver": (_export_to_postgres, ("mode", "tasks")),
    "cleanup": (_cleanup, ("--task", "--source", "--target")),
    "nightly": (_run_nightly, ("--now",)),
    "watch": (_watch_folder, ("path", "state", "--every")),
}


def _build_parser() -> ArgumentParser:
    common_parser = ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--tables",
        default=".",
        help="the folder with the mapping tables and any raw tables",
    )
    common_parser.add_argument(
        "--warehouse",
        help="where new schemas keep their data (default: the catalog's folder)",
    )
    common_parser.add_argument(
        "--prefix", default="", help="put in front of every schema name"
    )
    common_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    common_parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows to show if there is no --output",
    )

    parser = ArgumentParser(
        prog="quayside",
        description="Import outside text files into typed, checked tables.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
