"""Command-line interface with one subcommand per batch or streaming job, plus `query` for the built-in reports."""

from __future__ import annotations

import inspect
import json
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from shiftdesk.catalog import discover_queries
from shiftdesk.plans.extracts import jobs as extracts
from shiftdesk.plans.incidents import jobs as incidents
from shiftdesk.plans.mail import jobs as mail
from shiftdesk.plans.tasks import jobs as tasks
from shiftdesk.plans.tickets import jobs as tickets
from shiftdesk.plans.tickets.times import parse_table_times
from shiftdesk.plans.workbooks import jobs as workbooks
from shiftdesk.plans.workbooks.ledger import load_new_files
from shiftdesk.plans.workforce import jobs as workforce
from shiftdesk.plans.workforce.repair import repair_mart
from shiftdesk.session import build_session
from shiftdesk.sinks.outbox import CHANNELS, confirm_notices, fetch_notices
from shiftdesk.sinks.warehouse import Warehouse
from shiftdesk.sources.schemas import SCHEMAS
from shiftdesk.sources.tables import FileSource, JdbcSource, Source
from shiftdesk.streaming import calls as call_streams
from shiftdesk.streaming import desk as desk_streams
from shiftdesk.streaming import tasks as task_streams
from shiftdesk.streaming import workbooks as workbook_streams
from shiftdesk.streaming.batches import drain, read_clock_stream

JOBS = {
    "refresh-mart": workforce.refresh_mart,
    "backfill-mart": workforce.backfill_mart,
    "repair-mart": repair_mart,
    "incident-report": incidents.publish_weekly_report,
    "export-incidents": incidents.export_history,
    "save-workbooks": workbooks.save_attached_workbooks,
    "save-attachments": workbooks.save_attachments,
    "load-workbooks": workbooks.load_folder,
    "load-new-files": load_new_files,
    "check-workbooks": workbooks.check_folder,
    "load-sheets": workbooks.load_sheets,
    "import-mail": mail.import_mail_export,
    "triage-mail": mail.triage_mail,
    "link-tickets": mail.link_tickets,
    "sync-tickets": tickets.sync_tickets,
    "parse-times": parse_table_times,
    "desk-cycle": mail.run_desk_cycle,
    "learn-weights": mail.train_request_model,
    "route-mail": tasks.queue_mail_requests,
    "answer-chat": tasks.answer_chat,
    "check-rules": tasks.check_rules,
    "check-polls": tasks.check_polls,
    "task-intake": tasks.take_in_tasks,
    "task-cycle": tasks.run_task_cycle,
    "announce-runs": tasks.announce_runs,
    "extract": extracts.extract_tables,
    "pull": extracts.land_pull,
    "confirm-notices": confirm_notices,
}
STREAMING_JOBS = {
    "stream-call-totals": call_streams.keep_call_totals,
    "stream-alerts": call_streams.raise_service_alerts,
    "stream-sheets": workbook_streams.load_sheets,
    "stream-workbooks": workbook_streams.watch_drop_folder,
    "stream-messages": desk_streams.land_messages,
    "stream-triage": desk_streams.triage_mail,
    "stream-tickets": desk_streams.follow_tickets,
    "stream-desk": desk_streams.run_service_desk,
    "stream-last-runs": task_streams.keep_last_successes,
    "stream-failures": task_streams.track_failure_streaks,
    "stream-waits": task_streams.time_requests,
    "stream-tasks": task_streams.dispatch_tasks,
}
# Job parameters with these names are populated from the CLI option of the same name.
OPTIONS = {
    "as_of": {"help": "the date, or for tasks the time, to run for"},
    "zone": {"help": "the time zone code whose calendar to use"},
    "regions": {
        "type": int,
        "nargs": "+",
        "help": "the region ids to reload, if not all",
    },
    "loaded_since": {"help": "look only at the facts loaded from this time on"},
    "link": {
        "action": "store_true",
        "help": "also link the tickets that mail opened, and follow them",
    },
    "folder": {"help": "the folder of XLSX files"},
    "suffix": {"help": "take only the files whose names end like this"},
    "export": {"help": "the folder of the mail export"},
    "mail_folder": {"help": "the one mail folder to read, if not all"},
    "tables": {
        "nargs": "+",
        "choices": list(SCHEMAS),
        "metavar": "TABLE",
        "help": "the source tables to read",
    },
    "table": {
        "choices": list(SCHEMAS),
        "metavar": "TABLE",
        "help": "the source table to read",
    },
    "columns": {
        "nargs": "+",
        "help": "the columns of time texts, such as issue.created",
    },
    "formats": {
        "nargs": "+",
        "help": 'the time formats to try in turn, such as "dd.MM.yyyy HH:mm"',
    },
    "strict": {"action": "store_true", "help": "fail on a text that fits no format"},
    "extract": {"help": "the name under which the pulls are landed"},
    "pull_no": {"type": int, "help": "the number of this pull"},
    "statement": {
        "help": "the query for the source, with parameters written like :after"
    },
    "parameters": {
        "type": json.loads,
        "help": "the values of the parameters, as a JSON object",
    },
    "split_by": {
        "nargs": "*",
        "help": "the columns by which a database's result is cut into ranges",
    },
    "channel": {"choices": CHANNELS, "help": "the channel that the sender serves"},
    "receipt": {"type": int, "help": "the receipt that fetch-notices printed"},
    "tick_s": {"type": int, "help": "the seconds between two ticks"},
    "learn_before": {"help": "learn from mail sent before this date"},
    "handlers": {"type": pkgutil.resolve_name, "help": "your Handlers, as module:name"},
    "desk": {
        "type": pkgutil.resolve_name,
        "help": "your Desk settings, as module:name",
    },
    "template": {
        "type": pkgutil.resolve_name,
        "help": "your workbook Template, as module:name",
    },
    "style": {"type": pkgutil.resolve_name, "help": "your ReportStyle, as module:name"},
    "rule": {"type": pkgutil.resolve_name, "help": "your AlertRule, as module:name"},
    "clock": {
        "metavar": "TIME_ZONE",
        "help": "follow the wall clock of this zone, such as Europe/Berlin",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active SparkSession, creating one if needed."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if args.command == "query":
        _run_query(spark, args)
    elif args.command == "tables":
        print(json.dumps(Warehouse(spark, args.warehouse).latest().listing(), indent=2))
    elif args.command == "fetch-notices":
        notices_df, receipt = fetch_notices(
            Warehouse(spark, args.warehouse), args.channel
        )
        notices_df.write.json(args.output)
        print(receipt)
    elif args.command in JOBS:
        _invoke_job(JOBS[args.command], spark, args)
    else:
        writer = _invoke_job(STREAMING_JOBS[args.command], spark, args)
        if args.every:
            writer.trigger(processingTime=args.every).start().awaitTermination()
        else:
            drain(writer)


def build_parser() -> ArgumentParser:
    """Build the argument parser, deriving each job's help text and options from its docstring and signature."""
    parser = ArgumentParser(
        prog="shiftdesk", description="Contact-centre reporting on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    query_parser = subparsers.add_parser(
        "query", help="Show or save a ready-made report."
    )
    query_parser.add_argument("name", choices=sorted(discover_queries()))
    query_parser.add_argument(
        "--source", required=True, help="the folder of source tables"
    )
    query_parser.add_argument(
        "--output", help="a new folder to write the result to as Parquet"
    )
    tables_parser = subparsers.add_parser(
        "tables", help="List the folders in which each output table now lies."
    )
    tables_parser.add_argument(
        "--warehouse", required=True, help="the folder of output tables"
    )
    fetch_parser = subparsers.add_parser(
        "fetch-notices",
        help="Save a sender's unconfirmed notices and print their receipt.",
    )
    fetch_parser.add_argument(
        "--output",
        required=True,
        help="a new folder to write the notices to as JSON lines",
    )
    _add_options(fetch_parser, fetch_notices)
    for name, job in (JOBS | STREAMING_JOBS).items():
        docstring = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=docstring.splitlines()[0], description=docstring
            ),
            job,
        )
    for name in STREAMING_JOBS:
        subparsers.choices[name].add_argument(
            "--every", help='go on at this interval, such as "5 minutes"'
        )
    return parser


def _add_options(parser: ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job, eval_str=True).parameters
    parser.add_argument(
        "--warehouse", required=True, help="the folder of output tables"
    )
    if parameters.keys() & {"source", "lookups", *SCHEMAS}:
        source_group = parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--source", help="the folder of source tables")
        if job in JOBS.values():
            source_group.add_argument(
                "--database",
                type=Path,
                help="a JSON file of JDBC options: url, user and password",
            )
        parser.add_argument(
            "--format", default="parquet", help="the file format of the source tables"
        )
    for name in (name for name in parameters if name in OPTIONS):
        param_type = parameters[name].annotation
        option_kwargs = OPTIONS[name]
        if param_type in (date, datetime):
            option_kwargs = option_kwargs | {"type": param_type.fromisoformat}
        required = parameters[name].default is inspect.Parameter.empty
        parser.add_argument(
            f"--{name.replace('_', '-')}", required=required, **option_kwargs
        )


def _invoke_job(job: Callable, spark: SparkSession, args: Namespace):
    """Call a job, resolving its arguments by parameter name.

    A parameter named after a source table receives that table, or a stream of its new files for a streaming job.
    """
    kwargs = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "warehouse":
            kwargs[name] = Warehouse(spark, args.warehouse)
        elif name in ("source", "lookups"):
            kwargs[name] = _create_source(spark, args)
        elif name in SCHEMAS:
            source = _create_source(spark, args)
            if parameter.default is parameter.empty or source.has(name):
                kwargs[name] = (
                    source.stream(name)
                    if args.command in STREAMING_JOBS
                    else source[name]
                )
        elif (value := getattr(args, name, None)) is not None:
            kwargs[name] = read_clock_stream(spark, value) if name == "clock" else value
    return job(**kwargs)


def _create_source(spark: SparkSession, args: Namespace) -> Source:
    if args.source is None:
        return JdbcSource(spark, json.loads(args.database.read_text()))
    return FileSource(spark, args.source, args.format)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    result_df = discover_queries()[args.name](spark, args.source)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
