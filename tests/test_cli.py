"""Tests for the command-line interface."""

import inspect
import json

import pytest

from shiftdesk.cli import JOBS, OPTIONS, STREAMING_JOBS, main
from shiftdesk.plans.extracts.jobs import read_landed_pulls
from shiftdesk.plans.mail.jobs import LANDED_MESSAGES
from shiftdesk.plans.tasks.jobs import RUN_LOG
from shiftdesk.plans.workforce.jobs import INTERVAL_MART
from shiftdesk.sinks.outbox import OUTBOX
from shiftdesk.sources.schemas import SCHEMAS
from tests.support.frames import FileStreamSource, at, day, collect_sorted_rows
from tests.support.samples import mail


@pytest.mark.parametrize("command", JOBS | STREAMING_JOBS)
def test_cli_can_supply_all_required_job_parameters(command):
    parameters = inspect.signature((JOBS | STREAMING_JOBS)[command]).parameters.values()
    required = {
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    }
    assert required <= {"warehouse", "source", "lookups", *SCHEMAS, *OPTIONS}


def test_options_are_passed_to_job(warehouse, data_dir):
    path_args = ["--source", data_dir, "--warehouse", warehouse.root.path]
    main(
        [
            "refresh-mart",
            *path_args,
            "--as-of",
            "2025-01-20",
            "--zone",
            "EAST",
            "--regions",
            "2",
        ]
    )
    mart_df = warehouse.read(INTERVAL_MART).select("region_id", "date").distinct()
    assert collect_sorted_rows(mart_df) == [
        (2, day(f"2025-01-{day_of_month}")) for day_of_month in (18, 19, 20)
    ]

    main(
        [
            "task-cycle",
            *path_args,
            "--as-of",
            "2025-01-20 08:30",
            "--handlers",
            "shiftdesk.plans.tasks.handlers:DRY_RUN",
        ]
    )
    assert collect_sorted_rows(
        warehouse.read(RUN_LOG).select("logged_at").distinct()
    ) == [(at("2025-01-20 08:30"),)]


def test_stream_writes_available_data_to_a_listed_table(
    spark, warehouse, tmp_path, capsys
):
    FileStreamSource(tmp_path, "messages").add([mail(1)])
    main(
        [
            "stream-messages",
            "--source",
            str(tmp_path),
            "--warehouse",
            warehouse.root.path,
        ]
    )
    main(["tables", "--warehouse", warehouse.root.path])
    table_paths = json.loads(capsys.readouterr().out)[LANDED_MESSAGES.name]
    assert collect_sorted_rows(spark.read.parquet(*table_paths), "message_id") == [(1,)]


def test_sender_fetches_and_confirms_notifications(
    spark, warehouse, data_dir, tmp_path, capsys
):
    sender_args = ["--warehouse", warehouse.root.path, "--channel", "chat"]
    main(["announce-runs", "--source", data_dir, *sender_args[:2]])
    main(["fetch-notices", *sender_args, "--output", f"{tmp_path}/first"])
    main(
        ["confirm-notices", *sender_args, "--receipt", capsys.readouterr().out.strip()]
    )
    main(["fetch-notices", *sender_args, "--output", f"{tmp_path}/second"])
    fetched_counts = [
        spark.read.text(f"{tmp_path}/{name}").count() for name in ("first", "second")
    ]
    assert fetched_counts == [warehouse.read(OUTBOX).count(), 0] and fetched_counts[0]


def test_pull_accepts_json_parameters(warehouse, data_dir):
    query = [
        "--statement",
        "SELECT * FROM incidents WHERE started_at >= :day",
        "--parameters",
        '{"day": "2025-01-30"}',
    ]
    main(
        [
            "pull",
            "--source",
            data_dir,
            "--warehouse",
            warehouse.root.path,
            "--extract",
            "x",
            "--pull-no",
            "1",
            *query,
        ]
    )
    assert collect_sorted_rows(read_landed_pulls(warehouse, "x"), "started_at")[0][
        0
    ].date() == day("2025-01-30")


def test_query_result_is_printed_or_written(spark, data_dir, tmp_path, capsys):
    main(["query", "latest_chat_update", "--source", data_dir])
    assert "next_offset" in capsys.readouterr().out
    main(
        [
            "query",
            "latest_chat_update",
            "--source",
            data_dir,
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 1
