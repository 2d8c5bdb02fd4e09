"""Tests for supervising handlers that hang or crash their process. All failures are simulated."""

import os
import signal
import subprocess
import time
from multiprocessing.connection import Connection
from pathlib import Path

from shiftdesk.plans.tasks.handlers import HandlerRegistry, apply_handlers
from shiftdesk.plans.tasks.supervision import run_supervised
from tests.support.frames import frame, lookup

WORK_ITEM_SCHEMA = (
    "origin string, source_id bigint, task_name string, customer string, params string"
)


def run_handlers(task_names, handlers):
    work_items_df = frame(
        WORK_ITEM_SCHEMA,
        [("mail", i, name, None, str(i)) for i, name in enumerate(task_names)],
    )
    return list(
        lookup(
            apply_handlers(work_items_df, handlers), "source_id", "status", "error_text"
        ).values()
    )


def test_hung_or_crashed_handler_reports_one_error_and_others_run_exactly_once(
    configure, tmp_path
):
    def block_signals_and_hang(params, customer):
        signal.pthread_sigmask(signal.SIG_BLOCK, signal.valid_signals())
        time.sleep(600)

    def raise_unencodable_error(params, customer):
        raise ValueError("half a pair: \ud800")

    def create_marker_file(params, customer):
        with open(tmp_path / params, "x"):
            time.sleep(0.05)

    failure_cases = {
        "hangs": (
            block_signals_and_hang,
            "The handler was stopped at its deadline of 0.5 s.",
        ),
        "exits": (
            lambda *_: os._exit(3),
            "The handler's process ended with exit code 3.",
        ),
        "leaves": (
            lambda *_: os._exit(0),
            "The handler's process ended with exit code 0.",
        ),
        "killed": (
            lambda *_: signal.raise_signal(9),
            "The handler's process ended with signal 9 (Killed).",
        ),
        "garbles": (raise_unencodable_error, r"ValueError: half a pair: \ud800"),
    }
    configure({"spark.sql.shuffle.partitions": "1"})
    handlers = HandlerRegistry(
        {name: handler for name, (handler, _) in failure_cases.items()},
        create_marker_file,
        deadlines_s={"hangs": 0.5},
    )
    task_names = [
        name
        for failing_name in failure_cases
        for name in ("good", failing_name, "good")
    ]
    expected = [
        ("Error", failure_cases[name][1]) if name in failure_cases else ("Done", None)
        for name in task_names
    ]
    assert run_handlers(task_names, handlers) == expected
    assert len(list(tmp_path.iterdir())) == task_names.count("good")


def test_deadline_applies_per_request(configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    assert (
        run_handlers(
            ["slow"] * 10,
            HandlerRegistry(default=lambda *_: time.sleep(0.3), deadline_s=2),
        )
        == [("Done", None)] * 10
    )


def test_timeout_kills_handler_subprocesses(tmp_path):
    def run_heartbeat_subprocess(params, customer):
        subprocess.run(
            "while true; do echo >> beats; sleep 0.02; done", shell=True, cwd=tmp_path
        )

    assert (
        run_handlers(
            ["starts"], HandlerRegistry(default=run_heartbeat_subprocess, deadline_s=1)
        )[0][0]
        == "Error"
    )
    heartbeats = Path(tmp_path, "beats").read_text()
    time.sleep(0.3)
    assert Path(tmp_path, "beats").read_text() == heartbeats


def test_forking_handler_does_not_mask_crash_or_duplicate_later_requests(
    configure, tmp_path
):
    def fork_and_exit(params, customer):
        time.sleep(0 if os.fork() else 600)
        os._exit(3)

    def record_call(params, customer):
        with open(tmp_path / "calls", "a") as call_log:
            call_log.write(params)

    configure({"spark.sql.shuffle.partitions": "1"})
    handlers = HandlerRegistry(
        {"dies": fork_and_exit, "twins": lambda *_: os.fork()},
        record_call,
        deadline_s=5,
    )
    first, *others = run_handlers(["dies", "twins", "counted", "counted"], handlers)
    assert (
        first == ("Error", "The handler's process ended with exit code 3.")
        and others == [("Done", None)] * 3
    )
    assert sorted(Path(tmp_path, "calls").read_text()) == ["2", "3"]


def test_handler_exceeding_memory_limit_does_not_affect_others(configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    handlers_by_name = {
        "greedy": lambda *_: bytes(1 << 30),
        "modest": lambda *_: bytes(16 << 20),
    }
    results = run_handlers(
        ["modest", "greedy", "modest"],
        HandlerRegistry(handlers_by_name, memory_bytes=64 << 20),
    )
    assert results == [("Done", None), ("Error", "MemoryError: "), ("Done", None)]


def test_successful_calls_do_not_wake_supervisor(monkeypatch):
    poll_timeouts, original_poll = [], Connection.poll
    monkeypatch.setattr(
        Connection,
        "poll",
        lambda pipe, timeout: poll_timeouts.append(timeout)
        or original_poll(pipe, timeout),
    )
    errors = [f"error {i}" if i % 500 == 499 else None for i in range(2_000)]
    assert (
        run_supervised([(lambda error=error: error, 60) for error in errors]) == errors
    )
    assert len(poll_timeouts) < 10
