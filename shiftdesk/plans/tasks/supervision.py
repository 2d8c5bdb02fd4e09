"""Run functions in a supervised subprocess, so that a hang or crash does not fail the calling Spark task.

Calls run sequentially in a forked child, which records its progress in memory shared with the parent. If a call
times out or the child dies, only that call fails, and a new child resumes with the next one. Otherwise, calls reuse
the same child, and the parent wakes up only for errors and timeout checks.
"""

from __future__ import annotations

import math
import mmap
import os
import resource
import signal
import sys
import time
from collections.abc import Callable, Sequence
from contextlib import suppress
from multiprocessing.connection import Connection, Pipe
from pathlib import Path
from typing import NoReturn

# Seconds after a timeout at which the child terminates itself, in case the parent died before it could kill it.
_ORPHAN_GRACE_S = 5
# Shared-memory indices for the number of completed calls and the start time of the current call.
_FINISHED, _SINCE = range(2)

# A function that returns an error message (or None on success), and its timeout in seconds.
Call = tuple[Callable[[], str | None], float]


def run_supervised(
    calls: Sequence[Call], memory_bytes: int | None = None
) -> list[str | None]:
    """Run each call once and return its error message, or None if it succeeded.

    On Linux, a call that allocates more than `memory_bytes` on top of its process's existing usage gets a `MemoryError`.
    """
    errors = []
    while len(errors) < len(calls):
        errors += _run_in_child_process(calls[len(errors) :], memory_bytes)
    return errors


def _run_in_child_process(
    calls: Sequence[Call], memory_bytes: int | None
) -> list[str | None]:
    """Run calls in one child process and return their results, up to and including the first timeout or crash."""
    reader, writer = Pipe(duplex=False)
    progress = memoryview(mmap.mmap(-1, mmap.PAGESIZE)).cast("q")
    progress[_SINCE] = time.monotonic_ns()
    _flush_std_streams()
    if (child_pid := os.fork()) == 0:
        reader.close()
        _run_child_loop(calls, writer, progress, memory_bytes)
    writer.close()
    # A later call may start while the parent is waiting, so never block for longer than the shortest timeout.
    errors_by_index = {}
    num_finished = 0
    timed_out = False
    min_timeout_s = min(timeout_s for _, timeout_s in calls)
    try:
        with reader:
            while not timed_out:
                num_finished = progress[_FINISHED]
                elapsed_s = (time.monotonic_ns() - progress[_SINCE]) / 1e9
                remaining_s = (
                    max(calls[num_finished][1] - elapsed_s, 0)
                    if num_finished < len(calls)
                    else 0
                )
                if reader.poll(min(remaining_s, min_timeout_s)):
                    errors_by_index |= reader.recv()
                elif num_finished == len(calls):
                    break
                else:
                    timed_out = not remaining_s and num_finished == progress[_FINISHED]
    except EOFError:
        num_finished = progress[_FINISHED]
    finally:
        if num_finished < len(calls):
            _kill_process_group(child_pid)
        exit_code = os.waitstatus_to_exitcode(os.waitpid(child_pid, 0)[1])
    errors = list(map(errors_by_index.get, range(num_finished)))
    if len(errors) == len(calls):
        return errors
    if timed_out:
        return [
            *errors,
            f"The handler was stopped at its deadline of {calls[len(errors)][1]:g} s.",
        ]
    cause = (
        f"exit code {exit_code}"
        if exit_code >= 0
        else f"signal {-exit_code} ({signal.strsignal(-exit_code)})"
    )
    return [*errors, f"The handler's process ended with {cause}."]


def _run_child_loop(
    calls: Sequence[Call],
    writer: Connection,
    progress: memoryview,
    memory_bytes: int | None,
) -> NoReturn:
    """Run the calls in the forked child, then exit without returning to Spark.

    The child leads its own process group, so any subprocesses that a call starts are killed with it.
    """
    try:
        os.setpgid(0, 0)
        signal.signal(signal.SIGALRM, signal.SIG_DFL)
        # Close the pipe in processes forked by a call, so they cannot mask the child's exit or send results for it.
        os.register_at_fork(after_in_child=writer.close)
        progress[_SINCE] = time.monotonic_ns()
        for index, (call, timeout_s) in enumerate(calls):
            if memory_bytes is not None:
                _set_memory_limit(memory_bytes)
            signal.alarm(math.ceil(timeout_s) + _ORPHAN_GRACE_S)
            error = call()
            _flush_std_streams()
            if writer.closed:
                os._exit(1)
            if error:
                writer.send({index: error.encode(errors="backslashreplace").decode()})
            # Update the start time first, so the parent never times a call from the start of an earlier one.
            progress[_SINCE] = time.monotonic_ns()
            progress[_FINISHED] = index + 1
        writer.send({})
        os._exit(0)
    finally:
        os._exit(1)


def _set_memory_limit(memory_bytes: int) -> None:
    data_pages = int(Path("/proc/self/statm").read_text().split()[5])
    limit, (
        _,
        hard,
    ) = data_pages * resource.getpagesize() + memory_bytes, resource.getrlimit(
        resource.RLIMIT_DATA
    )
    resource.setrlimit(
        resource.RLIMIT_DATA,
        (limit if hard == resource.RLIM_INFINITY else min(limit, hard), hard),
    )


def _kill_process_group(pid: int) -> None:
    for kill in (os.killpg, os.kill):
        with suppress(ProcessLookupError):
            kill(pid, signal.SIGKILL)


def _flush_std_streams() -> None:
    sys.stdout.flush()
    sys.stderr.flush()
