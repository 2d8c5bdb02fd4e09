"""Execute a work list with user-registered task handlers."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftdesk.functions.clock import MINUTE_S
from shiftdesk.operators.relational import spread
from shiftdesk.plans.tasks.supervision import Call, run_supervised
from shiftdesk.session import register_pickle_by_value

# Terminal run statuses.
DONE, ERROR = "Done", "Error"
DEFAULT_TIMEOUT_S = 15 * MINUTE_S

# Takes a task's parameters (a JSON string) and its customer. Raises on failure; the return value is ignored.
Handler = Callable[[str | None, str | None], object]


@dataclass(frozen=True)
class HandlerRegistry:
    """Maps task names to handlers, with an optional default for unregistered names.

    A request times out after `deadline_s` seconds unless `deadlines_s` overrides that for its task name, and is limited
    to `memory_bytes` if set. Handlers run on the executors in a supervised subprocess. They must be idempotent,
    because Spark retries the work of a lost executor.
    """

    by_name: Mapping[str, Handler] = field(default_factory=dict)
    default: Handler | None = None
    deadline_s: float = DEFAULT_TIMEOUT_S
    deadlines_s: Mapping[str, float] = field(default_factory=dict)
    memory_bytes: int | None = None

    def error_of(
        self, task_name: str, params: str | None, customer: str | None
    ) -> str | None:
        """Run one task in the current process and return its error message, or None on success."""
        handler = self.by_name.get(task_name, self.default)
        if handler is None:
            return f"No handler is registered for {task_name!r}."
        try:
            handler(params, customer)
        except (Exception, SystemExit) as error:
            return f"{type(error).__name__}: {error}"
        return None

    def call_for(
        self, task_name: str, params: str | None, customer: str | None
    ) -> Call:
        """Build the (callable, timeout) pair that `run_supervised` expects for one request."""
        return partial(
            self.error_of, task_name, params, customer
        ), self.deadlines_s.get(task_name, self.deadline_s)


def apply_handlers(tasks: DataFrame, handlers: HandlerRegistry) -> DataFrame:
    """Run every task, dropping `params` and adding `error_text`, `status` and `worker`.

    A handler that raises, times out, exceeds its memory limit or crashes its process fails only its own row.
    """

    def run_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            calls = list(
                map(
                    handlers.call_for,
                    batch["task_name"],
                    batch["params"],
                    batch["customer"],
                )
            )
            yield batch.drop(columns="params").assign(
                error_text=run_supervised(calls, handlers.memory_bytes)
            )

    register_pickle_by_value(__name__)
    register_pickle_by_value(run_supervised.__module__)
    schema = (
        tasks.drop("params").withColumn("error_text", F.lit(None).cast("string")).schema
    )
    return (
        spread(tasks, "origin", "source_id")
        .mapInPandas(run_batches, schema)
        .withColumn(
            "status", F.when(F.col("error_text").isNull(), DONE).otherwise(ERROR)
        )
        .withColumn("worker", F.format_string("Worker_%d", F.spark_partition_id()))
    )


def check_request(params: str | None, customer: str | None) -> None:
    """Validate that a task has a customer and that any parameters are valid JSON. Used as the dry-run handler."""
    if customer is None:
        raise ValueError("the task has no customer")
    if params:
        # Passing any option makes `loads` build a new decoder, which is slower than parsing most parameters.
        json.loads(
            params,
            parse_constant=(
                _reject_json_constant
                if "NaN" in params or "Infinity" in params
                else None
            ),
        )


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not a JSON value")


DRY_RUN = HandlerRegistry(default=check_request)
