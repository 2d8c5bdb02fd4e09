"""Spark execution metrics for a block of code, read from the test session's event log."""

import json
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

EVENT_LOG_SETTINGS = {
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.eventLog.excludedPatterns": ",".join(
        [
            "SparkListenerTaskStart",
            "SparkListenerTaskEnd",
            "SparkListenerJobStart",
            "SparkListenerStageSubmitted",
            "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
        ]
    ),
}


@dataclass
class ExecutionMetrics:
    """Physical plans of all executed queries, including writes and checkpoints, and their input and shuffle row counts.

    `reader_bytes` is the sum of the peak execution memory of the tasks that read input. `buffers` holds, for each
    shuffle-reading stage, the number of rows read and the number of sorts and hash aggregations that it ran.
    `task_rows` is the highest average number of shuffle rows read per task in any stage.
    """

    plans: list[str] = field(default_factory=list)
    read_rows: int = 0
    shuffled_rows: int = 0
    reader_bytes: int = 0
    buffers: list[tuple[int, int]] = field(default_factory=list)
    task_rows: float = 0


@contextmanager
def recorded_work():
    spark = SparkSession.active()
    metrics = ExecutionMetrics()
    [path] = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "local-*"
    )
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    start_offset = path.stat().st_size
    yield metrics
    listener_bus.waitUntilEmpty()
    with path.open("rb") as log:
        log.seek(start_offset)
        for event in map(
            json.loads,
            (
                line
                for line in log
                if line.startswith(b'{"Event"') and line.endswith(b"\n")
            ),
        ):
            if event["Event"].endswith("SQLExecutionStart"):
                metrics.plans.append(event["physicalPlanDescription"])
            elif event["Event"] == "SparkListenerStageCompleted":
                stage_metrics = {
                    metric["Name"]: metric["Value"]
                    for metric in event["Stage Info"]["Accumulables"]
                }
                metrics.read_rows += stage_metrics.get(
                    "internal.metrics.input.recordsRead", 0
                )
                metrics.shuffled_rows += stage_metrics.get(
                    "internal.metrics.shuffle.write.recordsWritten", 0
                )
                if stage_metrics.get("internal.metrics.input.recordsRead"):
                    metrics.reader_bytes += stage_metrics.get(
                        "internal.metrics.peakExecutionMemory", 0
                    )
                if num_rows := stage_metrics.get(
                    "internal.metrics.shuffle.read.recordsRead"
                ):
                    num_buffers = sum(
                        metric["Name"] == "peak memory"
                        for metric in event["Stage Info"]["Accumulables"]
                    )
                    metrics.buffers.append((num_rows, num_buffers))
                    metrics.task_rows = max(
                        metrics.task_rows,
                        num_rows / event["Stage Info"]["Number of Tasks"],
                    )
