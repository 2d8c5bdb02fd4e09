"""Helpers for writing micro-batches to a warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shiftdesk.functions.clock import period_start
from shiftdesk.sinks.warehouse import Transaction, Warehouse


def write_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    """Return a writer that runs `process_batch` in one transaction per batch and commits the batch ID to `marks[name]`.

    The committed ID makes writes idempotent: a batch that Spark replays after a restart is skipped. The checkpoint is
    stored inside the warehouse so that the two always stay together.
    """

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        with warehouse.update() as txn:
            if batch_id > txn.marks.get(name, -1):
                txn.marks[name] = batch_id
                process_batch(txn, batch)
            else:
                # Force evaluation, since Spark only commits the state store for a batch that is computed.
                batch.write.save(format="noop", mode="append")

    checkpoint_path = f"{warehouse.root.path}/_checkpoints/{name}"
    return stream.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(process_batch_once)


def drain(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union streams with different schemas so they share micro-batches and a checkpoint. Use `part` to demultiplex."""
    wrapped_streams = (
        stream.select(F.struct("*").alias(name)) for name, stream in streams.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), wrapped_streams
    )


def part(batch: DataFrame, name: str) -> DataFrame:
    """Extract one input stream's rows from a micro-batch of `multiplex_streams`."""
    return batch.where(F.col(name).isNotNull()).select(f"{name}.*")


def read_clock_stream(spark: SparkSession, time_zone: str) -> DataFrame:
    """Return a heartbeat stream of the local time, `at`, for jobs that must advance while their other inputs are idle."""
    utc_time = period_start(F.unix_seconds("timestamp"), seconds=1)
    local_time = F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_time)
    return spark.readStream.format("rate").load().select(local_time.alias("at"))
