"""Spark session setup and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Optimize skewed joins even when doing so introduces an extra shuffle.
_FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    _FORCE_SKEW_JOIN_KEY: "true",
    # Long-running streams checkpoint in every micro-batch, so let Spark clean up unreferenced checkpoint files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A stream runs the same few hundred stages in every micro-batch; a larger cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration, extended or overridden by `settings`."""
    builder = SparkSession.builder.appName("shiftdesk").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization on an externally created session, unless the option is already set."""
    if spark.conf.get(_FORCE_SKEW_JOIN_KEY, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_KEY, "true")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_bypass_merge_threshold(spark: SparkSession) -> int:
    """Return the maximum number of shuffle partitions a task can write without buffering and sorting its rows."""
    return max(
        int(
            spark.sparkContext.getConf().get(
                "spark.shuffle.sort.bypassMergeThreshold", "200"
            )
        ),
        1,
    )


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="shiftdesk-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory, so all consumers see the same result and it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
