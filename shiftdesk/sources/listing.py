"""Distributed recursive file listing, returned as a DataFrame.

Each task traverses its assigned folders up to a subfolder limit and returns the subfolders it found but did not list.
These are redistributed for the next pass, so a small tree takes one pass and a large one is listed in parallel.
A very large folder on disk is parallelized too: one task reads the file names, and the size lookups are distributed.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shiftdesk.files import HadoopDirectory
from shiftdesk.operators.relational import spread
from shiftdesk.session import materialize, register_pickle_by_value
from shiftdesk.stores import Store, store_of

# Maximum number of discovered subfolders that a task lists before deferring the rest to the next pass.
FOLDERS_PER_TASK = 64

_ENTRY_SCHEMA = (
    "file_name string, raw_name binary, size_bytes bigint, modified_ns bigint"
)
_ENTRIES_PER_BATCH = 10_000


def list_files(
    spark: SparkSession,
    folder: str,
    suffix: str = "",
    folders_per_task: int = FOLDERS_PER_TASK,
) -> DataFrame:
    """Recursively list files whose name ends with `suffix` (case-insensitive), including hidden and empty files.

    Each row has `file_path`, `file_name` (relative to `folder`), `size_bytes` and `modified_ns`. Invalid UTF-8 bytes
    in names are backslash-escaped; `raw_name` holds the original bytes. The listing is materialized eagerly.
    """
    root = HadoopDirectory(spark, folder)
    store = store_of(root)
    entry_type = to_arrow_type(StructType.fromDDL(_ENTRY_SCHEMA))

    def list_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = _walk(store, batch["raw_name"].to_pylist(), folders_per_task)
            while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
                yield pa.RecordBatch.from_struct_array(pa.array(chunk, entry_type))

    register_pickle_by_value(__name__)
    root_df = spark.range(1, numPartitions=1).select(F.lit(b"").alias("raw_name"))
    listing_dfs = [materialize(root_df.mapInArrow(list_partition, _ENTRY_SCHEMA))]
    while not (pending_df := listing_dfs[-1].where(F.isnull("size_bytes"))).isEmpty():
        listing_dfs.append(
            materialize(
                spread(pending_df, "raw_name").mapInArrow(list_partition, _ENTRY_SCHEMA)
            )
        )
    return (
        reduce(DataFrame.union, listing_dfs)
        .where(
            F.isnotnull("size_bytes") & F.lower("file_name").endswith(suffix.lower())
        )
        .select(F.concat(F.lit(f"{root.path}/"), "file_name").alias("file_path"), "*")
    )


def _walk(store: Store, folders: list[bytes], subfolder_budget: int) -> Iterator[tuple]:
    """Yield the files in `folders` and in up to `subfolder_budget` subfolders, plus any subfolders left unvisited."""
    pending = deque(folders)
    while pending:
        for name, size, modified_ns in store.entries(pending.popleft()):
            if size is None and subfolder_budget:
                pending.append(name)
                subfolder_budget -= 1
            else:
                yield name.decode(errors="backslashreplace"), name, size, modified_ns
