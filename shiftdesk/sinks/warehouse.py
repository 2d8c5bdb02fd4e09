"""A directory of output tables with atomic multi-table commits.

Plain files support neither DELETE nor transactions, so data is never modified in place. Spark writes new rows to new
folders, and the job commits by publishing a small version file that lists the active folders. A job that fails
before committing leaves the previous version intact. A warehouse supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftdesk.dates import ALL_DATES, DateRange
from shiftdesk.files import HadoopDirectory
from shiftdesk.operators.pruning import Keys
from shiftdesk.operators.relational import (
    key_ranges,
    latest_per_key,
    upsert_by_key,
    prune_by_key_range,
    filter_by_key_ranges,
    anti_join,
)
from shiftdesk.session import make_scratch_path
from shiftdesk.sinks.table import (
    VERSION_COLUMN,
    DateFilter,
    Table,
    parse_partition_period,
)

# Compact the newest small folders once a table or partition has this many folders.
COMPACTION_MIN_FOLDERS = 16
LARGE_FOLDER_BYTES = 1 << 30
# Merge a keyed table's change log into it once the log has this many folders and this fraction of the table's size.
CHANGE_MERGE_MIN_FOLDERS = 8
CHANGE_MERGE_MIN_RATIO = 0.125
# Lookups push down up to this many keys, plus one per `BYTES_PER_PUSHDOWN_KEY` stored bytes. Larger key sets would
# match nearly every row group, so they use a join instead.
MIN_PUSHDOWN_KEY_LIMIT = 100
BYTES_PER_PUSHDOWN_KEY = 32 << 10

_VERSIONS_DIR = "_versions"
_VERSIONS_PER_FOLDER = 1_000


class Warehouse:
    """The tables under one root path. A table that has never been written reads as empty."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = HadoopDirectory(spark, path)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared directory."""
        return cls(spark, make_scratch_path(spark, "warehouse"))

    def latest(self) -> Version:
        """Return a snapshot of the latest committed version."""
        return Version(self)

    def read(self, table: Table, date_filter: DateFilter = ALL_DATES) -> DataFrame:
        """Read a table's committed rows, applying `date_filter` if it is partitioned."""
        return self.latest().read(table, date_filter)

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Open a transaction across any number of tables and commit it if the block exits without an error."""
        with ThreadPoolExecutor() as write_pool:
            txn = Transaction(self, write_pool)
            yield txn
            txn.publish()


class Version:
    """A point-in-time snapshot of a warehouse's tables.

    `marks` holds small progress markers, such as a stream's last batch, committed atomically with the data.
    """

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._root = warehouse.root
        latest_file = next(self._version_files(_VERSIONS_DIR), None)
        manifest = json.loads(self._root.read_text(latest_file)) if latest_file else {}
        self.number: int = manifest.get("number", 0)
        self.marks: dict[str, int | str] = manifest.get("marks", {})
        self._folders: dict[str, list[str]] = manifest.get("folders", {})

    def read(self, table: Table, date_filter: DateFilter = ALL_DATES) -> DataFrame:
        """Read a table, applying `date_filter` if it is partitioned. Later writes do not affect the result."""
        df = self._stored(table, date_filter)
        if table.key and self.paths(table.changes):
            df = _apply_changes(df, self._stored(table.changes), table.key)
        needs_row_filter = (
            isinstance(date_filter, DateRange) and date_filter != ALL_DATES
        )
        return (
            df.where(date_filter.holds(df[table.dated_by])) if needs_row_filter else df
        )

    def lookup(
        self, table: Table, keys: Keys, condition: Column | str = "true"
    ) -> DataFrame:
        """Return the rows matching `keys` and `condition`. On a `lookups` column, only matching row groups are read.

        A condition on the table's `kinds` columns also skips non-matching rows within a hot key.
        """
        df = self._matching(table, keys).where(condition)
        if not (table.key and self.paths(table.changes)):
            return df
        changes_df = self._matching(table.changes, keys)
        if keys.column == table.key:
            return _apply_changes(df, changes_df, table.key).where(condition)
        # A row may match only before or only after its latest change, so take candidates from both sources.
        candidate_keys = Keys(
            df.select(table.key).union(changes_df.where(condition).select(table.key)),
            table.key,
        )
        current_df = _apply_changes(
            df, self._matching(table.changes, candidate_keys), table.key
        )
        return keys.keep(current_df, MIN_PUSHDOWN_KEY_LIMIT).where(condition)

    def added_since(self, table: Table, version: int) -> DataFrame:
        """Return the rows added to a `stamped` table after `version`, without reading older folders."""
        newer_folders = [
            name
            for name in self._folders_of(table.name)
            if _parse_version(name) > version
        ]
        return self._load(table, newer_folders).where(F.col(VERSION_COLUMN) > version)

    def paths(self, table: Table, date_filter: DateFilter = ALL_DATES) -> list[str]:
        """Return the table's folders that may contain rows matching `date_filter`, for non-Spark readers."""
        return [
            f"{self._root.path}/{name}"
            for name in self._folders_of(table.name)
            if table.may_hold(name, date_filter)
        ]

    def listing(self) -> dict[str, list[str]]:
        """Return the active folders by table name. Any other data folder in the warehouse is obsolete."""
        return {
            table: [f"{self._root.path}/{name}" for name in self._folders_of(table)]
            for table in self._folders
        }

    def _folders_of(self, table_name: str) -> list[str]:
        return self._folders.get(table_name, [])

    def _stored(self, table: Table, date_filter: DateFilter = ALL_DATES) -> DataFrame:
        return table.load(self._spark, self.paths(table, date_filter)).drop(
            VERSION_COLUMN
        )

    def _matching(self, table: Table, keys: Keys) -> DataFrame:
        df = self._stored(table)
        size_bytes = self._size(table)
        return (
            keys.keep(df, MIN_PUSHDOWN_KEY_LIMIT + size_bytes // BYTES_PER_PUSHDOWN_KEY)
            if size_bytes
            else df
        )

    def _size(self, table: Table) -> int:
        return sum(map(self._root.size, self._folders_of(table.name)))

    def _load(self, table: Table, folders: Sequence[str]) -> DataFrame:
        return table.load(
            self._spark, [f"{self._root.path}/{name}" for name in folders]
        )

    def _version_files(self, folder: str) -> Iterator[str]:
        """Yield version files, newest first. They are grouped in subfolders so finding the latest avoids a full listing."""
        for name in reversed(self._root.names(folder)):
            yield from (
                [f"{folder}/{name}"]
                if name.endswith(".json")
                else self._version_files(f"{folder}/{name}")
            )


class Transaction(Version):
    """The latest version plus uncommitted changes that are not yet visible to other readers.

    Writes run concurrently in the background. Reading a table waits for its pending writes; committing waits for all.
    """

    def __init__(self, warehouse: Warehouse, write_pool: Executor):
        super().__init__(warehouse)
        self.number += 1
        self._writers = write_pool
        self._writing: dict[str, list[Future[list[str]]]] = defaultdict(list)
        self._written: dict[str, Table] = {}
        self._unchanged = self._content()

    def seed(self, table: Table, df: DataFrame) -> None:
        """Initialize a table from `df` if it does not exist yet."""
        if table.name not in self._folders:
            self.append(table, df)

    def seeded(
        self, table: Table, df: DataFrame, keys: Keys, condition: Column | str = "true"
    ) -> DataFrame:
        """Seed the table and return a superset of the `lookup` result. A new table is read in full, as pruning gains little."""
        if table.name in self._folders:
            return self.lookup(table, keys, condition)
        self.append(table, df)
        return self.read(table)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows, creating the table if needed. For a keyed table, the keys must never have been stored before."""
        self._write(
            table,
            df.withColumn(VERSION_COLUMN, F.lit(self.number)) if table.stamped else df,
            self.number,
        )

    def unseen(
        self, table: Table, df: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        """Return the rows of `df` whose key is not in the table.

        The scan is pruned to the key range and date partitions of `df`, so a key's date must never change.
        """
        if table.name not in self._folders:
            return df
        if table.dated_by in df.columns:
            periods, ranges = df.agg(table.periods(), key_ranges(key_columns)).first()
            return anti_join(
                df,
                filter_by_key_ranges(self.read(table, frozenset(periods)), ranges),
                key_columns,
            )
        return anti_join(
            df, prune_by_key_range(self.read(table), df, key_columns), key_columns
        )

    def append_new(
        self, table: Table, df: DataFrame, key_columns: Sequence[str]
    ) -> None:
        """Append only the rows whose key is not in the table; see `unseen`."""
        self.append(table, self.unseen(table, df, key_columns))

    def rewrite(
        self,
        table: Table,
        transform: Callable[[DataFrame], DataFrame],
        date_filter: DateFilter = ALL_DATES,
    ) -> None:
        """Overwrite the partitions overlapping `date_filter` with `transform` applied to their rows. Others are not read."""
        existing_df = (
            self.read(table)
            if date_filter == ALL_DATES
            else table.load(self._spark, self.paths(table, date_filter))
        )
        self._folders[table.name] = [
            name
            for name in self._folders_of(table.name)
            if not table.may_hold(name, date_filter)
        ]
        self._folders_of(table.changes.name).clear()
        self.append(table, transform(existing_df))

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the whole table with `df`."""
        self._folders_of(table.name).clear()
        self._folders_of(table.changes.name).clear()
        self.append(table, df)

    def upsert(self, table: Table, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Upsert `df` by rewriting the affected partitions, replacing all their existing rows for each key in `df`."""
        self.rewrite(
            table,
            lambda existing_df: upsert_by_key(existing_df, df, key_columns),
            self.reached(table, df),
        )

    def amend(
        self, table: Table, df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert `df` into a keyed table, replacing all rows for each key, and delete the keys in `removed`.

        Changes go to a merge-on-read change log until it is large enough to merge into the base table.
        """
        changes_df = df.withColumn("removed", F.lit(False))
        if removed is not None:
            tombstones_df = removed.select(table.key, F.lit(True).alias("removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        change_folders = self._folders_of(table.changes.name)
        if len(change_folders) >= CHANGE_MERGE_MIN_FOLDERS and self._size(
            table.changes
        ) >= CHANGE_MERGE_MIN_RATIO * self._size(table):
            self.replace(table, self.read(table))
        self._folders.setdefault(table.name, [])
        change_no = F.struct(F.lit(self.number), F.lit(len(change_folders)))
        self.append(table.changes, changes_df.withColumn("change_no", change_no))

    def reached(self, table: Table, df: DataFrame) -> DateFilter:
        """Return the partitions affected by `df`, or `ALL_DATES` if the table is unpartitioned or empty."""
        return (
            table.periods_of(df) if table.dated_by and self.paths(table) else ALL_DATES
        )

    def publish(self) -> None:
        """Commit any changes. Raises `FileExistsError` if another job has committed since the transaction began."""
        for table in list(self._written.values()):
            self._merge_small_folders(table)
        if (manifest := self._content()) != self._unchanged:
            group_start = self.number - self.number % _VERSIONS_PER_FOLDER
            self._root.publish_text(
                f"{_VERSIONS_DIR}/from-{group_start:08d}/{self.number:08d}.json",
                manifest,
            )

    def _content(self) -> str:
        folders = {name: self._folders_of(name) for name in self._folders}
        return json.dumps(
            {"number": self.number, "marks": self.marks, "folders": folders}, indent=1
        )

    def _folders_of(self, table_name: str) -> list[str]:
        for future in self._writing.pop(table_name, []):
            self._folders[table_name] += future.result()
        return super()._folders_of(table_name)

    def _write(self, table: Table, df: DataFrame, max_version: int) -> None:
        folder = f"{table.name}/v{max_version:08d}-{uuid.uuid4().hex[:12]}"

        @inheritable_thread_target(df.sparkSession)
        def write_folder() -> list[str]:
            table.write(df, f"{self._root.path}/{folder}")
            child_paths = [f"{folder}/{name}" for name in self._root.names(folder)]
            if table.dated_by:
                data_folders = child_paths
            else:
                # CSV tables are read by people, who expect a header-only file even when there are no rows.
                data_folders = (
                    [folder]
                    if table.format == "csv"
                    or any(map(self._root.parquet_rows, child_paths))
                    else []
                )
            if not data_folders:
                self._root.discard(folder)
            return data_folders

        self._folders.setdefault(table.name, [])
        self._written[table.name] = table
        self._writing[table.name].append(self._writers.submit(write_folder))

    def _merge_small_folders(self, table: Table) -> None:
        """Compact small folders, merging each only with newer ones totaling half its size to limit write amplification."""
        folders_by_period = defaultdict(list)
        for name in self._folders_of(table.name):
            folders_by_period[parse_partition_period(name)].append(name)
        for names in (
            names
            for names in folders_by_period.values()
            if len(names) >= COMPACTION_MIN_FOLDERS
        ):
            to_merge, total_bytes = [], 0
            for name in reversed(names):
                if (size := self._root.size(name)) >= LARGE_FOLDER_BYTES or (
                    len(to_merge) >= 2 and size > 2 * total_bytes
                ):
                    break
                to_merge, total_bytes = [*to_merge, name], total_bytes + size
            if len(to_merge) >= 2:
                self._folders[table.name] = [
                    name
                    for name in self._folders_of(table.name)
                    if name not in to_merge
                ]
                self._write(
                    table,
                    self._load(table, to_merge).hint("rebalance"),
                    _parse_version(to_merge[0]),
                )


def _apply_changes(base_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    latest_df = latest_per_key(changes_df, [key], ["change_no"])
    return anti_join(base_df, latest_df, [key]).union(
        latest_df.where("NOT removed").select(*base_df.columns)
    )


def _parse_version(folder: str) -> int:
    return int(folder.rpartition("/v")[2].partition("-")[0])
