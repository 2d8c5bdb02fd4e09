"""Read a directory of XLSX files into a DataFrame with one record per worksheet row.

The directory is listed in parallel, the listing is repartitioned, and each task opens its own files with range reads.
Raw file contents never pass through Spark, so its limits on file names and sizes do not apply.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shiftdesk.files import HadoopDirectory
from shiftdesk.session import register_pickle_by_value
from shiftdesk.sources.listing import list_files
from shiftdesk.sources.xlsx import sheets_of
from shiftdesk.stores import Store, StoreError, store_of

WORKBOOK_SUFFIX = ".xlsx"
UNREADABLE_FILE = "unreadable_file"
MISSING_SHEET = "missing_sheet"
NO_HEADER = "no_header"
# Target compressed input size per task, and the estimated cost of opening a file, in bytes.
TARGET_TASK_BYTES = 32 << 20
FILE_OPEN_COST_BYTES = 16 << 10
# Limit on the uncompressed cell data buffered per file, and the target size of each output batch.
MAX_BUFFER_BYTES = 16 << 20
OUTPUT_BATCH_BYTES = 512 << 10

_SCAN_SCHEMA = "file_path string, sheet_name string, row_no int, cells array<string>, problem string"
_BYTES_PER_CELL = 16

ScanRow = tuple[str, str | None, int | None, list[str | None] | None, str | None]


def scan_workbooks(
    spark: SparkSession, folder: str, sheets: Sequence[str]
) -> DataFrame:
    """Read the given sheets from every XLSX file under a directory; see `scan_files`."""
    return scan_files(list_files(spark, folder, WORKBOOK_SUFFIX), folder, sheets)


def scan_files(
    files: DataFrame,
    folder: str,
    sheets: Sequence[str],
    buffer_bytes: int = MAX_BUFFER_BYTES,
) -> DataFrame:
    """Read the given sheets from the listed files. Workbooks are recognised by content, not by extension.

    An unreadable or empty file, or a missing or empty sheet, produces one row with `problem` set and no cells.
    File system errors are not attributed to the file: they fail the task so that Spark retries it.
    """
    spark = files.sparkSession
    store = store_of(HadoopDirectory(spark, folder))
    row_type = to_arrow_type(StructType.fromDDL(_SCAN_SCHEMA))

    def parse_workbooks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = (
            partial(_read, store, sheets, **file)
            for batch in batches
            for file in batch.to_pylist()
        )
        rows = (
            row
            for read_rows in readers
            for row in _read_all_or_nothing(read_rows, buffer_bytes)
        )
        for output_batch in _batch_rows(rows, min(buffer_bytes, OUTPUT_BATCH_BYTES)):
            yield pa.RecordBatch.from_struct_array(pa.array(output_batch, row_type))

    register_pickle_by_value(__name__)
    register_pickle_by_value(sheets_of.__module__)
    file_cost = F.least(
        F.col("size_bytes") + FILE_OPEN_COST_BYTES, F.lit(TARGET_TASK_BYTES)
    )
    num_files, total_cost = files.agg(F.count("*"), F.sum(file_cost)).first()
    num_partitions = max(
        1,
        min(num_files, spark.sparkContext.defaultParallelism),
        (total_cost or 0) // TARGET_TASK_BYTES,
    )
    partitioned_files = files.select("file_path", "raw_name", "size_bytes").repartition(
        num_partitions, "raw_name"
    )
    return partitioned_files.mapInArrow(parse_workbooks, _SCAN_SCHEMA)


def _read(
    store: Store,
    sheets: Sequence[str],
    file_path: str,
    raw_name: bytes,
    size_bytes: int,
) -> Iterator[ScanRow]:
    """Yield a file's rows as they are parsed. If the file is corrupt, the last row reports the error."""
    sheet_problems = dict.fromkeys(sheets, MISSING_SHEET)
    try:
        if not size_bytes:
            raise ValueError("the file is empty")
        with store.open(raw_name) as file:
            for name, rows in sheets_of(file, sheets):
                sheet_problems[name] = NO_HEADER
                for row_no, cells in rows:
                    sheet_problems.pop(name, None)
                    yield file_path, name, row_no, cells, None
    except (MemoryError, StoreError):
        raise
    except Exception as error:
        # Corruption can surface in the archive, the XML or any value, so catch broadly to fail only this file.
        yield file_path, None, None, None, f"{UNREADABLE_FILE}: {error}"
    else:
        yield from (
            (file_path, name, None, None, problem)
            for name, problem in sheet_problems.items()
        )


def _read_all_or_nothing(
    read_rows: Callable[[], Iterator[ScanRow]], buffer_bytes: int
) -> Iterable[ScanRow]:
    """Return all rows, or only the error row if the file is corrupt. Files too large to buffer are validated, then reread."""
    num_batches, last_batch = 0, []
    for last_batch in _batch_rows(read_rows(), buffer_bytes):
        num_batches += 1
    error_rows = [row for row in last_batch[-1:] if row[1] is None]
    return error_rows or (last_batch if num_batches <= 1 else read_rows())


def _batch_rows(rows: Iterable[ScanRow], target_bytes: int) -> Iterator[list[ScanRow]]:
    batch, size = [], 0
    for row in rows:
        if size >= target_bytes:
            yield batch
            batch, size = [], 0
        file_path, _, _, cells, _ = row
        batch.append(row)
        size += len(file_path) + (
            _BYTES_PER_CELL * len(cells) + sum(map(len, filter(None, cells)))
            if cells
            else 0
        )
    if batch:
        yield batch
