"""Write binary values, such as mail attachments, to files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row

from shiftdesk.files import HadoopDirectory
from shiftdesk.stores import store_of


def save_files(files_df: DataFrame, path: str) -> None:
    """Write each row's `content` to the file `name` under `path`, which all executors must be able to access.

    Files get their final name only once complete, so failed or retried tasks leave no partial files.
    Existing files are skipped, and null content produces an empty file.
    """
    directory = HadoopDirectory(files_df.sparkSession, path)
    store = store_of(directory)
    directory.create()

    def save_partition(rows: Iterable[Row]) -> None:
        for name, content in rows:
            if not store.has(name):
                store.save(name, [content or b""])

    files_df.select("name", "content").foreachPartition(save_partition)
