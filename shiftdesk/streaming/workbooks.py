"""Streaming jobs that merge workbooks into the target tables as they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shiftdesk.plans.workbooks.jobs import merge_sheets
from shiftdesk.plans.workbooks.ledger import record_new_files
from shiftdesk.plans.workbooks.template import TEMPLATE, Template
from shiftdesk.sinks.warehouse import Transaction, Warehouse
from shiftdesk.sources.listing import list_files
from shiftdesk.sources.workbooks import WORKBOOK_SUFFIX
from shiftdesk.streaming.batches import write_batches


def load_sheets(
    sheet_rows: DataFrame, warehouse: Warehouse, template: Template = TEMPLATE
) -> DataStreamWriter:
    """Merge a stream of cell rows. Each batch must contain complete sheets; later batches overwrite earlier ones."""
    return write_batches(
        sheet_rows, warehouse, "sheet_load", partial(merge_sheets, template=template)
    )


def watch_drop_folder(
    folder: str,
    warehouse: Warehouse,
    template: Template = TEMPLATE,
    suffix: str = WORKBOOK_SUFFIX,
) -> DataStreamWriter:
    """Merge each new XLSX file under a folder and record it in the file ledger. Source files are left in place.

    Spark tasks list the folder on every trigger, and the ledger identifies the new files. A partially uploaded file
    is quarantined, then merged once the upload completes.
    """

    def process_batch(txn: Transaction, _: DataFrame) -> None:
        record_new_files(
            txn, list_files(warehouse.spark, folder, suffix), folder, template
        )

    trigger_df = warehouse.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return write_batches(trigger_df, warehouse, "drop_folder", process_batch)
