"""Incremental loading from a drop folder, with a ledger that tracks every file.

For each file, the ledger records its load status, the rows it added, the stored rows its sheets deleted, and how many
of its own rows remain in the tables. If the tables are loaded only this way, added minus deleted equals kept across
the whole ledger. The ledger is committed together with the tables and is also used to detect new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftdesk.functions.numbers import null_to_zero, total
from shiftdesk.operators.relational import semi_join, anti_join
from shiftdesk.plans.workbooks.jobs import (
    MergeResult,
    merge_sheets,
    quarantine_scan_errors,
)
from shiftdesk.plans.workbooks.scopes import (
    SERIES_DATE_KEYS,
    find_first_deleting_sheets,
)
from shiftdesk.plans.workbooks.sheets import REJECTED, sheet_layouts
from shiftdesk.plans.workbooks.template import TEMPLATE, Template
from shiftdesk.session import materialize
from shiftdesk.sinks.table import Table
from shiftdesk.sinks.warehouse import Transaction, Warehouse
from shiftdesk.sources.listing import list_files
from shiftdesk.sources.workbooks import scan_files

FILE_LEDGER = Table(
    "file_ledger",
    """file_path string, file_name string, size_bytes bigint, modified_ns bigint, cells_hash bigint, verdict string,
    added_rows bigint, deleted_rows bigint, kept_rows bigint""",
    key="file_path",
)
COUNT_COLUMNS = ("added_rows", "deleted_rows", "kept_rows")

_FILE_VERSION_KEYS = ["file_path", "size_bytes", "modified_ns"]
_FILE_METADATA_COLUMNS = (
    "file_name",
    "size_bytes",
    "modified_ns",
    "cells_hash",
    "verdict",
)


def load_new_files(
    folder: str, warehouse: Warehouse, template: Template = TEMPLATE, suffix: str = ""
) -> None:
    """Merge a folder's unprocessed files, regardless of how they are named, and record each in the ledger.

    Files are merged in name order, after all previously loaded data. A file whose size or modification time has changed
    is rescanned, but merged again only if its cell contents have also changed. The job is idempotent.
    """
    with warehouse.update() as draft:
        record_new_files(
            draft, list_files(warehouse.spark, folder, suffix), folder, template
        )


def record_new_files(
    draft: Transaction,
    listed_files: DataFrame,
    folder: str,
    template: Template = TEMPLATE,
) -> None:
    """Merge the new or modified files in a folder listing and update the ledger in the same transaction."""
    ledger = draft.read(FILE_LEDGER)
    pending_files = materialize(anti_join(listed_files, ledger, _FILE_VERSION_KEYS))
    if pending_files.isEmpty():
        return
    scanned_rows = materialize(scan_files(pending_files, folder, template.sheets))
    file_metadata = materialize(
        pending_files.join(
            _compute_file_verdicts(scanned_rows, template), "file_path"
        ).select("file_path", *_FILE_METADATA_COLUMNS)
    )
    unchanged_files = semi_join(file_metadata, ledger, ["file_path", "cells_hash"])
    sheet_rows = quarantine_scan_errors(
        draft, anti_join(scanned_rows, unchanged_files, ["file_path"])
    )
    count_deltas = materialize(
        _compute_count_deltas(
            merge_sheets(draft, sheet_rows, template=template), ledger
        )
    )

    new_entries = file_metadata.withColumn("is_new", F.lit(True)).unionByName(
        count_deltas, allowMissingColumns=True
    )
    existing_entries = semi_join(ledger, new_entries, ["file_path"]).withColumn(
        "is_new", F.lit(False)
    )
    by_file = new_entries.unionByName(existing_entries).groupBy("file_path")
    latest_metadata = (
        F.max_by(name, "is_new").alias(name) for name in _FILE_METADATA_COLUMNS
    )
    draft.amend(
        FILE_LEDGER,
        by_file.agg(
            *latest_metadata, *(total(name).alias(name) for name in COUNT_COLUMNS)
        ),
    )


def _compute_file_verdicts(scanned_rows: DataFrame, template: Template) -> DataFrame:
    """Return each file's content hash and load status, based on how many of the expected sheets were accepted."""
    header_candidates = scanned_rows.where(F.col("row_no").isin(*template.header_rows))
    accepted_counts = (
        sheet_layouts(header_candidates, template)
        .where(F.col("layout") != REJECTED)
        .groupBy("file_path")
        .count()
    )
    files = scanned_rows.groupBy("file_path").agg(
        F.bit_xor(
            F.xxhash64("sheet_name", "row_no", F.to_json("cells"), "problem")
        ).alias("cells_hash"),
        F.bool_or(F.isnull("sheet_name")).alias("unreadable"),
    )
    verdict = (
        F.when(F.col("unreadable"), "unreadable")
        .when(null_to_zero("count") == 0, REJECTED)
        .when(F.col("count") < len(template.sheets), "partial")
        .otherwise("loaded")
    )
    return files.join(accepted_counts, "file_path", "left").select(
        "file_path", "cells_hash", verdict.alias("verdict")
    )


def _compute_count_deltas(merge_result: MergeResult, ledger: DataFrame) -> DataFrame:
    """Compute a merge's row count deltas per file. A deletion is attributed to the first sheet that covers the row."""
    rows = merge_result.added.unionByName(merge_result.stored, allowMissingColumns=True)
    deletions = find_first_deleting_sheets(rows, merge_result.added).withColumn(
        "sheet", F.struct("sheet")
    )
    # Stored rows have a null `sheet`; wrapping it in a struct makes the join key null-safe.
    outcome_counts = materialize(
        rows.groupBy("file_path", *SERIES_DATE_KEYS, F.struct("sheet").alias("sheet"))
        .count()
        .join(deletions, [*SERIES_DATE_KEYS, "sheet"], "left")
        .groupBy(
            "file_path",
            F.isnull("sheet.sheet").alias("stored"),
            F.col("deleted_by.file_path").alias("deleter"),
        )
        .agg(F.sum("count").alias("rows"))
    )
    row_count = F.col("rows")
    deleted_counts = outcome_counts.dropna(subset="deleter")
    incoming_deltas = outcome_counts.where("NOT stored").withColumns(
        {"added_rows": row_count, "kept_rows": F.when(F.isnull("deleter"), row_count)}
    )
    stored_deltas = semi_join(
        deleted_counts.where("stored"), ledger, ["file_path"]
    ).withColumn("kept_rows", -row_count)
    deletion_deltas = deleted_counts.withColumns(
        {"file_path": F.col("deleter"), "deleted_rows": row_count}
    )
    return (
        incoming_deltas.unionByName(stored_deltas, True)
        .unionByName(deletion_deltas, True)
        .select("file_path", *COUNT_COLUMNS)
    )
