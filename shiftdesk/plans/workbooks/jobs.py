"""Jobs that merge sheets into the target tables and quarantine invalid input."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftdesk.dates import ALL_DATES
from shiftdesk.operators.joins import join_lookup
from shiftdesk.plans.workbooks.attachments import (
    extract_attached_files,
    extract_attached_workbooks,
    site_from_file_name,
)
from shiftdesk.plans.workbooks.scopes import (
    find_last_covering_sheets,
    filter_surviving_rows,
)
from shiftdesk.plans.workbooks.sheets import (
    PACKED_COLUMNS,
    REJECTED,
    from_named_columns,
    validate_rows,
    filter_loadable_rows,
    sheet_layouts,
    to_named_columns,
)
from shiftdesk.plans.workbooks.template import DATE_COLUMN, TEMPLATE, Layout, Template
from shiftdesk.session import materialize
from shiftdesk.settings import DESK, Desk
from shiftdesk.sinks.attachments import save_files
from shiftdesk.sinks.table import DateFilter, Table
from shiftdesk.sinks.warehouse import Transaction, Version, Warehouse
from shiftdesk.sources.schemas import SCHEMAS
from shiftdesk.sources.workbooks import NO_HEADER, scan_workbooks

# A null sheet name marks a file-level reject; a null row number marks a sheet-level reject.
WORKBOOK_REJECTS = Table("workbook_rejects", f"{SCHEMAS['sheet_rows']}, problem string")
# Sorted by site so that a filter on one site can skip the other sites' data.
SITE_FAULTS = Table(
    "site_faults",
    "site string, sender string, file_path string, sheet_name string, row_no int, reason string",
    order=("site", "file_path", "sheet_name", "row_no"),
)

# Blank and total rows are expected in every sheet and can be dropped without losing data.
_NON_ERROR_VERDICTS = ("ok", "blank", "total")


class MergeResult(NamedTuple):
    """The incoming rows (`added`) and the pre-merge rows of the affected months (`stored`)."""

    added: DataFrame
    stored: DataFrame


def get_layout_table(layout: Layout) -> Table:
    """Return the target table for a layout, including lineage columns for the source file, sheet and row."""
    columns = ["file_path string", "sheet_name string", "row_no int"]
    columns += [
        f"{label} {'date' if label == DATE_COLUMN else 'string'}"
        for label in layout.labels
    ]
    columns += [f"{measure} double" for measure in layout.measures]
    return Table(layout.name, ", ".join(columns), dated_by=DATE_COLUMN, period="month")


def read_loaded_rows(
    version: Version,
    layouts: Sequence[Layout] = TEMPLATE.layouts,
    dates: DateFilter = ALL_DATES,
) -> DataFrame:
    """Read and union the tables of the given layouts, with keys and measures packed into arrays."""
    layout_dfs = (
        from_named_columns(version.read(get_layout_table(layout), dates), layout)
        for layout in layouts
    )
    return reduce(DataFrame.union, layout_dfs)


def load_sheets(
    sheet_rows: DataFrame,
    warehouse: Warehouse,
    layouts: Sequence[Layout] | None = None,
    template: Template = TEMPLATE,
) -> None:
    """Merge sheets into the tables of the given layouts (all by default). The load is idempotent."""
    with warehouse.update() as draft:
        merge_sheets(draft, sheet_rows, layouts, template)


def load_folder(
    folder: str, warehouse: Warehouse, template: Template = TEMPLATE
) -> None:
    """Merge every workbook under a folder into the target tables, in file path order."""
    scanned_rows = materialize(scan_workbooks(warehouse.spark, folder, template.sheets))
    with warehouse.update() as draft:
        merge_sheets(
            draft, quarantine_scan_errors(draft, scanned_rows), template=template
        )


def check_folder(
    folder: str,
    warehouse: Warehouse,
    template: Template = TEMPLATE,
    origins: DataFrame | None = None,
) -> None:
    """Report a folder's unreadable files, missing or rejected sheets and invalid rows by site, without loading it.

    The site is derived from the file name, unless `origins` maps that `name` to a `site` and `sender`. Each run
    overwrites the previous report.
    """
    scanned_rows = materialize(scan_workbooks(warehouse.spark, folder, template.sheets))
    sheet_rows = scanned_rows.where(F.col("problem").isNull()).drop("problem")
    # The scan omits fully empty rows, so "blank" here means the row has content but no site.
    invalid_rows = validate_rows(sheet_rows, template).where(
        ~F.col("verdict").isin("ok", "total")
    )
    errors = _union_rejects(
        scanned_rows.dropna(subset="problem"),
        _find_rejected_sheets(sheet_rows, template),
        invalid_rows.withColumnRenamed("verdict", "problem"),
    ).withColumns(
        {
            "name": F.substring_index("file_path", "/", -1),
            "reason": F.substring_index("problem", ":", 1),
        }
    )
    if origins is None:
        errors = errors.withColumns(dict.fromkeys(("site", "sender"), F.lit(None)))
    else:
        errors = join_lookup(
            errors, origins.select("name", "site", "sender"), "name", "left"
        )
    with warehouse.update() as draft:
        draft.replace(
            SITE_FAULTS,
            materialize(
                errors.withColumn(
                    "site", F.coalesce("site", site_from_file_name(F.col("name")))
                )
            ),
        )


def save_attached_workbooks(
    messages: DataFrame, folder: str, desk: Desk = DESK
) -> None:
    """Save workbook attachments to a folder. An attachment without content is written as an empty file."""
    save_files(extract_attached_workbooks(messages, desk), folder)


def save_attachments(messages: DataFrame, folder: str, desk: Desk = DESK) -> None:
    """Save all attachments from the requests mail folder, with file names that sort by sent time."""
    save_files(extract_attached_files(messages, desk), folder)


def quarantine_scan_errors(draft: Transaction, scanned_rows: DataFrame) -> DataFrame:
    """Quarantine a materialized scan's unreadable files and missing sheets, and return the remaining rows."""
    _quarantine_rejects(draft, scanned_rows.dropna(subset="problem"))
    return scanned_rows.where(F.col("problem").isNull()).drop("problem")


def merge_sheets(
    draft: Transaction,
    sheet_rows: DataFrame,
    layouts: Sequence[Layout] | None = None,
    template: Template = TEMPLATE,
) -> MergeResult:
    """Merge sheets within a transaction, reading and rewriting only the affected monthly partitions."""
    layouts = layouts or template.layouts
    is_invalid = ~F.col("verdict").isin(*_NON_ERROR_VERDICTS)
    validated_rows = materialize(
        validate_rows(sheet_rows, template)
        .where(F.col("layout").isin([layout.name for layout in layouts]))
        .select(
            *PACKED_COLUMNS,
            "verdict",
            F.when(is_invalid, F.col("cells")).alias("cells"),
        )
    )
    invalid_rows = validated_rows.where(is_invalid).withColumnRenamed(
        "verdict", "problem"
    )
    _quarantine_rejects(
        draft, invalid_rows, _find_rejected_sheets(sheet_rows, template)
    )

    loadable_rows = filter_loadable_rows(validated_rows, template)
    affected_months = {
        layout: draft.reached(
            get_layout_table(layout), _get_spanned_months(loadable_rows, layout)
        )
        for layout in layouts
    }
    stored_rows = reduce(
        DataFrame.union,
        (
            read_loaded_rows(draft, [layout], affected_months[layout])
            for layout in layouts
        ),
    )
    last_sheets = materialize(
        find_last_covering_sheets(
            loadable_rows.drop("sheet").union(stored_rows), loadable_rows
        )
    )

    def merge_layout_rows(existing_rows: DataFrame, layout: Layout) -> DataFrame:
        rows = loadable_rows.unionByName(
            from_named_columns(existing_rows, layout), allowMissingColumns=True
        )
        return to_named_columns(filter_surviving_rows(rows, last_sheets), layout)

    for layout in layouts:
        draft.rewrite(
            get_layout_table(layout),
            partial(merge_layout_rows, layout=layout),
            affected_months[layout],
        )
    return MergeResult(loadable_rows, stored_rows)


def _get_spanned_months(loadable_rows: DataFrame, layout: Layout) -> DataFrame:
    """Return a `date` for every month in each sheet's date range, since a sheet also replaces days it has no rows for."""
    month = F.trunc("date", "month")
    by_sheet = loadable_rows.where(F.col("layout") == layout.name).groupBy("sheet")
    month_ranges = (
        by_sheet.agg(F.min(month).alias("first"), F.max(month).alias("last"))
        .select("first", "last")
        .distinct()
    )
    month_offsets = F.sequence(
        F.lit(0), F.round(F.months_between("last", "first")).cast("int")
    )
    return month_ranges.select("first", F.explode(month_offsets).alias("step")).select(
        F.add_months("first", "step").alias("date")
    )


def _find_rejected_sheets(sheet_rows: DataFrame, template: Template) -> DataFrame:
    reject_reason = F.when(F.col("header_row").isNull(), NO_HEADER).otherwise(
        "bad_header"
    )
    rejected_sheets = sheet_layouts(sheet_rows, template).where(
        F.col("layout") == REJECTED
    )
    return rejected_sheets.withColumns(
        {"cells": F.col("header"), "problem": reject_reason}
    )


def _union_rejects(*rejects: DataFrame) -> DataFrame:
    return reduce(
        DataFrame.union,
        (df.to(StructType.fromDDL(WORKBOOK_REJECTS.schema)) for df in rejects),
    )


def _quarantine_rejects(draft: Transaction, *rejects: DataFrame) -> None:
    draft.append(
        WORKBOOK_REJECTS,
        _union_rejects(*rejects).subtract(draft.read(WORKBOOK_REJECTS)),
    )
