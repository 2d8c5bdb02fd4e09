"""Predefined workbook loads and reports that run on a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftdesk.plans.workbooks import figures, jobs, ledger, scopes, sheets
from shiftdesk.plans.workbooks.attachments import (
    extract_attached_workbooks,
    with_attachment_keys,
)
from shiftdesk.plans.workbooks.template import (
    SERVICE_KPIS,
    STAFF_TIME,
    TEMPLATE,
    Layout,
)
from shiftdesk.session import materialize, make_scratch_path
from shiftdesk.sinks.warehouse import Warehouse
from shiftdesk.sources.tables import FileSource
from shiftdesk.sources.workbooks import scan_workbooks


def workbook_file_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Save all workbook attachments as files, scan them and return their cells."""
    warehouse = Warehouse.scratch(spark)
    scanned_rows = materialize(
        scan_workbooks(spark, _save_workbooks(spark, folder), TEMPLATE.sheets)
    )
    with warehouse.update() as draft:
        return with_attachment_keys(jobs.quarantine_scan_errors(draft, scanned_rows))


def workbook_folder_load(spark: SparkSession, folder: str) -> DataFrame:
    """Save all workbook attachments to a folder, load it and return the rows of both target tables."""
    warehouse = Warehouse.scratch(spark)
    jobs.load_folder(_save_workbooks(spark, folder), warehouse)
    return with_attachment_keys(jobs.read_loaded_rows(warehouse.latest()))


def workbook_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unreadable files, missing or rejected sheets and invalid rows in each site's workbook attachments."""
    warehouse = Warehouse.scratch(spark)
    origins = extract_attached_workbooks(FileSource(spark, folder)["messages"])
    jobs.check_folder(_save_workbooks(spark, folder), warehouse, origins=origins)
    errors = with_attachment_keys(warehouse.read(jobs.SITE_FAULTS))
    return errors.select(
        "site",
        "sender",
        "message_id",
        "attachment_no",
        "sheet_name",
        "row_no",
        "reason",
    )


def drop_folder_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the load status and added, deleted and kept row counts of every attachment, including non-workbooks."""
    warehouse = Warehouse.scratch(spark)
    attachments_dir = make_scratch_path(spark, "attachments")
    jobs.save_attachments(FileSource(spark, folder)["messages"], attachments_dir)
    ledger.load_new_files(attachments_dir, warehouse)
    return warehouse.read(ledger.FILE_LEDGER).select(
        "file_name", "size_bytes", "verdict", *ledger.COUNT_COLUMNS
    )


def service_kpis_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the service KPI table after merging all sheets into it."""
    return _load(spark, folder, SERVICE_KPIS)


def staff_time_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staff time table after merging all sheets into it."""
    return _load(spark, folder, STAFF_TIME)


def sheet_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sheet's header row number and matching layout, if any."""
    return sheets.sheet_layouts(FileSource(spark, folder)["sheet_rows"]).drop("header")


def sheet_row_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation status of every data row, so sites can see what was not loaded and why."""
    return _load_validated_rows(spark, folder).select(
        *sheets.ORIGIN_COLUMNS, "layout", "verdict", "date", "bad_measures"
    )


def sheet_scopes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the key values and date range that each sheet replaces when loaded."""
    return scopes.summarize_sheet_scopes(
        sheets.filter_loadable_rows(_load_validated_rows(spark, folder))
    )


def scope_replacement_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loaded rows that a later sheet deleted, and whether they were resubmitted."""
    return scopes.find_replaced_rows(
        materialize(
            sheets.filter_loadable_rows(_load_validated_rows(spark, folder)).drop(
                "measures"
            )
        )
    )


def site_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date ranges missing from the loaded tables for each site, so the desk can request the data."""
    return scopes.find_reporting_gaps(
        materialize(
            sheets.filter_loadable_rows(_load_validated_rows(spark, folder)).drop(
                "measures"
            )
        )
    )


def kpi_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Return every service KPI value that changed when a site resubmitted a date."""
    return figures.find_restatements(
        sheets.filter_loadable_rows(_load_validated_rows(spark, folder)), SERVICE_KPIS
    )


def staff_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly paid hours, occupancy and overtime per site and project."""
    return figures.compute_staff_utilisation(
        sheets.to_named_columns(_merged(spark, folder, STAFF_TIME), STAFF_TIME)
    )


def site_productivity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare calls handled with hours paid per site and day."""
    merged_rows = materialize(_merged(spark, folder, SERVICE_KPIS, STAFF_TIME))
    return figures.compute_site_productivity(
        *(
            sheets.to_named_columns(merged_rows, layout)
            for layout in (SERVICE_KPIS, STAFF_TIME)
        )
    )


def _load_validated_rows(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.validate_rows(FileSource(spark, folder)["sheet_rows"])


def _merged(spark: SparkSession, folder: str, *layouts: Layout) -> DataFrame:
    layout_filter = F.col("layout").isin([layout.name for layout in layouts])
    loadable_rows = materialize(
        sheets.filter_loadable_rows(
            _load_validated_rows(spark, folder).where(layout_filter)
        )
    )
    return scopes.filter_surviving_rows(
        loadable_rows, scopes.find_last_covering_sheets(loadable_rows, loadable_rows)
    )


def _load(spark: SparkSession, folder: str, layout: Layout) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    jobs.load_sheets(FileSource(spark, folder)["sheet_rows"], warehouse, [layout])
    return warehouse.read(jobs.get_layout_table(layout))


def _save_workbooks(spark: SparkSession, folder: str) -> str:
    workbooks_dir = make_scratch_path(spark, "workbooks")
    jobs.save_attached_workbooks(FileSource(spark, folder)["messages"], workbooks_dir)
    return workbooks_dir
