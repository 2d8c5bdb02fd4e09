"""Determine which rows each sheet replaces.

A sheet's scope covers every row of its layout whose date is within the sheet's date range and whose key values
each appear in the sheet, even if never in that combination. Loading sheets sequentially leaves exactly the rows
that no later sheet's scope covers, so any number of sheets can be merged in a single pass.

To avoid joining rows to all their covering sheets, each key value has a bitmap of the sheets that contain it. The
highest bit in the intersection of a row's key bitmaps is the last sheet to replace it (see `operators.bitmaps`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftdesk.functions.numbers import null_to_zero
from shiftdesk.operators.bitmaps import BoxIndex
from shiftdesk.operators.joins import join_lookup
from shiftdesk.plans.workbooks.sheets import (
    ORIGIN_COLUMNS,
    PACKED_COLUMNS,
    SHEET_KEYS,
    get_scope_key_value,
)
from shiftdesk.plans.workbooks.template import SITE_COLUMN, TEMPLATE, Template

# Rows with the same series and date share a key and are kept or replaced together.
SERIES_KEYS = ["layout", "scope_keys"]
SERIES_DATE_KEYS = [*SERIES_KEYS, "date"]

_LIST_COLUMN_NAMES = {
    "region": "regions",
    "site": "sites",
    "service": "services",
    "service_group": "service_groups",
    "project": "projects",
    "staff_category": "staff_categories",
}


def summarize_sheet_scopes(
    loadable_rows: DataFrame, template: Template = TEMPLATE
) -> DataFrame:
    """Summarize each sheet's date range and key values for display. The worksheet row limit bounds the array sizes."""
    key_values = {
        name: F.sort_array(F.collect_set(get_scope_key_value(key, template)))
        for key, name in _LIST_COLUMN_NAMES.items()
    }
    return loadable_rows.groupBy(*SHEET_KEYS, "layout").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *(
            F.when(F.array_size(values) > 0, values).alias(name)
            for name, values in key_values.items()
        ),
        F.count("*").alias("ok_rows"),
    )


def find_last_covering_sheets(rows: DataFrame, loadable_rows: DataFrame) -> DataFrame:
    """Return the `last_sheet` to replace each series and date in `rows` that is covered by any scope."""
    matches = _build_scope_index(loadable_rows).last_holding(_to_index_points(rows))
    return matches.select(*SERIES_DATE_KEYS, F.col("found").alias("last_sheet"))


def find_first_deleting_sheets(rows: DataFrame, loadable_rows: DataFrame) -> DataFrame:
    """For each series, date and `sheet` covered by a later sheet, return the first such sheet as `deleted_by`.

    Rows stored before the load have a null `sheet`.
    """
    matches = _build_scope_index(loadable_rows).next_holding(
        _to_index_points(rows, "sheet"), "sheet"
    )
    return matches.select(
        *SERIES_DATE_KEYS, "sheet", F.col("found").alias("deleted_by")
    )


def filter_surviving_rows(rows: DataFrame, last_sheets: DataFrame) -> DataFrame:
    """Keep the rows that no later sheet replaces. Rows stored before the load have a null `sheet`."""
    joined_rows = join_lookup(rows, last_sheets, SERIES_DATE_KEYS, "left")
    return joined_rows.where(F.col("sheet").eqNullSafe(F.col("last_sheet"))).select(
        *PACKED_COLUMNS
    )


def find_replaced_rows(
    loadable_rows: DataFrame, template: Template = TEMPLATE
) -> DataFrame:
    """Return each deleted row, the first sheet to delete it, and whether that sheet resubmitted its series and date."""
    resent_keys = loadable_rows.select(
        *SERIES_DATE_KEYS,
        F.col("sheet").alias("deleted_by"),
        F.lit(True).alias("resent"),
    ).distinct()
    deletions = join_lookup(
        find_first_deleting_sheets(loadable_rows, loadable_rows),
        resent_keys,
        [*SERIES_DATE_KEYS, "deleted_by"],
        "left",
    )
    return join_lookup(loadable_rows, deletions, [*SERIES_DATE_KEYS, "sheet"]).select(
        *ORIGIN_COLUMNS,
        "layout",
        get_scope_key_value(SITE_COLUMN, template).alias("site"),
        "date",
        F.col("deleted_by.file_path").alias("deleted_by_file"),
        F.col("deleted_by.sheet_name").alias("deleted_by_sheet"),
        F.col("resent").isNotNull().alias("resent"),
    )


def find_reporting_gaps(
    loadable_rows: DataFrame, template: Template = TEMPLATE
) -> DataFrame:
    """Return the contiguous date ranges in which a series has no rows after all sheets are loaded.

    A series is expected from its own first date to the last date of its layout. `deleted_days` counts the days whose
    rows a later sheet deleted. Gaps are computed between submitted dates, without generating a row for every day.
    """
    submitted_dates = loadable_rows.groupBy(*SERIES_DATE_KEYS).agg(
        F.max("sheet").alias("sheet")
    )
    flagged_dates = submitted_dates.join(
        find_last_covering_sheets(loadable_rows, loadable_rows), SERIES_DATE_KEYS
    ).withColumn("kept", F.expr("sheet = last_sheet"))
    end_sentinels = loadable_rows.groupBy("layout").agg(
        F.date_add(F.max("date"), 1).alias("date"), F.lit(True).alias("kept")
    )
    # A series has one row per date, so the number of calendar days bounds the window partition size.
    preceding_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    deleted_count = F.count_if(~F.col("kept"))
    last_kept = F.max(F.when(F.col("kept"), F.struct("date", "deleted"))).over(
        preceding_window
    )
    gap_start = F.coalesce(
        F.date_add(last_kept["date"], 1), F.min("date").over(preceding_window)
    )
    return (
        flagged_dates.select(*SERIES_DATE_KEYS, "kept")
        .unionByName(
            join_lookup(
                loadable_rows.select(*SERIES_KEYS).distinct(), end_sentinels, "layout"
            )
        )
        .withColumn("deleted", deleted_count.over(preceding_window))
        .select(
            "layout",
            get_scope_key_value(SITE_COLUMN, template).alias("site"),
            "scope_keys",
            gap_start.alias("first_date"),
            F.date_sub("date", 1).alias("last_date"),
            F.when(F.col("kept"), F.datediff("date", gap_start))
            .cast("long")
            .alias("days"),
            (F.col("deleted") - null_to_zero(last_kept["deleted"])).alias(
                "deleted_days"
            ),
        )
        .where(F.col("days") > 0)
    )


def _build_scope_index(loadable_rows: DataFrame) -> BoxIndex:
    """Index each sheet by its key values and date range. The worksheet row limit bounds the number of values."""
    epoch_day = F.unix_date("date")
    distinct_values = F.collect_set("value").alias("values")
    exploded_keys = loadable_rows.select(
        F.col("sheet").alias("box"),
        "date",
        F.explode(_qualified_key_values()).alias("value"),
    )
    return BoxIndex(
        exploded_keys.groupBy("box").agg(
            distinct_values,
            F.min(epoch_day).alias("first"),
            F.max(epoch_day).alias("last"),
        )
    )


def _to_index_points(rows: DataFrame, *extra_columns: str) -> DataFrame:
    return (
        rows.select(*SERIES_DATE_KEYS, *extra_columns)
        .distinct()
        .withColumns({"values": _qualified_key_values(), "at": F.unix_date("date")})
    )


def _qualified_key_values() -> Column:
    """Prefix each key value with its layout and key index so it only matches within the same layout and column."""
    return F.transform(
        "scope_keys",
        lambda value, key_index: F.concat(
            "layout", F.format_string(":%d:", key_index), value
        ),
    )
