"""Parse raw sheet cells into validated, typed rows.

All layouts share one schema, with `scope_keys` and `measures` stored as arrays in the layout's column order, so
a single pass serves every target table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftdesk.functions.clock import parse_sheet_date
from shiftdesk.functions.numbers import parse_number
from shiftdesk.operators.joins import join_lookup
from shiftdesk.operators.relational import with_columns_once
from shiftdesk.plans.workbooks.template import (
    DATE_COLUMN,
    SITE_COLUMN,
    TEMPLATE,
    Layout,
    Template,
)

SHEET_KEYS = ["file_path", "sheet_name"]
ORIGIN_COLUMNS = [*SHEET_KEYS, "row_no"]
PACKED_COLUMNS = [*ORIGIN_COLUMNS, "layout", "scope_keys", "date", "measures"]
REJECTED = "rejected"


def sheet_layouts(sheet_rows: DataFrame, template: Template = TEMPLATE) -> DataFrame:
    """Return each expected sheet's header row number, `header` cells, layout (or `rejected`) and data row count."""
    row_no = F.col("row_no")
    has_site_header = F.array_contains("cells", template.header(SITE_COLUMN))
    header_row_no = F.when(row_no.isin(*template.header_rows) & has_site_header, row_no)
    data_row_counts = (
        F.when(
            F.min(header_row_no) == candidate_row, F.count_if(row_no > candidate_row)
        )
        for candidate_row in template.header_rows
    )
    missing_header_counts = {
        layout.name: F.array_size(
            F.array_except(_header_array(layout.columns, template), "header")
        )
        for layout in template.layouts
    }
    return (
        sheet_rows.where(F.col("sheet_name").isin(*template.sheets))
        .groupBy(*SHEET_KEYS)
        .agg(
            F.min(header_row_no).alias("header_row"),
            F.min_by("cells", header_row_no).alias("header"),
            F.coalesce(*data_row_counts).alias("rows_below"),
        )
        .select(
            *SHEET_KEYS,
            "header_row",
            F.coalesce(
                *(
                    F.when(count == 0, name)
                    for name, count in missing_header_counts.items()
                ),
                F.lit(REJECTED),
            ).alias("layout"),
            F.array_min(F.array(*missing_header_counts.values())).alias(
                "missing_headers"
            ),
            "rows_below",
            "header",
        )
    )


def validate_rows(sheet_rows: DataFrame, template: Template = TEMPLATE) -> DataFrame:
    """Validate the data rows of accepted sheets, returning parsed values, raw `cells` and a status in `verdict`."""

    def get_column_positions(
        get_columns: Callable[[Layout], tuple[str, ...]],
    ) -> Column:
        expected_headers = _resolve_by_layout(
            template, lambda layout: _header_array(get_columns(layout), template)
        )
        return F.transform(
            expected_headers, lambda name: F.array_position("header", name).cast("int")
        )

    def get_cell_text(position: Column) -> Column:
        text = F.try_element_at("cells", position)
        return F.when(text != "", text)

    headers = (
        sheet_layouts(
            sheet_rows.where(F.col("row_no").isin(*template.header_rows)), template
        )
        .where(F.col("layout") != REJECTED)
        .select(
            *SHEET_KEYS,
            "header_row",
            "layout",
            get_column_positions(lambda layout: layout.keys).alias("keys_at"),
            get_column_positions(lambda layout: layout.measures).alias("measures_at"),
            F.array_position("header", template.header(DATE_COLUMN))
            .cast("int")
            .alias("date_at"),
        )
    )
    label_columns = {
        "scope_keys": F.transform("keys_at", get_cell_text),
        "date": parse_sheet_date(F.col("date_cell")),
    }
    unparsed_measures = F.zip_with(
        "measure_cells", "measures", lambda text, number: F.when(number.isNull(), text)
    )
    return (
        join_lookup(sheet_rows, headers, SHEET_KEYS)
        .where(F.col("row_no") > F.col("header_row"))
        .withColumns(
            {
                "date_cell": get_cell_text(F.col("date_at")),
                "measure_cells": F.transform("measures_at", get_cell_text),
            }
        )
        .transform(with_columns_once, **label_columns)
        .withColumns(
            {
                "measures": F.transform("measure_cells", parse_number),
                "verdict": _validation_status(template),
            }
        )
        .select(
            *PACKED_COLUMNS,
            "verdict",
            F.array_size(F.array_compact(unparsed_measures)).alias("bad_measures"),
            "cells",
        )
    )


def filter_loadable_rows(
    validated_rows: DataFrame, template: Template = TEMPLATE
) -> DataFrame:
    """Keep the valid rows and add a `sheet` struct that sorts in load order."""
    position = F.array_position(
        F.lit(list(template.sheets)), F.col("sheet_name")
    ).alias("position")
    sheet = F.struct("file_path", position, "sheet_name")
    return validated_rows.where(F.col("verdict") == "ok").select(
        *PACKED_COLUMNS, sheet.alias("sheet")
    )


def get_scope_key_value(key: str, template: Template = TEMPLATE) -> Column:
    """Return a row's value for the given scope key, or null if its layout has no such key."""
    return _resolve_by_layout(
        template,
        lambda layout: (
            F.col("scope_keys")[layout.keys.index(key)]
            if key in layout.keys
            else F.lit(None)
        ),
    )


def to_named_columns(rows: DataFrame, layout: Layout) -> DataFrame:
    """Filter rows to one layout and unpack its key and measure arrays into named columns."""
    named_columns = {
        name: F.col("scope_keys")[index] for index, name in enumerate(layout.keys)
    }
    named_columns |= {
        name: F.col("measures")[index] for index, name in enumerate(layout.measures)
    }
    return (
        rows.where(F.col("layout") == layout.name)
        .withColumns(named_columns)
        .select(*ORIGIN_COLUMNS, *layout.columns)
    )


def from_named_columns(rows: DataFrame, layout: Layout) -> DataFrame:
    """Pack a layout's key and measure columns into arrays. This is the inverse of `to_named_columns`."""
    packed_columns = {
        "layout": F.lit(layout.name),
        "scope_keys": F.array(*layout.keys),
        "measures": F.array(*layout.measures),
    }
    return rows.withColumns(packed_columns).select(*PACKED_COLUMNS)


def _validation_status(template: Template) -> Column:
    site = get_scope_key_value(SITE_COLUMN, template)
    status = (
        F.when(site.isNull(), "blank")
        .when(site == template.total_label, "total")
        .when(F.col("date_cell").isNull(), "no_date")
    )
    for layout in template.layouts:
        for key in layout.expected_keys:
            status = status.when(
                (F.col("layout") == layout.name)
                & get_scope_key_value(key, template).isNull(),
                f"no_{key}",
            )
    return (
        status.when(F.col("date").isNull(), "bad_date")
        .when(F.exists("scope_keys", F.isnull), "null_key")
        .otherwise("ok")
    )


def _resolve_by_layout(
    template: Template, build_expr: Callable[[Layout], Column]
) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("layout") == layout.name, build_expr(layout))
            for layout in template.layouts
        )
    )


def _header_array(columns: tuple[str, ...], template: Template) -> Column:
    return F.lit([template.header(column) for column in columns])
