"""Tests for sheet validation and replace-by-scope loads. All corrupt files and cells are synthetic."""

import random
from collections import defaultdict
from datetime import timedelta
from io import BytesIO
from zipfile import is_zipfile

import pytest
from pyspark.sql import functions as F

from shiftdesk.plans.statements import statement
from shiftdesk.plans.workbooks import jobs, queries, scopes, sheets
from shiftdesk.plans.workbooks.attachments import with_attachment_keys
from shiftdesk.plans.workbooks.template import (
    SERVICE_KPIS,
    STAFF_TIME,
    TEMPLATE,
    Template,
)
from shiftdesk.session import materialize
from tests.support import one_by_one
from tests.support.frames import (
    make_arrow_table,
    assert_same_rows,
    database,
    day,
    frame,
    lookup,
    collect_sorted_rows,
)
from tests.support.samples import (
    make_staff_cells,
    mail,
    read_sheets,
    sheet,
    make_sheet_xml,
    make_workbook,
)
from tests.support.work import recorded_work

STAFF_TABLE = jobs.get_layout_table(STAFF_TIME)


def test_detects_headers_in_first_or_third_row():
    rows = [
        *sheet("third", [["Title"], [], list(SERVICE_KPIS.columns), []]),
        *sheet("both", [[*SERVICE_KPIS.columns, None, *STAFF_TIME.columns]], "source"),
        *sheet("short", [list(STAFF_TIME.columns[:-2]), [], list(STAFF_TIME.columns)]),
        *sheet("second", [[None], list(STAFF_TIME.columns)]),
        *sheet("other", make_staff_cells(), "Staff"),
    ]
    layouts_df = sheets.sheet_layouts(frame("sheet_rows", rows))
    assert lookup(
        layouts_df, "file_path", "header_row", "layout", "missing_headers", "rows_below"
    ) == {
        "third": (3, "service_kpis", 0, 1),
        "both": (1, "staff_time", 0, 0),
        "short": (1, "rejected", 2, 2),
        "second": (None, "rejected", None, None),
    }


def test_row_validation_applies_first_matching_rule():
    cells_by_verdict = {
        "ok": ["A", "45662", "P", "C", "12,5", " 7 ", "", "NaN"],
        "blank": ["", "bad"],
        "total": ["TOTAL:"],
        "no_date": ["A"],
        "no_project": ["A", "bad"],
        "bad_date": ["A", "bad", "P"],
        "null_key": ["A", "2025-01-05", "P"],
    }
    validated_df = sheets.validate_rows(
        frame("sheet_rows", sheet("a", make_staff_cells(*cells_by_verdict.values())))
    )
    assert lookup(validated_df, "verdict", "cells") == cells_by_verdict
    loadable_df = validated_df.where("verdict = 'ok'")
    assert collect_sorted_rows(
        loadable_df, F.slice("measures", 1, 3), "bad_measures"
    ) == [([None, 7.0, None], 2)]


def test_localized_sheets_load_into_same_columns(warehouse):
    captions = {
        "site": "Офис ",
        "date": "День",
        "timesheet_plus_overtime": "Часы  (вкл. `доп.`)",
    }
    template = Template(sheets=("смены",), total_label="Всего", captions=captions)
    data_rows = [
        ["A", "02.01.2025", "P", "C", "8"],
        ["Всего", "02.01.2025", "P", "C", "8"],
    ]
    cells = [[template.header(column) for column in STAFF_TIME.columns], *data_rows]
    jobs.load_sheets(
        frame("sheet_rows", sheet("a", cells, "смены")), warehouse, template=template
    )
    stored_rows = collect_sorted_rows(
        warehouse.read(STAFF_TABLE), "site", "date", "timesheet_plus_overtime"
    )
    assert stored_rows == [("A", day("2025-01-02"), 8.0)]


def test_sheet_replaces_entire_scope_including_omitted_key_combinations_and_dates(
    warehouse,
):
    old_cells = make_staff_cells(
        ["A", "2025-01-02", "y", "C"],
        ["A", "2025-01-04", "y", "C"],
        ["A", "2025-01-02", "z", "C"],
    )
    new_cells = make_staff_cells(
        ["A", "2025-01-01", "x", "C"],
        ["B", "2025-01-03", "y", "C"],
        ["B", "2025-01-03", "y", "C"],
    )
    jobs.load_sheets(frame("sheet_rows", sheet("old", old_cells)), warehouse)
    jobs.load_sheets(frame("sheet_rows", sheet("new", new_cells)), warehouse)
    expected = [("new", 2), ("new", 3), ("new", 4), ("old", 3), ("old", 4)]
    assert (
        collect_sorted_rows(warehouse.read(STAFF_TABLE), "file_path", "row_no")
        == expected
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_batch_load_matches_sequential_load(warehouse, seed):
    rng = random.Random(seed)
    ordered_sheets = []
    cell_rows = []
    for path, name in [
        (f"{file_no:02}", name) for file_no in range(20) for name in TEMPLATE.sheets
    ]:
        start = day("2024-12-01") + timedelta(rng.randrange(70))
        rows = [
            (
                [rng.choice("abc") for _ in range(3)],
                start + timedelta(rng.randrange(40)),
                path,
                name,
                row_no,
            )
            for row_no in range(2, rng.randrange(2, 9))
        ]
        ordered_sheets.append(rows)
        cell_rows += sheet(
            path,
            make_staff_cells(
                *([keys[0], str(date), *keys[1:]] for keys, date, *_ in rows)
            ),
            name,
        )
    sheet_rows_df = frame("sheet_rows", cell_rows)
    for predicate in ("file_path < '08'", "file_path >= '08'", "true"):
        jobs.load_sheets(sheet_rows_df.where(predicate), warehouse, [STAFF_TIME])
        loaded_rows = collect_sorted_rows(
            jobs.read_loaded_rows(warehouse.latest()),
            "scope_keys",
            "date",
            *sheets.ORIGIN_COLUMNS,
        )
        assert_same_rows(
            loaded_rows,
            one_by_one.load_sheets(
                ordered_sheets[:16] if "<" in predicate else ordered_sheets
            ),
        )


def test_folder_load_quarantines_invalid_files_sheets_and_rows(warehouse, tmp_path):
    def make_attachment(hours):
        staff_cells = make_staff_cells(
            ["A", "2025-01-02", "P", "C", hours], ["A", "soon", "P", "C"]
        )
        return {
            "filename": "Same.XLSX",
            "content": make_workbook({"staff": make_sheet_xml(staff_cells)}),
        }

    bad_header_workbook = make_workbook(
        {"source": make_sheet_xml([["site"]]), "staff": make_sheet_xml([["Site"]])}
    )
    invalid_files = [
        {"filename": "a.xlsx", "content": content}
        for content in (None, b"site;date", bad_header_workbook)
    ]
    files_by_message = {
        -3: [make_attachment("1")],
        10: [{"filename": "a.png"}, make_attachment("3")],
        9: [make_attachment("2"), *invalid_files],
    }
    messages_df = frame(
        "messages",
        [
            mail(message_id, folder="Reports", attachments=files)
            for message_id, files in files_by_message.items()
        ]
        * 2,
    )
    for _ in range(2):
        jobs.save_attached_workbooks(messages_df, f"{tmp_path}/drop folder")
        jobs.load_folder(f"{tmp_path}/drop folder", warehouse)
        loaded_df = with_attachment_keys(warehouse.read(STAFF_TABLE))
        assert collect_sorted_rows(
            loaded_df, "message_id", "attachment_no", "timesheet_plus_overtime"
        ) == [(10, 2, 3.0)]
        rejects_by_problem = warehouse.read(jobs.WORKBOOK_REJECTS).groupBy(
            F.substring_index("problem", ":", 1).alias("problem")
        )
        assert lookup(rejects_by_problem.count(), "problem", "count") == {
            "bad_date": 3,
            "missing_sheet": 3,
            "unreadable_file": 2,
            "bad_header": 1,
            "no_header": 1,
        }


def test_every_workbook_is_loaded_or_quarantined_regardless_of_name_or_size(
    warehouse, tmp_path
):
    names = [
        "_north.xlsx",
        ".south.xlsx",
        "_old/west.xlsx",
        "_a=b.xlsx",
        "a%41.xlsx",
        "aA.xlsx",
        "b c [1].XLSX",
    ]
    (tmp_path / "drop/_old").mkdir(parents=True)
    (tmp_path / "drop/zero.xlsx").touch()
    for name in names:
        staff_xml = make_sheet_xml(make_staff_cells([name, "2025-01-02", "P", "C"]))
        (tmp_path / "drop" / name).write_bytes(
            make_workbook(
                {"source": make_sheet_xml(make_staff_cells()), "staff": staff_xml}
            )
        )
    jobs.load_folder(f"{tmp_path}/drop", warehouse)
    name = F.substring_index("file_path", "/drop/", -1)
    assert collect_sorted_rows(warehouse.read(STAFF_TABLE), name, "site") == sorted(
        zip(names, names)
    )
    assert collect_sorted_rows(warehouse.read(jobs.WORKBOOK_REJECTS), name) == [
        ("zero.xlsx",)
    ]


def test_folder_check_reports_errors_per_site_and_overwrites_previous_results(
    warehouse, tmp_path
):
    data_rows = [
        ["A", "2025-01-02", "P", "C", "n/a"],
        ["", "note"],
        ["TOTAL:"],
        ["A", "soon", "P", "C"],
    ]
    files = {
        "North.XLSX": make_workbook(
            {"source": "", "staff": make_sheet_xml(make_staff_cells(*data_rows))}
        ),
        "_a.b.xlsx": b"",
        "c.txt": b"",
    }
    files["South.xlsx"] = make_workbook({"source": make_sheet_xml([["site"]])})
    (tmp_path / "drop").mkdir()
    for name, content in files.items():
        (tmp_path / "drop" / name).write_bytes(content)
    for _ in range(2):
        jobs.check_folder(f"{tmp_path}/drop", warehouse)
    assert collect_sorted_rows(
        warehouse.read(jobs.SITE_FAULTS), "site", "sheet_name", "row_no", "reason"
    ) == [
        ("North", "source", None, "no_header"),
        ("North", "staff", 3, "blank"),
        ("North", "staff", 5, "bad_date"),
        ("South", "source", None, "bad_header"),
        ("South", "staff", None, "missing_sheet"),
        ("_a.b", None, None, "unreadable_file"),
    ]


def test_load_does_not_rewrite_month_partitions_between_disjoint_sheets(warehouse):
    monthly_rows = [["A", f"2024-{month:02}-15", "P", "C"] for month in range(1, 13)]
    jobs.load_sheets(
        frame("sheet_rows", sheet("a", make_staff_cells(*monthly_rows))), warehouse
    )
    paths_before = set(warehouse.latest().paths(STAFF_TABLE))
    jobs.load_sheets(
        frame(
            "sheet_rows",
            sheet("b", make_staff_cells(monthly_rows[0]))
            + sheet("c", make_staff_cells(monthly_rows[-1])),
        ),
        warehouse,
    )
    assert (
        len(paths_before & set(warehouse.latest().paths(STAFF_TABLE))) == 10
        and warehouse.read(STAFF_TABLE).count() == 12
    )
    jobs.load_sheets(
        frame(
            "sheet_rows",
            sheet("d", make_staff_cells(monthly_rows[0], monthly_rows[-1])),
        ),
        warehouse,
    )
    assert warehouse.read(STAFF_TABLE).count() == 2


@pytest.mark.parametrize("projects", [1, 10_000])
def test_shuffle_scales_linearly_with_overlapping_sheets(projects):
    def count_shuffled_rows(sheet_count):
        start, rows = day("2020-01-01"), []
        for sheet_no in range(sheet_count):
            latest_row = [
                "A",
                str(start + timedelta(sheet_no)),
                str(sheet_no % projects),
                "C",
            ]
            rows += sheet(
                f"{sheet_no:05}",
                make_staff_cells(["A", str(start), "0", "C"], latest_row),
            )
        loadable_df = materialize(
            sheets.filter_loadable_rows(sheets.validate_rows(frame("sheet_rows", rows)))
        )
        with recorded_work() as metrics:
            surviving_rows = collect_sorted_rows(
                scopes.filter_surviving_rows(
                    loadable_df,
                    scopes.find_last_covering_sheets(loadable_df, loadable_df),
                )
            )
            assert (
                len(surviving_rows)
                + len(collect_sorted_rows(scopes.find_replaced_rows(loadable_df)))
                == 2 * sheet_count
            )
        return metrics.shuffled_rows

    assert 0 < count_shuffled_rows(1_600) < 2.4 * count_shuffled_rows(800)


def test_shuffle_scales_linearly_with_multi_site_sheets():
    def count_shuffled_rows(sheet_count):
        rng, rows = random.Random(sheet_count), []
        for sheet_no in range(sheet_count):
            keys = [[str(rng.randrange(30)) for _ in range(3)] for _ in range(20)]
            rows += sheet(
                f"{sheet_no:05}",
                make_staff_cells(
                    *([site, "2025-01-02", *other_keys] for site, *other_keys in keys)
                ),
            )
        loadable_df = materialize(
            sheets.filter_loadable_rows(sheets.validate_rows(frame("sheet_rows", rows)))
        )
        with recorded_work() as metrics:
            surviving_df = scopes.filter_surviving_rows(
                loadable_df, scopes.find_last_covering_sheets(loadable_df, loadable_df)
            )
            assert (
                surviving_df.count() + scopes.find_replaced_rows(loadable_df).count()
                == 20 * sheet_count
            )
        return metrics.shuffled_rows

    assert 0 < count_shuffled_rows(800) < 2.2 * count_shuffled_rows(400)


@pytest.fixture(scope="module")
def mailed_cells(data_dir):
    """Return the cell rows of the sample data's workbook attachments, parsed in memory without Spark."""
    report_emails = database(data_dir).sql(
        "SELECT DISTINCT message_id, attachments FROM messages WHERE folder = 'Reports'"
    )
    return sorted(
        (message_id, attachment_no, name, row_no, cells)
        for message_id, attachments in report_emails.fetchall()
        for attachment_no, file in enumerate(attachments or [], start=1)
        if (file["filename"] or "").lower().endswith(".xlsx")
        and is_zipfile(BytesIO(file["content"]))
        for name, rows in read_sheets(file["content"], TEMPLATE.sheets).items()
        for row_no, cells in rows
    )


def test_saved_workbooks_match_email_attachments(spark, data_dir, mailed_cells):
    assert mailed_cells
    assert_same_rows(
        collect_sorted_rows(queries.workbook_file_scan(spark, data_dir)), mailed_cells
    )


def test_attachment_load_matches_sequential_load(spark, data_dir, mailed_cells):
    connection = database(data_dir)
    rows_with_paths = [
        (f"{message_id}/{attachment_no}", *row)
        for message_id, attachment_no, *row in mailed_cells
    ]
    connection.register("sheet_rows", make_arrow_table("sheet_rows", rows_with_paths))
    valid_rows = connection.sql(statement("judged_sheet_rows")).filter("verdict = 'ok'")
    sheets_by_layout = defaultdict(lambda: defaultdict(list))
    for path, name, row_no, layout, keys, date, measures in valid_rows.select(
        *sheets.PACKED_COLUMNS
    ).fetchall():
        origin = (*map(int, path.split("/")), name)
        sheets_by_layout[layout][origin].append(
            (keys, date, *origin, row_no, layout, keys, date, measures)
        )
    tables = [
        one_by_one.load_sheets(rows for _, rows in sorted(rows_by_origin.items()))
        for rows_by_origin in sheets_by_layout.values()
    ]
    assert len(tables) == 2
    expected = [row[2:] for table in tables for row in table]
    assert_same_rows(
        collect_sorted_rows(queries.workbook_folder_load(spark, data_dir)), expected
    )


def test_attachment_rejects_match_reference_sql(spark, data_dir):
    connection = database(data_dir)
    expected = []
    cells = []
    origins = {}
    emails_sql = "SELECT DISTINCT message_id, if(sender_type = 'EX', sender_smtp, sender_address), attachments FROM messages"
    for message_id, sender, attachments in connection.sql(
        f"{emails_sql} WHERE folder = 'Reports'"
    ).fetchall():
        for attachment_no, file in enumerate(attachments or [], start=1):
            if (file["filename"] or "").lower().endswith(".xlsx"):
                origin = origins[f"{message_id}/{attachment_no}"] = (
                    file["filename"][:-5],
                    sender,
                    message_id,
                    attachment_no,
                )
                if not is_zipfile(BytesIO(file["content"])):
                    expected.append((*origin, None, None, "unreadable_file"))
                    continue
                rows_by_sheet = read_sheets(file["content"], TEMPLATE.sheets)
                expected += [
                    (*origin, name, None, "missing_sheet")
                    for name in TEMPLATE.sheets
                    if name not in rows_by_sheet
                ]
                cells += [
                    (f"{message_id}/{attachment_no}", name, *row)
                    for name in rows_by_sheet
                    for row in rows_by_sheet[name] or [(1, [])]
                ]
    connection.register("sheet_rows", make_arrow_table("sheet_rows", cells))
    rejects = connection.sql(
        f"""SELECT file_path, sheet_name, row_no, verdict FROM ({statement("sheet_row_validation")})
        WHERE verdict NOT IN ('ok', 'total') UNION ALL
        SELECT file_path, sheet_name, NULL, if(header_row IS NULL, 'no_header', 'bad_header')
        FROM ({statement("sheet_layouts")}) WHERE layout = 'rejected'"""
    )
    expected += [(*origins[path], *reject) for path, *reject in rejects.fetchall()]
    assert_same_rows(
        collect_sorted_rows(queries.workbook_rejects(spark, data_dir)), expected
    )
