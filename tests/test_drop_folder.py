"""Tests for distributed drop folder listing, range reads and the file ledger. All corrupt files are synthetic."""

import errno
import os
from collections import Counter, defaultdict
from contextlib import contextmanager
from dataclasses import replace
from io import BytesIO
from zipfile import ZipFile, is_zipfile

import pytest
from pyspark.sql import functions as F

from shiftdesk.files import HadoopDirectory
from shiftdesk.plans.statements import statement
from shiftdesk.plans.workbooks import jobs, queries
from shiftdesk.plans.workbooks.ledger import COUNT_COLUMNS, FILE_LEDGER, load_new_files
from shiftdesk.plans.workbooks.template import STAFF_TIME, TEMPLATE
from shiftdesk.sources import listing, workbooks
from shiftdesk.sources.listing import list_files
from shiftdesk.sources.xlsx import sheets_of
from shiftdesk.stores import (
    MountedStore,
    Store,
    StoreError,
    make_filesystem_factory,
    store_of,
)
from tests.support import one_by_one
from tests.support.frames import make_arrow_table, database, lookup, collect_sorted_rows
from tests.support.samples import (
    make_staff_cells,
    read_sheets,
    make_sheet_xml,
    make_staff_workbook,
    make_workbook,
)
from tests.support.work import recorded_work

STAFF_TABLE = jobs.get_layout_table(STAFF_TIME)
OVER_2_GIB = (2 << 30) + 1


@pytest.fixture
def drop(tmp_path):
    folder = tmp_path / "drop 100%"
    folder.mkdir()
    return folder


def line(site, day=2, hours="1"):
    return [site, f"2025-01-{day:02}", "P", "C", hours]


def write_oversized_workbook(path, content):
    """Write a workbook as a sparse file whose ZIP entries start beyond the 2 GiB offset."""
    with path.open("wb") as file, ZipFile(BytesIO(content)) as source:
        file.seek(OVER_2_GIB)
        with ZipFile(file, "w") as archive:
            for name in source.namelist():
                archive.writestr(name, source.read(name))


def entries(warehouse):
    return lookup(warehouse.read(FILE_LEDGER), "file_name", "verdict", *COUNT_COLUMNS)


def test_load_records_every_file_regardless_of_name_size_or_type(warehouse, drop):
    names = [
        "north 10:30.xlsx",
        ".hidden",
        "_old/x:y/west.xlsx._COPYING_",
        ".a.xlsx.crc",
        "отчёт {1,2}*\n.xlsx",
    ]
    for name in names:
        (drop / name).parent.mkdir(parents=True, exist_ok=True)
        (drop / name).write_bytes(make_staff_workbook(line(name)))
    (drop / os.fsdecode(b"caf\xe9.xlsx")).write_bytes(
        make_staff_workbook(line("no text"))
    )
    write_oversized_workbook(drop / "large.xlsx", make_staff_workbook(line("large")))
    with (drop / "film.xlsx").open("wb") as sparse_file:
        sparse_file.truncate(OVER_2_GIB)
    (drop / "empty").touch()
    os.mkfifo(drop / "pipe")
    (drop / "dangling").symlink_to(drop / "nowhere")
    (drop / "_old/loop").symlink_to(drop)
    with recorded_work() as metrics:
        load_new_files(str(drop), warehouse)

    unreadable = ["dangling", "empty", "film.xlsx", "pipe"]
    expected = dict.fromkeys(
        [*names, r"caf\xe9.xlsx", "large.xlsx"], ("loaded", 1, 0, 1)
    )
    assert entries(warehouse) == expected | dict.fromkeys(
        unreadable, ("unreadable", 0, 0, 0)
    )
    assert (
        lookup(warehouse.read(FILE_LEDGER), "file_name", "size_bytes")["film.xlsx"]
        == OVER_2_GIB
    )
    assert collect_sorted_rows(warehouse.read(STAFF_TABLE), "site") == sorted(
        (site,) for site in [*names, "no text", "large"]
    )
    rejected = collect_sorted_rows(
        warehouse.read(jobs.WORKBOOK_REJECTS), F.substring_index("file_path", "/", -1)
    )
    assert rejected == [(name,) for name in unreadable]
    assert not any("binaryFile" in plan for plan in metrics.plans)


def test_load_and_check_handle_colons_in_names_and_oversized_files(warehouse, drop):
    (drop / "north 10:30.xlsx").write_bytes(make_staff_workbook(line("north")))
    write_oversized_workbook(drop / "large.XLSX", make_staff_workbook(line("large")))
    with (drop / "film.xlsx").open("wb") as sparse_file:
        sparse_file.truncate(OVER_2_GIB)
    jobs.load_folder(str(drop), warehouse)
    jobs.check_folder(str(drop), warehouse)
    assert collect_sorted_rows(warehouse.read(STAFF_TABLE), "site") == [
        ("large",),
        ("north",),
    ]
    assert collect_sorted_rows(warehouse.read(jobs.SITE_FAULTS), "site", "reason") == [
        ("film", "unreadable_file")
    ]


@pytest.mark.parametrize("kind", [Store, MountedStore])
def test_large_workbook_is_read_with_small_range_reads(drop, monkeypatch, kind):
    write_oversized_workbook(drop / "a:b", make_staff_workbook(line("A")))
    (drop / "below").mkdir()
    read_lengths = []
    original_ranges = kind._ranges
    store = kind(make_filesystem_factory(drop.as_uri(), {}.get))

    @contextmanager
    def spy_ranges(store, name):
        with original_ranges(store, name) as (read_at, size):
            yield lambda length, offset: read_lengths.append(length) or read_at(
                length, offset
            ), size

    monkeypatch.setattr(kind, "_ranges", spy_ranges)
    sizes = {name: size for name, size, _ in store.entries(b"")}
    assert sizes == {b"a:b": (drop / "a:b").stat().st_size, b"below": None}
    with store.open(b"a:b") as file:
        assert [list(rows)[1] for _, rows in sheets_of(file, ["staff"])] == [
            (2, line("A"))
        ]
    assert 0 < sum(read_lengths) < 1 << 20


def test_size_lookups_in_large_folder_are_distributed_across_tasks(
    spark, drop, monkeypatch
):
    sizes = {f"{number}.xlsx": number for number in range(300)} | {"inner/one.xlsx": 7}
    (drop / "inner").mkdir()
    for name, size in sizes.items():
        (drop / name).write_bytes(b"x" * size)
    for name, target in {
        "back": ".",
        "dangling": "nowhere",
        "circular": "circular",
    }.items():
        (drop / name).symlink_to(target)
    store = replace(store_of(HadoopDirectory(spark, str(drop))), sized_per_folder=5)
    assert sum(size is not None for _, size, _ in store.entries(b"")) <= 5
    monkeypatch.setattr(listing, "store_of", lambda folder: store)
    with recorded_work() as metrics:
        files_df = list_files(spark, str(drop), folders_per_task=1)
    assert metrics.shuffled_rows > 290
    assert collect_sorted_rows(files_df, "file_name", "size_bytes") == sorted(
        (sizes | {"dangling": 0, "circular": 0}).items()
    )


def test_io_error_raises_instead_of_listing_file_as_empty(spark, drop, monkeypatch):
    def failing_stat(path):
        raise OSError(errno.EIO, "made-up fault")

    (drop / "a.xlsx").write_bytes(b"x")
    store = store_of(HadoopDirectory(spark, str(drop)))
    with pytest.raises(StoreError), monkeypatch.context() as patch:
        patch.setattr(os, "stat", failing_stat)
        list(store.entries(b""))


def test_large_tree_is_listed_in_passes_and_excludes_incomplete_writes(spark, drop):
    names = [
        f"{top}/{middle}/{bottom}/file"
        for top in "abc"
        for middle in "de"
        for bottom in "fg"
    ] + ["a/x", "y"]
    for name in [*names, f"a/_draft-{'0' * 32}"]:
        (drop / name).parent.mkdir(parents=True, exist_ok=True)
        (drop / name).write_text(name)
    for folders_per_task, expected_passes in {0: 4, 100: 1}.items():
        with recorded_work() as metrics:
            files_df = list_files(spark, str(drop), folders_per_task=folders_per_task)
        assert lookup(files_df, "file_name", "size_bytes") == {
            name: len(name) for name in names
        }
        assert sum("MapInArrow" in plan for plan in metrics.plans) == expected_passes
    with pytest.raises(Exception, match="FileNotFoundError"):
        list_files(spark, f"{drop}/missing")


@pytest.mark.parametrize("held_bytes", [500, workbooks.MAX_BUFFER_BYTES])
def test_file_with_corrupt_tail_yields_no_rows_regardless_of_buffer_size(
    spark, drop, held_bytes
):
    rows_xml = make_sheet_xml([[str(number)] for number in range(300)])
    (drop / "whole").write_bytes(make_workbook({"staff": rows_xml}))
    (drop / "broken").write_bytes(make_workbook({"staff": f"{rows_xml}<row>"}))
    (drop / "withdrawn").write_bytes(b"soon gone")
    files_df = list_files(spark, str(drop))
    (drop / "withdrawn").unlink()
    scanned_df = workbooks.scan_files(files_df, str(drop), ["staff"], held_bytes)
    counts_df = scanned_df.groupBy(F.substring_index("file_path", "/", -1)).agg(
        F.count("cells"), F.count("problem")
    )
    assert sorted(map(tuple, counts_df.collect())) == [
        ("broken", 0, 1),
        ("whole", 300, 0),
        ("withdrawn", 0, 1),
    ]


def test_store_outage_fails_load_without_rejecting_files(warehouse, drop, monkeypatch):
    def raise_timeout():
        raise TimeoutError("made-up outage")

    (drop / "a").write_bytes(make_staff_workbook(line("A")))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setattr(workbooks, "store_of", lambda _: Store(raise_timeout))
        load_new_files(str(drop), warehouse)
    assert warehouse.latest().listing() == {}
    load_new_files(str(drop), warehouse)
    assert entries(warehouse) == {"a": ("loaded", 1, 0, 1)}


def test_save_is_atomic(spark, drop):
    def failing_chunks():
        yield b"half"
        raise RuntimeError("made-up crash")

    store = store_of(HadoopDirectory(spark, str(drop)))
    with pytest.raises(RuntimeError, match="made-up crash"):
        store.save("10:30", failing_chunks())
    assert list(store.entries(b"")) == []
    store.save("10:30", [b"half", b" and half"])
    assert (drop / "10:30").read_bytes() == b"half and half"


def test_ledger_tracks_new_and_modified_files_but_ignores_mtime_only_changes(
    warehouse, drop
):
    overlapping_sheets = {
        "source": make_sheet_xml(make_staff_cells(line("A", 1))),
        "staff": make_sheet_xml(make_staff_cells(line("A", 1), line("A", 3))),
    }
    (drop / "1").write_bytes(make_workbook(overlapping_sheets))
    (drop / "2").write_bytes(
        make_workbook(
            {
                "staff": make_sheet_xml(
                    make_staff_cells(line("A", 3), line("A", 3), ["A", "soon"])
                )
            }
        )
    )
    (drop / "3").write_bytes(make_workbook({"staff": make_sheet_xml([["site"]])}))
    load_new_files(str(drop), warehouse)
    expected = {
        "1": ("loaded", 3, 1, 1),
        "2": ("partial", 2, 1, 2),
        "3": ("rejected", 0, 0, 0),
    }
    assert entries(warehouse) == expected
    listing_before = warehouse.latest().listing()
    load_new_files(str(drop), warehouse)
    assert warehouse.latest().listing() == listing_before

    os.utime(drop / "1", (0, 0))
    (drop / "0").write_bytes(make_staff_workbook(line("A", 3, "7")))
    (drop / "2").write_bytes(make_staff_workbook(line("B", 3, "8")))
    load_new_files(str(drop), warehouse)
    assert entries(warehouse) == expected | {
        "0": ("loaded", 1, 2, 1),
        "2": ("loaded", 3, 1, 1),
    }
    stored_rows = collect_sorted_rows(
        warehouse.read(STAFF_TABLE), "site", F.day("date"), "timesheet_plus_overtime"
    )
    assert stored_rows == [("A", 1, 1.0), ("A", 3, 7.0), ("B", 3, 8.0)]


def test_ledger_of_mail_attachments_matches_sequential_reference(spark, data_dir):
    connection = database(data_dir)
    sizes = {}
    cells = []
    unreadable = set()
    mails = connection.sql(
        "SELECT DISTINCT message_id, sent_at, attachments FROM messages WHERE folder = 'Reports'"
    )
    for message_id, sent_at, attachments in mails.fetchall():
        for number, file in enumerate(attachments or [], start=1):
            name, content = (
                f"{sent_at:%F %T} {message_id}-{number}",
                (file and file["content"]) or b"",
            )
            sizes[name] = len(content)
            if is_zipfile(BytesIO(content)):
                sheets = read_sheets(content, TEMPLATE.sheets)
                cells += [
                    (name, sheet_name, *row)
                    for sheet_name in sheets
                    for row in sheets[sheet_name]
                ]
            else:
                unreadable.add(name)
    connection.register("sheet_rows", make_arrow_table("sheet_rows", cells))
    layouts = connection.sql(statement("sheet_layouts")).filter("layout <> 'rejected'")
    accepted_counts = Counter(
        name for (name,) in layouts.select("file_path").fetchall()
    )
    valid_rows = connection.sql(statement("judged_sheet_rows")).filter("verdict = 'ok'")
    rows_by_sheet = defaultdict(list)
    valid_rows = valid_rows.select("file_path, sheet_name, layout, scope_keys, date")
    for name, sheet_name, layout, keys, date in valid_rows.fetchall():
        rows_by_sheet[name, sheet_name].append(([layout, *keys], date, name))
    counts = one_by_one.compute_load_ledger(
        rows for _, rows in sorted(rows_by_sheet.items())
    )

    def get_status(name):
        return (
            "unreadable"
            if name in unreadable
            else ["rejected", "partial", "loaded"][accepted_counts[name]]
        )

    expected = [
        (name, size, get_status(name), *(count[name] for count in counts))
        for name, size in sorted(sizes.items())
    ]
    assert all(count.total() for count in counts)
    assert collect_sorted_rows(queries.drop_folder_ledger(spark, data_dir)) == expected


def test_scanning_many_small_files_yields_bounded_arrow_batches(
    spark, drop, monkeypatch
):
    for number in range(40):
        (drop / f"{number}.xlsx").write_bytes(
            make_workbook({"staff": make_sheet_xml([["x" * 1_000]] * 100)})
        )
    files_df = list_files(spark, str(drop))
    monkeypatch.setattr(
        type(files_df),
        "mapInArrow",
        lambda df, func, _: func(df.toArrow().to_batches()),
    )
    batches = list(workbooks.scan_files(files_df, str(drop), ["staff"]))
    assert sum(batch.num_rows for batch in batches) == 4_000
    assert max(batch.nbytes for batch in batches) < 1 << 20
