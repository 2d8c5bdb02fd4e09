"""Tests for reading workbooks that decompress far beyond a task's memory budget. All workbooks are synthetic."""

import io
import random
import struct
import tracemalloc
from zipfile import ZIP_BZIP2, ZIP_DEFLATED, ZIP_LZMA, ZipFile

import pytest

from shiftdesk.sources import xlsx
from shiftdesk.sources.workbooks import scan_workbooks
from tests.support.frames import collect_sorted_rows
from tests.support.samples import read_sheets, make_sheet_xml, make_workbook


def make_shared_string_rows(indices):
    return "".join(f'<row><c t="s"><v>{index}</v></c></row>' for index in indices)


def shared(strings):
    return "".join(f"<si><t>{text}</t></si>" for text in strings)


def repack_workbook(content, transform=lambda part, xml: xml, compression=ZIP_DEFLATED):
    buffer = io.BytesIO()
    with ZipFile(io.BytesIO(content)) as source_zip, ZipFile(
        buffer, "w", compression
    ) as target_zip:
        for part in source_zip.namelist():
            target_zip.writestr(part, transform(part, source_zip.read(part).decode()))
    return buffer.getvalue()


def measure_rows_and_peak_bytes(content):
    tracemalloc.start()
    try:
        row_count = sum(
            1
            for _, rows in xlsx.sheets_of(io.BytesIO(content), ["staff"])
            for _ in rows
        )
        return row_count, tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_shared_strings_of_any_length_support_random_access():
    rng = random.Random(1)
    strings = [
        f"{index} я😀" * rng.choice([0, 1, 1, 3, 40, 3000]) for index in range(1500)
    ]
    shared_strings = xlsx.SharedStrings(strings)
    indices = rng.sample(range(len(strings)), len(strings))
    assert [shared_strings[index] for index in indices] == [
        strings[index] for index in indices
    ]


@pytest.mark.parametrize("number", [-1, 2])
def test_rejects_out_of_range_shared_string_index(number):
    with pytest.raises(IndexError, match="no shared text"):
        read_sheets(
            make_workbook({"staff": make_shared_string_rows([number])}, shared("ab")),
            ["staff"],
        )


@pytest.mark.parametrize("chunk_bytes", [1, 7, 100])
def test_parses_rows_across_chunk_boundaries(monkeypatch, chunk_bytes):
    monkeypatch.setattr(xlsx, "_CHUNK_BYTES", chunk_bytes)
    cells = [
        [f"ячейка {row}.{column}" for column in range(1 + row % 4)] for row in range(30)
    ]
    content = make_workbook(
        {"staff": make_sheet_xml(cells), "source": make_shared_string_rows([1, 0])},
        shared(["один", "two"]),
    )
    expected = {
        "staff": list(enumerate(cells, 1)),
        "source": [(1, ["two"]), (2, ["один"])],
    }
    assert read_sheets(content, ["staff", "source"]) == expected


def test_shared_strings_use_less_memory_than_uncompressed_size():
    content = make_workbook(
        {"staff": make_shared_string_rows([0, 59_999])},
        shared(f"note {i} " * 30 for i in range(60_000)),
    )
    row_count, peak_bytes = measure_rows_and_peak_bytes(content)
    assert row_count == 2 and peak_bytes < len(content) / 5


def test_non_row_elements_do_not_accumulate_in_memory():
    merge_cells_xml = '<mergeCell ref="A1:B1"/>' * 200_000
    content = make_workbook(
        {
            "staff": f"{make_sheet_xml([['a']])}<mergeCells>{merge_cells_xml}</mergeCells>"
        }
    )
    row_count, peak_bytes = measure_rows_and_peak_bytes(content)
    assert row_count == 1 and peak_bytes < len(content)


def test_rejects_shared_strings_over_compressed_size_limit():
    with pytest.raises(ValueError, match="even when packed"):
        xlsx.SharedStrings(map(str, range(100_000)), packed_bytes=10_000)


def test_oversized_cell_fails_only_its_own_file(spark, tmp_path):
    (tmp_path / "endless.xlsx").write_bytes(
        make_workbook(
            {"staff": make_sheet_xml([["a"], ["x" * 2 * xlsx.MAX_ELEMENT_BYTES]])}
        )
    )
    (tmp_path / "good.xlsx").write_bytes(
        make_workbook({"staff": make_shared_string_rows([0])}, shared(["kept"]))
    )
    rejected_row, valid_row = collect_sorted_rows(
        scan_workbooks(spark, str(tmp_path), ["staff"]),
        "file_path",
        "row_no",
        "problem",
    )
    assert rejected_row[2].startswith("unreadable_file: one element") and valid_row[
        1:
    ] == (1, None)


def test_oversized_zip_central_directory_is_not_read(spark, tmp_path):
    directory_size = 3 << 30
    with (tmp_path / "forged.xlsx").open("wb") as sparse_file:
        sparse_file.seek(directory_size)
        sparse_file.write(
            struct.pack("<4s4H2IH", b"PK\5\6", 0, 0, 1, 1, directory_size, 0, 0)
        )
    (tmp_path / "good.xlsx").write_bytes(
        make_workbook({"staff": make_sheet_xml([["kept"]])})
    )
    rejected_row, valid_row = collect_sorted_rows(
        scan_workbooks(spark, str(tmp_path), ["staff"]), "file_path", "cells", "problem"
    )
    assert rejected_row[2].startswith(
        "unreadable_file: the archive's directory"
    ) and valid_row[1:] == (["kept"], None)


@pytest.mark.parametrize("compression", [ZIP_BZIP2, ZIP_LZMA])
def test_rejects_parts_that_cannot_be_decompressed_in_chunks(compression):
    with pytest.raises(ValueError, match="neither stored nor deflated"):
        read_sheets(
            repack_workbook(
                make_workbook({"staff": make_sheet_xml([["a"]])}),
                compression=compression,
            ),
            ["staff"],
        )


def test_row_size_limit_counts_every_shared_string_reference():
    cell_xml = '<c t="s"><v>0</v></c>'
    shared_strings_xml = shared(["x" * (xlsx.MAX_ELEMENT_BYTES // 8)])
    assert (
        len(
            read_sheets(
                make_workbook(
                    {"staff": f"<row>{cell_xml * 2}</row>" * 5}, shared_strings_xml
                ),
                ["staff"],
            )["staff"]
        )
        == 5
    )
    with pytest.raises(ValueError, match="one row"):
        read_sheets(
            make_workbook({"staff": f"<row>{cell_xml * 10}</row>"}, shared_strings_xml),
            ["staff"],
        )


def test_accepts_max_columns_but_rejects_row_with_too_many_tags():
    [(_, cells)] = read_sheets(
        make_workbook({"staff": make_sheet_xml([["a"] * xlsx.MAX_COLUMNS])}), ["staff"]
    )["staff"]
    assert len(cells) == xlsx.MAX_COLUMNS
    with pytest.raises(ValueError, match="one element"):
        read_sheets(
            make_workbook({"staff": f"<row>{'<x/>' * 1_000_000}</row>"}), ["staff"]
        )


def test_rejects_deeply_nested_xml():
    with pytest.raises(ValueError, match="nested"):
        read_sheets(
            make_workbook({"staff": "<x><y/>" * 20_000 + "</x>" * 20_000}), ["staff"]
        )


@pytest.mark.parametrize("encoding", ["utf-8", "utf-16"])
def test_rejects_doctype_to_prevent_entity_expansion(encoding):
    def add_doctype(part, xml):
        return (
            f'<!DOCTYPE x [<!ENTITY long "{"x" * 90}">]>{xml}'.encode(encoding)
            if "&long;" in xml
            else xml
        )

    content = make_workbook(
        {"staff": f"<row><c><is><t>{'&long;' * 100}</t></is></c></row>"}
    )
    with pytest.raises(ValueError, match="document type"):
        read_sheets(repack_workbook(content, add_doctype), ["staff"])


def test_unrelated_relationships_do_not_accumulate_in_memory():
    relationships_xml = "".join(
        f'<Relationship Id="other{i}" Target="media/{i}.png"/>' for i in range(100_000)
    )
    content = make_workbook({"staff": make_sheet_xml([["a"]])})
    content = repack_workbook(
        content,
        lambda part, xml: xml.replace(
            "<Relationship ", f"{relationships_xml}<Relationship ", 1
        ),
    )
    row_count, peak_bytes = measure_rows_and_peak_bytes(content)
    assert row_count == 1 and peak_bytes < len(relationships_xml)
