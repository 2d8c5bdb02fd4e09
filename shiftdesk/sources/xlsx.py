"""Streaming parser for the cell values of an XLSX file (a zip archive of XML parts). Ignores styles and formulas."""

from __future__ import annotations

import posixpath
import zlib
from bisect import bisect_right
from collections.abc import Collection, Iterable, Iterator
from functools import lru_cache
from typing import BinaryIO
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser
from zipfile import ZIP_DEFLATED, ZIP_STORED, ZipFile

NumberedRow = tuple[int, list[str | None]]

# Maximum worksheet dimensions, as defined by the XLSX format.
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384
# Limits on what must fit in memory: the zip central directory, one row's XML or cells, and the compressed shared
# strings. Files over a limit are rejected, since running out of memory would fail the task and all its other files.
MAX_DIRECTORY_BYTES = 16 << 20
MAX_ELEMENT_BYTES = 32 << 20
MAX_COMPRESSED_TEXT_BYTES = 512 << 20

# Valid XLSX parts nest only about a dozen levels deep.
_MAX_DEPTH = 256
# Estimated memory overhead per tag in a parsed tree, excluding its text.
_BYTES_PER_TAG = 64
_CHUNK_BYTES = 64 << 10
_BLOCK_CHARACTERS = 8 << 10
_MAX_CACHED_BLOCKS = 512


class SharedStrings:
    """A workbook's shared string table, stored in small compressed blocks with an LRU cache of decompressed ones."""

    def __init__(
        self, texts: Iterable[str] = (), packed_bytes: int = MAX_COMPRESSED_TEXT_BYTES
    ):
        self._blocks: list[bytes] = []
        self._starts = [0]
        # NUL is not allowed in XML, so it is a safe delimiter.
        self._unpack = lru_cache(_MAX_CACHED_BLOCKS)(
            lambda block: zlib.decompress(block).decode().split("\0")
        )
        self._oversized: set[int] = set()
        remaining_bytes = packed_bytes
        for block in _blocks(texts):
            joined = "\0".join(block)
            if len(joined) > _BLOCK_CHARACTERS:
                self._oversized.add(len(self._blocks))
            self._blocks.append(zlib.compress(joined.encode(), 1))
            self._starts.append(self._starts[-1] + len(block))
            if (remaining_bytes := remaining_bytes - len(self._blocks[-1])) < 0:
                raise ValueError(
                    f"the shared texts take over {packed_bytes} bytes even when packed"
                )

    def __getitem__(self, number: int) -> str:
        if not 0 <= number < self._starts[-1]:
            raise IndexError(f"there is no shared text {number}")
        block_index = bisect_right(self._starts, number) - 1
        if block_index in self._oversized:
            return zlib.decompress(self._blocks[block_index]).decode()
        return self._unpack(self._blocks[block_index])[
            number - self._starts[block_index]
        ]


def sheets_of(
    file: BinaryIO, names: Collection[str]
) -> Iterator[tuple[str, Iterator[NumberedRow]]]:
    """Yield the name and non-empty rows of each requested sheet that exists. Raises if the file is corrupt.

    Only the zip central directory and the parts these sheets need are read, and only the compressed shared strings
    stay in memory. Images and other sheets are skipped, so their size has no effect.
    """
    with ZipFile(_SizeLimitedReader(file)) as archive:
        rel_ids = {}
        for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet"):
            if sheet.get("name") in names:
                (rel_ids[sheet.get("name")],) = (
                    value for key, value in sheet.items() if key.endswith("}id")
                )
        sheet_parts, strings_part = {}, None
        for rel in _iter_elements(
            archive, "xl/_rels/workbook.xml.rels", "Relationship"
        ):
            part = posixpath.normpath(posixpath.join("/xl", rel.get("Target"))).lstrip(
                "/"
            )
            if rel.get("Id") in rel_ids.values():
                sheet_parts[rel.get("Id")] = part
            elif rel.get("Type", "").endswith("/sharedStrings"):
                strings_part = part
        string_items = (
            _iter_elements(archive, strings_part, "si")
            if strings_part in archive.namelist()
            else ()
        )
        shared = SharedStrings(map(_parse_rich_text, string_items))
        yield from [
            (name, _iter_rows(archive, sheet_parts[rel_id], shared))
            for name, rel_id in rel_ids.items()
        ]


class _SizeLimitedReader:
    """An archive's directory is fetched in one read, however large it claims to be. This file refuses such a read."""

    def __init__(self, file: BinaryIO):
        self._read = file.read
        self.seek = file.seek
        self.tell = file.tell
        self.seekable = file.seekable

    def read(self, size: int = -1) -> bytes:
        if size > MAX_DIRECTORY_BYTES:
            raise ValueError(
                f"the archive's directory takes over {MAX_DIRECTORY_BYTES} bytes"
            )
        return self._read(size)


class _NoDoctypeTreeBuilder(TreeBuilder):
    """The format forbids document types, whose entities would let a little XML stand for a lot of text."""

    def doctype(self, name: str, public_id: str | None, system_id: str | None) -> None:
        raise ValueError("a part declares a document type")


def _blocks(texts: Iterable[str]) -> Iterator[list[str]]:
    """Group consecutive strings into size-limited blocks. A string over the limit gets its own block."""
    block, size = [], 0
    for text in texts:
        if block and size + len(text) > _BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text) + 1
    if block:
        yield block


def _iter_elements(archive: ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Incrementally parse a part and yield the elements with the given tag, in any namespace.

    Only the last child at each depth can be incomplete, so all others are pruned from the tree after each chunk.
    This also frees non-matching elements, such as large numbers of hyperlinks or merged ranges.
    """
    # XLSX allows no other compression methods, and they could expand a few bytes to gigabytes in one step (zip bomb).
    if archive.getinfo(part).compress_type not in (ZIP_STORED, ZIP_DEFLATED):
        raise ValueError(f"{part} is neither stored nor deflated")
    builder = _NoDoctypeTreeBuilder()
    xpath = f".//{{*}}{tag}"
    root = builder.start("part", {})
    parser = XMLParser(target=builder)
    pending_bytes = 0
    with archive.open(part) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            finished, node, depth = Element("finished"), root, 0
            while len(node) and node.tag.rpartition("}")[2] != tag:
                finished.extend(node[:-1])
                del node[:-1]
                node, depth = node[0], depth + 1
            if depth > _MAX_DEPTH:
                raise ValueError(f"{part} is nested over {_MAX_DEPTH} deep")
            yield from finished.iterfind(xpath)
            pending_bytes = (
                0
                if len(finished)
                else pending_bytes + len(chunk) + _BYTES_PER_TAG * chunk.count(b"<")
            )
            if pending_bytes > MAX_ELEMENT_BYTES:
                raise ValueError(
                    f"one element of {part} takes over {MAX_ELEMENT_BYTES} bytes"
                )
    parser.close()
    yield from root.iterfind(xpath)


def _iter_rows(
    archive: ZipFile, part: str, shared: SharedStrings
) -> Iterator[NumberedRow]:
    """Yield a sheet's non-empty rows. A row or cell without an explicit reference follows the previous one."""
    row_no = 0
    for row in _iter_elements(archive, part, "row"):
        row_no = int(row.get("r", row_no + 1))
        values, column, remaining_chars = {}, 0, MAX_ELEMENT_BYTES
        for cell in row.iterfind("{*}c"):
            column = _parse_column_number(cell.get("r", "")) or column + 1
            if not (0 < row_no <= MAX_ROWS and column <= MAX_COLUMNS):
                raise ValueError(f"a cell of {part} lies outside the grid")
            if value := _parse_cell_value(cell, shared):
                values[column], remaining_chars = value, remaining_chars - len(value)
                if remaining_chars < 0:
                    raise ValueError(
                        f"one row of {part} holds over {MAX_ELEMENT_BYTES} characters"
                    )
        if values:
            yield row_no, [values.get(column) for column in range(1, max(values) + 1)]


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in filter(str.isalpha, cell_ref.upper()):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_cell_value(cell: Element, shared: SharedStrings) -> str | None:
    if (inline_string := cell.find("{*}is")) is not None:
        return _parse_rich_text(inline_string)
    raw_value = cell.findtext("{*}v")
    return shared[int(raw_value)] if raw_value and cell.get("t") == "s" else raw_value


def _parse_rich_text(item: Element) -> str:
    """Return the plain text or the concatenated rich text runs, excluding phonetic hints."""
    return "".join(
        node.text or ""
        for path in ("{*}t", "{*}r/{*}t")
        for node in item.iterfind(path)
    )
