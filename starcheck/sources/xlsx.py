"""Parse the first sheet of .xlsx files into string cell values, inside Spark tasks.

This module is pickled by value for the executors, so it must not import from the rest of the package.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa

ROWS_PER_PART = 2000

# Errors raised by zipfile and the XML parser for truncated, encrypted or non-XLSX files.
UNREADABLE_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def decode_sheets(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Decode each file into one or more parts, each with the header and a chunk of data rows."""
    for batch in batches:
        parts, buffered_rows = [], 0
        for file in batch.to_pylist():
            try:
                rows, error = read_first_sheet(file.pop("content")), None
            except UNREADABLE_FILE_ERRORS as exc:
                rows, error = {}, f"{type(exc).__name__}: {exc}"
            header = rows.pop(1, [])
            data_rows = [
                (row_no, cells[: len(header)]) for row_no, cells in rows.items()
            ]
            for part_no, start in enumerate(
                range(0, len(data_rows) or 1, ROWS_PER_PART)
            ):
                part = data_rows[start : start + ROWS_PER_PART]
                parts.append(
                    dict(file, error=error, header=header, part_no=part_no, rows=part)
                )
                buffered_rows += len(part) + 1
                if buffered_rows >= ROWS_PER_PART:
                    yield pa.RecordBatch.from_pylist(parts, schema)
                    parts, buffered_rows = [], 0
        if parts:
            yield pa.RecordBatch.from_pylist(parts, schema)


def read_first_sheet(content: bytes) -> dict[int, list[str | None]]:
    """Return the cells of the first sheet in tab order as strings, keyed by sheet row number."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_path = _related_parts(archive, "")["officeDocument"]
        rels = _related_parts(archive, workbook_path)
        sheet = ElementTree.fromstring(archive.read(workbook_path)).findall(
            "{*}sheets/{*}sheet"
        )[0]
        (sheet_rel_id,) = [
            value for name, value in sheet.items() if name.endswith("}id")
        ]

        shared = []
        if "sharedStrings" in rels:
            shared = [
                _join_text_runs(item)
                for item in _iter_elements(archive, rels["sharedStrings"], "si")
            ]
        rows, row_no = {}, 0
        for row in _iter_elements(archive, rels[sheet_rel_id], "row"):
            row_no = int(row.get("r", row_no + 1))
            if not 0 < row_no < 2**31:
                raise ValueError(f"impossible row number {row_no}")
            rows[row_no] = _row_texts(row, shared)
        return rows


def _related_parts(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the archive members that `part` references, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    rels = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, f"_rels/{name}.rels"))
    ):
        member = posixpath.normpath(
            posixpath.join("/", folder, rel.attrib["Target"])
        ).lstrip("/")
        rels[rel.attrib["Id"]] = rels[rel.attrib["Type"].rpartition("/")[2]] = member
    return rels


def _iter_elements(
    archive: zipfile.ZipFile, member: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(member) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _tag(element) == tag:
                yield element
                element.clear()


def _row_texts(row: ElementTree.Element, shared: list[str]) -> list[str | None]:
    values, column = {}, 0
    for cell in _children(row, "c"):
        letters = cell.get("r", "").rstrip("0123456789")
        if len(letters) > 3:
            raise ValueError(f"impossible column {letters}")
        position = sum(
            (int(c, 36) - 9) * 26**power for power, c in enumerate(reversed(letters))
        )
        column = position or column + 1
        values[column] = _cell_text(cell, shared)
    return [values.get(column) for column in range(1, max(values, default=0) + 1)]


def _cell_text(cell: ElementTree.Element, shared: list[str]) -> str | None:
    cell_type = cell.get("t")
    value_elements = _children(cell, "is" if cell_type == "inlineStr" else "v")
    if cell_type == "e" or not value_elements:
        return None
    raw_value = value_elements[0].text
    if cell_type == "inlineStr":
        return _join_text_runs(value_elements[0])
    if cell_type == "str":
        return raw_value or ""
    if cell_type == "s" and raw_value:
        return shared[int(raw_value)]
    if cell_type == "b" and raw_value:
        return str(raw_value in ("1", "true"))
    return raw_value


def _join_text_runs(item: ElementTree.Element) -> str:
    """Concatenate the text runs of a string item, excluding phonetic runs."""
    runs = [item, *_children(item, "r")]
    return "".join(
        element.text or "" for run in runs for element in _children(run, "t")
    )


def _children(element: ElementTree.Element, tag: str) -> list[ElementTree.Element]:
    return [child for child in element if _tag(child) == tag]


def _tag(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]
