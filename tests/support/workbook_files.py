"""Helpers for writing .xlsx files, and simple, unoptimized reference readers for uploads."""

import io
import os
import re
import zipfile
from datetime import UTC
from pathlib import Path
from typing import NamedTuple
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from xml.sax.saxutils import escape

# Office Open XML namespaces.
SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

PRODUCT_HEADERS = ["Ingredient", "Product", "Brand", "Manufacturer", "ATC"]


class RawCell(NamedTuple):
    """A cell defined by its `t` (type) attribute and inner XML."""

    kind: str
    xml: str


def build_workbook(*rows, inline=False, sheet_xml=None):
    """Return .xlsx bytes with `rows` in the first sheet (sheet2.xml). None skips a row or cell."""
    shared_strings = []

    def render_cell(cell_ref, value):
        if isinstance(value, RawCell):
            cell_type, inner_xml = value
        elif isinstance(value, bool):
            cell_type, inner_xml = "b", f"<v>{int(value)}</v>"
        elif not isinstance(value, str):
            cell_type, inner_xml = "n", f"<v>{value}</v>"
        elif inline:
            cell_type = "inlineStr"
            inner_xml = f"<is><t>{escape(value)}</t></is>"
        else:
            shared_strings.append(f"<si><t>{escape(value)}</t></si>")
            cell_type = "s"
            inner_xml = f"<v>{len(shared_strings) - 1}</v>"
        return f'<c r="{cell_ref}" t="{cell_type}">{inner_xml}</c>'

    def render_row(row_no, row):
        non_null = [
            (column, value) for column, value in enumerate(row) if value is not None
        ]
        cells = "".join(
            render_cell(f"{to_column_letters(column)}{row_no}", value)
            for column, value in non_null
        )
        return f'<row r="{row_no}">{cells}</row>'

    def render_relationships(*targets):
        items = "".join(
            f'<Relationship Id="r{index}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{items}</Relationships>'

    def render_sheet(body):
        return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'

    body = "".join(
        render_row(row_no, row)
        for row_no, row in enumerate(rows, start=1)
        if row is not None
    )
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets>'
            '<sheet name="List" r:id="r1"/><sheet name="Draft" r:id="r0"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": render_sheet(render_row(1, ["second tab"])),
        "xl/worksheets/sheet2.xml": render_sheet(sheet_xml or body),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def to_column_letters(index):
    return (to_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def read_sheet_cells(content):
    """Return {row number: {column letters: text}} for the first sheet, or None if unreadable."""

    def get_text(node, tag):
        elements = node.getElementsByTagName(tag)
        return "".join(text.data for element in elements for text in element.childNodes)

    try:
        archive = zipfile.ZipFile(io.BytesIO(content))

        def read_elements(member, tag):
            return minidom.parseString(archive.read(member)).getElementsByTagName(tag)

        sheet_rel_id = read_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
        rels = read_elements("xl/_rels/workbook.xml.rels", "Relationship")
        target = {rel.getAttribute("Id"): rel.getAttribute("Target") for rel in rels}[
            sheet_rel_id
        ]
        cells = read_elements(f"xl/{target.removeprefix('/xl/')}", "c")
        has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
        shared_strings = (
            read_elements("xl/sharedStrings.xml", "si") if has_shared_strings else []
        )
    except (zipfile.BadZipFile, ExpatError):
        return None

    rows = {}
    for cell in cells:
        column, row_no = re.fullmatch(r"([A-Z]+)(\d+)", cell.getAttribute("r")).groups()
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type == "inlineStr":
            text = get_text(cell, "t")
        elif cell_type == "e" or not cell.getElementsByTagName("v"):
            continue
        elif cell_type == "s":
            text = get_text(shared_strings[int(raw_value)], "t")
        else:
            text = str(raw_value == "1") if cell_type == "b" else raw_value
        rows.setdefault(int(row_no), {})[column] = text
    return rows


def read_sheet_rows(content, required, optional=()):
    """Return [(row number, *cells)] for the given headers, or None if the workbook is invalid."""
    cells = read_sheet_cells(content) or {}
    columns_by_header = {
        text: column for column, text in reversed(cells.pop(1, {}).items())
    }
    if not set(required) <= set(columns_by_header):
        return None
    rows = [
        (
            row_no,
            *[
                row.get(columns_by_header.get(header))
                for header in [*required, *optional]
            ],
        )
        for row_no, row in cells.items()
    ]
    return [row for row in rows if set(row[1 : 1 + len(required)]) != {None}]


def list_workbooks(files, folder):
    """Return the .xlsx files under `folder`, sorted by path and excluding Excel lock files."""
    pattern = re.escape(folder) + r"/(.*/)?(?!~\$)[^/]*\.xlsx"
    workbooks = [file for file in files if re.fullmatch(pattern, file["file_path"])]
    return sorted(workbooks, key=lambda file: file["file_path"])


def get_first_file_per_folder(files):
    return list(
        {os.path.dirname(file["file_path"]): file for file in reversed(files)}.values()
    )


def read_first_workbook_rows(files, folder, headers):
    """Return (*cells, path) for each row of the first workbook in each folder."""
    return [
        (*row[1:], file["file_path"])
        for file in get_first_file_per_folder(list_workbooks(files, folder))
        for row in read_sheet_rows(file["content"], headers) or []
    ]


def unpack_uploads(files, folder):
    """Write each `upload_files` row as a file under `folder`, preserving its modification time."""
    for file in files:
        path = Path(folder, file["file_path"])
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"])
        mtime = file["modified_at"].replace(tzinfo=UTC).timestamp()
        os.utime(path, (mtime, mtime))
    return str(folder)
