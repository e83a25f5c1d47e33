"""Read the cells of an ``.xlsx`` file as text. Runs on executors, since Spark has no reader for the format."""

import datetime as dt
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from functools import cached_property
from typing import BinaryIO
from xml.etree import ElementTree

TEXT, NUMBER, OTHER = "text", "number", "other"
# Date cells store the number of days since this epoch.
EXCEL_EPOCH = dt.date(1899, 12, 30)
# Characters that XML cannot represent are stored as escapes such as _x000D_. Surrogate halves are left escaped.
_ESCAPED_CHAR_PATTERN = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")

# Exceptions that a corrupt archive, or malformed XML inside it, can raise.
CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    RuntimeError,
)

Cell = tuple[str, str]
"""A cell's type and raw value."""


class Workbook:
    """Streaming reader for the rows of a workbook's sheets."""

    def __init__(self, stream: BinaryIO) -> None:
        self._archive = zipfile.ZipFile(stream)
        relationships = self._elements("_rels/workbook.xml.rels", "Relationship")
        self._links = {rel.attrib["Id"]: dict(rel.attrib) for rel in relationships}
        self.sheets = {
            sheet.attrib["name"]: {
                _local_name(key): value for key, value in sheet.items()
            }["id"]
            for sheet in self._elements("workbook.xml", "sheet")
        }
        """Maps each sheet name, in tab order, to the relationship ID of its part in the archive."""

    def rows(self, sheet_name: str) -> Iterator[tuple[int, dict[int, Cell]]]:
        """Yield the number of each non-empty row and its non-empty cells, keyed by column number."""
        row_number = 0
        for row in self._elements(
            self._links[self.sheets[sheet_name]]["Target"], "row"
        ):
            row_number = int(row.get("r", row_number + 1))
            cells, position = {}, 0
            for cell in row:
                position = (
                    _column_number(cell.attrib["r"])
                    if "r" in cell.attrib
                    else position + 1
                )
                if (content := self._content(cell))[1]:
                    cells[position] = content
            if cells:
                yield row_number, cells

    def open_sheet(self, sheet_name: str) -> BinaryIO:
        """Open a sheet's XML as a binary stream."""
        return self._open(self._links[self.sheets[sheet_name]]["Target"])

    def _open(self, part_path: str) -> BinaryIO:
        return self._archive.open(
            posixpath.normpath(posixpath.join("/xl", part_path))[1:]
        )

    def _content(self, cell: ElementTree.Element) -> Cell:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return TEXT, "".join(
                _extract_text(child) for child in cell if _local_name(child.tag) == "is"
            )
        value = (
            next((child.text for child in cell if _local_name(child.tag) == "v"), None)
            or ""
        )
        if cell_type == "s" and value:
            return TEXT, self._shared_strings[int(value)]
        return {"n": NUMBER, "str": TEXT}.get(cell_type, OTHER), value

    @cached_property
    def _shared_strings(self) -> list[str]:
        paths = [
            rel["Target"]
            for rel in self._links.values()
            if rel["Type"].endswith("/sharedStrings")
        ]
        return [
            _extract_text(item)
            for item in self._elements(paths[0] if paths else "sharedStrings.xml", "si")
        ]

    def _elements(self, part_path: str, tag: str) -> Iterator[ElementTree.Element]:
        with self._open(part_path) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag.endswith(tag) and _local_name(element.tag) == tag:
                    yield element
                    element.clear()


def without_codes(text: str) -> str:
    """Replace each ``_xHHHH_`` escape sequence with the character it encodes."""
    return (
        _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]


def _extract_text(element: ElementTree.Element) -> str:
    """Return the plain text or concatenated rich text runs, excluding phonetic guides."""
    nodes = (
        node
        for child in element
        for node in (child if _local_name(child.tag) == "r" else [child])
    )
    return without_codes(
        "".join(node.text or "" for node in nodes if _local_name(node.tag) == "t")
    )


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
