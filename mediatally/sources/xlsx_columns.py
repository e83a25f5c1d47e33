"""Vectorized Arrow reader for exported sheets. Runs on executors.

In the export format, every row contains all of its cells, each in one of a few fixed XML forms. Every byte is
validated against that format, so no XML parser or per-cell Python object is needed. Other sheets fall back to
``xlsx.Workbook.rows``.
"""

from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc

from mediatally.sources.xlsx import without_codes
from mediatally.sources.xlsx_writer import SHEET_END, SHEET_START, TEXT_END, TEXT_START

_READ_BYTES = 4 << 20
_ROW_END, _CELL_START = b"</row>", "<c"
_TEXT_PATTERN = r"(?:[^<>&\x00-\x08\x0B-\x1F\x{FFFE}\x{FFFF}]|&(?:amp|lt|gt);)+"
_NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?(?:E[-+]?[0-9]{1,3})?"
_ROW_PATTERN = rf'^<row>(?:<c/>|{TEXT_START}{_TEXT_PATTERN}{TEXT_END}|<c(?: s="[0-9]"| t="b")?><v>{_NUMBER_PATTERN}</v></c>)*$'


class UnsupportedSheetError(ValueError):
    """Raised when a sheet is corrupt or not in the export format."""


class RowBatch:
    """Consecutive rows of an exported sheet. Columns are 1-indexed; cells not of the requested type are null."""

    def __init__(self, xml: bytes) -> None:
        rows = pa.array(xml.split(_ROW_END), pa.binary()).cast(pa.string())
        self._cells = pc.split_pattern(rows.cast(pa.binary()), _CELL_START)
        widths = pc.unique(pc.list_value_length(self._cells))
        if len(widths) > 1 or pc.match_substring_regex(rows, _ROW_PATTERN).false_count:
            raise UnsupportedSheetError
        self._has_escapes = b"&" in xml or b"_x" in xml
        self.width = widths[0].as_py() - 1
        self.have_values = pc.not_equal(rows, "<row>" + "<c/>" * self.width)

    def __len__(self) -> int:
        return len(self._cells)

    def texts(self, position: int) -> pa.Array:
        """Return the unescaped text cells of a column."""
        prefix = TEXT_START.removeprefix(_CELL_START)
        cells = self._column(position)
        texts = _extract_cell_content(cells, prefix, len(prefix), TEXT_END)
        if (
            not self._has_escapes
            or not pc.match_substring_regex(texts, "&|_x[0-9A-Fa-f]{4}_").true_count
        ):
            return texts
        for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&")):
            texts = pc.replace_substring(texts, entity, char)
        escaped_mask = pc.match_substring(texts, "_x").fill_null(False)
        unescaped = pa.array(
            map(without_codes, texts.filter(escaped_mask).to_pylist()), pa.string()
        )
        return pc.replace_with_mask(texts, escaped_mask, unescaped)

    def numbers(self, position: int) -> pa.Array:
        """Return the numeric cells of a column as raw strings."""
        cells, suffix = self._column(position), "</v></c>"
        unstyled = _extract_cell_content(cells, "><v>", len("><v>"), suffix)
        if not pc.starts_with(cells, " s=").true_count:
            return unstyled
        return pc.coalesce(
            unstyled, _extract_cell_content(cells, " s=", len(' s="1"><v>'), suffix)
        )

    def _column(self, position: int) -> pa.Array:
        if position > self.width:
            return pa.nulls(len(self), pa.binary())
        return pc.list_element(self._cells, position)


def iter_row_batches(sheet: BinaryIO) -> Iterator[RowBatch]:
    """Yield the header row of a sheet's XML as its own batch, then the other rows in batches of a few megabytes."""
    if sheet.read(len(SHEET_START)) != SHEET_START.encode():
        raise UnsupportedSheetError
    header, _, buffer = sheet.read(_READ_BYTES).partition(_ROW_END)
    yield RowBatch(header)
    while _ROW_END in buffer:
        chunk, _, buffer = buffer.rpartition(_ROW_END)
        yield RowBatch(chunk)
        buffer += sheet.read(_READ_BYTES)
    if buffer != SHEET_END.encode() or sheet.read(1):
        raise UnsupportedSheetError


def _extract_cell_content(cells: pa.Array, mark: str, start: int, end: str) -> pa.Array:
    return pc.if_else(
        pc.starts_with(cells, mark), pc.binary_slice(cells, start, -len(end)), None
    ).view(pa.string())
