"""Parse many workbooks into one DataFrame. Spark reads each file, and a task opens it once."""

import datetime as dt
import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediatally.batches import expand_rows
from mediatally.layouts import DIGITS, Sheet
from mediatally.schema import quote, quote_names
from mediatally.sources import xlsx
from mediatally.sources.xlsx_columns import (
    UnsupportedSheetError,
    RowBatch,
    iter_row_batches,
)

_ROWS_HELD, _RUNS_HELD = 20_000, 64
_SPARK_TYPES = {
    "string": "string",
    DIGITS: "string",
    "bigint": "bigint",
    "double": "double",
    "date": "date",
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
}


class _InvalidWorkbookError(Exception):
    """Raised when a readable workbook is missing a required sheet or header."""


def parse_workbooks(files: DataFrame, sheets: Sequence[Sheet]) -> DataFrame:
    """Parse the given sheets from each row's ``content`` (see ``Files.contents``), passing other columns through.

    Each workbook produces either all of its rows or a single error row with a ``reason``. Persist the result, then
    split it with ``get_sheet_rows`` and ``skipped_workbooks``.
    """
    sheet_fields = ", ".join(
        f"sheet_{sheet_index}: {_row_type(sheet)}"
        for sheet_index, sheet in enumerate(sheets)
    )
    schema = f"row_number int, cells struct<{sheet_fields}>, reason string"
    return expand_rows(
        files,
        files.drop("content").columns,
        ["content"],
        partial(_parse_workbook, sheets=sheets),
        schema,
    )


def get_sheet_rows(parsed_df: DataFrame, sheet_index: int = 0) -> DataFrame:
    """Return the rows of one sheet, with their original ``row_number``."""
    cells_col = f"cells.sheet_{sheet_index:d}"
    key_cols = parsed_df.drop("cells", "reason").columns
    return parsed_df.filter(f"{cells_col} IS NOT NULL").select(
        *quote_names(key_cols), f"{cells_col}.*"
    )


def get_sheet_cells(sheet_index: int) -> Column:
    """Return a parsed row's cells as a struct, or null if the row is not from the given sheet."""
    return F.col(f"cells.sheet_{sheet_index:d}")


def skipped_workbooks(parsed_df: DataFrame) -> DataFrame:
    """Return the files that failed to parse or validate, with the ``reason``."""
    return parsed_df.filter("reason IS NOT NULL").drop("row_number", "cells")


def _row_type(sheet: Sheet) -> str:
    if unsupported_types := [
        field.type for field in sheet.layout if field.type not in _SPARK_TYPES
    ]:
        raise ValueError(
            f"cells cannot be read as {unsupported_types}; choose from {list(_SPARK_TYPES)}"
        )
    return f"struct<{', '.join(f'{quote(field.name)}: {_SPARK_TYPES[field.type]}' for field in sheet.layout)}>"


def _parse_workbook(
    content: bytes | None, sheets: Sequence[Sheet]
) -> Iterator[tuple | pa.RecordBatch]:
    """Validate a workbook, then yield its selected rows. Large workbooks are read twice instead of buffered."""
    if content is None:
        yield None, None, "no readable content"
        return
    try:
        workbook = xlsx.Workbook(io.BytesIO(content))
        try:
            rows = _read_validated(
                partial(_iter_selected_batches, workbook, sheets), _RUNS_HELD
            )
        except xlsx.CORRUPT_WORKBOOK_ERRORS:
            rows = _read_validated(
                partial(_iter_selected_rows, workbook, sheets), _ROWS_HELD
            )
    except _InvalidWorkbookError as error:
        yield None, None, str(error)
    except xlsx.CORRUPT_WORKBOOK_ERRORS as error:
        yield None, None, f"not a workbook: {error}"
    else:
        yield from rows


def _read_validated(read: Callable[[], Iterator], max_buffered: int) -> Iterable:
    items = read()
    buffered = list(islice(items, max_buffered))
    remaining_count = sum(1 for _ in items)
    return read() if remaining_count else buffered


def _iter_selected_batches(
    workbook: xlsx.Workbook, sheets: Sequence[Sheet]
) -> Iterator[pa.RecordBatch]:
    """Vectorized ``_iter_selected_rows`` for workbooks whose sheets are in the export format and have all headers."""
    field_names = [f"sheet_{sheet_index}" for sheet_index in range(len(sheets))]
    struct_types = [
        pa.struct([(field.name, _arrow_type(field.type)) for field in sheet.layout])
        for sheet in sheets
    ]
    for sheet_index, sheet in enumerate(sheets):
        for start_row, batch, columns in _iter_selected_columns(workbook, sheet):
            cells = [pa.nulls(len(batch), struct_type) for struct_type in struct_types]
            cells[sheet_index] = pa.StructArray.from_arrays(
                columns, fields=list(struct_types[sheet_index])
            )
            arrays = {
                "row_number": np.arange(
                    start_row, start_row + len(batch), dtype=np.int32
                ),
                "cells": pa.StructArray.from_arrays(cells, field_names),
                "reason": pa.nulls(len(batch), pa.string()),
            }
            yield pa.record_batch(arrays).filter(batch.have_values)


def _iter_selected_columns(
    workbook: xlsx.Workbook, sheet: Sheet
) -> Iterator[tuple[int, RowBatch, list[pa.Array]]]:
    with workbook.open_sheet(_resolve_sheet_name(workbook, sheet)) as stream:
        batches, start_row = iter_row_batches(stream), 2
        header = next(batches)
        positions = {
            header.texts(position)[0].as_py(): position
            for position in range(header.width, 0, -1)
        }
        if not sheet.layout or any(
            field.header not in positions for field in sheet.layout
        ):
            raise UnsupportedSheetError
        for batch in batches:
            yield start_row, batch, [
                _values(batch, positions[field.header], field.type)
                for field in sheet.layout
            ]
            start_row += len(batch)


def _values(batch: RowBatch, position: int, data_type: str) -> pa.Array:
    """Cast a column to the given type, following the same rules as ``_value``."""
    if data_type == "string":
        return batch.texts(position)
    if data_type == "double":
        numbers = batch.numbers(position).cast(pa.float64())
        return pc.if_else(pc.is_finite(numbers), numbers, None)
    encoded = batch.numbers(position).dictionary_encode()
    distinct_values = [
        _value((xlsx.NUMBER, text), data_type)
        for text in encoded.dictionary.to_pylist()
    ]
    values = pa.array(distinct_values, _arrow_type(data_type)).take(encoded.indices)
    return pc.coalesce(values, batch.texts(position)) if data_type == DIGITS else values


def _arrow_type(data_type: str) -> pa.DataType:
    return _ARROW_TYPES[_SPARK_TYPES[data_type]]


def _resolve_sheet_name(workbook: xlsx.Workbook, sheet: Sheet) -> str | None:
    return next(iter(workbook.sheets), None) if sheet.name is None else sheet.name


def _iter_selected_rows(
    workbook: xlsx.Workbook, sheets: Sequence[Sheet]
) -> Iterator[tuple]:
    for sheet_index, sheet in enumerate(sheets):
        for row_number, values in _iter_selected_values(workbook, sheet):
            yield row_number, tuple(
                values if i == sheet_index else None for i in range(len(sheets))
            ), None


def _iter_selected_values(
    workbook: xlsx.Workbook, sheet: Sheet
) -> Iterator[tuple[int, tuple]]:
    sheet_name = _resolve_sheet_name(workbook, sheet)
    if sheet_name not in workbook.sheets:
        raise _InvalidWorkbookError(f"missing sheet: {sheet_name}")
    positions: dict[str, int] = {}
    for row_number, cells in workbook.rows(sheet_name):
        if row_number == 1:
            positions = {
                text: i
                for i, (kind, text) in sorted(cells.items(), reverse=True)
                if kind == xlsx.TEXT
            }
        else:
            yield row_number, tuple(
                _value(cells.get(positions.get(field.header)), field.type)
                for field in sheet.layout
            )
    missing_headers = [
        field.header for field in sheet.layout if field.header not in positions
    ]
    if missing_headers and sheet.headers_required:
        raise _InvalidWorkbookError(
            f"missing headers in {sheet_name}: {', '.join(missing_headers)}"
        )


def _value(
    cell: xlsx.Cell | None, data_type: str
) -> str | int | float | dt.date | None:
    """Cast a cell to the given type. Dates and integers are truncated; a type mismatch or overflow returns null."""
    kind, text = cell or (xlsx.OTHER, "")
    if kind != xlsx.NUMBER or data_type == "string":
        return text if kind == xlsx.TEXT and data_type in ("string", DIGITS) else None
    try:
        if data_type == "double":
            return float_value if math.isfinite(float_value := float(text)) else None
        int_value = int(text) if text.lstrip("-").isdigit() else int(float(text))
        if data_type == "date":
            return xlsx.EXCEL_EPOCH + dt.timedelta(int_value)
    except (ValueError, OverflowError):
        return None
    if data_type == DIGITS:
        return str(int_value)
    return int_value if int_value.bit_length() < 64 else None
