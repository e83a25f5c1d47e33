"""Export named tables as ``.xlsx`` workbooks and CSV files.

Rows are serialized to XML with Spark expressions, so tasks only have to stream them into the workbook archives.
Workbook ``n`` holds the ``n``-th chunk of rows from every table, so a small report fits in a single file and a large
table is written in parallel.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from mediatally.functions.numbers import finite_or_null
from mediatally.operators.ranking import (
    Order,
    number_rows,
    add_file_row_numbers,
    count_rows_per_file,
)
from mediatally.operators.rows import stack
from mediatally.schema import column
from mediatally.session import (
    as_parquet_scan,
    materialize,
    run_concurrently,
    num_tasks_for_rows,
)
from mediatally.sources import xlsx
from mediatally.sources.delimited import write_delimited
from mediatally.sources.file_store import FileStore
from mediatally.sources.xlsx_writer import (
    DATE_STYLE,
    TEXT_END,
    TEXT_START,
    TIME_STYLE,
    write_workbook,
)

FORMATS = ("xlsx", "csv")
ROWS_PER_WORKBOOK = 100_000

# XLSX format limits. One row per sheet is reserved for the header.
_MAX_ROWS = 1_048_575
_MAX_NAME_LENGTH = 31
_INVALID_SHEET_NAME_PATTERN = r"[\[\]:*?/\\\x00-\x1f]|^'|'$"
# Characters that XML forbids or normalizes, and underscores that would be parsed as the start of an escape sequence.
_NEEDS_ESCAPE_PATTERN = r"[\x00-\x08\x0B-\x1F\x{FFFE}\x{FFFF}]|_(?=x[0-9A-Fa-f]{4})"


def require_formats(formats: Iterable[str]) -> None:
    """Raise ``ValueError`` if any format is unsupported."""
    if unsupported := [name for name in formats if name not in FORMATS]:
        raise ValueError(
            f"spreadsheets can be written as {FORMATS}, not as {unsupported}"
        )


def write_spreadsheets(
    tables: Mapping[str, DataFrame],
    folder: str,
    formats: Sequence[str] = FORMATS,
    order: Mapping[str, Order] | None = None,
    rows_per_workbook: int = ROWS_PER_WORKBOOK,
) -> None:
    """Write the tables as sheets in ``xlsx/workbook-<n>.xlsx`` and as CSV files with a header under ``csv/<name>``.

    ``order`` optionally sets a sort order per table. Nulls and empty strings become empty cells, and nested values are
    serialized as JSON. In workbooks, numbers stay numeric, dates are formatted as dd/mm/yy, and strings are never
    interpreted as formulas. The tables are read several times, so materialize them first.
    """
    require_formats(formats)
    if not 1 <= rows_per_workbook <= _MAX_ROWS:
        raise ValueError(f"a sheet holds from 1 to {_MAX_ROWS} rows")
    if not tables or not formats:
        return
    order, write_jobs = order or {}, []
    tables = {name: _nested_columns_to_json(df) for name, df in tables.items()}
    if "xlsx" in formats:
        write_jobs.append(
            partial(
                _write_workbooks, tables, f"{folder}/xlsx", order, rows_per_workbook
            )
        )
    if "csv" in formats:
        for name, df in tables.items():
            sorted_df = df.orderBy(*map(column, order[name])) if order.get(name) else df
            write_jobs.append(
                partial(write_delimited, sorted_df, f"{folder}/csv/{name}")
            )
    run_concurrently(next(iter(tables.values())).sparkSession, write_jobs)


def sanitize_sheet_names(names: Iterable[str]) -> list[str]:
    """Return valid sheet names: truncated, free of reserved characters, and case-insensitively unique."""
    sanitized: dict[str, str] = {}
    for name in names:
        sheet_name = re.sub(_INVALID_SHEET_NAME_PATTERN, "_", name[:_MAX_NAME_LENGTH])
        suffix = 1
        stem = sheet_name
        while sheet_name.lower() in sanitized:
            suffix += 1
            sheet_name = f"{stem[: _MAX_NAME_LENGTH - 1 - len(str(suffix))]}~{suffix}"
        sanitized[sheet_name.lower()] = sheet_name
    return list(sanitized.values())


def _nested_columns_to_json(df: DataFrame) -> DataFrame:
    nested_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    ]
    # Return flat tables unchanged, so that a plain file scan can be row-numbered without materializing a copy.
    return (
        df.withColumns({name: F.to_json(column(name)) for name in nested_cols})
        if nested_cols
        else df
    )


def _write_workbooks(
    tables: Mapping[str, DataFrame], folder: str, order: Mapping[str, Order], size: int
) -> None:
    spark = next(iter(tables.values())).sparkSession
    store = FileStore.at(spark, folder)
    headers = dict(
        zip(sanitize_sheet_names(tables), (df.columns for df in tables.values()))
    )

    def prepare_sheet(sheet_index: int, name: str) -> tuple[DataFrame, int]:
        df = tables[name]
        if order.get(name):
            # Break ties by storage order, so that even duplicate rows can be numbered in parallel.
            source_df = df.withColumn("_stored_at", F.monotonically_increasing_id())
            numbered_df = number_rows(
                source_df, [], [*order[name], "_stored_at"], "_position"
            )
            row_count = df.count()
        else:
            source_df = as_parquet_scan(df)
            rows_per_file = count_rows_per_file(source_df)
            numbered_df = add_file_row_numbers(source_df, "_position", rows_per_file)
            row_count = sum(rows_per_file.values())
        sheet_df = numbered_df.select(
            F.lit(sheet_index).alias("sheet"),
            F.col("_position").alias("position"),
            _may_need_escaping(df.schema).alias("may_need_codes"),
            F.struct(
                *(column(c).alias(f"c{i}") for i, c in enumerate(df.columns))
            ).alias(f"row_{sheet_index}"),
        )
        return sheet_df, row_count

    def build_row_xml(sheet_index: int, df: DataFrame) -> Column:
        values = (
            (F.col(f"row_{sheet_index}.c{i}"), field.dataType)
            for i, field in enumerate(df.schema)
        )
        cells = (
            _cell(value, data_type, F.col("may_need_codes"))
            for value, data_type in values
        )
        return F.when(
            F.col(f"row_{sheet_index}").isNotNull(),
            F.concat(F.lit("<row>"), *cells, F.lit("</row>")),
        )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in _concat_rows_by_sheet(batch))
        for workbook_index, workbook_chunks in groupby(chunks, itemgetter(0)):
            with store.create(
                path := f"workbook-{workbook_index + 1:06d}.xlsx"
            ) as stream:
                write_workbook(
                    stream, headers, (chunk[1:] for chunk in workbook_chunks)
                )
            yield pa.record_batch({"path": [path]})

    # A placeholder row ensures that a workbook is written even if all tables are empty.
    placeholder_df = spark.range(1, numPartitions=1).selectExpr(
        "0 AS sheet", "1L AS position"
    )
    sheet_dfs, row_counts = zip(
        *run_concurrently(
            spark, [partial(prepare_sheet, *args) for args in enumerate(tables)]
        )
    )
    union_df = stack([placeholder_df, *sheet_dfs]).withColumn(
        "workbook", F.expr(f"int((position - 1) DIV {size:d})")
    )
    num_partitions = min(
        max(row_counts) // size + 1, num_tasks_for_rows(spark, sum(row_counts))
    )
    sorted_df = union_df.repartitionById(
        num_partitions, "workbook"
    ).sortWithinPartitions("workbook", "sheet", "position")
    # The XML is several times larger than the raw values, so build it after the shuffle.
    xml = F.coalesce(
        *(build_row_xml(*args) for args in enumerate(tables.values())), F.lit("")
    )
    materialize(
        sorted_df.select("workbook", "sheet", xml.alias("xml")).mapInArrow(
            write_partition, "path string"
        )
    )


def _concat_rows_by_sheet(batch: pa.RecordBatch) -> Iterator[tuple[int, int, str]]:
    """Return the workbook index, sheet index and concatenated XML for each group of consecutive rows in one sheet."""
    workbooks = batch["workbook"].to_numpy()
    sheets = batch["sheet"].to_numpy()
    offsets = np.flatnonzero(
        np.diff(workbooks, prepend=-1) | np.diff(sheets, prepend=-1)
    )
    row_groups = pa.ListArray.from_arrays(
        pa.array([*offsets, len(batch)], pa.int32()), batch["xml"]
    )
    xml_chunks = pc.binary_join(row_groups, pa.scalar("", batch["xml"].type))
    return zip(
        workbooks[offsets].tolist(), sheets[offsets].tolist(), xml_chunks.to_pylist()
    )


def _may_need_escaping(schema: StructType) -> Column:
    """Build a cheap row-level check that lets most rows skip matching ``_NEEDS_ESCAPE_PATTERN`` on every cell."""
    text_cols = (
        field.name
        for field in schema
        if not isinstance(field.dataType, NumericType | DateType)
    )
    row_text = F.concat_ws(" ", *(column(name).cast("string") for name in text_cols))
    return row_text.contains("_x") | ~row_text.rlike(r"\A[\x20-\x{D7FF}]*+\z")


def _cell(value: Column, kind: DataType, may_need_escaping: Column) -> Column:
    def build_numeric_cell(number: Column, attributes: str = "") -> Column:
        return F.concat(
            F.lit(f"<c{attributes}><v>"), number.cast("string"), F.lit("</v></c>")
        )

    if isinstance(kind, FloatType | DoubleType):
        cell = F.coalesce(
            build_numeric_cell(finite_or_null(value)), _text_cell(value.cast("string"))
        )
    elif isinstance(kind, NumericType):
        cell = build_numeric_cell(value)
    elif isinstance(kind, BooleanType):
        cell = build_numeric_cell(value.cast("int"), ' t="b"')
    elif isinstance(kind, DateType):
        cell = build_numeric_cell(
            F.datediff(value, F.lit(xlsx.EXCEL_EPOCH)), f' s="{DATE_STYLE}"'
        )
    elif isinstance(kind, TimestampType | TimestampNTZType):
        days = (
            F.timestamp_diff("millisecond", F.lit(xlsx.EXCEL_EPOCH).cast(kind), value)
            / 86_400_000
        )
        cell = build_numeric_cell(days, f' s="{TIME_STYLE}"')
    else:
        cell = _text_cell(
            _escape_xml(F.nullif(value.cast("string"), F.lit("")), may_need_escaping)
        )
    return F.coalesce(cell, F.lit("<c/>"))


def _text_cell(escaped_text: Column) -> Column:
    return F.concat(F.lit(TEXT_START), escaped_text, F.lit(TEXT_END))


def _escape_xml(text: Column, may_need_escaping: Column) -> Column:
    """Escape text for use as XML content. Unsupported characters become escape sequences such as ``_x000D_``."""

    def append_escape(segment: Column, char: Column) -> Column:
        return F.concat_ws(
            "",
            segment,
            F.concat(F.lit("_x"), F.lpad(F.hex(F.ascii(char)), 4, "0"), F.lit("_")),
        )

    segments = F.zip_with(
        F.split(text, _NEEDS_ESCAPE_PATTERN),
        F.regexp_extract_all(text, F.lit(_NEEDS_ESCAPE_PATTERN), 0),
        append_escape,
    )
    text = F.when(
        may_need_escaping & text.rlike(_NEEDS_ESCAPE_PATTERN), F.concat_ws("", segments)
    ).otherwise(text)
    for char, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(char), F.lit(entity))
    return text
