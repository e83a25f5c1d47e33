"""Export reconciliation: compute per-column control totals from a report's exported workbooks and CSV files."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from mediatally.layouts import Field, Sheet
from mediatally.operators.rows import stack
from mediatally.schema import column, quote
from mediatally.session import materialize_with_sum
from mediatally.sources.delimited import read_delimited
from mediatally.sources.folders import list_files
from mediatally.sources.reports import Report
from mediatally.sources.spreadsheets import (
    FORMATS,
    require_formats,
    sanitize_sheet_names,
)
from mediatally.sources.workbooks import (
    get_sheet_cells,
    skipped_workbooks,
    parse_workbooks,
)

# Maps each supported column type to its slot, which names the array that its values are packed into.
_SLOT_BY_TYPE = {"string": "text", "double": "number", "date": "day"}
_COLUMN_METADATA_SCHEMA = "sheet int, lane int, slot string, sheet_name string, column_name string, column_position int"


def compute_export_totals(
    report: Report, formats: Sequence[str] = FORMATS
) -> DataFrame:
    """Return control totals per ``file_format``, sheet and string, numeric or date column, including empty sheets.

    ``row_count`` counts data rows and ``filled_count`` counts non-empty cells. Non-empty cells are summarized as
    ``distinct_texts`` and ``text_bytes`` for strings, ``number_total`` for numbers, and ``min_date`` and ``max_date``
    for dates. Totals match across formats for a valid export. Raises ``ValueError`` if a workbook cannot be read.
    """
    require_formats(formats)
    layouts = {name: _infer_layout(report.read(name)) for name in report.origins}
    readers = {"xlsx": _read_workbook_totals, "csv": _read_csv_totals}
    totals_df = stack(
        readers[fmt](report, layouts).withColumn("file_format", F.lit(fmt))
        for fmt in formats
    )
    metadata_rows = [
        (sheet_index, array_index, slot, name, field.name, position)
        for sheet_index, (name, layout) in enumerate(layouts.items())
        for dtype, slot in _SLOT_BY_TYPE.items()
        for array_index, (position, field) in enumerate(
            entry for entry in enumerate(layout, 1) if entry[1].type == dtype
        )
    ]
    metadata_df = report.spark.createDataFrame(metadata_rows, _COLUMN_METADATA_SCHEMA)
    metadata_df = metadata_df.withColumn("file_format", F.explode(F.lit(list(formats))))
    return metadata_df.join(
        totals_df, ["file_format", "sheet", "lane"], "left"
    ).selectExpr(
        "file_format",
        "sheet_name",
        "column_name",
        "column_position",
        "zeroifnull(cells) AS row_count",
        "zeroifnull(CASE slot WHEN 'text' THEN texts WHEN 'number' THEN numbers ELSE days END) AS filled_count",
        "IF(slot = 'text', distinct_texts, NULL) AS distinct_texts",
        "IF(slot = 'text', text_bytes, NULL) AS text_bytes",
        "IF(slot = 'number', total, NULL) AS number_total",
        "IF(slot = 'day', earliest, NULL) AS min_date",
        "IF(slot = 'day', latest, NULL) AS max_date",
    )


def _infer_layout(df: DataFrame) -> list[Field]:
    numeric_columns = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    return [
        Field(name, name, "double" if name in numeric_columns else dtype)
        for name, dtype in df.dtypes
    ]


def _read_workbook_totals(report: Report, layouts: dict[str, list[Field]]) -> DataFrame:
    supported_fields = (
        [field for field in layout if field.type in _SLOT_BY_TYPE]
        for layout in layouts.values()
    )
    sheets = list(map(Sheet, supported_fields, sanitize_sheet_names(layouts)))
    parsed_df = parse_workbooks(
        list_files(report.spark, f"{report.path}/xlsx").contents(), sheets
    )
    sheet_structs = (
        F.when(
            get_sheet_cells(index).isNotNull(),
            _pack_columns(index, layout, get_sheet_cells(index).getField),
        )
        for index, layout in enumerate(layouts.values())
    )
    # Each corrupt workbook is counted as one row with the sentinel sheet index -1.
    packed_df = parsed_df.select(
        F.coalesce(*sheet_structs, _pack_columns(-1, [], column)).alias("row")
    )
    totals_df, corrupt_count = materialize_with_sum(
        _aggregate_packed_columns(packed_df), F.expr("IF(sheet = -1, cells, 0)")
    )
    if corrupt_count:
        raise ValueError(
            f"{corrupt_count} workbooks cannot be read back, such as {skipped_workbooks(parsed_df).first()}"
        )
    return totals_df


def _read_csv_totals(report: Report, layouts: dict[str, list[Field]]) -> DataFrame:
    def read_csv(name: str, layout: list[Field]) -> DataFrame:
        schema = ", ".join(
            f"{quote(header)} {dtype if dtype in _SLOT_BY_TYPE else 'string'}"
            for header, _, dtype in layout
        )
        return read_delimited(report.spark, f"{report.path}/csv/{name}", schema)

    packed_dfs = (
        read_csv(name, layout).select(_pack_columns(index, layout, column).alias("row"))
        for index, (name, layout) in enumerate(layouts.items())
    )
    return _aggregate_packed_columns(stack(packed_dfs))


def _pack_columns(
    sheet_index: int, layout: list[Field], get_column: Callable[[str], Column]
) -> Column:
    """Pack a row into a struct common to all sheets: one array per type, null-padded to equal length."""
    columns_by_type = {
        dtype: [get_column(field.name) for field in layout if field.type == dtype]
        for dtype in _SLOT_BY_TYPE
    }
    array_length = max(1, *map(len, columns_by_type.values()))
    arrays = (
        F.array(
            *columns_by_type[dtype],
            *[F.lit(None).cast(dtype)] * (array_length - len(columns_by_type[dtype])),
        ).alias(f"{slot}s")
        for dtype, slot in _SLOT_BY_TYPE.items()
    )
    return F.struct(F.lit(sheet_index).alias("sheet"), *arrays)


def _aggregate_packed_columns(packed_df: DataFrame) -> DataFrame:
    """Aggregate by sheet and array index (``lane``) in one pass, grouping by text first to shuffle only distinct values."""
    exploded_df = packed_df.select("row.*").selectExpr(
        "sheet", "posexplode_outer(texts) AS (lane, text)", "numbers", "days"
    )
    totals_by_text = exploded_df.groupBy(
        "sheet", "lane", F.expr("nullif(text, '') AS text")
    ).agg(
        F.expr("count(*) AS cells"),
        F.expr("count(numbers[lane]) AS numbers"),
        F.expr("count(days[lane]) AS days"),
        F.expr("sum(numbers[lane]) AS total"),
        F.expr("min(days[lane]) AS earliest"),
        F.expr("max(days[lane]) AS latest"),
    )
    return totals_by_text.groupBy("sheet", "lane").agg(
        *(F.sum(name).alias(name) for name in ("cells", "numbers", "days", "total")),
        F.expr("min(earliest) AS earliest"),
        F.expr("max(latest) AS latest"),
        F.expr("sum(cells) FILTER (WHERE text IS NOT NULL) AS texts"),
        F.expr("nullifzero(count(text)) AS distinct_texts"),
        F.expr("sum(cells * octet_length(text)) AS text_bytes"),
    )
