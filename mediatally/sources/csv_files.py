"""Read CSV exports from many providers, with columns in any order, using Spark's native CSV parser.

That parser maps fields by position, the same way for every file, so reading takes two scans. The first inspects each
file: its header, whether it is valid UTF-8, and whether a quoted field spans lines. The second parses fields by
position, flags wrong field counts in a corrupt-record column, and selects the required fields by each file's header.

Both scans split large files across tasks, however many distinct headers there are. Only a multiline file (one with
line breaks inside fields) is parsed by a single task, which streams it. No parsing runs in Python.
"""

import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediatally.functions.dates import parse_date
from mediatally.functions.numbers import parse_number
from mediatally.functions.text import case_when
from mediatally.layouts import Field, Layout
from mediatally.operators.rows import stack
from mediatally.schema import quote_names
from mediatally.session import lookup_side, materialize, materialize_counting, spread
from mediatally.sources.folders import Files
from mediatally.sources.storage import escape_glob

_CORRUPT_RECORD_COLUMN = "corrupt"
_NOT_UTF8 = "not UTF-8"
_OPEN_QUOTE = "open quote"
_BLANK = "blank line"
_HEADER_ROW = "repeated header"
# Spark would decompress files with these extensions and fail the whole job on one that is not actually compressed.
_COMPRESSED_FILE_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"


def read_csv_files(
    files: Files, layout: Layout, date_pattern: str, separator: str = ","
) -> tuple[DataFrame, DataFrame]:
    """Read UTF-8 CSV files and return typed rows, and rejected input with a ``reason`` and the ``record`` text.

    Both DataFrames start with ``path`` and ``row_number``. Only empty fields are null and nothing is trimmed. Files
    that are unreadable or missing a header are rejected whole, with a null row number; rows with a wrong field count
    or an invalid date or number are rejected individually. The header is row 1. Blank lines are skipped but count
    toward row numbers, though not always in multiline files.
    """
    headers = [field.header for field in layout]
    output_cols = quote_names(field.name for field in layout)
    # The first line of an unrelated file may have any number of fields and must not widen the schema.
    contains_all_headers = F.forall(F.lit(headers), _contains_header)
    header_stats = {
        "width": _count_fields(F.col("head"), separator),
        "could_fit": contains_all_headers,
    }
    uncompressed_files = files.named(lambda name: ~name.rlike(_COMPRESSED_FILE_PATTERN))
    lines_df = uncompressed_files.lines()
    file_info_df = _inspect_files(files, lines_df, separator).withColumns(header_stats)
    packed_by_width, remaining_df = _parse_packed_files(
        uncompressed_files, file_info_df.filter("could_fit"), separator
    )
    paths_by_width = _group_multiline_files(remaining_df)
    max_width = max([1, *paths_by_width, *packed_by_width])

    validated_df = _validate_headers(file_info_df, headers, max_width, separator)
    valid_files_df = lookup_side(
        validated_df.filter("reason IS NULL").drop("head", "reason", "could_fit")
    )
    single_line_df = _parse_lines(
        lines_df.join(valid_files_df, "address").filter("NOT multi_line"),
        max_width,
        separator,
    )
    multiline_dfs = (
        _parse_files(files, paths, width, separator)
        for width, paths in paths_by_width.items()
        if paths
    )
    records_df = stack(
        [
            single_line_df,
            *(
                df.join(valid_files_df, "address")
                for df in [*multiline_dfs, *packed_by_width.values()]
            ),
        ]
    )
    typed_df = _add_row_numbers(
        materialize(_cast_records(records_df, layout, date_pattern))
    )

    reason = F.col("_reason")
    rejected_df = typed_df.filter(
        (reason != _BLANK) & ((reason != _HEADER_ROW) | (F.col("row_number") > 1))
    )
    rejected_df = rejected_df.selectExpr(
        "path", "row_number", "_reason AS reason", "_record AS record"
    )
    skipped_df = validated_df.filter("reason IS NOT NULL").selectExpr(
        "path", "reason", "head AS record"
    )
    return typed_df.filter(reason.isNull()).select(
        "path", "row_number", *output_cols
    ), stack([rejected_df, skipped_df])


def _inspect_files(files: Files, lines_df: DataFrame, separator: str) -> DataFrame:
    """Return each file's first record (``head``) and ``multi_line`` flag, or a ``reason`` to skip the file."""
    line = F.col("value")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    line_issue = F.when(~F.is_valid_utf8(line), _NOT_UTF8).when(
        quote_count % 2 == 1, _OPEN_QUOTE
    )
    first_line = F.min_by(line, F.when(F.col("_block") == 0, F.col("_place")))
    summary_df = lines_df.groupBy("address").agg(
        first_line.alias("head"), F.collect_set(line_issue).alias("findings")
    )
    reject_rules = [
        (F.col("path").rlike(_COMPRESSED_FILE_PATTERN), "compressed file"),
        (F.col("head").isNull(), "empty file"),
        (F.array_contains("findings", _NOT_UTF8), _NOT_UTF8),
    ]
    file_info_df = (
        files.listing()
        .join(summary_df, "address", "left")
        .withColumn("reason", case_when(reject_rules, None))
    )
    file_info_df = file_info_df.selectExpr(
        "address",
        "path",
        "reason",
        "IF(reason IS NULL, head, NULL) AS head",
        f"array_contains(findings, '{_OPEN_QUOTE}') AS multi_line",
    )

    has_multiline_header = _mask_quoted_text(F.col("head"), separator).rlike(
        _opening_quote_pattern(separator)
    )
    file_info_df, num_multiline_headers = materialize_counting(
        file_info_df, has_multiline_header
    )
    if not num_multiline_headers:
        return file_info_df
    records_df = _parse_files(
        files,
        [
            row.path
            for row in file_info_df.filter(has_multiline_header)
            .select("path")
            .collect()
        ],
        1,
        separator,
    )
    headers_df = records_df.groupBy("address").agg(
        F.min_by("record", "_place").alias("whole_head")
    )
    updates = {
        "head": F.coalesce("whole_head", "head"),
        "multi_line": F.expr("multi_line OR whole_head IS NOT NULL"),
    }
    return materialize(
        file_info_df.join(headers_df, "address", "left")
        .withColumns(updates)
        .drop("whole_head")
    )


def _group_multiline_files(file_info_df: DataFrame) -> dict[int, list[str]]:
    """Map each header width to the paths of its multiline files, since Spark's reader needs explicit paths."""
    paths_by_width = defaultdict(list)
    for width, path in (
        file_info_df.selectExpr("width", "IF(multi_line, path, NULL)")
        .distinct()
        .collect()
    ):
        paths_by_width[width] += [path] if path else []
    return paths_by_width


def _contains_header(header: Column) -> Column:
    return F.replace(F.col("head"), F.lit('""'), F.lit('"')).contains(header)


def _validate_headers(
    file_info_df: DataFrame, headers: Sequence[str], max_width: int, separator: str
) -> DataFrame:
    """Add each required header's index as ``at_0``, ``at_1``, etc., and set a ``reason`` for files missing any."""
    headers_df = _parse_lines(
        file_info_df.withColumn("value", F.expr("IF(could_fit, head, NULL)")),
        max_width,
        separator,
    )
    found = F.when(F.col("could_fit"), F.col("fields")).otherwise(
        F.filter(F.lit(headers), _contains_header)
    )
    missing = F.array_except(F.lit(headers), found)
    error = F.when(
        F.size(missing) > 0,
        F.concat(F.lit("missing headers: "), F.array_join(missing, ", ")),
    )
    index_cols = {
        f"at_{i}": F.array_position("fields", header).cast("int") - 1
        for i, header in enumerate(headers)
    }
    return headers_df.withColumns(
        {"reason": F.coalesce("reason", error), **index_cols}
    ).select(*file_info_df.columns, *index_cols)


def _parse_lines(lines_df: DataFrame, max_width: int, separator: str) -> DataFrame:
    """Parse lines into ``fields``, setting ``found`` to the actual field count where it differs from ``width``.

    Each line is padded to ``max_width`` fields so that one schema covers all headers.
    """
    padded_line = F.concat(
        "value", F.repeat(F.lit(separator), max_width - F.col("width"))
    )
    parsed_df = lines_df.withColumn(
        "parsed", F.from_csv(padded_line, _schema(max_width), _csv_options(separator))
    )
    output_cols = {
        "fields": F.array(*(f"parsed.field_{i}" for i in range(max_width))),
        "found": F.when(
            F.col(f"parsed.{_CORRUPT_RECORD_COLUMN}").isNotNull(),
            _count_fields(F.col("value"), separator),
        ),
        "is_blank": F.col("value") == "",
        "record": F.col("value"),
    }
    return parsed_df.withColumns(output_cols).drop("parsed", "value")


def _parse_files(
    files: Files, paths: Sequence[str], width: int, separator: str
) -> DataFrame:
    """Parse whole files in multiline mode, expecting ``width`` fields per record."""
    # An explicit lineSep stops the parser from normalizing line endings inside fields and lets a file mix LF and CRLF.
    # A trailing carriage return in a record's last field is treated as part of the line ending.
    reader = files.spark.read.schema(_schema(width)).options(
        **_csv_options(separator), multiLine=True, lineSep="\n"
    )
    records_df = files.placed(
        reader.csv([escape_glob(f"{files.folder.path}/{path}") for path in paths])
    )
    return _collect_fields(records_df, width, separator)


def _parse_packed_files(
    files: Files, file_info_df: DataFrame, separator: str
) -> tuple[dict[int, DataFrame], DataFrame]:
    """Parse packed multiline files without collecting their paths to the driver.

    Returns the records keyed by header width, and the remaining rows of ``file_info_df``. Records are split with a
    regex, so files whose quotes or carriage returns make record boundaries ambiguous stay among the remaining rows.
    """
    if files.packed is None:
        return {}, file_info_df
    escaped_sep = re.escape(separator)
    field_pattern = rf'(?:(?:"[^"\x{{FFFF}}]*+(?<!\r)")++|(?:(?!{escaped_sep})[^"\r\n\x{{FFFF}}])*+)'
    well_formed_pattern = (
        rf"\A(?:{field_pattern}(?:{escaped_sep}|\r?\n))*+{field_pattern}\z"
    )
    text = F.regexp_replace(F.col("content").cast("string"), r"\A\x{FEFF}", "")
    text_df = files.packed.join(file_info_df.filter("multi_line"), "address").select(
        "address", "width", text.alias("text")
    )
    text_df = materialize(text_df).filter(F.col("text").rlike(well_formed_pattern))
    raw_records = F.regexp_extract_all("text", F.lit(r'(?:[^"\n]++|"[^"]*+")++'), 0)
    records_df = spread(text_df, "address").select(
        "address", "width", F.posexplode(raw_records)
    )

    def parse_records(width: int) -> DataFrame:
        parsed = F.from_csv("col", _schema(width), _csv_options(separator))
        parsed_df = records_df.filter(F.col("width") == width).withColumn(
            "parsed", parsed
        )
        indexed_df = parsed_df.selectExpr(
            "parsed.*", "address", "0L AS _block", "bigint(pos) AS _place"
        )
        return _collect_fields(
            indexed_df.withColumn(
                _CORRUPT_RECORD_COLUMN,
                F.regexp_replace(_CORRUPT_RECORD_COLUMN, r"\r\z", ""),
            ),
            width,
            separator,
        )

    widths = text_df.select("width").distinct().collect()
    return {width: parse_records(width) for (width,) in widths}, file_info_df.join(
        text_df, "address", "left_anti"
    )


def _collect_fields(records_df: DataFrame, width: int, separator: str) -> DataFrame:
    field_cols = records_df.columns[:width]
    corrupt_record = F.regexp_replace(_CORRUPT_RECORD_COLUMN, r"^\x{FEFF}", "")
    crlf_updates = {
        "is_blank": F.col(field_cols[0]) == "\r",
        field_cols[-1]: F.regexp_replace(field_cols[-1], r"\r\z", ""),
    }
    record = F.coalesce(
        corrupt_record, F.to_csv(F.struct(*field_cols), _csv_options(separator))
    )
    output_cols = {
        "fields": F.array(*field_cols),
        "found": _count_fields(corrupt_record, separator),
        "record": record,
    }
    return (
        records_df.withColumns(crlf_updates)
        .withColumns(output_cols)
        .drop(*field_cols, _CORRUPT_RECORD_COLUMN)
    )


def _cast_records(
    records_df: DataFrame, layout: Layout, date_pattern: str
) -> DataFrame:
    """Select and cast the layout's fields, setting ``_reason`` and ``_record`` for records that are not valid rows."""
    raw_values = [
        F.nullif(F.get("fields", F.col(f"at_{i}")), F.lit(""))
        for i in range(len(layout))
    ]
    typed_values = [
        _cast_field(text, field, date_pattern)
        for text, field in zip(raw_values, layout)
    ]
    reject_rules = [
        (F.col("is_blank"), _BLANK),
        (
            F.col("found").isNotNull(),
            F.format_string("%d fields instead of %d", "found", "width"),
        ),
        (
            F.array(*raw_values) == F.lit([field.header for field in layout]),
            _HEADER_ROW,
        ),
    ]
    reject_rules += [
        (
            value.isNull() & (text.isNotNull() | F.lit(field.type == "date")),
            f"unreadable {field.header}",
        )
        for text, value, field in zip(raw_values, typed_values, layout)
        if field.type != "string"
    ]
    output_cols = [
        value.alias(field.name) for value, field in zip(typed_values, layout)
    ]
    reason = case_when(reject_rules, None)
    record = F.when(reason.isNotNull(), F.col("record"))
    return records_df.select(
        "path",
        "_block",
        "_place",
        reason.alias("_reason"),
        record.alias("_record"),
        *output_cols,
    )


def _add_row_numbers(records_df: DataFrame) -> DataFrame:
    """Add ``row_number`` using per-block offsets. Spark prunes the join from queries that do not use the column."""
    blocks_df = records_df.groupBy("path", "_block").agg(
        F.min("_place").alias("first"), F.count("*").alias("rows")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("path").orderBy("_block")
    ) - F.col("rows")
    offsets_df = blocks_df.select(
        "path", "_block", (preceding_rows - F.col("first") + 1).alias("row_number")
    )
    return records_df.join(offsets_df, ["path", "_block"], "left").withColumn(
        "row_number", F.expr("row_number + _place")
    )


def _cast_field(text: Column, field: Field, date_pattern: str) -> Column:
    if field.type == "string":
        return text
    return (
        parse_date(text, date_pattern)
        if field.type == "date"
        else parse_number(text, field.type)
    )


def _count_fields(record: Column, separator: str) -> Column:
    outside_quotes = F.regexp_replace(
        _mask_quoted_text(record, separator),
        f"(?s){_opening_quote_pattern(separator)}.*",
        "",
    )
    return F.regexp_count(outside_quotes, F.lit(re.escape(separator))) + 1


def _mask_quoted_text(record: Column, separator: str) -> Column:
    """Replace each fully quoted section of a record with a placeholder letter."""
    return F.regexp_replace(
        record, f'{_opening_quote_pattern(separator)}[^"]*+(?:""[^"]*+)*+"', "q"
    )


def _opening_quote_pattern(separator: str) -> str:
    return f'(?<=^|{re.escape(separator)})"'


def _schema(width: int) -> str:
    return ", ".join(
        f"{name} string"
        for name in [*(f"field_{i}" for i in range(width)), _CORRUPT_RECORD_COLUMN]
    )


def _csv_options(separator: str) -> dict[str, str]:
    no_trim_options = {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    return {
        "sep": separator,
        "escape": '"',
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        **no_trim_options,
    }
