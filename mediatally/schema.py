"""Helpers for quoting column names and validating required columns before a job starts."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SchemaError(ValueError):
    """Raised when a table does not match the schema that a job expects."""


def quote(name: str) -> str:
    """Backtick-quote an identifier so that spaces, dots and other special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_names(names: Iterable[str]) -> list[str]:
    """Backtick-quote each identifier."""
    return [quote(name) for name in names]


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(value: Column | str) -> Column:
    """Return the column with this exact name. A ``Column`` is returned unchanged."""
    return F.col(quote(value)) if isinstance(value, str) else value


def cast_columns(df: DataFrame, names: Iterable[str], data_type: str) -> DataFrame:
    """Cast the named columns to ``data_type``, preserving their names and positions."""
    return df.withColumns(
        {name: F.expr(f"CAST({quote(name)} AS {data_type})") for name in names}
    )


def require_columns(df: DataFrame, names: Iterable[str], description: str) -> None:
    """Raise ``SchemaError`` if any of the named columns is missing."""
    actual_cols = df.columns
    missing_cols = [name for name in dict.fromkeys(names) if name not in actual_cols]
    if missing_cols:
        raise SchemaError(
            f"{description} lacks the columns {missing_cols}; it has {actual_cols}"
        )


def select_fields(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str], description: str
) -> DataFrame:
    """Select the key columns followed by ``fields``, or by all other columns if ``fields`` is empty."""
    require_columns(df, fields, description)
    return df.select(*quote_names(dict.fromkeys([*keys, *(fields or df.columns)])))
