"""Numeric column functions. Missing, unparseable and non-finite values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mediatally.schema import column

_INTEGER_PATTERN = r"^-?[0-9]+\z"
_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    value = column(value)
    return F.when(F.abs(value) < float("inf"), value)


def parse_number(text: Column | str, data_type: str) -> Column:
    """Parse ASCII digits with an optional minus sign and, for non-integer types, an optional fractional part.

    Other formats (``n/a``, ``1,204``, ``1e3``) and values that overflow ``data_type`` return null.
    """
    text = column(text)
    number = F.when(
        text.rlike(_get_number_pattern(data_type)), text.try_cast(data_type)
    )
    return finite_or_null(number) if data_type == "double" else number


def finite_or_null_sql(value: str) -> str:
    """Return ``finite_or_null`` as a SQL expression string, since persistent views can only be defined in SQL."""
    return f"IF(abs({value}) < double('Infinity'), {value}, NULL)"


def parse_number_sql(expr: str, data_type: str) -> str:
    """Return ``parse_number`` as a SQL expression string."""
    number = f"IF({expr} RLIKE r'{_get_number_pattern(data_type)}', TRY_CAST({expr} AS {data_type}), NULL)"
    return finite_or_null_sql(number) if data_type == "double" else number


def ratio(
    numerator: Column | str, denominator: Column | str, scale: float = 1
) -> Column:
    """Return ``scale * numerator / denominator`` as a double, or null if the denominator is zero."""
    dividend = column(numerator).cast("double")
    return F.try_divide(
        dividend if scale == 1 else dividend * scale, column(denominator).cast("double")
    )


def cap_score(
    score: Column | str, limit: float = 1.0, replacement: float = 0.99
) -> Column:
    """Replace scores at or above ``limit`` with ``replacement``. Scores between the two are unchanged."""
    score = column(score)
    return F.when(score >= limit, replacement).otherwise(score)


def _get_number_pattern(data_type: str) -> str:
    return _INTEGER_PATTERN if data_type in ("int", "bigint") else _DECIMAL_PATTERN
