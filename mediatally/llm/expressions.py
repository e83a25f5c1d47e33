"""Array and string column expressions that run in near-linear time, even on very long texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from mediatally.schema import column

WHITE_SPACE = r"[\x20\x09-\x0D]"

_UTF32_BOM = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.filter(
        F.split(F.coalesce(column(text), F.lit("")), f"{WHITE_SPACE}+"),
        lambda word: word != "",
    )


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a cumulative sum. The stride doubles at each step (Hillis-Steele)."""
    steps = index_range(
        F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
    )

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(F.get(acc, i - stride), value)
            ),
        )

    return F.aggregate(steps, values, scan_step)


def excerpts(text: Column, spans: Column) -> Column:
    """Extract a substring for each span. ``start`` and ``end`` are code point offsets, with ``end`` exclusive."""

    # A fixed-width encoding allows slicing by byte offset instead of counting characters from the start.
    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = F.substring(
            utf32, span["start"] * 4 + 1, (span["end"] - span["start"]) * 4
        )
        return F.decode(F.concat(F.lit(_UTF32_BOM), span_bytes), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda span: extract_span(utf32, span)),
    )
