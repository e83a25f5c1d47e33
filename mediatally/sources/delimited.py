"""Read and write delimited text with lossless round trips."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Fields may contain line breaks, so files are not splittable; this cap keeps each read task reasonably sized.
_ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(
    rows: DataFrame,
    path: str,
    separator: str = ",",
    header: bool = True,
    date_pattern: str = "yyyy-MM-dd",
) -> None:
    """Write flat rows as UTF-8 delimited text. Nulls are written as empty fields and empty strings as ``""``."""
    options = {
        **_CSV_OPTIONS,
        "dateFormat": date_pattern,
        "maxRecordsPerFile": _ROWS_PER_FILE,
    }
    rows.write.options(**options).csv(path, sep=separator, header=header)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    separator: str = ",",
    header: bool = True,
    line_breaks: bool = True,
) -> DataFrame:
    """Read text in the ``write_delimited`` format, failing on any header or field that does not match the schema.

    If no field contains a line break, pass ``line_breaks=False`` so that Spark can split large files across tasks.
    """
    # Spark reads any field equal to nullValue as null, so use a sentinel that does not occur in the data.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return reader.csv(
        path,
        sep=separator,
        header=header,
        multiLine=line_breaks,
        mode="FAILFAST",
        enforceSchema=False,
    )
