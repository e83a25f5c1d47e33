"""Apply a row-wise Python function on executors, using Arrow batches for input and output."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mediatally.schema import quote_names


def expand_rows(
    df: DataFrame,
    keep_cols: Sequence[str],
    input_cols: Sequence[str],
    expand_fn: Callable[..., Iterable[tuple | pa.RecordBatch]],
    added_ddl: str,
    rows_per_batch: int = 5_000,
) -> DataFrame:
    """Flat-map each row, emitting one output row per tuple that ``expand_fn`` yields for its ``input_cols`` values.

    The result contains ``keep_cols``, which pass through without conversion to Python objects, followed by the columns
    declared in ``added_ddl``. Only ``keep_cols`` and ``input_cols`` are read from the source. Output is emitted in
    batches of ``rows_per_batch`` rows; use a small value for large rows. Instead of tuples, ``expand_fn`` may yield
    multiple rows at once as an Arrow batch of the added columns.
    """
    read_cols = list(dict.fromkeys([*keep_cols, *input_cols]))
    keep_idx = [read_cols.index(name) for name in keep_cols]
    input_idx = [read_cols.index(name) for name in input_cols]
    added_schema = StructType.fromDDL(added_ddl)
    added_types = to_arrow_schema(added_schema).types
    output_cols = [*keep_cols, *added_schema.names]

    def iter_results(batch: pa.RecordBatch) -> Iterator[tuple[int, Any]]:
        for row_idx, values in enumerate(zip(*map(batch.column, input_idx))):
            for result in expand_fn(*(value.as_py() for value in values)):
                yield row_idx, result

    def iter_chunks(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[pa.Array, Iterable[pa.Array]]]:
        for is_batch, group in groupby(
            iter_results(batch), lambda result: isinstance(result[1], pa.RecordBatch)
        ):
            if is_batch:
                yield from (
                    (pa.repeat(row_idx, len(out_batch)), out_batch.columns)
                    for row_idx, out_batch in group
                )
            while chunk := list(islice(group, rows_per_batch)):
                row_indices, tuples = zip(*chunk)
                yield pa.array(row_indices, pa.int32()), map(
                    pa.array, zip(*tuples), added_types
                )

    def expand_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices, columns in iter_chunks(batch):
                yield pa.record_batch(
                    [*(batch.column(i).take(row_indices) for i in keep_idx), *columns],
                    output_cols,
                )

    # Alias columns by position, because mapInArrow misparses column names that contain a dot.
    aliased_df = df.selectExpr(
        *(f"{name} AS c{i}" for i, name in enumerate(quote_names(read_cols)))
    )
    return aliased_df.mapInArrow(
        expand_batches,
        StructType([*(df.schema[name] for name in keep_cols), *added_schema]),
    )
