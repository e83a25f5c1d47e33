"""Pair each document with the next one by id, without sorting the corpus in a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediatally.schema import quote_names

_RANGES_PER_PARTITION = 8


def with_next_row(docs: DataFrame) -> DataFrame:
    """Add a ``next`` struct holding the following row by ascending ``doc_id``, using one shuffle.

    The last row wraps around to the first. Ids are range-partitioned at their quantiles, and the first row of each
    range is replicated (flagged as ``guest``) to the end of the previous range. Null ids sort first, and ties are
    broken by a hash of ``text``.
    """
    columns = docs.drop("next").columns
    keyed = docs.select(
        F.coalesce("doc_id", F.lit(-(2**63))).alias("id"),
        F.struct(*quote_names(columns)).alias("row"),
    )
    num_ranges = _RANGES_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    quantiles = keyed.approxQuantile(
        "id", [i / num_ranges for i in range(num_ranges)], 0.1 / num_ranges
    )
    # Quantiles are doubles and may not match an id exactly, so look up the actual minimum id of each range.
    min_ids = keyed.groupBy(
        _find_range_index([min(int(q), 2**63 - 1) for q in quantiles])
    ).agg(F.min("id"))
    range_starts = sorted(row[1] for row in min_ids.collect()) or [0]

    bucketed = keyed.withColumn("range", _find_range_index(range_starts))
    is_range_start = F.get(_array_literal(range_starts), "range") == F.col("id")
    bucketed = bucketed.withColumn(
        "guest", F.explode(F.when(is_range_start, F.lit([0, 1])).otherwise(F.lit([0])))
    )
    bucketed = bucketed.withColumn(
        "range", F.pmod(F.col("range") - F.col("guest"), F.lit(len(range_starts)))
    )
    next_row = F.lead("row").over(
        Window.partitionBy("range").orderBy("guest", "id", F.xxhash64("row.text"))
    )
    return (
        bucketed.withColumn("next", next_row)
        .filter("guest = 0")
        .select("row.*", "next")
    )


def _find_range_index(range_starts: list[int]) -> Column:
    """Binary search the sorted ``range_starts`` for the index of the last one at or below the row's id, or 0."""

    def advance(low: Column, step: Column) -> Column:
        return F.when(
            F.get(_array_literal(range_starts), low + step) <= F.col("id"), low + step
        ).otherwise(low)

    steps = F.lit(
        [1 << power for power in range(len(range_starts).bit_length(), -1, -1)]
    )
    return F.aggregate(steps, F.lit(0), advance)


def _array_literal(ids: list[int]) -> Column:
    return F.from_json(F.lit(str(ids)), "array<long>")
