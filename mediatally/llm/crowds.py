"""Refine oversized MinHash buckets, where many dissimilar texts share bands, such as pages with the same long footer.

Shingles are ordered globally by ascending document frequency within these texts. Two texts can overlap only from their
first common shingle onward, so a text is bucketed only under shingles whose remaining suffix is long enough to reach
the similarity threshold (prefix and positional filtering; Xiao, Wang, Lin and Yu, 2008). Boilerplate sorts last, and
creates a bucket only if it makes up enough of a text to produce a match. No similar pair is missed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediatally.llm.arrays import make_text_udf
from mediatally.llm.corpus import TEXT_KEY
from mediatally.llm.minhash import MinHash
from mediatally.operators.joins import splittable
from mediatally.session import lookup_side, materialize


def build_rare_shingle_buckets(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Bucket distinct keyed texts so that every similar pair shares at least one bucket.

    Returns one row per text and bucket, with the text's ``n_shingles``. A bucket is identified by its ``pivot``, the
    text with the fewest rare shingles, which is the most likely to match the others. Shingles with the same pivot are
    merged into one bucket, and ``size`` is at least the number of texts that share any of them with the row's text.
    """
    numerator, denominator = minhash.exact_threshold
    suffix_length = F.col("left")
    n_shingles = F.col("n_shingles")

    def can_reach_threshold(other_n_shingles: Column) -> Column:
        return (
            suffix_length * (numerator + denominator)
            >= (n_shingles + other_n_shingles) * numerator
        )

    prefix_shingles = materialize(
        _find_shared_shingles(texts, minhash).filter(
            suffix_length * denominator >= n_shingles * numerator
        )
    )
    # The smaller text of a similar pair has a long enough suffix to match even a text of its own size.
    can_be_smaller = can_reach_threshold(n_shingles)
    buckets = prefix_shingles.groupBy("shingle").agg(
        F.min(F.when(can_be_smaller, n_shingles)).alias("smallest"),
        F.min(
            F.when(
                can_be_smaller,
                F.struct(n_shingles - suffix_length, n_shingles, "doc_id"),
            )
        )["doc_id"].alias("pivot"),
        F.count("*").alias("size"),
    )
    members = prefix_shingles.join(
        splittable(buckets.filter("size > 1")), "shingle"
    ).filter(can_reach_threshold(F.col("smallest")))
    return members.groupBy(*TEXT_KEY, "n_shingles", "pivot").agg(
        F.max("size").alias("size")
    )


def _find_shared_shingles(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each text's shingles that also occur in another text, with the inclusive suffix length as ``left``."""
    shingle_sets = texts.select(
        *TEXT_KEY, make_text_udf(minhash.sets, "array<long>")("text").alias("shingles")
    )
    shingle_sets = shingle_sets.withColumn(
        "n_shingles", F.size("shingles").cast("long")
    )
    shingles = shingle_sets.select(
        *TEXT_KEY, "n_shingles", F.explode("shingles").alias("shingle")
    )
    shared_counts = lookup_side(shingles.groupBy("shingle").count().filter("count > 1"))
    by_frequency_desc = Window.partitionBy(*TEXT_KEY).orderBy(
        F.desc("count"), "shingle"
    )
    ranked = shingles.join(shared_counts, "shingle").withColumn(
        "left", F.row_number().over(by_frequency_desc).cast("long")
    )
    return ranked.drop("count")
