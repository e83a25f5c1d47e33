"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, redact PII and mix sources.

``sf_dir`` is a directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Each stage processes the
full output of the previous stage, never truncates text, and returns an empty result for empty input. Every stage except
the last returns exactly its input columns, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediatally.llm.decontamination import decontaminate
from mediatally.llm.mixing import mix_sources
from mediatally.llm.near_duplicates import drop_near_duplicates
from mediatally.llm.pii import redacted
from mediatally.llm.queries import FLATTENED_MIX_TARGET, labelled_chain
from mediatally.llm.toxicity import drop_toxic
from mediatally.session import materialize
from mediatally.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labelled documents.

    If there are no toxic labels, all rows are kept. Null text is treated as empty, and duplicate rows are kept or
    dropped together.
    """
    return drop_toxic(
        docs,
        labelled_chain(docs, read_table(spark, sf_dir, "labels")),
        rejected=["toxic"],
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each cluster of near-duplicates.

    Texts with no words never count as duplicates. Rows with the same ID are kept or dropped together, and rows with a
    null ID are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept. Rows with the same ID are kept or dropped together, and rows with a null ID are kept.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if that column exists.

    All rows are kept, including duplicates. Rows with null text are unchanged.
    """
    df = docs.withColumn("text", redacted("text"))
    return (
        df.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))
        if "n_chars" in docs.columns
        else df
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus with a flattened source distribution, using the remaining word count as the budget.

    A null source is treated as its own source, and duplicate rows are sampled together. Adds the columns ``n_tokens``,
    ``weight``, ``epoch``, ``block``, ``mix_order`` and ``block_order``, overwriting existing columns with those names.
    """
    return mix_sources(docs, FLATTENED_MIX_TARGET)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
