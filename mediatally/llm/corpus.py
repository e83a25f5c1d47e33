"""Shared helpers for the operators that compare documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediatally.schema import quote_names, require_columns
from mediatally.session import lookup_side

# Composite key: the text hash distinguishes rows that share an id but have different text.
TEXT_KEY = ["doc_id", "text_hash"]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and ``text``."""
    require_columns(docs, ["doc_id", "text"], "the corpus")
    return docs.select(
        F.col("doc_id").cast("long"), F.hash("text").alias("text_hash"), "text"
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``rejected``. Rows with a null id are kept."""
    return docs.join(
        lookup_side(rejected.select("doc_id")), "doc_id", "left_anti"
    ).select(*quote_names(docs.columns))
