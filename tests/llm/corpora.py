"""Small synthetic corpora for the tests."""

import random
import re

from tests.support import get_executed_plan

SCHEMA = "doc_id long, text string"


def random_text(seed, num_words, vocabulary=5_000):
    """Generate a list of random lowercase words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "bcfgjklpqr")
    return [
        "x" + str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(num_words)
    ]


def documents(spark, texts):
    """Create a DataFrame from strings, word lists or (id, text) pairs. IDs default to the 0-based index."""
    pairs = [
        item if isinstance(item, tuple) else (i, item) for i, item in enumerate(texts)
    ]
    rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in pairs
    ]
    return spark.createDataFrame(rows, SCHEMA)


def with_clashing_columns(df, *column_names):
    """Add columns whose names collide with an operator's internal columns."""
    return df.selectExpr(
        "*", "'kept' AS `odd.name`", *(f"'extra' AS {name}" for name in column_names)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_no_python_udfs(df):
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(df))
