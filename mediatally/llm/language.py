"""Language identification with a byte-level convolutional network.

Each text is split into fixed-size byte windows, which are classified in batches. The predicted language has the highest
mean probability across all windows, weighted by letter count. Training data is sampled with Spark; inference requires
no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediatally.functions.draws import uniform
from mediatally.llm.arrays import (
    counts_to_group_ids,
    concat_ranges,
    records,
    text_bytes,
    make_text_udf,
)
from mediatally.llm.byte_network import ByteNetwork
from mediatally.llm.expressions import excerpts, index_range
from mediatally.schema import column, require_columns
from mediatally.session import lookup_side

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Sampling limits and network hyperparameters.

    At most ``max_texts`` texts are sampled, roughly balanced across languages. Each full text is divided into
    ``excerpts_per_text`` equal segments (fewer for short texts), and ``excerpt_chars`` characters are taken from a
    random offset in each segment.
    """

    max_texts: int = 20_000
    excerpts_per_text: int = 8
    excerpt_chars: int = 56
    window_bytes: int = 64
    widths: tuple[int, ...] = (1, 2, 3, 4)
    filters_per_width: int = 12
    dimensions: int = 8
    steps: int = 1_200
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each of its classes."""

    languages: tuple[str, ...]
    network: ByteNetwork
    training: LanguageTrainingConfig

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most probable ``language`` and its ``score`` for each text."""
        windows, text_ids, letter_counts = _extract_windows(texts, self.training)
        weighted_probs = self.network.probabilities(windows) * letter_counts[:, None]
        totals = np.column_stack(
            [
                np.bincount(text_ids, class_probs, len(texts))
                for class_probs in weighted_probs.T
            ]
        )
        scores = totals.max(axis=1) / totals.sum(axis=1).clip(min=1e-9)
        return records(
            language=pa.array(self.languages).take(totals.argmax(axis=1)), score=scores
        )


def train_language_model(
    labelled_df: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    training: LanguageTrainingConfig = LanguageTrainingConfig(),
) -> LanguageModel:
    """Train on a deterministic, deduplicated sample of the rows that have a language label and at least one letter.

    If no rows qualify, the model has no languages and every text is labelled undetermined.
    """
    require_columns(labelled_df, [text_col, language_col], "the labelled texts")
    df = labelled_df.select(
        column(text_col).alias("text"),
        column(language_col).cast("string").alias("language"),
    )
    sample = _sample_excerpts(df.filter("language IS NOT NULL"), training).toArrow()
    excerpt_lists = sample["excerpts"].combine_chunks()
    labels = sample["language"].take(excerpt_lists.value_parent_indices())
    languages = sorted(labels.unique().to_pylist())

    rng = np.random.default_rng(training.seed)
    architecture = training.widths, training.filters_per_width, training.dimensions
    network = ByteNetwork.untrained(len(languages), *architecture, rng)
    if languages:
        windows, excerpt_ids, _ = _extract_windows(excerpt_lists.flatten(), training)
        class_ids = pc.index_in(labels, pa.array(languages)).to_numpy()
        network.train(windows, class_ids[excerpt_ids], training.steps, rng)
    return LanguageModel(tuple(languages), network, training)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its mean probability, ``lang_score``, computed solely from each row's full text.

    Texts that are null or contain no letters get ``und`` with score 0. Ties go to the language that sorts first.
    Identical texts get identical results, and empty input yields empty output.
    """
    fallback = F.struct(
        F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score")
    )
    predict_udf = make_text_udf(
        model.predict, "struct<language: string, score: double>"
    )
    prediction = F.when(
        column(text_col).rlike(_LETTER_PATTERN), predict_udf(column(text_col))
    ).otherwise(fallback)
    scored_df = docs.withColumn(
        "lang_pred", prediction if model.languages else fallback
    )
    return scored_df.withColumns(
        {
            "lang_pred": F.col("lang_pred.language"),
            "lang_score": F.col("lang_pred.score"),
        }
    )


def _sample_excerpts(df: DataFrame, training: LanguageTrainingConfig) -> DataFrame:
    counts_df = lookup_side(df.groupBy("language").count())
    texts_per_language = training.max_texts / max(counts_df.count(), 1)
    sampled_df = df.join(counts_df, "language").withColumn(
        "lot", uniform(training.seed, "sample", ["text"])
    )
    sampled_df = sampled_df.filter(F.col("lot") * F.col("count") < texts_per_language)
    span_len = training.excerpt_chars

    def sample_spans(num_spans: Column) -> Column:
        def sample_span(i: Column) -> Column:
            segment_len = F.col("length") / num_spans
            jitter = uniform(training.seed, "excerpt", ["lot", i])
            start = (
                i * segment_len + jitter * F.greatest(segment_len - span_len, F.lit(0))
            ).cast("int")
            return F.struct(start.alias("start"), (start + span_len).alias("end"))

        return F.transform(index_range(num_spans), sample_span)

    num_spans = F.least(
        F.ceil(F.col("length") / span_len), F.lit(training.excerpts_per_text)
    )
    valid_excerpts = F.filter(
        excerpts(F.col("text"), sample_spans(num_spans)),
        lambda x: x.rlike(_LETTER_PATTERN),
    ).alias("excerpts")
    texts_df = sampled_df.filter(F.col("text").rlike(_LETTER_PATTERN)).withColumn(
        "length", F.length("text")
    )
    texts_df = texts_df.select(
        (F.col("lot") * F.col("count")).alias("turn"), "language", valid_excerpts
    ).distinct()
    return texts_df.orderBy("turn", "language", "excerpts").limit(training.max_texts)


def _extract_windows(
    texts: pa.Array, training: LanguageTrainingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the windows that contain a letter, with each window's text index and number of letter bytes.

    Windows overlap so that every filter sees every position once. The last window of a text is padded with spaces.
    """
    stride = training.window_bytes
    window_len = stride + max(training.widths) - 1
    data, offsets = text_bytes(pc.utf8_lower(texts), " " * window_len)
    counts = -(-(np.diff(offsets) - window_len) // stride)
    text_ids = counts_to_group_ids(counts)
    windows = sliding_window_view(data, window_len)[
        offsets[text_ids] + stride * concat_ranges(np.zeros_like(counts), counts)
    ]
    trimmed = windows[:, :stride]
    letter_counts = np.count_nonzero(
        (trimmed >= 0x80) | ((trimmed >= ord("a")) & (trimmed <= ord("z"))), axis=1
    )
    return (
        windows[letter_counts > 0],
        text_ids[letter_counts > 0],
        letter_counts[letter_counts > 0],
    )
