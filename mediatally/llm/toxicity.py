"""Multi-label toxicity scoring with a classifier chain: each linear model also uses its predecessors' probabilities.

Later models are trained on *out-of-fold* probabilities, predicted by models that never saw the row. In-sample
probabilities would look more reliable than they are on new text, and the chain would give them too much weight.

The features are capped counts of a text's words and word stems, plus a few style features such as the uppercase ratio.
The models are sparse, so a few insults carry the same weight in a text of any length. Spark draws the sample and
builds its vocabulary, a single task fits the chain on that bounded sample, and scoring needs no shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediatally.functions.draws import uniform
from mediatally.llm.arrays import (
    Words,
    to_list_array,
    look_up,
    mix,
    counts_to_group_ids,
    concat_ranges,
    text_bytes,
    make_text_udf,
)
from mediatally.llm.logistic import SparseFeatures, LinearModel, fit_sparse_logistic
from mediatally.schema import column, quote_names, require_columns
from mediatally.session import materialize_counting, materialize_with_sum

_STEM_BYTES = (4, 7)
_MAX_FEATURE_COUNT = 3
_STYLE_STEPS = 20
_LONG_WORD_BYTES = 20
# The full vocabulary is re-indexed for each chunk of texts, so training uses large chunks.
_TRAINING_CHUNK_BYTES = 2 << 20
_MODEL_SCHEMA = "places array<long>, weights array<double>, input_weights array<double>, bias double"


@dataclass(frozen=True)
class ChainTrainingConfig:
    """Sample limits and hyperparameters for training.

    At most ``max_rows`` labelled documents are sampled, untruncated, with at most ``max_chars`` characters in total.
    Any feature that occurs in at least two of them can get a weight, subject to an L1 ``penalty``. ``folds`` is the
    number of folds used for out-of-fold probabilities.
    """

    max_rows: int = 10_000
    max_chars: int = 32_000_000
    penalty: float = 2.0
    folds: int = 4
    seed: int = 0


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, in chain order, over a vocabulary of feature hashes."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    models: tuple[LinearModel, ...]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a matrix of predicted probabilities with one row per text and one column per category."""
        features = _to_sparse_features(
            _count_features(texts, self.vocabulary), len(self.vocabulary)
        )
        chain_probs = np.empty((len(texts), 0))
        for model in self.models:
            chain_probs = np.column_stack(
                [chain_probs, model.probabilities(features, chain_probs)]
            )
        return chain_probs


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    training: ChainTrainingConfig = ChainTrainingConfig(),
) -> ClassifierChain:
    """Fit a chain on a sample of the labelled documents. ``labels`` has a ``doc_id`` and a 0/1 column per category.

    A null label excludes the row from that category's model only. Duplicate texts count once, as positive if any of
    their labels is positive. Null texts and labels without a matching document are dropped. A category with no positive
    examples is never predicted, which also applies when the inputs are empty.
    """
    require_columns(docs, ["doc_id", "text"], "the corpus")
    require_columns(labels, ["doc_id", *categories], "the labels")
    sample = _sample_training_texts(docs, labels, categories, training)
    vocabulary = _vocabulary(sample)
    featurize = make_text_udf(
        partial(_count_features, vocabulary=vocabulary),
        "array<int>",
        _TRAINING_CHUNK_BYTES,
    )
    training_df = (
        sample.select("lot", "labels", featurize("text").alias("features"))
        .repartition(1)
        .sortWithinPartitions("lot")
    )
    fit = partial(_fit_chain_on_executor, len(vocabulary), len(categories), training)
    # Spark runs no task for an empty sample, so fall back to fitting on the driver.
    model_rows = (
        training_df.mapInArrow(fit, _MODEL_SCHEMA).collect()
        or pa.Table.from_batches(fit([])).to_pylist()
    )
    models = (
        LinearModel(
            np.array(row["weights"]), np.array(row["input_weights"]), row["bias"]
        )
        for row in model_rows
    )
    return ClassifierChain(
        tuple(categories),
        vocabulary[np.array(model_rows[0]["places"], int)],
        tuple(models),
    )


def fit_chain(
    features: SparseFeatures, targets: np.ndarray, training: ChainTrainingConfig
) -> list[LinearModel]:
    """Fit one model per column of ``targets``, where NaN marks a missing label. Rows should be in random order."""
    fit = partial(fit_sparse_logistic, features, penalty=training.penalty)
    fold_ids = np.arange(features.row_count) % training.folds
    models = []
    chain_probs = np.empty((features.row_count, 0))
    for target in targets.T:
        models.append(fit(chain_probs, target))
        if len(models) < targets.shape[1]:
            out_of_fold_probs = np.empty(features.row_count)
            for held_out in (fold_ids == fold for fold in range(training.folds)):
                model = fit(chain_probs, np.where(held_out, np.nan, target))
                out_of_fold_probs[held_out] = model.probabilities(
                    features, chain_probs
                )[held_out]
            chain_probs = np.column_stack([chain_probs, out_of_fold_probs])
    return models


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, text: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` column that maps each category to its probability for the full text.

    Null texts are treated as empty, identical texts get identical scores, and an empty input gives an empty result.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return to_list_array(
            np.full(len(texts), len(chain.categories)),
            chain.probabilities(texts).ravel(),
        )

    probabilities = make_text_udf(score_batch, "array<double>")(column(text))
    return docs.withColumn(
        "toxicity", F.map_from_arrays(F.lit(list(chain.categories)), probabilities)
    )


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    rejected: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Keep the rows that score below ``threshold`` in every ``rejected`` category. All columns are preserved."""
    if unknown := set(rejected) - set(chain.categories):
        raise ValueError(f"the chain has no categories {sorted(unknown)}")
    scored = score_toxicity(
        docs.select("text", F.struct(*quote_names(docs.columns)).alias("document")),
        chain,
    )
    is_clean = F.forall(
        F.lit(list(rejected)), lambda category: F.col("toxicity")[category] < threshold
    )
    return scored.filter(is_clean).select("document.*")


def _sample_training_texts(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    training: ChainTrainingConfig,
) -> DataFrame:
    """Sample distinct texts, each with a ``labels`` array and a deterministic pseudo-random sort key, ``lot``."""
    label_array = F.array(
        *(
            (column(category).cast("double") > 0).cast("double")
            for category in categories
        )
    )
    candidates = labels.select(
        "doc_id",
        label_array.alias("labels"),
        uniform(training.seed, "labels", ["doc_id"]).alias("lot"),
    )
    candidates = (
        candidates.filter(F.exists("labels", F.isnotnull))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .distinct()
    )
    candidates, n_candidates = materialize_counting(candidates)
    # Downsample before the limit so that each partition does not contribute a full sample of its own.
    sampled = (
        candidates.filter(F.col("lot") * n_candidates < 2 * training.max_rows)
        .orderBy("lot", "labels")
        .limit(training.max_rows)
    )
    merged_labels = F.array(
        *(F.max(F.col("labels")[i]) for i in range(len(categories)))
    ).alias("labels")
    texts = (
        docs.select("doc_id", "text")
        .filter("text IS NOT NULL")
        .join(F.broadcast(sampled), "doc_id")
    )
    texts = (
        texts.groupBy("text")
        .agg(merged_labels)
        .withColumn("lot", F.xxhash64(F.lit(training.seed), "text"))
    )
    texts, total_chars = materialize_with_sum(texts, F.length("text"))
    return (
        texts
        if total_chars <= training.max_chars
        else _limit_to_char_budget(texts, training.max_chars)
    )


def _limit_to_char_budget(texts: DataFrame, char_budget: int) -> DataFrame:
    """Greedily select texts in ``lot`` order, skipping any that exceed the remaining character budget."""
    selected_keys = []
    for sort_key, n_chars in sorted(texts.select("lot", F.length("text")).collect()):
        if n_chars <= char_budget:
            selected_keys.append(sort_key)
            char_budget -= n_chars
    keys_df = texts.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(selected_keys, pa.int64())})
    )
    return texts.join(F.broadcast(keys_df), "lot", "left_semi")


def _vocabulary(sample: DataFrame) -> np.ndarray:
    """Return the hashes of features found in at least two texts. Labels are not used, so none leak across folds."""
    hashes = F.array_distinct(
        make_text_udf(_hash_features_to_lists, "array<long>")("text")
    )
    doc_frequencies = (
        sample.select(F.explode(hashes).alias("feature"))
        .groupBy("feature")
        .count()
        .filter("count > 1")
    )
    return np.sort(
        doc_frequencies.select("feature")
        .toArrow()["feature"]
        .to_numpy()
        .view(np.uint64)
    )


def _fit_chain_on_executor(
    width: int,
    categories: int,
    training: ChainTrainingConfig,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Fit the chain and yield one row per model.

    Only the weights of features used by at least one model are returned. ``places`` holds their vocabulary indexes.
    """
    labels = [np.empty(0)]
    feature_chunks = [_count_features(pa.array([""]), np.empty(0, np.uint64))[:0]]
    for batch in batches:
        labels.append(batch["labels"].flatten().to_numpy(zero_copy_only=False))
        feature_chunks.append(batch["features"])
    features = _to_sparse_features(pa.chunked_array(feature_chunks), width)
    models = fit_chain(
        features, np.concatenate(labels).reshape(-1, categories), training
    )
    active_indexes = np.flatnonzero(np.any([model.weights for model in models], axis=0))
    for model in models:
        weights = {
            "weights": [model.weights[active_indexes].astype(float)],
            "input_weights": [model.input_weights],
        }
        yield pa.record_batch(
            {"places": [active_indexes], **weights, "bias": [model.bias]}
        )


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of features per text, including duplicates, and the concatenated feature hashes.

    Style features are thermometer-encoded, with one feature per level reached.
    """
    words = Words.normalised(texts)
    hashes = words.hashes()
    style_levels = (
        (_compute_style_features(texts, words, hashes) * _STYLE_STEPS)
        .clip(max=_STYLE_STEPS)
        .astype(int)
    )
    style_ids = concat_ranges(
        np.tile(np.arange(style_levels.shape[1]) * _STYLE_STEPS, len(texts)),
        style_levels.ravel(),
    )
    word_features = np.column_stack(
        [
            hashes,
            *(mix(words.hashes(stem_bytes) + stem_bytes) for stem_bytes in _STEM_BYTES),
        ]
    )
    insert_offsets = np.repeat(
        word_features.shape[1] * words.bounds[1:], style_levels.sum(axis=1)
    )
    return word_features.shape[1] * words.counts + style_levels.sum(axis=1), np.insert(
        word_features.ravel(), insert_offsets, style_ids
    )


def _compute_style_features(
    texts: pa.Array, words: Words, hashes: np.ndarray
) -> np.ndarray:
    """Compute each text's uppercase ratio, non-word ratio, mean word length, brevity and repeated bigram ratio.

    Each feature is scaled to range from 0 to about 1.
    """
    data, offsets = text_bytes(texts, " ")
    uppercase_counts = np.diff(
        np.searchsorted(
            np.flatnonzero((data >= ord("A")) & (data <= ord("Z"))), offsets
        )
    )
    text_indexes = counts_to_group_ids(words.counts)
    smoothed_counts = words.counts + 1
    text_lengths = np.diff(offsets)
    word_bytes = np.bincount(text_indexes, words.ends - words.starts, len(texts))
    bigrams = np.sort(
        text_indexes[1:] << 40 | ((hashes[1:] * 3 + hashes[:-1]) >> 24).astype(np.int64)
    )
    repeated_bigrams = np.bincount(
        bigrams[1:][bigrams[1:] == bigrams[:-1]] >> 40, minlength=len(texts)
    )
    word_length = word_bytes / smoothed_counts / _LONG_WORD_BYTES
    brevity = 2 / np.sqrt(smoothed_counts)
    return np.column_stack(
        [
            uppercase_counts / text_lengths,
            1 - word_bytes / text_lengths,
            word_length,
            brevity,
            repeated_bigrams / smoothed_counts,
        ]
    )


def _hash_features_to_lists(texts: pa.Array) -> pa.Array:
    counts, hashes = _hash_features(texts)
    return to_list_array(counts, hashes.view(np.int64))


def _count_features(texts: pa.Array, vocabulary: np.ndarray) -> pa.Array:
    """Count each text's features, packing each feature's vocabulary index and capped count into one integer."""
    counts, hashes = _hash_features(texts)
    in_vocab, vocab_indexes = look_up(vocabulary, hashes)
    text_feature_keys, frequencies = np.unique(
        counts_to_group_ids(counts)[in_vocab] << 32 | vocab_indexes, return_counts=True
    )
    packed_features = text_feature_keys.astype(np.int32) * (
        _MAX_FEATURE_COUNT + 1
    ) + frequencies.clip(max=_MAX_FEATURE_COUNT).astype(np.int32)
    return to_list_array(
        np.bincount(text_feature_keys >> 32, minlength=len(texts)), packed_features
    )


def _to_sparse_features(
    packed_features: pa.Array | pa.ChunkedArray, width: int
) -> SparseFeatures:
    vocab_indexes, counts = np.divmod(
        pc.list_flatten(packed_features).to_numpy(), _MAX_FEATURE_COUNT + 1
    )
    row_indexes = np.repeat(
        np.arange(len(packed_features), dtype=np.int32),
        pc.list_value_length(packed_features).to_numpy(),
    )
    return SparseFeatures(
        row_indexes,
        vocab_indexes,
        np.log2(1 + counts, dtype=np.float32),
        len(packed_features),
        width,
    )
