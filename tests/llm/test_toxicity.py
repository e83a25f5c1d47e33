"""Tests for the toxicity classifier chain. All abusive words are synthetic."""

import math
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mediatally.llm import queries, toxicity
from mediatally.llm.logistic import SparseFeatures, fit_sparse_logistic
from mediatally.llm.toxicity import (
    ChainTrainingConfig,
    drop_toxic,
    fit_chain,
    score_toxicity,
    train_chain,
)
from mediatally.sources.tables import read_table
from tests.llm.corpora import documents, random_text, with_clashing_columns
from tests.support import assert_same_rows, get_executed_plan

LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


@pytest.fixture(scope="module")
def labelled(spark):
    flags = [(i % 5 == 0, i % 7 == 0) for i in range(400)]
    texts = [
        random_text(i, 30, 300) + ["blorf"] * insult + ["smashya"] * threat
        for i, (insult, threat) in enumerate(flags)
    ]
    labels = [
        (i, int(insult), None if i % 11 == 0 else int(threat), int(insult or threat))
        for i, (insult, threat) in enumerate(flags)
    ]
    labels += [labels[0], (None, 1, 1, 1), (400, 1, 1, 1), (999, 1, 1, 1)]
    return documents(spark, [*texts, None]), with_clashing_columns(
        spark.createDataFrame(labels, LABEL_SCHEMA), "text", "lot"
    )


@pytest.fixture(scope="module")
def chain(labelled):
    return train_chain(*labelled, CATEGORIES)


def test_distinguishes_categories_at_any_text_length(spark, chain):
    long_words = random_text(-1, 100_000, 300)
    texts = [
        "you BLORF!",
        "smashya, smashya",
        random_text(-2, 30, 300),
        long_words,
        [*long_words, "blorf"],
        None,
        "",
    ]
    scored_df = score_toxicity(documents(spark, texts), chain)
    predictions = [
        [category for category in CATEGORIES if row.toxicity[category] >= 0.5]
        for row in sorted(scored_df.collect())
    ]
    assert predictions == [
        ["insult", "toxic"],
        ["threat", "toxic"],
        [],
        [],
        ["insult", "toxic"],
        [],
        [],
    ]


def test_scores_match_python_reference(spark, chain):
    texts = [
        " ".join(random_text(-i, i, 300) + ["blorf"] * (i % 5) + ["SMASHYA!"] * (i % 3))
        for i in range(40)
    ]
    for text, row in zip(
        texts, sorted(score_toxicity(documents(spark, texts), chain).collect())
    ):
        counts, probabilities = (
            Counter(toxicity._hash_features(pa.array([text]))[1].tolist()),
            [],
        )
        feature_values = [
            math.log2(1 + min(counts[feature], 3))
            for feature in chain.vocabulary.tolist()
        ]
        for model in chain.models:
            logit = (
                model.bias
                + math.sumprod(model.weights, feature_values)
                + math.sumprod(model.input_weights, probabilities)
            )
            probabilities.append(1 / (1 + math.exp(-logit)))
        assert [row.toxicity[category] for category in CATEGORIES] == pytest.approx(
            probabilities, rel=1e-5
        )


def test_learns_rare_insult_among_many_more_frequent_words(spark):
    texts = [
        random_text(i % 25, 4_000, 10**9) + random_text(i, 3) + ["blorf"] * (i < 8)
        for i in range(225)
    ]
    labels_df = spark.createDataFrame(
        [(i, int(i < 8)) for i in range(225)], "doc_id long, toxic int"
    )
    classifier = train_chain(documents(spark, texts), labels_df, ["toxic"])
    (toxic_score,), (benign_score,) = classifier.probabilities(
        pa.array([" ".join(texts[i]) for i in (0, 25)])
    )
    assert toxic_score > 10 * benign_score


def test_every_predictive_feature_gets_positive_weight():
    row_indices = np.arange(2_200 * 10)
    features = SparseFeatures(
        row_indices,
        row_indices // 10,
        np.ones(len(row_indices)),
        3 * len(row_indices),
        2_200,
    )
    model = fit_sparse_logistic(
        features,
        np.empty((3 * len(row_indices), 0)),
        np.repeat([1.0, 0, 0], len(row_indices)),
        penalty=0.5,
    )
    assert (model.weights > 0).all()


def test_drop_toxic_preserves_columns_and_scores_once(spark, chain):
    texts = [(None, "fine"), (1, "blorf"), (2, None), (3, "fine"), (3, "fine")]
    docs_df = with_clashing_columns(documents(spark, texts), "toxicity", "document")
    filtered_df = drop_toxic(docs_df, chain, ["toxic"])
    assert_same_rows(filtered_df, docs_df.filter("text IS DISTINCT FROM 'blorf'"))
    assert get_executed_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(filtered_df)


def test_downstream_models_train_on_out_of_fold_probabilities():
    # Each row has a unique feature, so a model can memorize its training labels but cannot generalize.
    row_indices = np.arange(200)
    features = SparseFeatures(row_indices, row_indices, np.full(200, 5.0), 200, 200)
    random_labels = np.random.default_rng(0).integers(2, size=200)
    with patch.object(
        toxicity, "fit_sparse_logistic", wraps=toxicity.fit_sparse_logistic
    ) as fit_spy:
        first_model, _ = fit_chain(
            features,
            np.column_stack([random_labels, random_labels]).astype(float),
            ChainTrainingConfig(penalty=0.1),
        )
    inputs = [call.args[1] for call in fit_spy.call_args_list]
    assert (
        (first_model.probabilities(features, inputs[0]) > 0.5) == random_labels
    ).all()
    assert (
        inputs[-1].shape == (200, 1)
        and ((inputs[-1][:, 0] > 0.5) == random_labels).mean() < 0.65
    )


def test_downstream_model_uses_upstream_predictions():
    # Rows with the last feature have no label for the second category, so that signal can only come through the chain.
    row_indices = np.arange(0, 600, 3)
    first_labels = (np.arange(600) % 3 == 0).astype(float)
    features = SparseFeatures(
        row_indices,
        np.minimum(row_indices // 30, 10),
        np.ones(len(row_indices)),
        600,
        11,
    )
    second_labels = np.where(np.arange(600) < 300, first_labels, np.nan)
    models = fit_chain(
        features, np.column_stack([first_labels, second_labels]), ChainTrainingConfig()
    )
    upstream_probabilities = models[0].probabilities(features, np.empty((600, 0)))
    assert (
        (models[1].probabilities(features, upstream_probabilities[:, None]) > 0.5)
        == first_labels
    ).all()


def test_training_sample_is_bounded_and_deterministic(labelled):
    docs_df, labels_df = labelled
    config = ChainTrainingConfig(max_rows=50)
    samples = [
        toxicity._sample_training_texts(df, labels_df, CATEGORIES, config)
        for df in (docs_df, docs_df.repartition(3))
    ]
    assert 45 <= samples[0].count() <= 50
    assert_same_rows(*samples)
    mostly_oversized_df = docs_df.withColumn(
        "text", F.expr("IF(doc_id % 10 = 0, text, repeat(text, 9))")
    )
    char_limited_df = toxicity._sample_training_texts(
        mostly_oversized_df, labels_df, CATEGORIES, ChainTrainingConfig(max_chars=1_000)
    )
    assert 800 < sum(len(row.text) for row in char_limited_df.collect()) <= 1_000


def test_chain_trained_without_labels_drops_no_rows(spark):
    docs_df = documents(spark, ["blorf", None])
    untrained_chain = train_chain(
        docs_df, spark.createDataFrame([], LABEL_SCHEMA), CATEGORIES
    )
    assert drop_toxic(docs_df, untrained_chain, CATEGORIES).count() == 2
    assert drop_toxic(documents(spark, []), untrained_chain, CATEGORIES).count() == 0


def test_held_out_accuracy(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    scored_df = score_toxicity(
        docs_df, queries.labelled_chain(docs_df, labels_df.filter("doc_id % 4 != 0"))
    )
    held_out_df = scored_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
    rows = held_out_df.selectExpr(
        "toxic", "quality", "toxicity.toxic >= 0.5 AS flagged", "toxicity.junk"
    ).collect()
    # Some junk documents are labelled toxic but no longer contain an abusive word, so recall excludes junk.
    assert np.mean([row.flagged for row in rows if row.toxic and row.quality]) >= 0.95
    assert np.mean([row.flagged for row in rows if not row.toxic]) <= 0.005
    assert np.mean([(row.junk < 0.5) == row.quality for row in rows]) >= 0.98


def test_query_scores_every_document(spark, tables):
    scores_df = queries.toxicity_scores(spark, tables).filter(
        "toxic_score BETWEEN 0 AND 1 AND junk_score BETWEEN 0 AND 1"
    )
    assert_same_rows(
        scores_df.select("doc_id"),
        read_table(spark, tables, "documents").select("doc_id"),
    )
