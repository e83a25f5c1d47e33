import zlib

import numpy as np
import pytest

from mediatally.llm import language, queries
from mediatally.llm.byte_network import ByteNetwork
from mediatally.llm.language import (
    LanguageModel,
    LanguageTrainingConfig,
    identify_languages,
    train_language_model,
)
from tests.llm.corpora import documents, random_text, with_clashing_columns
from tests.support import collect_rows, fetch_sql_rows

LABELLED_SCHEMA = "text string, lang string"
FAST_TRAINING = LanguageTrainingConfig(max_texts=60, steps=100)
LATIN_TO_GREEK = str.maketrans("xbcfgjklpqr", "αβγδεζηθικλ")


def latin(seed, n_words):
    return " ".join(random_text(seed, n_words))


def greek_text(seed, n_words):
    return latin(seed, n_words).translate(LATIN_TO_GREEK)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(latin(seed, 50), "la") for seed in range(500)] + [
        (greek_text(seed, 50), "el") for seed in range(10)
    ]
    return spark.createDataFrame(
        [*rows, rows[0], (None, "xx"), ("123", "yy"), ("unlabelled", None)],
        LABELLED_SCHEMA,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_network = ByteNetwork.untrained(3, (1, 3), 2, 4, rng)
    network = ByteNetwork(
        *(weight.astype(float) for weight in initial_network.weights),
        initial_network.reach,
    )
    windows = rng.integers(256, size=(5, 12))
    labels = rng.integers(3, size=5)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for weight, gradient in zip(network.weights, network.gradients(windows, labels)):
        step = (
            1e-7
            * rng.normal(size=weight.shape)
            * (network.reach if weight is network.filters else 1)
        )
        baseline_loss = compute_loss()
        weight += step
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
        weight -= step


def test_prediction_uses_full_text_and_handles_edge_case_rows(spark, labelled):
    model = train_language_model(
        with_clashing_columns(labelled, "language", "count"), training=FAST_TRAINING
    )
    texts = [
        latin(-1, 9),
        greek_text(-2, 9).upper(),
        f"{latin(-3, 9_000)} {greek_text(-4, 40_000)}",
        None,
        "",
        "12 + 3 … 😀",
    ]
    docs_df = with_clashing_columns(documents(spark, texts), "lang_pred", "lang_score")
    rows = sorted(identify_languages(docs_df.union(docs_df), model).collect())[::2]
    assert model.languages == ("el", "la")
    assert [row.lang_pred for row in rows] == ["la", "el", "el", "und", "und", "und"]
    assert [0.5 < row.lang_score <= 1 for row in rows] == [True] * 3 + [False] * 3


def test_predictions_match_reference_forward_pass(spark):
    config = LanguageTrainingConfig(
        window_bytes=8, widths=(1, 3), filters_per_width=2, dimensions=3
    )
    network = ByteNetwork.untrained(3, config.widths, 2, 3, np.random.default_rng(1))

    def max_pool(window, filter_index, width):
        weights = network.filters[: 3 * width, filter_index]
        return max(
            network.embedding[list(window[start : start + width])].ravel() @ weights
            for start in range(8)
        )

    texts = ["a", "Grüße, 12345678 Welt!", greek_text(1, 30), latin(2, 30)]
    expected = []
    for data in (text.lower().encode() for text in texts):
        votes = np.zeros(3)
        for window in (
            data[start : start + 10].ljust(10) for start in range(0, len(data), 8)
        ):
            hidden = [
                max(max_pool(window, i, width), 0)
                for i, width in enumerate([1, 1, 3, 3])
            ]
            exp_logits = np.exp(hidden @ network.output)
            votes += (
                exp_logits
                / exp_logits.sum()
                * sum(byte >= 0x80 or chr(byte).isalpha() for byte in window[:8])
            )
        expected.append(
            ("abc"[votes.argmax()], pytest.approx(votes.max() / votes.sum(), rel=1e-5))
        )
    predictions_df = identify_languages(
        documents(spark, texts), LanguageModel(("a", "b", "c"), network, config)
    )
    assert [row[2:] for row in sorted(collect_rows(predictions_df))] == expected

    network.output[:] = 0
    tied_df = identify_languages(
        documents(spark, ["text"]), LanguageModel(("a", "b", "c"), network, config)
    )
    assert tied_df.first().lang_pred == "a"


def test_training_windows_are_sampled_across_full_text(spark):
    text = "".join(letter * 5_000 for letter in "abcdefgh")
    sample_df = language._sample_excerpts(
        spark.createDataFrame([(text, "la")], ["text", "language"]),
        LanguageTrainingConfig(),
    )
    assert sample_df.first().excerpts == [letter * 56 for letter in "abcdefgh"]


def test_training_does_not_depend_on_partitioning(labelled):
    baseline, repartitioned = (
        train_language_model(df, training=FAST_TRAINING).network
        for df in (labelled, labelled.repartition(3))
    )
    assert all(map(np.array_equal, baseline.weights, repartitioned.weights))


def test_empty_inputs(spark, labelled):
    untrained_model = train_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert collect_rows(
        identify_languages(documents(spark, ["text"]), untrained_model)
    ) == [(0, "text", "und", 0.0)]
    assert (
        identify_languages(
            documents(spark, []), train_language_model(labelled, training=FAST_TRAINING)
        ).count()
        == 0
    )


def test_held_out_accuracy(spark, tables):
    true_labels = dict(fetch_sql_rows(tables, "SELECT doc_id, lang FROM documents"))
    rows = queries.document_languages(spark, tables).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )
