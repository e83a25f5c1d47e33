import operator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from mediatally.llm.arrays import Words, make_phrase_hasher, make_text_udf
from mediatally.llm.expressions import excerpts, scan
from mediatally.llm.fm_index import FmIndex, WaveletTree
from mediatally.schema import column
from tests.llm.corpora import documents, split_words
from tests.support import evaluate

sequences = st.lists(st.lists(st.integers(1, 3), max_size=30), min_size=1, max_size=6)


def flat(lists):
    return np.array(sum(lists, []), np.int64), np.array(
        [len(values) for values in lists]
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0é😀 \t\n\x0b\x1c\xa0", max_size=40), min_size=1, max_size=5)
)
def test_word_hashes_are_equal_only_for_equal_words(texts):
    words = Words.between_spaces(pa.array(texts))
    expected = [split_words(text) for text in texts]
    decoded = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert decoded == sum(expected, []) and words.counts.tolist() == list(
        map(len, expected)
    )
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(decoded)) == len(set(zip(hashes, decoded)))


def test_normalisation_ignores_case_and_punctuation():
    plain, punctuated = (
        Words.normalised(pa.array([text])).hashes()
        for text in ("as is été 2 0", "“AS IS” © Été—2.0")
    )
    assert plain.tolist() == punctuated.tolist()


def test_phrase_hash_is_position_independent():
    hash_phrases = make_phrase_hasher(
        Words.between_spaces(pa.array(["a b c", "z a b c b a"])).hashes()
    )
    first, second, reversed_ = hash_phrases(np.array([0, 4, 6]), 3)
    assert first == second != reversed_


@settings(deadline=None)
@given(st.lists(st.integers(0, 20), min_size=1, max_size=200), st.integers(0, 20))
def test_wavelet_tree_sorted_rank(symbols, symbol):
    positions = np.arange(len(symbols) + 1)
    ranks = WaveletTree(np.array(symbols), 21).sorted_rank(
        np.full(len(positions), symbol), positions
    )
    assert ranks.tolist() == [
        sum(value < symbol for value in symbols) + symbols[:i].count(symbol)
        for i in positions
    ]


@settings(deadline=None, max_examples=300)
@given(sequences, sequences, st.integers(1, 5))
def test_matching_statistics_agree_with_brute_force(indexed, queries, threshold):
    index = FmIndex(*flat(indexed), alphabet_size=4, threshold=threshold)
    match_lengths, rows = index.matching_statistics(*flat(queries))
    suffixes = [bytes(query[i:]) for query in queries for i in range(len(query))]

    def find_sequences(pattern):
        return [i for i, sequence in enumerate(indexed) if pattern in bytes(sequence)]

    for suffix, length, first_id in zip(
        suffixes, match_lengths, index.first_sequence(rows), strict=True
    ):
        assert length == max(
            size for size in range(len(suffix) + 1) if find_sequences(suffix[:size])
        )
        assert length < threshold or first_id == find_sequences(suffix[:threshold])[0]


def test_text_udf_chunks_cover_all_rows_in_order(spark):
    texts = ["a " * 400_000, None, "b c", "d " * 300_000, ""]
    word_count_udf = make_text_udf(
        lambda chunk: pa.array(Words.between_spaces(chunk).counts), "long"
    )
    counts_df = documents(spark, texts).coalesce(1).select(word_count_udf("text"))
    assert [row[0] for row in counts_df.collect()] == [400_000, 0, 2, 300_000, 0]


def test_text_udf_preserves_configured_batch_size(spark, settings):
    settings({"spark.sql.execution.arrow.maxBytesPerBatch": "1m"})
    make_text_udf(lambda texts: texts, "string")
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "1m"


def test_prefix_sums(spark):
    lists = [list(range(size)) for size in (0, 1, 2, 3, 8, 9, 100)]
    sums = evaluate(
        spark, lambda name: scan(column(name), operator.add), lists, "x array<int>"
    )
    assert sums == [list(accumulate(values)) for values in lists]


def test_excerpts_use_code_point_offsets(spark):
    text = "\N{ZWNBSP}a😀\N{ZWNBSP}é"
    spans = [(0, 2), (2, 3), (3, 5), (5, 5)]
    schema = "text string, spans array<struct<start: int, end: int>>"
    substrings = evaluate(
        spark, lambda *names: excerpts(*map(column, names)), [(text, spans)], schema
    )
    assert substrings == [[text[start:end] for start, end in spans]]
