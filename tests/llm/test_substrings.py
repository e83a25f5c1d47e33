import pytest

from mediatally.llm import queries, queries_sql, substrings
from mediatally.llm.corpus import select_keyed_texts
from mediatally.llm.substrings import ShardingConfig, remove_duplicate_substrings
from tests.llm.corpora import documents, random_text, split_words, with_clashing_columns
from tests.support import assert_matches_sql, assert_same_rows, collect_rows


def brute_force_dedup(rows, window):
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(doc for doc in tokenized_docs if doc[0] is not None):
        for i in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(tuple(words[i : i + window]), doc_id)
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - window + 1) if doc_id is not None else []
        removed = {
            i + offset
            for i in starts
            if first_doc_by_ngram[tuple(words[i : i + window])] < doc_id
            for offset in range(window)
        }
        yield doc_id, [word for i, word in enumerate(words) if i not in removed], len(
            words
        ), len(removed), sorted(removed)


def assert_matches_brute_force(docs_df, window, sharding=ShardingConfig()):
    actual = [
        (
            doc_id,
            split_words(text),
            num_words,
            num_removed,
            [i for span in spans for i in range(span["start"], span["end"])],
        )
        for doc_id, text, num_words, num_removed, spans in collect_rows(
            remove_duplicate_substrings(docs_df, window, sharding)
        )
    ]
    assert_same_rows(
        actual,
        brute_force_dedup(collect_rows(docs_df.select("doc_id", "text")), window),
    )


def test_query_matches_sql(spark, tables):
    assert_matches_sql(
        queries.repeated_passages(spark, tables), tables, queries_sql.REPEATED_PASSAGES
    )


@pytest.mark.parametrize(
    "window, sharding",
    [
        (1, ShardingConfig()),
        (7, ShardingConfig(50, 1_000)),
        (9, ShardingConfig(200, 2)),
    ],
)
def test_small_vocabulary_with_many_partial_matches(spark, window, sharding):
    assert_matches_brute_force(
        documents(
            spark,
            [random_text(seed, seed * 3 % 70, vocabulary=2) for seed in range(40)],
        ),
        window,
        sharding,
    )


def test_edge_case_rows(spark):
    passage_a = random_text(1, 50)
    passage_b = random_text(2, 60)
    passage_c = random_text(3, 60)
    texts = [
        (-5, ["start", *passage_a]),
        (1, passage_a[:49]),
        (2, [*passage_a, "middle", *passage_a]),
        (3, [*passage_b, *passage_b]),
        (3, [*passage_b, *passage_b]),
        (3, ["another", "text", *passage_b, *passage_a]),
        (None, [*passage_a, *passage_c]),
        (4, passage_c),
        (5, None),
        (6, ""),
        (7, " \t\n"),
        (8, " ".join(passage_a).upper()),
        (9, ["echo"] * 3_000),
        (2**62, ["echo"] * 51),
        (10, random_text(4, 60_000)),
        (11, random_text(4, 60_000)[7:]),
    ]
    assert_matches_brute_force(
        with_clashing_columns(
            documents(spark, texts), "anchor", "words", "repeats", "text_hash"
        ),
        50,
    )


def test_preserves_whitespace_of_remaining_words(spark):
    deduped_df = remove_duplicate_substrings(
        documents(spark, ["b c d", " a\n\nb  c\td é\n", "z b c d "]), window=3
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [(0, "b c d"), (1, " a\n\né\n"), (2, "z ")]
    )


def test_passage_in_every_document_does_not_skew_shards(spark):
    docs_df = documents(
        spark,
        [
            [*random_text(seed, 30), *random_text(-1, 60), *random_text(-seed, 30)]
            for seed in range(2, 150)
        ],
    )
    passages_df, _ = substrings._find_shared_passages(select_keyed_texts(docs_df), 50)
    rebalanced_df, added = substrings._split_skewed_anchors(
        passages_df, select_keyed_texts(docs_df), 50, limit=10
    )

    def get_max_passages_per_anchor(df):
        return max(
            count
            for _, count in collect_rows(
                df.select("anchor", "content").distinct().groupBy("anchor").count()
            )
        )

    assert added and get_max_passages_per_anchor(
        rebalanced_df
    ) <= 10 < get_max_passages_per_anchor(passages_df)
    assert_matches_brute_force(docs_df, 50, ShardingConfig(500, 10))


def test_empty_table(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0
