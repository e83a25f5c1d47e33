import random

import pytest
from pyspark.sql import functions as F

from mediatally.llm.digests import compute_edit_similarity, pair_adjacent_fingerprints
from mediatally.llm.fingerprints import (
    ScaledSketch,
    add_fingerprints,
    containment,
    compute_containment,
    merge,
    merge_fingerprints_by_group,
    resemblance,
)
from mediatally.llm.neighbours import with_next_row
from tests.llm.corpora import (
    assert_no_python_udfs,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, evaluate, collect_rows

PAIR_SCHEMA = "one string, other string"


def shingles(words):
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def compare_sketches(spark, operation, pairs, sketch=ScaledSketch()):
    texts = [(" ".join(left), " ".join(right)) for left, right in pairs]
    return evaluate(
        spark,
        lambda left, right: operation(sketch.of(left), sketch.of(right)),
        texts,
        PAIR_SCHEMA,
    )


def test_similarity_metrics_are_exact_at_scale_one(spark):
    pairs = [
        (random_text(seed, 60, 3), random_text(-seed, 200, 3)) for seed in range(1, 20)
    ]
    shingle_sets = [(shingles(left), shingles(right)) for left, right in pairs]
    assert compare_sketches(spark, containment, pairs, ScaledSketch(1)) == [
        len(a & b) / len(a) for a, b in shingle_sets
    ]
    assert compare_sketches(spark, resemblance, pairs, ScaledSketch(1)) == [
        len(a & b) / len(a | b) for a, b in shingle_sets
    ]


def test_sketch_keeps_all_hashes_below_threshold(spark):
    text = [" ".join(random_text(1, 8_000))]
    (all_hashes,), (sampled_hashes,) = (
        evaluate(spark, ScaledSketch(scale).of, text) for scale in (1, 8)
    )
    assert (
        sampled_hashes == [value for value in all_hashes if value < 2**60]
        and 900 < len(sampled_hashes) < 1_100
    )
    assert evaluate(
        spark, lambda name: ScaledSketch(8).thin(ScaledSketch(2).of(name)), text
    ) == [sampled_hashes]


def test_containment_for_texts_of_very_different_lengths(spark):
    book = random_text(2, 100_000)
    pairs = [
        (book[500:700], book),
        (book[:2_000] + random_text(3, 2_000), book),
        (random_text(4, 200), book),
        ([], book),
    ]
    assert compare_sketches(spark, containment, pairs) == [
        1,
        pytest.approx(0.5, abs=0.08),
        0,
        None,
    ]
    assert compare_sketches(spark, resemblance, [pairs[0], ([], []), ([], book)]) == [
        pytest.approx(0, abs=0.01),
        None,
        0,
    ]


def test_merged_sketches_equal_full_text_sketch(spark):
    book = random_text(5, 2_000)
    halves = book[:1_004], book[1_000:]
    (full_sketch,) = evaluate(spark, ScaledSketch().of, [" ".join(book)])
    assert compare_sketches(spark, merge, [halves]) == [full_sketch]
    merged_df = merge_fingerprints_by_group(
        add_fingerprints(documents(spark, [*halves, halves[0]]))
    )
    assert sorted(collect_rows(merged_df)) == [(value,) for value in full_sketch]
    query_df = add_fingerprints(
        documents(spark, [book[900:1_100], random_text(6, 200), None])
    )
    assert dict(collect_rows(compute_containment(query_df, merged_df))) == {
        0: 1,
        1: 0,
        2: None,
    }


def test_edge_case_rows(spark):
    docs_df = documents(
        spark,
        [
            (None, "Two Words"),
            (1, "two\twords"),
            (1, "two\twords"),
            (2, None),
            (3, " "),
        ],
    )
    fingerprinted_df = add_fingerprints(
        with_clashing_columns(docs_df, "fingerprint"), sketch=ScaledSketch(1)
    )
    fingerprints = [
        row.fingerprint
        for row in fingerprinted_df.orderBy(F.asc_nulls_first("doc_id")).collect()
    ]
    assert (
        fingerprints == [fingerprints[0]] * 3 + [[], []] and len(fingerprints[0]) == 1
    )
    assert_no_python_udfs(fingerprinted_df)
    assert add_fingerprints(documents(spark, [])).count() == 0


def test_fingerprints_and_similarity_match_reference_including_short_and_unspaced_texts(
    spark,
):
    rng = random.Random(0)
    spaced = [(" ", random_text(i, [1, 2, 6, 300][i % 4], 10**6)) for i in range(40)]
    unspaced = [
        ("", [chr(0x4E00 + rng.randrange(3_000)) for _ in range(500)])
        for _ in range(10)
    ]
    separators, texts = zip(*spaced, *unspaced)
    edited_texts = [words[: len(words) - len(words) // 4] for words in texts]

    all_shingles = sorted(
        {
            shingle
            for words in [*texts, *edited_texts]
            for shingle in shingles(words) or [tuple(words)]
        }
    )
    # Use Spark only for hashing; the rest of the reference implementation is pure Python.
    hash_col = F.shiftrightunsigned(
        F.xxhash64(F.transform("x", lambda word: F.xxhash64(word))), 1
    )
    hashes = dict(
        zip(
            all_shingles,
            evaluate(
                spark,
                lambda _: hash_col,
                list(map(list, all_shingles)),
                "x array<string>",
            ),
        )
    )

    def build_sketch(words):
        return {
            hashes[shingle]
            for shingle in shingles(words) or [tuple(words)]
            if hashes[shingle] < 2**60
        }

    def jaccard(left, right):
        return (
            len(build_sketch(left) & build_sketch(right)) / len(union)
            if (union := build_sketch(left) | build_sketch(right))
            else left == right
        )

    edited_col = F.lit(list(map(str.join, separators, edited_texts)))[
        F.col("doc_id").cast("int")
    ]
    paired_df = pair_adjacent_fingerprints(
        documents(spark, list(map(str.join, separators, texts)))
    ).withColumn("edited", edited_col)
    rows = sorted(compute_edit_similarity(paired_df).collect())
    for row, words, edited_words in zip(rows, texts, edited_texts, strict=True):
        assert (row.near_edited, row.near_next) == (jaccard(words, edited_words), 0)
        assert row.fingerprint.partition("=")[0] == ",".join(
            f"{value:x}" for value in sorted(build_sketch(words))
        )
    assert (
        len({row.fingerprint for row in rows}) == 50
        and sum(row.fingerprint[0] == "=" for row in rows) > 15
    )
    assert all(0.5 < row.near_edited < 0.95 for row in rows[40:])


def test_with_next_row_pairs_every_row_regardless_of_id(spark):
    docs_df = documents(
        spark,
        [
            (None, "a"),
            (-5, "b"),
            (7, "c"),
            (7, "c"),
            (2**62 + 1, "d"),
            (2**62 + 2, None),
        ],
    )
    paired_df = with_next_row(
        with_clashing_columns(docs_df, "next", "range", "id", "row")
    )
    assert_same_rows(
        paired_df.selectExpr("text", "next.text AS following"),
        zip([*"abccd", None], [*"bccd", None, "a"]),
    )
