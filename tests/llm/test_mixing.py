import math
from collections import Counter
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F

from mediatally.functions.draws import uniform
from mediatally.llm import queries
from mediatally.llm.mixing import MixTarget, mix_sources, compute_source_weights
from tests.llm.corpora import assert_no_python_udfs, with_clashing_columns
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows

SCHEMA = "doc_id long, text string, source string"
SOURCE_SIZES = {"web": 9_000, "books": 900, None: 100}


def weights(spark, target, sizes=SOURCE_SIZES):
    weights_df = compute_source_weights(
        spark.createDataFrame(
            [*sizes.items(), ("mute", 0)], "source string, tokens long"
        ),
        target,
    )
    return {row.source: row for row in weights_df.collect()}


def corpus(spark):
    sources = [
        source for source, tokens in SOURCE_SIZES.items() for _ in range(tokens // 10)
    ]
    return spark.createDataFrame(
        [(i, "word " * (5 + i % 2 * 10), source) for i, source in enumerate(sources)],
        SCHEMA,
    )


def test_exponent_achieves_target_entropy(spark):
    plans = weights(spark, MixTarget(entropy=0.9, max_epochs=None))
    exponent = plans["web"].exponent
    assert -sum(
        row.weight * math.log(row.weight) for row in plans.values()
    ) == pytest.approx(0.9 * math.log(3), 1e-5)
    total = sum(tokens**exponent for tokens in SOURCE_SIZES.values())
    assert set(plans) == set(SOURCE_SIZES)
    assert [plans[source].weight for source in SOURCE_SIZES] == pytest.approx(
        [size**exponent / total for size in SOURCE_SIZES.values()]
    )


def test_max_epochs_takes_precedence_over_entropy(spark):
    for entropy in (0.99, None):
        assert weights(spark, MixTarget(entropy, max_epochs=3))[None].quota == 300


def test_source_weight_boundary_cases(spark):
    assert {
        source: row.quota
        for source, row in weights(spark, MixTarget(entropy=0.1)).items()
    } == SOURCE_SIZES
    assert weights(spark, MixTarget(None, None, budget=300))["web"].quota == 100
    assert weights(spark, MixTarget(), {"only": 7})["only"].quota == 7
    with pytest.raises(ValueError, match="epochs"):
        weights(spark, MixTarget(max_epochs=2, budget=20_001))


def test_each_source_fills_its_quota_in_contiguous_blocks(spark, as_if_large):
    target = MixTarget(entropy=0.8, max_epochs=None, budget=6_000)
    mixed_df = mix_sources(corpus(spark), target, block_tokens=200)
    rows = sorted(mixed_df.collect(), key=lambda row: row.mix_order)
    for source, plan in weights(spark, target).items():
        sampled_rows = [row for row in rows if row.source == source]
        assert plan.quota - 15 < sum(row.n_tokens for row in sampled_rows) <= plan.quota
        full_epochs = plan.quota // plan.tokens
        assert set(Counter(row.doc_id for row in sampled_rows).values()) <= {
            full_epochs,
            full_epochs + 1,
        }
    blocks = [
        block
        for block, _ in groupby(rows, lambda row: (row.source, row.epoch, row.block))
    ]
    assert len(blocks) == len(set(blocks))
    assert {row.source for row in rows[: len(rows) // 3]} == set(SOURCE_SIZES)

    assert_no_python_udfs(mixed_df)
    assert_same_rows(
        mix_sources(corpus(spark).repartition(3), target, block_tokens=200), rows
    )
    reseeded_df = mix_sources(corpus(spark), target, block_tokens=200, seed=1)
    assert {row.doc_id for row in reseeded_df.collect()} != {row.doc_id for row in rows}


def test_edge_case_rows(spark):
    rows = [
        (None, "a b", None),
        (1, None, None),
        (2, "c", "x"),
        (2, "c", "x"),
        (3, "", "mute"),
        (4, "w " * 10**5, "y"),
    ]
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows, SCHEMA), "lot", "epoch", "rest", "document"
    )
    mixed_df = mix_sources(docs_df, MixTarget(entropy=0)).select(
        "doc_id", "lot", "`odd.name`", "epoch"
    )
    assert_same_rows(
        mixed_df, [(doc_id, "extra", "kept", 0) for doc_id in (None, 1, 2, 2, 4)]
    )
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sampling_matches_reference(spark):
    docs_df = corpus(spark)
    target = MixTarget(entropy=0.8, max_epochs=None, budget=6_000)
    plans, expected = weights(spark, target), []
    # Use Spark only for the random numbers; the rest of the reference implementation is pure Python.
    hashed_docs = collect_rows(
        docs_df.select(
            "source", F.xxhash64(F.lit(0), "doc_id", "text"), "doc_id", "text"
        )
    )
    grid_df = spark.createDataFrame(
        product(SOURCE_SIZES, range(20), range(45)),
        "source string, epoch long, block long",
    )
    block_ranks = {
        row[:3]: row[3]
        for row in collect_rows(
            grid_df.select("*", uniform(0, "block order", grid_df.columns))
        )
    }
    for source, plan in plans.items():
        n_blocks, remaining_tokens = math.ceil(plan.tokens / 200), plan.quota
        source_docs = [
            (doc_hash % n_blocks, doc_hash, doc_id, len(text.split()))
            for doc_source, doc_hash, doc_id, text in hashed_docs
            if doc_source == source
        ]
        candidates = sorted(
            (epoch, block_ranks[source, epoch, row[0]], *row)
            for epoch in range(20)
            for row in source_docs
        )
        for epoch, _, block, _, doc_id, tokens in candidates:
            if (remaining_tokens := remaining_tokens - tokens) < 0:
                break
            expected.append((doc_id, epoch, block))
    mixed_rows = mix_sources(docs_df, target, block_tokens=200).collect()
    assert_same_rows(
        [(row.doc_id, row.epoch, row.block) for row in mixed_rows], expected
    )
    assert len({(row.mix_order, row.block_order) for row in mixed_rows}) == len(
        mixed_rows
    )


def test_source_mix_query_rebalances_nearly_uniform_sources(spark, tables):
    sampled_rows = queries.source_mix(spark, tables).collect()
    word_count_sql = r"SELECT source, sum(len(regexp_extract_all(text, '\S+'))) FROM documents GROUP BY ALL ORDER BY 2"
    (smallest_source, min_words), *_, (largest_source, max_words) = fetch_sql_rows(
        tables, word_count_sql
    )
    source_weights = {row.source: row.weight for row in sampled_rows}
    assert (
        0
        < math.log(
            source_weights[largest_source] / source_weights[smallest_source],
            max_words / min_words,
        )
        < 0.5
    )
    sample_counts = Counter(row.doc_id for row in sampled_rows)
    assert (
        max(sample_counts.values()) > 1
        and len(sample_counts)
        < fetch_sql_rows(tables, "SELECT count(*) FROM documents")[0][0]
    )
