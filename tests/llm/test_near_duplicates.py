import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from mediatally.llm import components, near_duplicates, queries, queries_sql
from mediatally.llm.components import connected_components
from mediatally.llm.corpus import select_keyed_texts
from mediatally.llm.crowds import build_rare_shingle_buckets
from mediatally.llm.minhash import MinHash
from mediatally.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import documents, random_text, split_words, with_clashing_columns
from tests.support import assert_matches_sql, assert_same_rows, collect_rows


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force_dedup(rows, shingle_size=5):
    def build_shingles(text):
        words = split_words((text or "").encode().lower().decode())
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = [(doc_id, build_shingles(text)) for doc_id, text in rows]
    keyed_sets = [
        (doc_id, shingles) for doc_id, shingles in shingle_sets if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(keyed_sets, 2)
        if x and 5 * len(x & y) >= 4 * len(x | y)
    ]
    labels = reference_connected_components(dict(keyed_sets), edges)
    return [
        (doc_id, len(shingles), labels.get(doc_id), labels.get(doc_id) == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def edited(words, seed, num_edits):
    positions = set(random.Random(seed).sample(range(len(words)), num_edits))
    return [f"edit{seed}" if i in positions else word for i, word in enumerate(words)]


def test_query_matches_sql(spark, tables):
    assert_matches_sql(
        queries.near_duplicates(spark, tables),
        tables,
        queries_sql.NEAR_DUPLICATE_GROUPS,
    )


def test_edge_case_rows_and_threshold_boundary(spark):
    base_words = random_text(1, 104, vocabulary=10**9)
    long_words = random_text(2, 50_000)
    texts = [
        (9, base_words),
        (-3, base_words[:84]),
        (4, base_words[21:]),
        (5, "Short  Text"),
        (6, "short\ttext"),
        (7, "ÉTÉ"),
        (8, "été"),
        (10, None),
        (11, None),
        (12, " "),
        (13, long_words),
        (13, long_words),
        (14, edited(long_words, 1, 500)),
        (14, random_text(3, 40)),
        (15, random_text(3, 41)),
        (None, base_words),
    ]
    docs_df = with_clashing_columns(
        documents(spark, texts), "bucket", "pivot", "kept", "component_id"
    )
    expected = brute_force_dedup(collect_rows(docs_df.select("doc_id", "text")))
    assert {(9, 100, -3, False), (4, 79, 4, True), (15, 37, 13, False)} <= set(expected)
    assert_same_rows(find_near_duplicate_groups(docs_df), expected)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id"), [(row[0],) for row in expected if row[3]]
    )


def test_skewed_buckets_near_threshold_miss_no_duplicates(spark, as_if_large):
    chain = [
        random_text(5, 400, vocabulary=10**9)[i : i + 104] for i in range(0, 290, 10)
    ]
    cluster = [edited(random_text(6, 120), seed, 1 + seed % 3) for seed in range(80)]
    duplicate_pairs = [
        edited(edited(random_text(7, 120), seed // 2, 4), seed + 100, 1)
        for seed in range(40)
    ]
    texts = random.Random(0).sample(chain + cluster + duplicate_pairs, 149)
    docs_df = documents(spark, texts)
    assert_same_rows(
        find_near_duplicate_groups(docs_df, block_texts=8),
        brute_force_dedup(collect_rows(docs_df)),
    )


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the row count of every tile, as one list per comparison pass."""
    sizes = []
    original_links = near_duplicates._Judge.links

    def links_spy(self, tiles_df):
        sizes.append(
            [count for _, count in collect_rows(tiles_df.groupBy("tile").count())]
        )
        return original_links(self, tiles_df)

    monkeypatch.setattr(near_duplicates._Judge, "links", links_spy)
    return sizes


def test_large_group_scales_linearly_with_bounded_tiles(spark, tile_sizes):
    texts = [edited(random_text(8, 300), seed, 1) for seed in range(600)] + [
        random_text(8, 300)
    ] * 600
    assert (
        find_near_duplicate_groups(documents(spark, texts), block_texts=50)
        .filter("kept")
        .count()
        == 1
    )
    first_pass_sizes, second_pass_sizes = tile_sizes
    assert (
        max(first_pass_sizes) < 150
        and sum(first_pass_sizes) < 10 * 600
        and not second_pass_sizes
    )


def test_shared_footer_does_not_trigger_pairwise_comparison(spark, tile_sizes):
    footer = random_text(-1, 100, vocabulary=10**9)
    pages = [
        random_text(seed, 59 - seed % 55, vocabulary=10**9) + footer
        for seed in range(500)
    ]
    docs_df = documents(spark, pages + [[*page, "reprinted"] for page in pages[::5]])
    assert_same_rows(
        find_near_duplicate_groups(docs_df, block_texts=20),
        brute_force_dedup(collect_rows(docs_df)),
    )
    assert sum(tile_sizes[-1]) < 600


@pytest.mark.parametrize("percent", [50, 80])
def test_similar_pairs_share_a_rare_shingle_bucket(spark, percent):
    word_sets = [
        set(random_text(seed, 1 + seed % 25, vocabulary=14)) | {f"own{seed // 2}"}
        for seed in range(300)
    ]
    texts_df = select_keyed_texts(
        documents(spark, [sorted(words) for words in word_sets])
    )
    buckets = [set() for _ in word_sets]
    for row in build_rare_shingle_buckets(
        texts_df, MinHash(shingle_words=1, threshold=percent / 100)
    ).collect():
        buckets[row.doc_id].add(row.pivot)
    similar_pairs = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(word_sets), 2)
        if 100 * len(x & y) >= percent * len(x | y)
    ]
    assert len(similar_pairs) > 50 and all(
        buckets[a] & buckets[b] for a, b in similar_pairs
    )


def test_sketch_filter_is_deterministic_across_task_retries():
    texts = pa.array(
        [" ".join(edited(random_text(9, 300), seed, 1)) for seed in range(6)]
    )
    signatures = MinHash().signatures(texts)
    ids = list(range(6))
    tile_columns = {
        "tile": [0] * 6,
        "band": [0] * 6,
        "asks": [True] * 6,
        "answers": [True] * 6,
    }
    tile = pa.table(
        dict.fromkeys(["doc_id", "text_hash", "group_id"], ids)
        | {name: signatures.field(name) for name in ("sketch", "bands")}
        | tile_columns
    )

    def get_candidates_by_doc(table):
        filtered_rows = near_duplicates._filter_by_sketch(table, MinHash()).to_pylist()
        return {
            row["doc_id"]: (row["seat"], sorted(row["partners"]))
            for row in filtered_rows
        }

    assert (
        get_candidates_by_doc(tile)
        == get_candidates_by_doc(tile.take([3, 5, 0, 2, 4, 1]))
        == {i: (i, ids[:i]) for i in ids}
    )


def test_odd_sketches_estimate_high_jaccard_similarity():
    minhash = MinHash(shingle_words=1)
    base_words = [f"w{i}" for i in range(2_000)]
    shifts = [0, 20, 50, 111, 1_000]
    signatures = minhash.signatures(
        pa.array([" ".join(base_words[shift : shift + 1_000]) for shift in shifts])
    )
    sketches = np.array(signatures.field("sketch").to_pylist())
    *similar_estimates, disjoint_estimate = minhash.estimate(sketches[:1], sketches)[0]
    assert similar_estimates == pytest.approx(
        [(1_000 - shift) / (1_000 + shift) for shift in shifts[:-1]], abs=0.06
    )
    assert (
        disjoint_estimate < 0.3 < minhash.least_estimate < 0.7
        and minhash.band_width == 6
    )


@pytest.mark.parametrize("broadcast_bytes", [0, components.BROADCAST_BYTES])
def test_connected_components_of_paths_stars_and_cycles(
    spark, as_if_large, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(components, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(400, 600)),
        (700, 700),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)] * 2
    labels = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert_same_rows(
        components_df,
        [(node, label) for node, label in labels.items() if node != label],
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
