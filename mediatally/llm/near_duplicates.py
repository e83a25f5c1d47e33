"""Near-duplicate grouping: MinHash LSH finds candidates, odd sketches filter them, and full shingle sets verify them.

Only the connected components are needed, so the pairs in a bucket are never enumerated:

1. Texts with identical shingle sets are linked to the one with the smallest id, which represents them in later steps.
2. The members of each bucket are compared with its pivot, the member with the smallest id. This links nearly all
   near-duplicates in linear time.
3. Where a bucket still spans several groups, the members outside its largest group are compared with every member of
   a different group. A candidate pair is skipped only if its texts are already connected.

Steps 2 and 3 both work on *comparison sets* (the ``arena`` column), in which all pairs of texts are compared unless
both belong to the set's *core*. A comparison set is split into blocks of bounded weight, and each pair of blocks is a
*tile*, so a skewed bucket is spread over many tasks. A text is shuffled only to the tiles in which its sketch found a
likely match.

Step 3 is quadratic for a comparison set with more than one block of texts outside its core. Unless all such skewed
sets add up to only a few dozen tiles, they are first split into finer buckets that separate no near-duplicate pair,
and those buckets go through steps 2 and 3 instead.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediatally.llm.arrays import to_list_array, make_text_udf
from mediatally.llm.components import connected_components
from mediatally.llm.corpus import TEXT_KEY, select_keyed_texts
from mediatally.llm.crowds import build_rare_shingle_buckets
from mediatally.llm.minhash import SIGNATURE_SCHEMA, MinHash
from mediatally.operators.joins import splittable
from mediatally.schema import quote_names
from mediatally.session import (
    lookup_side,
    materialize,
    materialize_counting,
    materialize_with_sum,
    spread,
)

TEXTS_PER_BLOCK = 1_000
# A text's weight grows by one per this many shingles, which bounds a block's size in bytes as well as in rows.
_SHINGLES_PER_WEIGHT = 1_000
# Each side of a comparison set (core or non-core) is split into up to this many small blocks. More are added only
# once these reach full size.
_SMALL_BLOCK_FACTOR = 8
_LARGE_CORE_THRESHOLD = 8
# Comparing this many full tiles costs about as much as the extra stages needed to avoid them.
_SMALL_TILE_COUNT = 64


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_texts: int = TEXTS_PER_BLOCK
) -> DataFrame:
    """Link near-duplicate documents, and label each with the smallest id in its connected component.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``, and ``kept``, which is true for the
    document with the smallest id in each group. A text that is null or has no words is never linked. Rows with the same
    id share one group. A row with a null id is kept and belongs to no group. Texts are compared in full regardless of
    length, and an empty corpus gives no rows. ``block_texts`` controls the tile size and does not affect recall.
    """
    signatures, groups = _link(docs, minhash, block_texts)
    return signatures.join(groups, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("component_id").isNull().alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate group, preserving all columns."""
    _, groups = _link(docs, minhash, TEXTS_PER_BLOCK)
    return docs.join(groups.select("doc_id"), "doc_id", "left_anti").select(
        *quote_names(docs.columns)
    )


def _link(
    docs: DataFrame, minhash: MinHash, block_texts: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's signature, and the ``component_id`` of each ``doc_id`` except the smallest in its group."""
    texts = select_keyed_texts(docs)
    signature = make_text_udf(minhash.signatures, SIGNATURE_SCHEMA)("text").alias(
        "signature"
    )
    signatures = materialize(
        texts.select(*TEXT_KEY, signature).select(*TEXT_KEY, "signature.*")
    )

    eligible = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    id_ranges = eligible.groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    duplicates = eligible.join(
        splittable(id_ranges.filter("first_id < last_id")), "set_key"
    ).filter("doc_id > first_id")
    duplicates = materialize(duplicates.select("doc_id", "first_id", "text_hash"))

    members = _get_bucket_members(eligible.join(duplicates, TEXT_KEY, "left_anti"))
    candidate_ids = lookup_side(members.select("doc_id").distinct())
    verifier = _Judge(
        minhash,
        signatures=signatures.join(candidate_ids, "doc_id", "left_semi")
        .select(*TEXT_KEY, "bands", "sketch")
        .distinct(),
        texts=materialize(texts.join(candidate_ids, "doc_id", "left_semi").distinct()),
    )
    tiles = _build_tiles(_build_pivot_candidates(members), block_texts)
    groups = connected_components(
        verifier.links(tiles).union(duplicates.drop("text_hash"))
    )
    unresolved, groups = _split_skewed_buckets(
        _find_unresolved_buckets(members, groups), groups, verifier, block_texts
    )
    new_edges, new_edge_count = materialize_counting(
        verifier.links(_build_tiles(unresolved, block_texts))
    )
    if new_edge_count:
        groups = connected_components(groups.union(new_edges))
    return signatures, groups


def _get_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return one row per text and shared LSH bucket, with the bucket's ``size`` and ``pivot`` (its smallest id)."""
    entries = signatures.select(*TEXT_KEY, _weight(), "bands").distinct()
    entries = entries.select(
        *TEXT_KEY, "weight", F.posexplode("bands").alias("band", "bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    return materialize(entries.join(splittable(buckets.filter("size > 1")), "bucket"))


def _weight() -> Column:
    return (1 + F.floor(F.col("n_shingles") / _SHINGLES_PER_WEIGHT)).alias("weight")


def _build_pivot_candidates(members: DataFrame) -> DataFrame:
    """Build one comparison set per pivot, with all other texts in the pivot's buckets as its core."""
    assignment_exprs = "pivot AS arena", "0 AS band", "doc_id != pivot AS in_core"
    return materialize(
        members.selectExpr(
            *assignment_exprs, *TEXT_KEY, "doc_id AS group_id", "weight"
        ).distinct()
    )


def _find_unresolved_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Build one comparison set per bucket whose non-pivot members span several groups, with the largest as its core.

    Buckets that share a large core hold mostly the same texts across bands, so they are merged into one comparison set.
    """
    members = members.filter("size > 2 AND doc_id != pivot").join(
        groups, "doc_id", "left"
    )
    members = members.withColumn("group_id", F.coalesce("component_id", "doc_id"))
    group_sizes = members.groupBy("bucket", "group_id").agg(F.count("*").alias("texts"))
    buckets = group_sizes.groupBy("bucket").agg(
        F.expr("max(struct(texts, group_id)) AS core"), F.count("*").alias("parts")
    )
    has_large_core = F.col("core.texts") >= _LARGE_CORE_THRESHOLD
    candidates = members.join(splittable(buckets.filter("parts > 1")), "bucket").select(
        F.when(has_large_core, F.xxhash64("core.group_id"))
        .otherwise(F.col("bucket"))
        .alias("arena"),
        F.when(has_large_core, 0).otherwise(F.col("band")).alias("band"),
        (F.col("group_id") == F.col("core.group_id")).alias("in_core"),
        *TEXT_KEY,
        "group_id",
        "weight",
    )
    return materialize(candidates.distinct())


def _split_skewed_buckets(
    candidates: DataFrame, groups: DataFrame, verifier: "_Judge", block_texts: int
) -> tuple[DataFrame, DataFrame]:
    """Replace skewed comparison sets with their unresolved sub-buckets, and add the new pivot links to ``groups``."""
    non_core_counts = candidates.filter("NOT in_core").groupBy("arena").count()
    num_blocks = F.ceil(F.col("count") / block_texts)
    skewed, num_tiles = materialize_with_sum(
        non_core_counts.filter(num_blocks > 1),
        F.floor(num_blocks * (num_blocks + 1) / 2),
    )
    if num_tiles <= _SMALL_TILE_COUNT:
        return candidates, groups
    skewed_texts = verifier.texts.join(
        candidates.join(skewed, "arena", "left_semi"), TEXT_KEY, "left_semi"
    )
    sub_buckets = build_rare_shingle_buckets(
        spread(skewed_texts, *TEXT_KEY), verifier.minhash
    )
    sub_buckets = materialize(
        sub_buckets.select(
            "*", _weight(), F.col("pivot").alias("bucket"), F.lit(0).alias("band")
        )
    )
    groups = connected_components(
        groups.union(
            verifier.links(
                _build_tiles(_build_pivot_candidates(sub_buckets), block_texts)
            )
        )
    )
    # The groups have changed, so rehash the keys to keep these sets from merging with earlier ones of the same core.
    unresolved = _find_unresolved_buckets(sub_buckets, groups).withColumn(
        "arena", F.xxhash64("arena", F.lit("finer"))
    )
    return candidates.join(skewed, "arena", "left_anti").unionByName(unresolved), groups


def _build_tiles(candidates: DataFrame, block_texts: int) -> DataFrame:
    """Pair each non-core block of a comparison set with itself, the later non-core blocks and the core blocks."""
    in_core = F.col("in_core")
    core_blocks = F.col("core_blocks")
    outer_blocks = F.col("outer_blocks")

    def count_blocks(condition: Column) -> Column:
        full_blocks = (
            F.sum(F.when(condition, F.col("weight")).otherwise(0)) / block_texts
        )
        return F.ceil(
            F.greatest(
                full_blocks, F.least(full_blocks, F.lit(1)) * _SMALL_BLOCK_FACTOR
            )
        )

    block_counts = candidates.groupBy("arena").agg(
        count_blocks(in_core).alias("core_blocks"),
        count_blocks(~in_core).alias("outer_blocks"),
        F.count_if(~in_core).alias("outer_texts"),
    )
    num_paired_blocks = F.when(in_core, outer_blocks).otherwise(
        outer_blocks + core_blocks
    )
    return (
        candidates.join(splittable(block_counts), "arena")
        .withColumn(
            "block",
            F.when(in_core, outer_blocks + _assign_block(core_blocks)).otherwise(
                _assign_block(outer_blocks)
            ),
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)))
        .filter("block != other OR outer_texts > 1")
        .select(
            F.array(
                "arena", F.least("block", "other"), F.greatest("block", "other")
            ).alias("tile"),
            *TEXT_KEY,
            "group_id",
            (F.col("block") <= F.col("other")).alias("asks"),
            (F.col("block") >= F.col("other")).alias("answers"),
            "band",
        )
    )


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(*TEXT_KEY), num_blocks)


@dataclass(frozen=True)
class _Judge:
    """Verifies the candidate pairs in each tile and emits edges between groups."""

    minhash: MinHash
    signatures: DataFrame
    texts: DataFrame

    def links(self, tiles: DataFrame) -> DataFrame:
        """Compare each tile's left (``asks``) and right (``answers``) rows, skipping pairs sharing an earlier band."""
        minhash = self.minhash
        candidate_schema = "tile array<long>, doc_id long, text_hash int, group_id long, seat long, partners array<long>"
        candidates = tiles.join(self.signatures, TEXT_KEY).groupBy("tile")
        candidates = candidates.applyInArrow(
            lambda tile: _filter_by_sketch(tile, minhash), candidate_schema
        )
        texts_by_tile = candidates.join(self.texts, TEXT_KEY).groupBy("tile")
        return texts_by_tile.applyInArrow(
            lambda tile: _verify_by_shingle_sets(tile, minhash), "one long, other long"
        )


def _filter_by_sketch(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Return the rows in likely pairs, with a row id (``seat``) and the row ids to verify, most similar first."""
    sketches, bands = (_to_matrix(tile[name]) for name in ("sketch", "bands"))
    group_ids, is_left, is_right = (
        tile[name].to_numpy() for name in ("group_id", "asks", "answers")
    )
    estimates = minhash.estimate(sketches[is_left], sketches[is_right])
    rows, columns = np.nonzero(estimates >= minhash.least_estimate)
    left_idx = np.flatnonzero(is_left)[rows]
    right_idx = np.flatnonzero(is_right)[columns]
    # Within a single block each pair appears in both orders, so keep only one.
    mask = np.where(
        is_right[left_idx],
        group_ids[left_idx] > group_ids[right_idx],
        group_ids[left_idx] != group_ids[right_idx],
    )
    for earlier_band in bands.T[: tile["band"][0].as_py() if mask.any() else 0]:
        mask &= earlier_band[left_idx] != earlier_band[right_idx]
    left_idx = left_idx[mask]
    right_idx = right_idx[mask]
    order = np.lexsort((-estimates[rows, columns][mask], left_idx))
    # Assign row ids by key rather than input order, so that they are deterministic across task retries.
    row_ids = np.lexsort([tile[name].to_numpy() for name in TEXT_KEY]).argsort()
    result = tile.select(["tile", *TEXT_KEY, "group_id"]).append_column(
        "seat", [row_ids]
    )
    result = result.append_column(
        "partners",
        to_list_array(
            np.bincount(left_idx, minlength=len(tile)), row_ids[right_idx[order]]
        ),
    )
    return result.take(np.union1d(left_idx, right_idx))


def _verify_by_shingle_sets(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Link each group to the smallest group id reachable through verified pairs, skipping pairs already connected."""
    tile = tile.sort_by("seat")
    hashes, sizes = minhash.shingles(tile["text"].combine_chunks())
    shingle_sets = np.split(hashes, np.cumsum(sizes))
    row_ids = tile["seat"].to_numpy()
    group_ids = tile["group_id"].to_numpy()
    merged_ids = group_ids.copy()
    for i, candidate_row_ids in enumerate(tile["partners"].to_numpy()):
        if not len(candidate_row_ids):
            continue
        candidate_idx = np.searchsorted(row_ids, candidate_row_ids)
        for j, min_overlap in zip(
            candidate_idx.tolist(),
            minhash.least_overlap(sizes[i] + sizes[candidate_idx]).tolist(),
        ):
            if (
                merged_ids[i] != merged_ids[j]
                and _intersection_size(shingle_sets[i], shingle_sets[j]) >= min_overlap
            ):
                low, high = sorted(merged_ids[[i, j]])
                merged_ids[merged_ids == high] = low
    return pa.table({"one": group_ids, "other": merged_ids}).filter(
        group_ids != merged_ids
    )


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)
