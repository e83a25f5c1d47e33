"""Exact substring deduplication across documents, using one FM-index per shard.

Querying every shard with every document would be quadratic, so the data is sharded by content. The *anchor* of a window
of words is its minimizer: the minimum hash of its shorter n-grams, which is the same for identical windows. Consecutive
windows with the same anchor form a *passage*, and the anchor determines the only shard that can contain a match. Each
shard indexes the passages of earlier documents and queries the index with those of later documents.

To limit skew, identical passages are deduplicated before they reach their shard, and an anchor with too many distinct
passages is split into individual windows, each anchored by its own hash.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediatally.llm.arrays import (
    Words,
    counts_to_offsets,
    to_list_array,
    counts_to_group_ids,
    make_phrase_hasher,
    concat_ranges,
    records,
    make_text_udf,
)
from mediatally.llm.corpus import TEXT_KEY, select_keyed_texts
from mediatally.llm.expressions import words
from mediatally.llm.fm_index import FmIndex
from mediatally.operators.joins import join_null_safe, splittable
from mediatally.session import materialize, materialize_counting, materialize_with_sum

_WINDOWS_PER_PASSAGE = 64
_PASSAGES_SCHEMA = "array<struct<start: int, length: int, anchor: long, content: long>>"
_MATCHES_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in ("anchor", "content", "offset", "matched", "source_id")
)
_CLEANED_SCHEMA = "struct<text: string, n_words: long, n_removed: long, repeats: array<struct<start: long, end: long>>>"


@dataclass(frozen=True)
class ShardingConfig:
    """Sharding settings for the search. They do not affect the result.

    ``shard_passages`` is the approximate maximum number of passages per shard. An anchor with more than
    ``anchor_passages`` distinct passages is considered skewed and is split.
    """

    shard_passages: int = 16_000
    anchor_passages: int = 4_000


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Matching runs against the original input, so the first
    document keeps a passage, and repeats within a single document are preserved.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the original ``n_words``, ``n_removed``, and
    ``repeats``, the removed intervals as zero-based, half-open word offsets. Null text is treated as empty. Rows with
    the same id are not deduplicated against each other, and rows with a null id are excluded from matching. Texts are
    never truncated, and an empty corpus yields no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = select_keyed_texts(docs)
    occurrences_df, num_occurrences = _find_shared_passages(texts, window)
    occurrences_df, num_added = _split_skewed_anchors(
        occurrences_df, texts, window, sharding.anchor_passages
    )
    matches_df = _search_shards(
        occurrences_df,
        texts,
        window,
        shards=(num_occurrences + num_added) // sharding.shard_passages + 1,
    )

    match_start = F.col("start") + F.col("offset")
    repeats_df = (
        occurrences_df.join(matches_df, ["anchor", "content"])
        .filter("source_id < doc_id")
        .groupBy(*TEXT_KEY)
        .agg(
            F.collect_set(
                F.struct(
                    match_start.alias("start"),
                    (match_start + F.col("matched")).alias("end"),
                )
            ).alias("repeats")
        )
    )
    cleaned = make_text_udf(_remove_intervals, _CLEANED_SCHEMA)(
        "text", "repeats"
    ).alias("cleaned")
    return (
        join_null_safe(texts, repeats_df, TEXT_KEY, "left")
        .select("doc_id", cleaned)
        .select("doc_id", "cleaned.*")
    )


def _find_shared_passages(texts: DataFrame, window: int) -> tuple[DataFrame, int]:
    """Return the passage occurrences whose anchor appears in multiple documents, and their count.

    Each row includes the smallest and largest document id for its anchor.
    """
    passages = make_text_udf(
        partial(_extract_passages, window=window), _PASSAGES_SCHEMA
    )("text")
    occurrences_df = materialize(
        texts.filter("doc_id IS NOT NULL").select(*TEXT_KEY, F.inline(passages))
    )
    anchors_df = occurrences_df.groupBy("anchor").agg(
        F.min("doc_id").alias("anchor_first"), F.max("doc_id").alias("anchor_last")
    )
    return materialize_counting(
        occurrences_df.join(
            splittable(anchors_df.filter("anchor_first < anchor_last")), "anchor"
        )
    )


def _split_skewed_anchors(
    occurrences_df: DataFrame, texts: DataFrame, window: int, limit: int
) -> tuple[DataFrame, int]:
    """Explode the passages of skewed anchors into windows. Also return an upper bound on the distinct windows added."""
    anchor_stats = (
        occurrences_df.select("anchor", "content", "length")
        .distinct()
        .groupBy("anchor")
    )
    anchor_stats = anchor_stats.agg(
        F.count("*").alias("passages"),
        F.sum(F.col("length") - window + 1).alias("windows"),
    )
    skewed_df, num_added = materialize_with_sum(
        anchor_stats.filter(F.col("passages") > limit), F.col("windows")
    )
    if not num_added:
        return occurrences_df, 0
    offsets = F.explode(F.sequence(F.lit(0), F.col("length") - window))
    window_words = F.slice("words", F.col("start") + F.col("offset") + 1, window)
    windows_df = _join_document_words(
        occurrences_df.join(skewed_df, "anchor", "left_semi"), texts
    ).withColumn("offset", offsets)
    windows_df = windows_df.withColumns(
        {
            "start": F.col("start") + F.col("offset"),
            "length": F.lit(window),
            "anchor": F.xxhash64(window_words),
            "content": F.xxhash64("anchor", window_words),
        }
    )
    return (
        occurrences_df.join(skewed_df, "anchor", "left_anti").unionByName(
            windows_df.drop("words", "offset")
        ),
        num_added,
    )


def _search_shards(
    occurrences_df: DataFrame, texts: DataFrame, window: int, shards: int
) -> DataFrame:
    """Return the intervals of each distinct passage that occur in an earlier document, with the first such document."""
    # Pack text_hash and start into one long so that min_by takes both from the same row.
    packed_location = F.shiftleft(F.col("text_hash").cast("long"), 32) + F.col("start")
    passages_df = occurrences_df.groupBy("anchor", "content", "length").agg(
        F.min("doc_id").alias("doc_id"),
        F.max("doc_id").alias("last_id"),
        F.shiftright(F.min_by(packed_location, "doc_id"), 32)
        .cast("int")
        .alias("text_hash"),
        F.pmod(F.min_by(packed_location, "doc_id"), F.lit(1 << 32))
        .cast("int")
        .alias("start"),
        F.bool_or(F.col("doc_id") < F.col("anchor_last")).alias("indexed"),
        F.bool_or(F.col("doc_id") > F.col("anchor_first")).alias("streamed"),
    )
    passage_texts_df = _join_document_words(passages_df, texts).select(
        F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"),
        F.concat_ws(" ", F.slice("words", F.col("start") + 1, "length")).alias(
            "passage"
        ),
        *("anchor", "content", "doc_id", "last_id", "indexed", "streamed"),
    )
    result_schema = ", ".join(f"{name} long" for name in _MATCHES_SCHEMA.names)
    return passage_texts_df.groupBy("shard").applyInArrow(
        lambda shard: _search_shard(shard, window), result_schema
    )


def _join_document_words(occurrences_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the document's ``words`` to each occurrence, tokenizing it once. All joins reuse one shuffle of ``texts``."""
    occurrence_struct = F.struct(
        *(name for name in occurrences_df.columns if name not in TEXT_KEY)
    )
    by_document_df = occurrences_df.groupBy(*TEXT_KEY).agg(
        F.collect_set(occurrence_struct).alias("places")
    )
    tokenized_df = join_null_safe(texts, by_document_df, TEXT_KEY).select(
        *TEXT_KEY, words("text").alias("words"), "places"
    )
    return tokenized_df.select(*TEXT_KEY, "words", F.inline("places"))


def _extract_passages(texts: pa.Array, window: int) -> pa.Array:
    tokens = Words.between_spaces(texts)
    hash_ngrams = make_phrase_hasher(tokens.hashes())
    ngram_size = (window + 2) // 3
    min_hashes = hash_ngrams(np.arange(len(tokens.starts) - ngram_size + 1), ngram_size)
    span = 1
    while step := min(span, window - ngram_size + 1 - span):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step

    window_counts = (tokens.counts - window + 1).clip(min=0)
    starts = concat_ranges(tokens.bounds[:-1], window_counts)
    doc_indices = counts_to_group_ids(window_counts)
    anchors = min_hashes[starts]
    run_starts, run_lengths = _runs(doc_indices, anchors)
    run_starts, run_lengths = _runs(
        doc_indices,
        anchors,
        concat_ranges(np.zeros_like(run_starts), run_lengths) // _WINDOWS_PER_PASSAGE,
    )
    starts = starts[run_starts]
    doc_indices = doc_indices[run_starts]
    lengths = run_lengths + window - 1
    passages = records(
        start=(starts - tokens.bounds[doc_indices]).astype(np.int32),
        length=lengths.astype(np.int32),
        anchor=anchors[run_starts].view(np.int64),
        content=hash_ngrams(starts, lengths).view(np.int64),
    )
    return to_list_array(np.bincount(doc_indices, minlength=len(texts)), passages)


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    indexed = shard.filter(shard["indexed"]).sort_by("doc_id")
    queries = shard.filter(shard["streamed"])
    if not len(indexed) or not len(queries):
        return _MATCHES_SCHEMA.empty_table()
    indexed_words, query_words = (
        pc.split_pattern(table["passage"].combine_chunks(), " ")
        for table in (indexed, queries)
    )
    encoded = pa.concat_arrays(
        [indexed_words.flatten(), query_words.flatten()]
    ).dictionary_encode()
    indexed_lengths = indexed_words.value_lengths().to_numpy()
    query_lengths = query_words.value_lengths().to_numpy()
    indexed_symbols, query_symbols = np.split(
        encoded.indices.to_numpy() + 1, [indexed_lengths.sum()]
    )

    index = FmIndex(
        indexed_symbols, indexed_lengths, len(encoded.dictionary) + 1, threshold=window
    )
    match_lengths, index_rows = index.matching_statistics(query_symbols, query_lengths)
    hits = np.flatnonzero(match_lengths >= window)
    query_indices = counts_to_group_ids(query_lengths)[hits]
    source_ids = indexed["doc_id"].to_numpy()[index.first_sequence(index_rows[hits])]
    run_starts, run_lengths = _runs(
        query_indices, source_ids, hits - np.arange(len(hits))
    )
    query_indices = query_indices[run_starts]
    source_ids = source_ids[run_starts]
    keys = queries.select(["anchor", "content"]).take(query_indices).columns
    offsets = hits[run_starts] - counts_to_offsets(query_lengths)[query_indices]
    matches = pa.table(
        [*keys, offsets, run_lengths + window - 1, source_ids], _MATCHES_SCHEMA.names
    )
    return matches.filter(source_ids < queries["last_id"].to_numpy()[query_indices])


def _remove_intervals(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """Merge each text's overlapping intervals and remove the words they cover, including trailing whitespace."""
    tokens = Words.between_spaces(texts)
    intervals = repeats.flatten()
    doc_offsets = np.repeat(
        tokens.bounds[:-1], pc.fill_null(repeats.value_lengths(), 0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(
            intervals.field(endpoint).to_numpy() + doc_offsets,
            minlength=len(tokens.starts) + 1,
        )
        for endpoint in ("start", "end")
    )
    removed_indices = np.flatnonzero(np.cumsum(start_counts - end_counts))
    doc_indices = np.searchsorted(tokens.bounds, removed_indices, "right") - 1
    run_starts, run_lengths = _runs(
        doc_indices, removed_indices - np.arange(len(removed_indices))
    )
    global_starts = removed_indices[run_starts]
    run_doc_indices = doc_indices[run_starts]

    local_starts = global_starts - tokens.bounds[run_doc_indices]
    return records(
        text=_build_remaining_texts(
            tokens, run_doc_indices, global_starts, global_starts + run_lengths
        ),
        n_words=tokens.counts,
        n_removed=np.bincount(doc_indices, minlength=len(texts)),
        repeats=to_list_array(
            np.bincount(run_doc_indices, minlength=len(texts)),
            records(start=local_starts, end=local_starts + run_lengths),
        ),
    )


def _build_remaining_texts(
    tokens: Words,
    doc_indices: np.ndarray,
    word_starts: np.ndarray,
    word_ends: np.ndarray,
) -> pa.Array:
    content, (cursors, text_ends) = tokens.data.tobytes(), tokens.extents.tolist()
    cut_ends = np.append(tokens.starts, len(content))[word_ends]
    segments = [[] for _ in cursors]
    for doc_index, cut_start, cut_end in zip(
        doc_indices.tolist(), tokens.starts[word_starts].tolist(), cut_ends.tolist()
    ):
        segments[doc_index].append(content[cursors[doc_index] : cut_start])
        cursors[doc_index] = cut_end
    remaining_texts = [
        b"".join([*doc_segments, content[cursor:end]])
        for doc_segments, cursor, end in zip(segments, cursors, text_ends)
    ]
    return pa.array(remaining_texts, pa.binary()).view(pa.string())


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive elements with identical keys."""
    run_starts = np.ones(len(keys[0]), bool)
    run_starts[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    run_starts = np.flatnonzero(run_starts)
    return run_starts, np.diff(run_starts, append=len(keys[0]))
