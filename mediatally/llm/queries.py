"""Predefined queries that apply the corpus operators to a folder of tables.

They read ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding, label).
"""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mediatally.llm.clustering import (
    Clustering,
    assign_clusters,
    describe_clusters,
    fit_centroids,
)
from mediatally.llm.decontamination import flag_leaks
from mediatally.llm.expressions import WHITE_SPACE
from mediatally.llm.language import identify_languages, train_language_model
from mediatally.llm.licenses import scan_licenses
from mediatally.llm.minhash import MinHash
from mediatally.llm.mixing import MixTarget, mix_sources
from mediatally.llm.near_duplicates import find_near_duplicate_groups
from mediatally.llm.pii import detect_pii
from mediatally.llm.product_codes import (
    ProductQuantizerConfig,
    get_most_common_length,
    encode,
    train_codebooks,
)
from mediatally.llm.substrings import remove_duplicate_substrings
from mediatally.llm.token_files import read_token_files, write_token_files
from mediatally.llm.toxicity import ClassifierChain, score_toxicity, train_chain
from mediatally.llm.vectors import quantise
from mediatally.operators.aggregate import with_group_total
from mediatally.session import materialize, materialize_with_sum, new_scratch_path
from mediatally.sources.tables import read_table

FLATTENED_MIX_TARGET = MixTarget(entropy=0.95, max_epochs=4.0, from_natural=True)
"""Near-uniform source weights, with upsampling of small sources capped at four epochs."""

_CORE_PII_TYPES = ("email", "ip", "card", "phone")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of its email, IP, card and phone spans."""
    spans = F.col("pii_spans")

    def filter_spans(*pii_types: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*pii_types))

    def serialize_spans(selected_spans: Column) -> Column:
        span_strings = F.transform(
            selected_spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.concat_ws(",", span_strings)

    return detect_pii(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(pii_type)).cast("long").alias(f"n_{pii_type}")
            for pii_type in _CORE_PII_TYPES
        ),
        F.sha2(serialize_spans(filter_spans(*_CORE_PII_TYPES)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(spans).alias("spans"),
        spans["score"].alias("scores"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the corpus to the same word count with flattened source weights, one row per document and epoch."""
    mixed_df = mix_sources(read_table(spark, folder, "documents"), FLATTENED_MIX_TARGET)
    return mixed_df.select(
        "doc_id",
        "source",
        "n_tokens",
        "weight",
        "epoch",
        "block",
        "mix_order",
        "block_order",
    )


def labelled_chain(docs: DataFrame, labels: DataFrame) -> ClassifierChain:
    """Train a classifier chain on the quality and toxicity labels that predicts ``junk`` first, then ``toxic``."""
    categories_df = labels.select(
        "doc_id", (F.col("quality") == 0).alias("junk"), "toxic"
    )
    return train_chain(docs, categories_df, ["junk", "toxic"])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity flag and its predicted ``toxic`` and ``junk`` probabilities."""
    docs = read_table(spark, folder, "documents")
    scores = F.col("toxicity")
    return score_toxicity(
        docs, labelled_chain(docs, read_table(spark, folder, "labels"))
    ).select(
        "doc_id",
        (scores["toxic"] >= 0.5).alias("toxic"),
        scores["toxic"].alias("toxic_score"),
        scores["junk"].alias("junk_score"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word windows seen in earlier documents and return word counts and a digest of the remaining text."""
    normalized_text = F.trim(F.regexp_replace("text", f"{WHITE_SPACE}+", " "))
    deduplicated_df = remove_duplicate_substrings(
        read_table(spark, folder, "documents")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag and list the benchmark items in each document, whether verbatim or with other numbers, names and units."""
    return flag_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's primary license and all detected license passages."""
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id", "license_id", "licenses"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.8 over four-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"), MinHash(shingle_words=4)
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score")
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each valid vector to the nearest of 40 centroids, with its distance and the cluster and total inertia."""
    vectors_df = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    points = materialize(quantise(vectors_df, scale=256, dimensions=64))
    centroids = fit_centroids(points, Clustering(clusters=40, rounds=5, seed=2))
    assigned_df = materialize(assign_clusters(points, centroids).drop("point"))
    cluster_stats_df, total_inertia = materialize_with_sum(
        describe_clusters(assigned_df, centroids), F.col("inertia")
    )
    clusters_df = cluster_stats_df.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(total_inertia).cast("long").alias("inertia"),
        F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias(
            "centroid_sha256"
        ),
    )
    # The cluster table has one row per centroid, so it is small enough to broadcast.
    return assigned_df.join(F.broadcast(clusters_df), "cluster").select(
        *assigned_df.columns, *clusters_df.columns[1:]
    )


def document_tokens(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write token files, read them back, and return each document's offset, token count and token id checksum.

    The tokenizer is ``byte_bpe_50k.json`` in ``tokenizer_folder``, which defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    output_path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, folder, "documents"), output_path, tokenizer_file, end_id=0
    )
    tokens_df = read_token_files(spark, output_path, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid vector's 8-byte PQ code, its quantization error, its label's total error and a codebook digest.

    If the vectors differ in length, only those of the most common length are encoded.
    """
    config = ProductQuantizerConfig(parts=8, entries=16, rounds=6)
    vectors_df = read_table(spark, folder, "embeddings").select(
        "vec_id", "label", "embedding"
    )
    points = materialize(quantise(vectors_df, scale=4096))
    points = points.filter(
        F.size("point") == get_most_common_length(points, config.parts)
    )
    codebooks = train_codebooks(points, config)
    encoded_df = with_group_total(
        materialize(encode(points, codebooks).drop("point")),
        ["label"],
        "error",
        "label_error",
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel().tolist())).encode()
    ).hexdigest()
    hex_code = F.lower(F.hex("code")).alias("code")
    return encoded_df.select(
        "vec_id",
        hex_code,
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
