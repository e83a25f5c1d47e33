"""Summaries for validating operator output: conversation round-trip digests and fingerprint similarity after edits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediatally.llm.chat import ChatTemplate, format_conversations
from mediatally.llm.fingerprints import (
    add_fingerprints,
    serialize_fingerprint,
    containment,
    fingerprint_similarity,
)
from mediatally.llm.neighbours import with_next_row


def compute_conversation_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute digests of each conversation's turns and loss-mask text, parsed back from its formatted windows."""
    windows = format_conversations(turns, template)

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    new_turns = F.filter(
        template.parse(F.col("text")), lambda _, index: index >= F.col("repeated_turns")
    )
    window_content = F.struct(
        "first_turn",
        F.concat_ws("", F.transform("parsed", serialize_turn)).alias("transcript"),
        F.concat_ws("", template.targets(F.col("text"), F.col("loss_spans"))).alias(
            "answers"
        ),
    )
    # Hashing a conversation requires collecting it into one row; the operator itself collects only bounded sections.
    conversations = (
        windows.withColumn("parsed", new_turns)
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("parsed")).alias("n_turns"),
            F.sort_array(F.collect_list(window_content)).alias("pieces"),
            F.sum(F.length("text")).alias("formatted_chars"),
            F.count("*").alias("n_windows"),
        )
    )
    answers = F.concat_ws("", "pieces.answers")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.concat_ws("", "pieces.transcript"), 256).alias("turns_sha256"),
        F.length(answers).cast("long").alias("loss_chars"),
        F.sha2(answers, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )


def pair_adjacent_fingerprints(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id``, ``text`` and ``fingerprint``, with the following document's values in ``next``.

    Null text is treated as empty.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return with_next_row(
        add_fingerprints(texts).select("doc_id", "text", "fingerprint")
    )


def compute_edit_similarity(paired_docs: DataFrame) -> DataFrame:
    """Compute each text's similarity to its edited version and to the next document.

    Expects the output of ``pair_adjacent_fingerprints`` with an additional ``edited`` text column.
    """
    fingerprinted = add_fingerprints(
        paired_docs.withColumnRenamed("fingerprint", "own"), "edited"
    )
    text = F.col("text")
    original_fp = F.col("own")
    edited_fp = F.col("other")
    return fingerprinted.withColumnRenamed("fingerprint", "other").select(
        "doc_id",
        F.length(text).cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        serialize_fingerprint(original_fp, text).alias("fingerprint"),
        serialize_fingerprint(edited_fp, F.col("edited")).alias("edited_fingerprint"),
        fingerprint_similarity(original_fp, edited_fp, text == F.col("edited")).alias(
            "near_edited"
        ),
        fingerprint_similarity(
            original_fp, F.col("next.fingerprint"), text == F.col("next.text")
        ).alias("near_next"),
        containment(original_fp, edited_fp).alias("contained_in_edited"),
    )
