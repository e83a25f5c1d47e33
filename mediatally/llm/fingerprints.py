"""Threshold-scaled sketches: a text's fingerprint is every shingle hash that falls below a fixed fraction.

Whether a shingle is kept does not depend on its text. So a sketch grows with its text, the sketch of a union is the
union of the sketches, and a short text's sketch is a subset of that of any text which contains it. That allows
containment estimates between texts of very different sizes, which sketches of a fixed size cannot give.

Only built-in functions run.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediatally.llm.expressions import let, index_range
from mediatally.operators.joins import splittable
from mediatally.schema import column, quote_names

# The scripts that put no spaces between words: Thai, Lao, Tibetan, Myanmar, Khmer, kana and ideographs.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{109F}\x{1780}-\x{17FF}\x{3000}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
_WORD_PATTERN = (
    rf"[^\x20\x09-\x0D{_UNSPACED_SCRIPT_RANGES}]{{1,24}}+|[{_UNSPACED_SCRIPT_RANGES}]"
)


@dataclass(frozen=True)
class ScaledSketch:
    """Keeps one in ``scale`` of the different runs of ``shingle_words`` lower-cased words.

    A shorter text is one run. In scripts without spaces each character is a word, and any other word is cut after 24
    characters, so that a sketch grows with its text whatever that is made of.
    """

    scale: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.scale < 1 or self.shingle_words < 1:
            raise ValueError("the scale and the shingle length must be at least 1")

    def of(self, text: Column | str) -> Column:
        """A text's sketch: its kept 63-bit hashes in ascending order. It is empty for a null text or no words."""

        def shingles(hashes: Column) -> Column:
            count = F.greatest(
                F.size(hashes) - self.shingle_words + 1,
                F.least(F.size(hashes), F.lit(1)),
            )

            def shingle(first: Column) -> Column:
                run = (
                    F.get(hashes, first + step) for step in range(self.shingle_words)
                )
                return F.shiftrightunsigned(F.xxhash64(*run), 1)

            return F.transform(index_range(count), shingle)

        words = F.regexp_extract_all(
            F.lower(F.coalesce(column(text), F.lit(""))), F.lit(_WORD_PATTERN), 0
        )
        word_hashes = F.transform(words, lambda word: F.xxhash64(word))
        return F.sort_array(F.array_distinct(self.thin(let(word_hashes, shingles))))

    def thin(self, sketch: Column) -> Column:
        """Bring a sketch of a smaller scale to this one, without its text."""
        return F.filter(sketch, lambda value: value <= (2**63 - 1) // self.scale)


def add_fingerprints(
    docs: DataFrame, text: str = "text", sketch: ScaledSketch = ScaledSketch()
) -> DataFrame:
    """Add each row's ``fingerprint``, and ``estimated_shingles``, the number of different shingles that it stands for.

    Equal texts get equal fingerprints. That of a null or empty text is empty, and that of a very short one may be.
    A text of any length is sketched whole, an empty table stays empty, and columns of these two names are replaced.
    """
    marked = docs.withColumn("fingerprint", sketch.of(text))
    return marked.withColumn(
        "estimated_shingles", F.size("fingerprint").cast("long") * sketch.scale
    )


def merge(one: Column, other: Column) -> Column:
    """The fingerprint of the shingles of both texts together."""
    return F.sort_array(F.array_union(one, other))


def containment(part: Column, whole: Column) -> Column:
    """The estimated share of the part's shingles that the whole has too; null if the part's fingerprint is empty."""
    return F.try_divide(F.size(F.array_intersect(part, whole)), F.size(part))


def resemblance(one: Column, other: Column) -> Column:
    """The estimated Jaccard similarity; null if both fingerprints are empty, as they then say nothing."""
    shared = F.size(F.array_intersect(one, other))
    return let(
        shared, lambda count: F.try_divide(count, F.size(one) + F.size(other) - count)
    )


def fingerprint_similarity(
    one: Column, other: Column, texts_are_equal: Column
) -> Column:
    """The ``resemblance``, which for two empty fingerprints is 1 if their texts are equal and else 0."""
    return F.coalesce(resemblance(one, other), texts_are_equal.cast("double"))


def merge_fingerprints_by_group(
    fingerprinted: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """The merged fingerprint of each group, or of all rows, as one row per ``shingle_hash``, at any size."""
    return fingerprinted.select(
        *quote_names(groups), F.explode("fingerprint").alias("shingle_hash")
    ).distinct()


def compute_containment(fingerprinted: DataFrame, merged: DataFrame) -> DataFrame:
    """For each ``doc_id``, the ``containment`` of its fingerprints in one merged fingerprint, such as a corpus's."""
    known = merged.select("shingle_hash", F.lit(1.0).alias("known")).distinct()
    hashes = fingerprinted.select(
        "doc_id", F.explode_outer("fingerprint").alias("shingle_hash")
    )
    share = F.try_divide(F.count("known"), F.count("shingle_hash")).alias("containment")
    return (
        hashes.join(splittable(known), "shingle_hash", "left")
        .groupBy("doc_id")
        .agg(share)
    )


def serialize_fingerprint(fingerprint: Column, text: Column) -> Column:
    """A fingerprint as hexadecimal numbers between commas. An empty one is ``=`` and a hash of its whole text."""
    listed = F.concat_ws(",", F.transform(fingerprint, F.hex))
    return F.lower(
        F.when(F.size(fingerprint) > 0, listed).otherwise(
            F.concat(F.lit("="), F.hex(F.xxhash64(text)))
        )
    )
