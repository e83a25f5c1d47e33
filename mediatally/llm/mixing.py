"""Temperature mixing: weighing sources by a power of their token shares, and drawing a corpus with those weights.

Only built-in functions run. All planning works on token counts; the texts are read twice and never shuffled, unless
there are too many sources for their plan to be broadcast.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediatally.functions.draws import uniform
from mediatally.operators.joins import join_null_safe
from mediatally.operators.ranking import add_running_total
from mediatally.schema import quote_names, require_columns
from mediatally.session import lookup_side, materialize, materialize_with_sum

# Each pass over the sources tries all midpoints of five bisection steps at once.
_BISECTION_PASSES = 4
_STEPS_PER_PASS = 5
_TOLERANCE = 1e-9


def count_words(text: Column) -> Column:
    """The number of runs of characters between white space."""
    return F.regexp_count(text, F.lit(r"\S+"))


@dataclass(frozen=True)
class MixTarget:
    """What the mix should be like. Exponent 1 keeps the natural shares, and exponent 0 makes all sources equal.

    The exponent is lowered until the weights' entropy reaches the share ``entropy`` of its maximum, or until some
    source would be read more than ``max_epochs`` times, whichever comes first; either may be ``None``. With
    ``from_natural``, that share is of the way from the natural entropy to the maximum, so that the target binds however
    even the sources already are. ``budget`` is the number of tokens to draw, by default as many as the corpus has.
    """

    entropy: float | None = 0.95
    max_epochs: float | None = 4.0
    budget: int | None = None
    from_natural: bool = False


def compute_source_weights(
    sizes: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Sum rows of ``source`` and ``tokens``, and add the ``exponent`` and each source's ``weight`` and token ``quota``.

    Sources without tokens are left out. A budget that no exponent can meet within ``max_epochs`` is a ``ValueError``.
    """
    totals = (
        sizes.groupBy("source")
        .agg(F.sum("tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    sources, corpus_tokens = materialize_with_sum(totals, F.col("tokens"))
    budget = corpus_tokens if target.budget is None else target.budget
    if (
        corpus_tokens
        and target.max_epochs is not None
        and budget > target.max_epochs * corpus_tokens
    ):
        raise ValueError(
            f"{budget} tokens are more than {target.max_epochs} epochs of {corpus_tokens} tokens"
        )
    exponent, total = (
        _bisect_exponent(sources, target, budget) if corpus_tokens else (1.0, 1.0)
    )
    weight = F.pow("tokens", F.lit(exponent)) / total
    quota = F.round(weight * budget).cast("long")
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
    )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    count_tokens: Callable[[Column], Column] = count_words,
    block_tokens: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Repeat or leave out documents so that each ``source`` fills its quota of tokens.

    A source's documents are dealt into blocks of about ``block_tokens``, and each epoch reads the blocks in an order of
    its own. The source is read for whole epochs and then up to the last document that fits its quota. So its documents
    differ by at most one repetition, and the draw depends on the seed and the rows, not on their partitioning.

    Each drawn row has the input's columns, then ``n_tokens``, its source's ``weight``, its ``epoch`` and ``block``,
    ``mix_order`` and ``block_order``; input columns of these names are replaced. Sorting by the last two interleaves
    the blocks of all sources evenly, keeps repetitions far apart, and shuffles each block.

    Null is a source like any other. A null or empty text costs nothing and goes with its block, but a source that has
    only such texts is left out. Rows that are equal in ``doc_id``, source and text are drawn together. A text of any
    length is drawn whole or not at all, and an empty corpus gives an empty mix.
    """
    require_columns(docs, ["doc_id", "text", "source"], "the corpus")
    added = ["n_tokens", "weight", "epoch", "block", "mix_order", "block_order"]
    rows = docs.select(
        "source",
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot"),
        F.zeroifnull(count_tokens(F.col("text"))).cast("long").alias("n_tokens"),
        F.struct(*quote_names(docs.drop(*added).columns)).alias("document"),
    )
    sizes = materialize(rows.drop("document"))
    weights = compute_source_weights(
        sizes.withColumnRenamed("n_tokens", "tokens"), target
    )
    plan = weights.filter("quota > 0").selectExpr(
        "source",
        "weight",
        f"ceil(tokens / {block_tokens}) AS blocks",
        "quota / tokens AS epochs",
        "quota DIV tokens AS whole_epochs",
        "quota % tokens AS rest",
    )
    stops = _find_partial_epoch_cutoffs(
        join_null_safe(sizes, lookup_side(plan.filter("rest > 0")), ["source"]), seed
    )
    plan = lookup_side(join_null_safe(plan, stops, ["source"], "left"))

    place = F.struct(_block_rank(seed, "epoch").alias("rank"), "block", "lot")
    return (
        join_null_safe(rows, plan, ["source"])
        .withColumn("block", F.pmod("lot", "blocks"))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), "whole_epochs")))
        .filter((F.col("epoch") < F.col("whole_epochs")) | (place < F.col("stop")))
        .withColumn("mix_order", (F.col("epoch") + place["rank"]) / F.col("epochs"))
        .withColumn("block_order", F.xxhash64("lot", "epoch"))
        .select("document.*", *added)
    )


def _bisect_exponent(
    sources: DataFrame, target: MixTarget, budget: int
) -> tuple[float, float]:
    """The least exponent up to 1 whose mix is not too flat, and the sum of the sources' tokens to that power.

    Both the entropy and the epochs of the smallest source fall as the exponent rises.
    """
    power = F.pow("tokens", "exponent")
    logarithm = F.col("exponent") * F.log("tokens")
    total = F.sum(power)
    too_flat = F.lit(False)
    if target.entropy is not None:
        entropy = F.log(total) - F.sum(power * logarithm) / total
        least = (
            sources.withColumn("exponent", F.lit(1.0)).agg(entropy).first()[0]
            if target.from_natural
            else 0.0
        )
        too_flat |= (
            entropy
            > least + target.entropy * (F.log(F.count("*")) - least) + _TOLERANCE
        )
    if target.max_epochs is not None:
        too_flat |= (
            F.max(power / F.col("tokens")) / total * budget
            > target.max_epochs + _TOLERANCE
        )

    high, width, parts = 1.0, 1.0, 2**_STEPS_PER_PASS
    for _ in range(_BISECTION_PASSES):
        width /= parts
        tried = sources.withColumn(
            "exponent",
            F.explode(F.lit([high - width * part for part in range(parts + 1)])),
        )
        outcomes = sorted(
            tried.groupBy("exponent")
            .agg(total.alias("total"), too_flat.alias("too_flat"))
            .collect()
        )
        best = next(
            (outcome for outcome in outcomes if not outcome.too_flat), outcomes[-1]
        )
        high = best.exponent
        if best.too_flat or high == 0:
            break
    return best.exponent, best.total


def _find_partial_epoch_cutoffs(sizes: DataFrame, seed: int) -> DataFrame:
    """For each source, the ``stop`` in its partial epoch: the place of the first document that does not fit."""
    sizes = sizes.withColumn("block", F.pmod("lot", "blocks")).withColumn(
        "rank", _block_rank(seed, "whole_epochs")
    )
    blocks = sizes.groupBy("source", "rest", "rank", "block").agg(
        F.sum("n_tokens").alias("tokens")
    )
    blocks = add_running_total(
        blocks, ["source"], ["rank", "block"], "tokens", "reached"
    )
    last_blocks = blocks.filter("reached > rest AND reached - tokens <= rest")
    last_blocks = lookup_side(
        last_blocks.selectExpr("source", "block", "rest - (reached - tokens) AS room")
    )

    lots = join_null_safe(sizes, last_blocks, ["source", "block"])
    lots = lots.groupBy("source", "room", "rank", "block", "lot").agg(
        F.sum("n_tokens").alias("tokens")
    )
    lots = lots.withColumn(
        "reached", F.sum("tokens").over(Window.partitionBy("source").orderBy("lot"))
    )
    return (
        lots.filter("reached > room")
        .groupBy("source")
        .agg(F.min(F.struct("rank", "block", "lot")).alias("stop"))
    )


def _block_rank(seed: int, epoch: str) -> Column:
    return uniform(seed, "block order", ["source", epoch, "block"])
