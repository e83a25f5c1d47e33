"""Finding benchmark items in a corpus, also where their numbers, names or units were exchanged.

Both sides are canonicalised, and windows of their words and of their templates are joined by 64-bit hashes. The
template hits of one item that follow each other in a document form an *occurrence*. A real re-parameterisation fills
the slots of an occurrence consistently: where the item repeats a value, the document repeats its replacement, and
different names stay different.

Items that are re-parameterisations of each other form a *class*, which is searched as one item. So a benchmark that was
made from a few templates costs no more than those. Many classes may also share a stock phrase that many documents use.
Each sets aside its most widely shared windows, as many as cannot make a leak by themselves. Only its other, *telling*
windows pair it with a document, and the stock ones are then looked up for these pairs. That loses no leak.

Only built-in functions run. The corpus meets just the hashes of the benchmark's windows, which are broadcast if they
are few enough. The values in the slots are then looked up for the hits alone.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediatally.llm.corpus import TEXT_KEY, select_keyed_texts, exclude_documents
from mediatally.llm.expressions import index_range
from mediatally.llm.templates import (
    NAME,
    NUMBER,
    MAX_TERM_WORDS,
    UNIT,
    canonicalise,
    split_term,
)
from mediatally.operators.joins import splittable
from mediatally.schema import require_columns
from mediatally.session import lookup_side, materialize

_PAIR_COLUMNS = [*TEXT_KEY, "class_key", "item_id", "needed", "item_terms"]
# The kinds of slots that a search leaves open: none for verbatim copies, and no names for copies whose case hides them.
_TEMPLATE_VARIANTS = ([], [NUMBER, UNIT, NAME], [NUMBER, UNIT])


@dataclass(frozen=True)
class ContaminationRule:
    """A document leaks an item if matching windows of ``window`` words or terms cover ``min_words`` of its words.

    A shorter item has to be covered wholly, and one shorter than a window is a window of its own. A window counts if it
    is verbatim or its occurrence is consistent. An occurrence goes on where up to ``max_drift`` terms were added or
    left out. The evidence is *weak* if under ``min_fixed_words`` words were found as they are, not just as slots: so
    for an item of three words, or a row of any numbers. Weak evidence is reported, but rejects a document only with
    ``weak_counts``.
    """

    window: int = 8
    min_words: int = 13
    min_fixed_words: int = 5
    max_drift: int = 4
    weak_counts: bool = False

    def __post_init__(self) -> None:
        if min(self.window, self.min_words) < 1:
            raise ValueError("the window and the words to cover must be at least 1")


def assign_item_classes(benchmark: DataFrame) -> DataFrame:
    """Each ``item_id`` with the smallest id of its class, ``class_item_id``, under which its leaks are reported.

    A class has one template, and the same slots repeat a value in all its items. Items without words have no row.
    """
    members = _add_class_keys(benchmark).select("item_id", "class_key").distinct()
    firsts = members.groupBy("class_key").agg(F.min("item_id").alias("class_item_id"))
    return members.join(splittable(firsts), "class_key").drop("class_key")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """One row per ``doc_id`` and class that it leaks, by its first ``item_id``; the benchmark has that and ``text``.

    ``coverage`` is the share of the item's terms that were found, ``reparameterised`` tells whether any was found only
    as a slot, and ``weak`` marks weak evidence. Texts of any length are searched whole, and null and empty ones match
    nothing. Rows with equal ids are searched one by one and reported together, and documents without an id are not
    searched. An empty corpus or benchmark has no leaks. Other columns are ignored.
    """
    known = _flag_distinctive_windows(
        materialize(_build_class_windows(materialize(_add_class_keys(benchmark)), rule))
    )
    texts = select_keyed_texts(docs).filter("doc_id IS NOT NULL")
    hits = materialize(_add_slot_values(_find_hits(texts, known), texts, rule.window))
    return _judge(_join_class_windows(hits, known), rule)


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """One row per input row: ``doc_id``, ``contaminated``, its leaked ``item_ids`` and their greatest ``coverage``.

    ``weak_item_ids`` lists the classes whose evidence did not count.
    """

    def listed(condition: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(condition, F.col("item_id"))))

    leaks = (
        find_leaks(docs, benchmark, rule)
        .groupBy("doc_id")
        .agg(
            listed(_counts_as_leak(rule)).alias("item_ids"),
            F.max(F.when(_counts_as_leak(rule), F.col("coverage"))).alias("coverage"),
            listed(~_counts_as_leak(rule)).alias("weak_item_ids"),
        )
    )
    return (
        docs.select("doc_id")
        .join(leaks, "doc_id", "left")
        .select(
            "doc_id",
            F.col("coverage").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.zeroifnull("coverage").alias("coverage"),
            F.coalesce("weak_item_ids", F.array()).alias("weak_item_ids"),
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Keep, with all their columns, the rows whose ``doc_id`` leaks no item."""
    return exclude_documents(
        docs, find_leaks(docs, benchmark, rule).filter(_counts_as_leak(rule))
    )


def _counts_as_leak(rule: ContaminationRule) -> Column:
    return ~F.col("weak") | F.lit(rule.weak_counts)


def _add_class_keys(benchmark: DataFrame) -> DataFrame:
    """The items with ``class_key`` and ``labels``: for each slot, where its value first stands, negative for a name."""
    require_columns(benchmark, ["item_id", "text"], "the benchmark")

    def label(term: Column, slot: Column) -> Column:
        first = F.array_position("terms", term)
        return (
            F.when(slot == NAME, -first)
            .when(slot.isin(NUMBER, UNIT), first)
            .otherwise(0)
        )

    items = canonicalise(benchmark.select("item_id", "text")).filter(
        F.size("terms") > 0
    )
    items = items.withColumn("labels", F.zip_with("terms", "template", label))
    return items.withColumn("class_key", F.xxhash64("template", "labels"))


def _build_class_windows(items: DataFrame, rule: ContaminationRule) -> DataFrame:
    """The different windows of each class in all forms, with their ``key`` and the ``places`` of their words.

    A word's place is that of its term and then its own in the term, so that places agree among the items of a class.
    Each row also has its class's first ``item_id``, and the number of words that are ``needed`` for a leak.
    """
    forms = items.withColumn(
        "open", F.explode(F.array(*map(F.lit, _TEMPLATE_VARIANTS)))
    )
    forms = forms.withColumn("steps", F.flatten(F.transform("template", _steps)))
    forms = forms.withColumn("width", F.least(F.size("steps"), F.lit(rule.window)))
    windows = forms.withColumn(
        "first", F.explode(index_range(F.size("steps") - F.col("width") + 1))
    )
    windows = windows.withColumn("steps", F.slice("steps", F.col("first") + 1, "width"))

    verbatim = F.size("open") == 0
    fixed = F.filter("steps", lambda step: step["label"] == 0)
    described = windows.filter(verbatim | (F.size(fixed) < F.col("width"))).select(
        "class_key",
        "width",
        F.size("terms").alias("item_terms"),
        F.xxhash64(verbatim, "steps.hash").alias("key"),
        F.when(~verbatim, F.col("steps.term")[0]).alias("item_at"),
        F.col("steps.label").alias("labels"),
        F.flatten("steps.places").alias("places"),
        F.flatten(fixed["places"]).alias("fixed"),
    )
    needed = F.least(F.min(F.size("words")), F.lit(rule.min_words)).alias("needed")
    classes = items.groupBy("class_key").agg(F.min("item_id").alias("item_id"), needed)
    return described.distinct().join(lookup_side(classes), "class_key")


def _steps(slot: Column, at: Column) -> Column:
    """What a text must have in place of one term: a slot of its kind if that is ``open``, and else its words."""
    words = split_term(F.col("terms")[at])

    def step(token: Column, label: Column, places: Column) -> Column:
        return F.struct(
            F.xxhash64(token).alias("hash"),
            at.alias("term"),
            label.alias("label"),
            places.alias("places"),
        )

    as_slot = F.array(
        step(
            slot,
            F.col("labels")[at],
            F.transform(words, lambda _, own: at * MAX_TERM_WORDS + own),
        )
    )
    as_words = F.transform(
        words,
        lambda word, own: step(word, F.lit(0), F.array(at * MAX_TERM_WORDS + own)),
    )
    return F.when(F.array_contains("open", slot), as_slot).otherwise(as_words)


def _flag_distinctive_windows(windows: DataFrame) -> DataFrame:
    """Add ``telling``. A class's other windows are shared more widely, and cover fewer words than it needs."""
    shared = lookup_side(
        windows.groupBy("key").agg(F.count("*").alias("uses")).filter("uses > 1")
    )
    if shared.isEmpty():
        return windows.withColumn("telling", F.lit(True))
    places = windows.join(shared, "key").withColumn("place", F.explode("places"))
    places = places.groupBy("class_key", "needed", "place").agg(
        F.max("uses").alias("uses")
    )
    most_uses = F.get(
        F.sort_array(F.collect_list("uses"), asc=False), F.col("needed") - 1
    )
    limits = places.groupBy("class_key", "needed").agg(
        F.coalesce(most_uses, F.lit(1)).alias("most_uses")
    )
    marked = windows.join(shared, "key", "left").join(
        lookup_side(limits.drop("needed")), "class_key", "left"
    )
    marked = marked.withColumn("telling", F.expr("uses IS NULL OR uses <= most_uses"))
    return materialize(marked.drop("uses", "most_uses"))


def _find_hits(texts: DataFrame, known: DataFrame) -> DataFrame:
    """For each text with a telling one, its ``hits``: the places whose words or template have a known ``key``."""
    widths = known.agg(F.collect_set("width")).first()[0] or [1]
    hashes = (
        F.transform(form, lambda token: F.xxhash64(token)).alias(form)
        for form in ("words", "template")
    )
    windows = (
        canonicalise(texts)
        .select(*TEXT_KEY, *hashes)
        .withColumn("at", F.explode(index_range(F.size("words"))))
    )

    def key(form: str, width: int) -> Column:
        return F.xxhash64(
            F.lit(form == "words"),
            *(F.get(form, F.col("at") + step) for step in range(width))
        )

    keys = F.array(
        *(key(form, width) for width in widths for form in ("words", "template"))
    )
    any_telling = F.bool_or("telling").alias("telling")
    hashed = windows.select(*TEXT_KEY, "at", F.explode(keys).alias("key"))
    hits = hashed.join(
        lookup_side(known.groupBy("key").agg(any_telling)), "key"
    ).groupBy(*TEXT_KEY)
    hits = hits.agg(F.collect_set(F.struct("at", "key")).alias("hits"), any_telling)
    return materialize(hits.filter("telling").drop("telling"))


def _add_slot_values(hits: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """One row per hit, with hashes of the ``values`` that the text has in its window."""
    suspects = texts.join(
        lookup_side(hits.select("doc_id")), "doc_id", "left_semi"
    ).distinct()
    values = F.transform("terms", lambda term: F.xxhash64(term)).alias("values")
    each = (
        canonicalise(suspects.join(hits, TEXT_KEY))
        .select(*TEXT_KEY, values, "hits")
        .select("*", F.inline("hits"))
    )
    return each.withColumn("values", F.slice("values", F.col("at") + 1, window)).drop(
        "hits"
    )


def _join_class_windows(hits: DataFrame, known: DataFrame) -> DataFrame:
    """Join each hit with the equal windows of those classes of which its text has a telling window."""
    telling = hits.join(known.filter("telling"), "key")
    stock = (
        telling.select(*TEXT_KEY, "class_key")
        .distinct()
        .join(known.filter("NOT telling"), "class_key")
    )
    return telling.unionByName(hits.join(stock, [*TEXT_KEY, "key"]))


def _judge(hits: DataFrame, rule: ContaminationRule) -> DataFrame:
    """From all hits to the leaks. Every gathered set is bounded by the length of one item."""
    hits = hits.withColumns(
        {
            "offset": F.col("at") - F.col("item_at"),
            "fills": F.filter(
                F.arrays_zip("labels", "values"), lambda fill: fill["labels"] != 0
            ),
        }
    )
    # Verbatim hits have no offset. They make one alignment, which has no extent and nothing to contradict.
    at = F.when(F.col("offset").isNotNull(), F.col("at"))
    extent = (
        F.min(at).alias("first"),
        F.max(at + F.col("width")).alias("stop"),
        F.min("item_at").alias("item_at"),
    )
    gathered = [
        _collect_union(name).alias(name) for name in ("places", "fixed", "fills")
    ]
    alignments = hits.groupBy(*_PAIR_COLUMNS, "offset").agg(*extent, *gathered)
    occurrences = _number_occurrences(alignments, rule).groupBy(
        *_PAIR_COLUMNS, "occurrence"
    )
    occurrences = occurrences.agg(*gathered, F.max("offset").isNull().alias("verbatim"))

    as_written = _collect_union(F.when(F.col("verbatim"), F.col("places"))).alias(
        "as_written"
    )
    pairs = (
        occurrences.filter(_is_consistent(F.col("fills")))
        .groupBy(*_PAIR_COLUMNS)
        .agg(*gathered[:2], as_written)
    )
    return (
        pairs.filter(F.size("places") >= F.col("needed"))
        .groupBy("doc_id", "item_id")
        .agg(
            F.max(_count_terms("places") / F.col("item_terms")).alias("coverage"),
            F.max(_count_terms("places") > _count_terms("as_written")).alias(
                "reparameterised"
            ),
            F.min(F.size("fixed") < rule.min_fixed_words).alias("weak"),
        )
    )


def _number_occurrences(alignments: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Give one number to the alignments that carry on from each other, in both the text and the item.

    An item that repeats itself also aligns at other offsets. Such an echo lies inside the true alignment, and goes.
    """
    in_order = Window.partitionBy(*_PAIR_COLUMNS).orderBy(
        "first", F.desc("stop"), "offset"
    )
    reach = F.struct("stop", -F.col("first"))
    outermost = alignments.withColumn(
        "is_echo", F.max(reach).over(in_order) > reach
    ).filter("NOT is_echo")

    def advance(name: str) -> Column:
        return F.col(name) - F.lag(name).over(in_order)

    carries_on = (
        (advance("first") > 0)
        & (advance("item_at") > 0)
        & (F.abs(advance("offset")) <= rule.max_drift)
    )
    openings = outermost.withColumn("opens", F.when(carries_on, 0).otherwise(1))
    return openings.withColumn("occurrence", F.sum("opens").over(in_order))


def _is_consistent(fills: Column) -> Column:
    names = F.filter(fills, lambda fill: fill["labels"] < 0)
    one_value_each = F.size(F.array_distinct(fills["labels"])) == F.size(fills)
    return one_value_each & (F.size(F.array_distinct(names["values"])) == F.size(names))


def _collect_union(sets: Column | str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(sets)))


def _count_terms(places: str) -> Column:
    return F.size(
        F.array_distinct(
            F.transform(places, lambda place: F.floor(place / MAX_TERM_WORDS))
        )
    )
