"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import random
import re
from unittest.mock import patch

import pytest

from mediatally import session
from mediatally.llm import decontamination, queries
from mediatally.llm.decontamination import (
    ContaminationRule,
    decontaminate,
    find_leaks,
    flag_leaks,
    assign_item_classes,
)
from mediatally.llm.templates import canonicalise
from tests.llm.corpora import (
    assert_no_python_udfs,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows

QUESTION_TEMPLATE = "{} buys {} {} of ripe apples and gives {} a bag with {} {} of them. How many does {} carry home after paying {}?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 12, "kg", "Mary", 5, "kg", "Tom", 12
)


def benchmark(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_canonicalise_replaces_slots_with_typed_placeholders(spark):
    template = (
        canonicalise(
            documents(spark, ["If Ann runs 1,200.5km in three Hours, she's FAST: 5%"])
        )
        .first()
        .template
    )
    assert (
        " ".join(template)
        == "IF <name> RUNS <number> <unit> IN <number> <unit> SHE S FAST <number> <unit>"
    )
    row = canonicalise(
        documents(
            spark, ["Then Anne-Marie Lee paid $1.5 million, Two hundred and six Euros"]
        )
    ).first()
    assert " ".join(row.template) == "THEN <name> PAID <number> <unit> <number> <unit>"
    assert row.words == re.split("[ -]", " ".join(row.terms))


@pytest.mark.parametrize("broadcast_bytes", [0, session.BROADCAST_BYTES])
def test_only_consistent_substitutions_are_leaks(
    spark, as_if_large, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        decontamination,
        "lookup_side",
        lambda df: session.lookup_side(df, broadcast_bytes),
    )
    texts = [
        f"Homework:\n{ORIGINAL_QUESTION} Good luck!",
        ORIGINAL_QUESTION.upper().replace(" ", "!! "),
        QUESTION_TEMPLATE.format(
            "Priya", 3.5, "pounds", "Chen", "two", "pounds", "Priya", 3.5
        ),
        QUESTION_TEMPLATE.format("Tom", 7, "kg", "Mary", 2, "kg", "Tom", 7).lower(),
        QUESTION_TEMPLATE.format("Priya", 8, "pounds", "Chen", 2, "pounds", "Omar", 8),
        QUESTION_TEMPLATE.format("Priya", 8, "pounds", "Chen", 2, "miles", "Priya", 8),
        QUESTION_TEMPLATE.format("Priya", 8, "pounds", "Chen", 2, "pounds", "Priya", 9),
        QUESTION_TEMPLATE.format(
            "Priya", 8, "pounds", "Priya", 2, "pounds", "Priya", 8
        ),
        " ".join(ORIGINAL_QUESTION.split()[:12]),
    ]
    leaks_df = find_leaks(
        documents(spark, [*texts, f"{texts[2]} {texts[4]}"]),
        benchmark(spark, ORIGINAL_QUESTION),
    )
    assert_same_rows(
        leaks_df, [(doc_id, 0, 1.0, doc_id >= 2, False) for doc_id in (0, 1, 2, 3, 9)]
    )
    assert_no_python_udfs(leaks_df)


def test_value_fills_one_slot_regardless_of_format(spark):
    sale_template = "{} buys {} pens from {} and sells {} pens to {} for {} each. How many pens does {} keep?"
    repetitive_template = "{} has {} pens. {} has {} pens. {} has {} pens. {} has {} pens. {} has {} pens."
    inconsistent = QUESTION_TEMPLATE.format(
        "Priya", 8, "kg", "Chen Li", 2, "kg", "Omar", 8
    )
    items = (
        sale_template.format("Alice", 12, "Bob", 5, "Carol", "3 dollars", "Alice"),
        ORIGINAL_QUESTION,
    )
    items += (repetitive_template.format("Al", 1, "Bo", 2, "Cy", 3, "Di", 4, "Al", 5),)
    texts = [
        sale_template.format(
            "Mary Ann", 7, "Tom Lee", 2, "Kim Park", "4 euros", "Mary Ann"
        ),
        sale_template.format(
            "Dana", "forty-two", "Eli", "twenty-five", "Fay", "$9", "Dana"
        ),
        inconsistent.replace("Omar", "Priya").replace("a bag", "a large bag"),
        repetitive_template.format("Ed", 9, "Flo", 8, "Gus", 7, "Hal", 6, "Ed", 5),
        inconsistent,
        inconsistent.replace("a bag", "a large bag"),
        repetitive_template.format("Ed", 9, "Flo", 8, "Gus", 7, "Hal", 6, "Ida", 5),
    ]
    leaks_df = find_leaks(documents(spark, texts), benchmark(spark, *items))
    assert_same_rows(
        leaks_df,
        [
            (doc_id, item_id, 1.0, True, False)
            for doc_id, item_id in enumerate([0, 0, 1, 2])
        ],
    )


def test_slot_matching_agrees_with_brute_force_and_runs_once_per_class(spark):
    rng = random.Random(0)
    names = ["Ann", "Bo Lee", "Cy-Ann Li"]
    slot_choices = [
        names,
        [3, "4.5", "twenty-one"],
        names,
        [3, "4.5", "twenty-one"],
        names,
    ]
    template = (
        "later {} found {} old coins and {} lost {} of the coins that {} had kept"
    )
    items, texts = (
        [[rng.choice(choices) for choices in slot_choices] for _ in range(200)]
        for _ in range(2)
    )
    substitutions = dict(
        zip(names + slot_choices[1], ["Di", "Ed Ko", "Flo", 7, "nine", "1,000"])
    )

    def get_slot_pattern(values):
        return [values.index(value) for value in values]

    def is_rewrite(item, text):
        return len(set(zip(item, text))) == len(set(item)) and len(
            set(item[::2])
        ) == len(set(text[::2]))

    class_ids = [
        list(map(get_slot_pattern, items)).index(get_slot_pattern(item))
        for item in items
    ]
    expected = {
        (doc_id, class_id)
        for doc_id, text in enumerate(texts)
        for class_id in class_ids
        if is_rewrite(items[class_id], text)
    }
    docs_df = documents(
        spark, [template.format(*map(substitutions.get, text)) for text in texts]
    )
    items_df = benchmark(spark, *(template.format(*item) for item in items))
    with patch.object(
        decontamination, "_judge", wraps=decontamination._judge
    ) as judge_spy:
        assert_same_rows(
            find_leaks(docs_df, items_df).select("doc_id", "item_id"), expected
        )
    assert_same_rows(assign_item_classes(items_df), enumerate(class_ids))
    assert (
        len(set(class_ids)) == 10
        and judge_spy.call_args.args[0].select("doc_id", "item_id").distinct().count()
        == 2_000
    )


def test_short_partial_and_numeric_items(spark):
    passage = random_text(1, 52)
    numeric_item = "add " + " ".join(map(str, range(20)))
    short_items = "what colour is the sky", "yes or no"
    items_df = benchmark(
        spark,
        " ".join(passage),
        *short_items,
        numeric_item,
        "große Straße " * 4,
        None,
        "",
    )
    texts = [
        passage[10:23],
        passage[10:22],
        "So, what colour is the sky?",
        "yes or no",
        numeric_item,
        numeric_item.replace("1", "7"),
    ]
    docs_df = documents(
        spark,
        [*texts, "GROSSE STRASSE " * 4, "add " + " ".join(map(str, range(100, 120)))],
    )
    strong_matches = [
        (0, 0, 0.25, False),
        (2, 1, 1.0, False),
        (4, 3, 1.0, False),
        (5, 3, 1.0, False),
        (6, 4, 1.0, False),
    ]
    assert_same_rows(
        find_leaks(docs_df, items_df).drop("reparameterised"),
        [*strong_matches, (3, 2, 1.0, True), (7, 3, 1.0, True)],
    )
    assert_same_rows(
        decontaminate(docs_df, items_df, ContaminationRule(weak_counts=True)).select(
            "doc_id"
        ),
        [(1,)],
    )


def test_common_phrase_generates_no_candidate_pairs_but_counts_towards_coverage(spark):
    phrase = "which of the following statements is true about the".split()
    items = [[*phrase, *random_text(seed, 11, vocabulary=10**9)] for seed in range(200)]
    texts = [
        items[7][:13],
        items[8],
        *(
            [*phrase, *random_text(seed, 20, vocabulary=10**9)]
            for seed in range(200, 400)
        ),
    ]
    with patch.object(
        decontamination, "_judge", wraps=decontamination._judge
    ) as judge_spy:
        leaks_df = find_leaks(
            documents(spark, texts), benchmark(spark, *map(" ".join, items))
        )
    assert_same_rows(leaks_df, [(0, 7, 0.65, False, False), (1, 8, 1.0, False, False)])
    assert (
        judge_spy.call_args.args[0].select("doc_id", "item_id").distinct().count() == 2
    )


def test_leaks_match_brute_force_when_items_share_many_ngrams(spark):
    items = [random_text(seed, 6 + seed % 15, vocabulary=4) for seed in range(40)]
    texts = [random_text(seed, seed % 50, vocabulary=4) for seed in range(100, 180)]
    expected = []
    for doc_id, text in enumerate(texts):
        ngrams = [text[i : i + 4] for i in range(len(text) - 3)]
        for item_id, item in enumerate(items):
            covered = {
                i + offset
                for i in range(len(item) - 3)
                if item[i : i + 4] in ngrams
                for offset in range(4)
            }
            if len(covered) >= min(len(item), 9):
                expected.append(
                    (doc_id, item_id, len(covered) / len(item), False, False)
                )
    rule = ContaminationRule(window=4, min_words=9)
    assert len(expected) > 100
    assert_same_rows(
        find_leaks(
            documents(spark, texts), benchmark(spark, *map(" ".join, items)), rule
        ),
        expected,
    )


def test_edge_case_rows(spark):
    long_text = [*random_text(2, 80_000), *[ORIGINAL_QUESTION] * 200]
    texts = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, None),
        (3, ""),
        (None, ORIGINAL_QUESTION),
        (4, long_text),
        (5, "Yes, or no?"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, texts), "words", "key", "coverage", "item_id"
    )
    items_df = with_clashing_columns(
        benchmark(spark, ORIGINAL_QUESTION, ORIGINAL_QUESTION, "yes or no"),
        "doc_id",
        "template",
    )
    contaminated, clean = (True, [0], 1.0), (False, [], 0.0)
    expected_flags = [
        (doc_id, *(contaminated if doc_id in (1, 4) else clean), [2] * (doc_id == 5))
        for doc_id, _ in texts
    ]
    assert_same_rows(flag_leaks(docs_df, items_df.union(items_df)), expected_flags)
    assert_same_rows(
        assign_item_classes(items_df.union(items_df)), [(0, 0), (1, 0), (2, 2)]
    )
    clean = decontaminate(docs_df, items_df)
    assert clean.columns == docs_df.columns
    assert_same_rows(clean.select("doc_id"), [(2,), (3,), (None,), (5,)])


def test_empty_inputs(spark):
    assert (
        decontaminate(documents(spark, [ORIGINAL_QUESTION]), benchmark(spark)).count()
        == 1
    )
    assert (
        flag_leaks(documents(spark, []), benchmark(spark, ORIGINAL_QUESTION)).count()
        == 0
    )


def test_benchmark_leaks_query_flags_documents_with_13gram_overlap(spark, tables):
    def extract_ngrams(text):
        words = re.findall(r"[^\W\d_]+|\d+", (text or "").upper())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in fetch_sql_rows(tables, "SELECT text FROM benchmark")
        )
    )
    texts = fetch_sql_rows(tables, "SELECT doc_id, text FROM documents")
    expected = {
        doc_id: bool(extract_ngrams(text) & benchmark_ngrams) for doc_id, text in texts
    }
    assert any(expected.values())
    assert (
        dict(
            collect_rows(
                queries.benchmark_leaks(spark, tables).select("doc_id", "contaminated")
            )
        )
        == expected
    )
