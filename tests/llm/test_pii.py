"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published example values."""

import hashlib
import random
import re

from mediatally.llm import queries
from mediatally.llm.pii import detect_pii, personal_spans, redacted
from tests.llm.corpora import assert_no_python_udfs, documents, with_clashing_columns
from tests.support import assert_same_rows, evaluate, get_executed_plan, fetch_sql_rows


def digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits(match)))
    )
    return 16 <= len(digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 8 <= len(digits(match)) <= 15),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_query_matches_python_reference(spark, tables):
    def build_expected_row(doc_id, text):
        spans = reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    result_df = queries.personal_data(spark, tables)
    expected = [
        build_expected_row(*row)
        for row in fetch_sql_rows(tables, "SELECT doc_id, text FROM documents")
    ]
    assert_same_rows(result_df.select(result_df.columns[:6]), expected)
    assert_no_python_udfs(result_df)
    assert "Exchange" not in get_executed_plan(result_df)


def test_guarded_patterns_match_reference_patterns(spark):
    fragments = [
        "a",
        "_",
        "@",
        ".",
        "b.c",
        "@x.y",
        "1",
        "0",
        ".25",
        ".256",
        "1.2.3",
        " ",
        "-",
        "+",
        "(",
        "😀",
        "4111",
    ]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010", "000000000007"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3_000)]
    for text, spans in zip(texts, evaluate(spark, personal_spans, texts)):
        assert [
            tuple(span)[:3] for span in spans if span.kind in REFERENCE_RULES
        ] == reference_spans(text), text


def test_redaction_depends_on_checksums_and_context(spark):
    cases = {
        "é😀 ann@example.org, 10.0.0.1": "é😀 <EMAIL>, <IP>",
        "4111-1111-1111-1111 but 4111-1111-1111-1112": "<CARD> but 4111-1111-1111-1112",
        "to DE89 3704 0044 0532 0130 00 BIC": "to <IBAN> BIC",
        "GB82WEST12345698765432 GB83WEST12345698765432": "<IBAN> GB83WEST12345698765432",
        "Amex 378282246310005": "Amex <SHORT_CARD>",
        "item 378282246310005": "item 378282246310005",
        "call (555) 010-4477": "call <LOCAL_PHONE>",
        "call about order 555-010-4477": "call about order 555-010-4477",
        "call +1 (555) 010-4477.": "call <PHONE>.",
        "078-05-1120 is my SSN": "<SSN> is my SSN",
        "SSN 000-05-1120": "SSN 000-05-1120",
        "root@10.0.0.1 and +1.2.3.4 5678": "<EMAIL> and <PHONE>",
        "": "",
        None: None,
    }
    assert evaluate(spark, redacted, list(cases)) == list(cases.values())


def test_context_adjusts_confidence_score(spark):
    texts = [
        "version 1.2.3.4",
        "see 1.2.3.4",
        "Server 1.2.3.4",
        "server" + " " * 50 + "1.2.3.4",
    ]
    assert [spans[0].score for spans in evaluate(spark, personal_spans, texts)] == [
        0.5,
        0.7,
        1.0,
        0.7,
    ]


def test_long_and_adversarial_texts(spark):
    texts = [
        "a" * 500_000,
        "1" * 500_000,
        "1 " * 200_000,
        "x@" + "a." * 100_000,
        "é 10.0.0.1 " * 20_000,
    ]
    result_df = detect_pii(documents(spark, texts)).selectExpr(
        "doc_id", "size(pii_spans)", "length(redacted_text)"
    )
    assert_same_rows(
        result_df,
        [
            (0, 0, 500_000),
            (1, 0, 500_000),
            (2, 0, 400_000),
            (3, 1, 8),
            (4, 20_000, 140_000),
        ],
    )


def test_edge_case_rows_and_empty_table(spark):
    docs_df = with_clashing_columns(
        documents(spark, [(None, "a@b.c"), (None, "a@b.c")]),
        "pii_spans",
        "start",
        "kind",
    )
    result_df = detect_pii(docs_df).selectExpr(
        "`odd.name`", "kind", "pii_spans[0].kind", "redacted_text"
    )
    assert_same_rows(result_df.collect(), [("kept", "extra", "email", "<EMAIL>")] * 2)
    assert detect_pii(documents(spark, [])).count() == 0
