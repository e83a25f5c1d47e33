"""PII detection and redaction: regexes find candidate spans, checksums validate them, and context words score them.

Everything is a row-level column expression, so there is no shuffle and no Python on executors. The patterns are
possessive and match only from the start of a run of their characters, which keeps them linear on adversarial input.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediatally.llm.expressions import excerpts, let, index_range, scan
from mediatally.schema import column

DEFAULT_THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = 0.2

_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Maps each IBAN length to the country codes that use it.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|RS",
    23: "AE|IL",
    24: "CZ|ES|RO|SA|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    29: "BR|UA",
    31: "MT",
}


def passes_luhn(digits: Column) -> Column:
    """Return whether a string of digits passes the Luhn checksum."""

    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), luhn_value),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Return whether an IBAN passes the mod-97 checksum. Spaces are ignored."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.position(char, F.lit(_ALPHABET)) - 1
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(F.replace(account, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: F.when(
        F.length(_extract_digits(match)).between(min_digits, max_digits),
        passes_luhn(_extract_digits(match)),
    )


def _is_valid_ipv4(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one type of PII.

    ``pattern`` finds leftmost, non-overlapping matches; a match that fails ``confirm`` is dropped without retrying.
    A valid match gets ``score``, plus ``CONTEXT_BOOST`` if its context contains a ``supporting`` word, minus
    ``CONTEXT_PENALTY`` if it contains an ``opposing`` word. The context extends ``CONTEXT_CHARS`` on either side and
    stops at the pattern's adjacent matches. Texts without a digit are searched only if ``needs_digit`` is false.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] = F.isnotnull
    supporting: Sequence[str] = ()
    opposing: Sequence[str] = ()
    needs_digit: bool = True


_CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "cvv",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "cell",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_NEGATIVE_CONTEXT_WORDS = (
    "order",
    "invoice",
    "tracking",
    "serial",
    "isbn",
    "sku",
    "part",
)
_IBAN_PATTERN = "|".join(
    f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, codes in _IBAN_LENGTHS.items()
)

# The first five meet the default threshold in any context. The last three need a supporting context word.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.8,
        supporting=("email", "mail", "contact", "kontakt", "courriel", "correo"),
        opposing=("ssh", "git", "npm"),
        needs_digit=False,
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        score=0.7,
        confirm=_is_valid_ipv4,
        supporting=("ip", "address", "host", "server", "client", "login"),
        opposing=("version", "release", "build", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        _make_card_validator(16, 19),
        _CARD_CONTEXT_WORDS,
        _NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.7,
        confirm=lambda match: F.length(_extract_digits(match)).between(8, 15),
        supporting=_PHONE_CONTEXT_WORDS,
        opposing=_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])\b(?:{_IBAN_PATTERN})\b",
        score=0.8,
        confirm=passes_mod_97,
        supporting=("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9])++",
        0.4,
        _make_card_validator(13, 15),
        _CARD_CONTEXT_WORDS,
        _NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![\w+(.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        score=0.3,
        supporting=_PHONE_CONTEXT_WORDS,
        opposing=_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.3,
        confirm=lambda match: ~match.rlike("^(000|666|9)|-00-|0000$"),
        supporting=("ssn", "social security", "taxpayer"),
        opposing=_NEGATIVE_CONTEXT_WORDS,
    ),
)


def personal_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = DEFAULT_THRESHOLD,
) -> Column:
    """Return the validated PII spans that score at least ``threshold``, ordered by recognizer and then by position.

    Each span has ``kind``, ``start``, ``end`` and ``score``. Offsets are zero-based code point positions, and ``end``
    is exclusive. Spans of different kinds may overlap. A null or empty text has no spans.
    """
    content = F.coalesce(column(text), F.lit(""))

    def run_recognizers(has_digit: Column) -> Column:
        results = [
            (recognizer.needs_digit, _find_spans(content, recognizer, threshold))
            for recognizer in recognizers
        ]
        return F.concat(
            *(
                F.when(has_digit, spans).otherwise(F.array()) if needs_digit else spans
                for needs_digit, spans in results
            )
        )

    return let(content.rlike("[0-9]"), run_recognizers)


def redacted(text: Column | str, spans: Column | None = None) -> Column:
    """Replace each span with a placeholder for its kind, such as ``<EMAIL>``. Uses ``personal_spans`` by default.

    Overlapping spans are merged into one placeholder, named after the span that starts first. A text without spans,
    including a null text, is returned unchanged.
    """
    text = column(text)

    def to_sort_key(span: Column) -> Column:
        return F.struct(
            *(span[field].alias(field) for field in ("start", "end", "kind"))
        )

    sorted_spans = F.sort_array(
        F.transform(personal_spans(text) if spans is None else spans, to_sort_key)
    )
    return let(
        sorted_spans,
        lambda span_array: F.when(
            F.size(span_array) > 0, _redact_spans(text, span_array)
        ).otherwise(text),
    )


def detect_pii(
    docs: DataFrame,
    text: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add ``pii_spans`` and ``redacted_text`` columns, replacing any existing columns with these names.

    A null text has no spans and stays null. Texts are searched in full regardless of length. Rows are processed
    independently, so duplicate rows are preserved and an empty input gives an empty result.
    """
    docs_with_spans = docs.withColumn(
        "pii_spans", personal_spans(text, recognizers, threshold)
    )
    return docs_with_spans.withColumn(
        "redacted_text", redacted(text, F.col("pii_spans"))
    )


def _find_spans(text: Column, recognizer: Recognizer, threshold: float) -> Column:
    """Return one recognizer's spans. Offsets come from the match and gap lengths; the gaps also provide the context."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            context_chars = F.lit(CONTEXT_CHARS)
            context = F.concat_ws(
                " ",
                F.right(gaps[index], context_chars),
                F.left(gaps[index + 1], context_chars),
            )
            span = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                _score_context(context, recognizer).alias("score"),
            )
            return F.when(recognizer.confirm(matches[index]), span)

        end_offsets = scan(
            F.transform(
                matches, lambda match, index: F.length(gaps[index]) + F.length(match)
            ),
            operator.add,
        )
        return F.filter(
            F.transform(end_offsets, build_span),
            lambda span: span["score"] >= threshold,
        )

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(
            F.exists(matches, lambda match: recognizer.confirm(match)), spans
        ).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), matches_to_spans
    )


def _score_context(context: Column, recognizer: Recognizer) -> Column:
    score = F.lit(recognizer.score)
    for context_words, adjustment in (
        (recognizer.supporting, CONTEXT_BOOST),
        (recognizer.opposing, -CONTEXT_PENALTY),
    ):
        if context_words:
            words_pattern = "|".join(rf"\Q{word}\E" for word in context_words)
            score += F.when(
                context.rlike(rf"(?iU)\b(?:{words_pattern})\b"), adjustment
            ).otherwise(0.0)
    return F.round(F.greatest(F.least(score, F.lit(1.0)), F.lit(0.0)), 6)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace each run of overlapping spans with one placeholder. ``spans`` must be sorted by start offset."""

    def build_redacted_text(max_ends: Column) -> Column:
        def get_gap_bounds(index: Column) -> Column:
            end = F.coalesce(F.get(spans, index)["start"], F.length(text))
            return F.struct(
                max_ends[index].alias("start"),
                F.greatest(max_ends[index], end).alias("end"),
            )

        def append_placeholder(segment: Column, index: Column) -> Column:
            span = F.get(spans, index)
            placeholder = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.concat_ws(
                "", segment, F.when(span["start"] >= max_ends[index], placeholder)
            )

        segments = excerpts(
            text, F.transform(index_range(F.size(max_ends)), get_gap_bounds)
        )
        return F.concat_ws("", F.transform(segments, append_placeholder))

    return let(F.array_prepend(scan(spans["end"], F.greatest), 0), build_redacted_text)
