"""Label normalization and classification. Keywords are matched as literal substrings, never as regexes."""

import operator
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from mediatally.schema import column


def case_when(
    cases: Iterable[tuple[Column, Column | str]], default: Column | str | None
) -> Column:
    """Build a CASE WHEN expression that returns the result of the first true condition, or ``default``."""
    expr = None
    for condition, result in cases:
        expr = (
            F.when(condition, result) if expr is None else expr.when(condition, result)
        )
    return F.lit(default) if expr is None else expr.otherwise(default)


def strip_trailing(text: Column | str, characters: str) -> Column:
    """Strip any of the given characters from the end of the string."""
    char_class = f"[{re.escape(characters)}]"
    return F.regexp_replace(column(text), rf"(?<!{char_class}){char_class}++\z", "")


def title_case(text: Column | str) -> Column:
    """Capitalize each run of letters, regardless of the delimiter: ``a_b 2ND`` becomes ``A_B 2Nd``."""
    runs = F.regexp_extract_all(column(text), F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(
        F.transform(
            runs,
            lambda run: F.when(run.rlike(r"^\p{L}"), F.initcap(run)).otherwise(run),
        ),
        "",
    )


def recode(text: Column | str, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``replacements``, leaving other values unchanged."""
    text = column(text)
    return case_when(((text == old, new) for old, new in replacements.items()), text)


def substring_before(text: Column | str, separator: str) -> Column:
    """Return the substring before the first separator, or the whole string if the separator is absent."""
    return F.substring_index(column(text), separator, 1)


def substring_after(text: Column | str, separator: str) -> Column:
    """Return the substring after the first separator, or an empty string if the separator is absent."""
    return F.substr(
        column(text), F.length(substring_before(text, separator)) + (len(separator) + 1)
    )


def classify_substring(
    text: Column | str, labels: Mapping[str, str], default: Column | str = ""
) -> Column:
    """Return the label of the first keyword in ``labels`` that the text contains. Case-sensitive; null stays null."""
    text = column(text)
    cases = ((text.contains(keyword), label) for keyword, label in labels.items())
    return case_when(cases, F.when(text.isNotNull(), default))


def map_code_to_group(
    code: Column | str, groups: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the name of the first group that contains the code. Unmapped and null codes return ``default``."""
    code = column(code)
    return case_when(
        ((code.isin(*members), name) for name, members in groups.items()), default
    )


def contains_all(
    text: Column | str, keywords: Iterable[str], ignore_case: bool = False
) -> Column:
    """Check whether the text contains every keyword. Always true if there are no keywords, even for null text."""
    normalize = F.lower if ignore_case else (lambda value: value)
    text = normalize(column(text))
    return reduce(
        operator.and_,
        (text.contains(normalize(F.lit(keyword))) for keyword in keywords),
        F.lit(True),
    )
