"""Normalize text to templates: fold case, drop punctuation, and mask numbers, names and units with typed placeholders.

A *term* is a single word, or a multi-word name or number such as ``Mary Ann`` or ``forty-two``, so a value maps to one
placeholder however it is written. Currency symbols are moved after their amount, like any other unit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
# Exclusive upper bound on the number of words in a term.
MAX_TERM_WORDS = 32

_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".upper().split()
_UNIT_WORDS = """
    % $ € £ ¥ percent dollar dollars cent cents euro euros pound pounds
    mm cm km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers kilometre
    kilometres inch inches foot feet yard yards mile miles mph kph
    mg kg gram grams kilogram kilograms ton tons ounce ounces oz lb lbs ml liter liters litre litres gallon gallons cup
    cups second seconds minute minutes hour hours day days week weeks month months year years degree degrees
""".upper().split()
# Words that are often capitalized at the start of a sentence and must not be mistaken for names.
_SENTENCE_OPENERS = """
    a after all an and at before but by calculate each every find for from he her his how if in is it its of on she so
    that the their then there these they this to we what when where which while who why with you
""".upper().split()
_NON_NAME_WORDS = _NUMBER_WORDS + _UNIT_WORDS + _SENTENCE_OPENERS

# These patterns run on every word in the corpus, so each tries the common case or a cheap lookahead first.
_LETTER_PATTERN = r"[a-zA-Z[\p{L}\p{M}&&[^\x{3040}-\x{9FFF}]]]"
_DIGITS_PATTERN = r"[0-9]++(?:[.,][0-9]++)*+"
# A run of letters, a number with its separators, or a single ideograph, kana, percent or currency sign.
_WORD_PATTERN = (
    rf"{_LETTER_PATTERN}++|{_DIGITS_PATTERN}|[\x{{3040}}-\x{{9FFF}}%\p{{Sc}}\p{{N}}]"
)
_NUMBER_PREFIX_PATTERN = "".join(
    f"[{''.join(sorted({word[i] for word in _NUMBER_WORDS}))}]" for i in range(3)
)
_NUMBER_WORD_PATTERN = rf"(?i:(?={_NUMBER_PREFIX_PATTERN})(?:{'|'.join(_NUMBER_WORDS)}))(?!{_LETTER_PATTERN})"
_NUMBER_CONTINUATION_PATTERN = (
    rf"(?:(?:[ -]|(?<=hundred|thousand) and ){_NUMBER_WORD_PATTERN}){{0,15}}+"
)
_NAME_WORD_PATTERN = rf"(?=\p{{Lu}}\p{{Ll}})(?!(?i:{'|'.join(filter(str.isalpha, _NON_NAME_WORDS))})(?!{_LETTER_PATTERN})){_LETTER_PATTERN}++"
_MULTIWORD_NAME_PATTERN = rf"(?![a-z])(?={_LETTER_PATTERN}++[ -]\p{{Lu}}){_NAME_WORD_PATTERN}(?:[ -]{_NAME_WORD_PATTERN}){{1,15}}+"
_TERM_PATTERN = rf"(?:{_DIGITS_PATTERN}|{_NUMBER_WORD_PATTERN}){_NUMBER_CONTINUATION_PATTERN}|{_MULTIWORD_NAME_PATTERN}|{_WORD_PATTERN}"
_PRICE_PATTERN = rf"(\p{{Sc}})({_DIGITS_PATTERN}{_NUMBER_CONTINUATION_PATTERN})"


def canonicalise(df: DataFrame) -> DataFrame:
    """Replace ``text`` with uppercase ``words`` and ``terms`` and their ``template``. Null text yields empty arrays."""
    normalized_df = df.withColumn(
        "text",
        F.regexp_replace(F.coalesce("text", F.lit("")), _PRICE_PATTERN, " $2 $1 "),
    )
    raw_terms = _extract_all(_TERM_PATTERN, F.col("text"))
    output_columns = {
        "words": _extract_all(_WORD_PATTERN, F.upper("text")),
        "terms": F.transform(raw_terms, F.upper),
        "template": F.transform(F.transform(raw_terms, _mask_if_name), _to_placeholder),
    }
    return normalized_df.withColumns(output_columns).drop("text")


def split_term(term: Column) -> Column:
    """Split a term into words on spaces and hyphens."""
    return F.split(term, "[ -]")


def _extract_all(pattern: str, text: Column) -> Column:
    # Consume the trailing space to avoid a failed match attempt at that position.
    return F.regexp_extract_all(text, F.lit(f"({pattern}) ?+"), 1)


def _mask_if_name(raw_term: Column) -> Column:
    is_name = ~raw_term.between("a", "{") & raw_term.rlike(rf"^{_NAME_WORD_PATTERN}")
    return F.when(is_name, NAME).otherwise(F.upper(raw_term))


def _to_placeholder(term: Column) -> Column:
    """Replace a number or unit with its placeholder. Names are already masked, so any multi-word term is a number."""
    is_number_or_unit = (
        term.isin(_NUMBER_WORDS + _UNIT_WORDS)
        | term.between("0", ":")
        | term.contains(" ")
        | term.contains("-")
    )
    return (
        F.when(~is_number_or_unit, term)
        .when(term.isin(_UNIT_WORDS), UNIT)
        .otherwise(NUMBER)
    )
