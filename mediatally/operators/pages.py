"""Extract elements and repeated cards from stored web pages.

Real pages are not well-formed XML, so Spark's built-in functions cannot parse them. Each task scans the tags of its
pages once for all selectors. It builds no DOM tree, and parses attributes and text only where they are needed.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from html import entities, unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediatally.batches import expand_rows
from mediatally.functions.files import decode_base64, filename_from_title
from mediatally.operators.rows import all_not_null
from mediatally.schema import quote_names

# The HTML elements that never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CHARACTER_REFERENCE = re.compile(
    r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|([A-Za-z][A-Za-z0-9]*[;=]?))"
)

_TAG_BODY_PATTERN = r"""(?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !-- (?: -?> | .*? (?: --!?> | \Z ) )                                      # a comment
      | (script|style) (?=[\s/>]) .*? (?: </\1 (?=[\s/>]) [^>]*+ >? | \Z )        # code, with all that it holds
      | (?P<end>/)? (?P<tag>[a-z][^\s/>]*+) (?P<attributes>{_TAG_BODY_PATTERN}) (?: > | \Z )  # a tag
      | [!?/] [^>]*+ >?                                                           # a declaration or stray markup
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)\s*+(?:=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_SELF_CLOSING = ("/", " /", '"/', "'/")
_CLASS_TOKEN = re.compile(r"\S+", re.ASCII)


@dataclass(frozen=True)
class Selector:
    """Matches elements by lowercase tag name, and optionally by the presence or value of an attribute.

    A single class name matches any element with that class. Multiple names must equal the full class list, in order.
    """

    tag: str
    attribute: str | None = None
    value: str | None = None

    def accepts(self, attribute_value: str) -> bool:
        """Return whether the attribute value matches this selector."""
        if self.value is None or self.attribute != "class":
            return self.value in (None, attribute_value)
        expected = self.value.split()
        actual = _CLASS_TOKEN.findall(attribute_value)
        return expected[0] in actual if len(expected) == 1 else expected == actual


@dataclass(frozen=True)
class CardLayout:
    """Selectors for a repeated block and its columns, read from the first matching descendant's text or attribute."""

    container: Selector
    texts: Mapping[str, Selector]
    attributes: Mapping[str, Selector]


def extract_elements(
    pages: DataFrame, keys: Sequence[str], selectors: Mapping[str, Selector]
) -> DataFrame:
    """Return one row per named selector and matching element in ``html``, numbered per page and selector."""

    def parse_elements(html: str) -> Iterator[tuple]:
        for name, matches in zip(selectors, _scan(html, list(selectors.values()))):
            for number, match in enumerate(matches, 1):
                yield name, number, match.attribute, match.text_in(html)

    output_schema = (
        "selector string, match_number int, attribute_value string, element_text string"
    )
    return expand_rows(
        pages.filter(all_not_null(["html"])),
        keys,
        ["html"],
        parse_elements,
        output_schema,
    )


def extract_cards(
    pages: DataFrame, keys: Sequence[str], layout: CardLayout
) -> DataFrame:
    """Return one row per card in ``html``, numbered per page. Fields with no matching descendant are null."""
    selectors = [layout.container, *layout.texts.values(), *layout.attributes.values()]
    text_count = len(layout.texts)

    def parse_cards(html: str) -> Iterator[tuple]:
        containers, *field_matches = _scan(html, selectors)
        for number, card in enumerate(containers, 1):
            first_matches = [card.first_inside(matches) for matches in field_matches]
            texts = (
                match and match.text_in(html) for match in first_matches[:text_count]
            )
            yield number, *texts, *(
                match and match.attribute for match in first_matches[text_count:]
            )

    output_schema = ", ".join(
        [
            "card_number int",
            *(
                f"{name} string"
                for name in quote_names([*layout.texts, *layout.attributes])
            ),
        ]
    )
    return expand_rows(
        pages.filter(all_not_null(["html"])), keys, ["html"], parse_cards, output_schema
    )


def extract_card_images(cards: DataFrame) -> DataFrame:
    """Return cards that have ``title``, ``link`` and ``image_src``, with a ``base_name`` and image ``content`` or URL.

    ``status`` is ``saved`` for an inline image, ``broken`` for one that is not valid base64, and ``remote`` otherwise.
    """
    source = F.col("image_src")
    is_inline = source.contains("data:image")
    encoded = F.btrim(F.substring_index(source, ",", -1), F.lit(" \t\n\v\f\r"))
    images = cards.filter(all_not_null(["title", "link", "image_src"])).withColumns(
        {
            "base_name": filename_from_title("title", ".png"),
            "image_url": F.when(~is_inline, source),
            "content": F.when(is_inline, decode_base64(encoded)),
        }
    )
    status = (
        F.when(~is_inline, "remote")
        .when(F.col("content").isNull(), "broken")
        .otherwise("saved")
    )
    return images.withColumn("status", status).drop("image_src")


@dataclass
class _Match:
    """An element that matches a selector, with the offsets of its start tag and of its content's start and end."""

    attribute: str | None
    tag_start: int
    start: int
    end: int

    def first_inside(self, matches: Sequence["_Match"]) -> "_Match | None":
        index = bisect_left(matches, self.start, key=lambda match: match.tag_start)
        return (
            matches[index]
            if index < len(matches) and matches[index].tag_start < self.end
            else None
        )

    def text_in(self, html: str) -> str:
        return "".join(
            map(
                unescape,
                _MARKUP.split(html[self.start : self.end])[:: _MARKUP.groups + 1],
            )
        )


def _scan(html: str, selectors: Sequence[Selector]) -> list[list[_Match]]:
    """Return each selector's matches in document order. Unclosed elements end with their parent or the page."""
    matches_by_selector: list[list[_Match]] = [[] for _ in selectors]
    selector_tags = {selector.tag for selector in selectors}
    open_elements: list[tuple[str, Sequence[_Match]]] = []
    open_counts: dict[str, int] = defaultdict(int)
    for token in _MARKUP.finditer(html):
        _, is_end_tag, tag, attributes = token.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if is_end_tag:
            closed_tag = None
            while open_counts[tag] and closed_tag != tag:
                closed_tag, matches = open_elements.pop()
                open_counts[closed_tag] -= 1
                for match in matches:
                    match.end = token.start()
            continue
        is_empty = tag in _VOID_TAGS or attributes[-2:] in _SELF_CLOSING
        matches = []
        for index, value in (
            _match_selectors(selectors, tag, attributes) if tag in selector_tags else ()
        ):
            matches.append(
                _Match(
                    value,
                    token.start(),
                    token.end(),
                    token.end() if is_empty else len(html),
                )
            )
            matches_by_selector[index].append(matches[-1])
        if not is_empty:
            open_elements.append((tag, matches))
            open_counts[tag] += 1
    return matches_by_selector


def _match_selectors(
    selectors: Sequence[Selector], tag: str, attributes: str
) -> Iterator[tuple[int, str | None]]:
    """Yield the index of each selector that matches a start tag, with the value of the selected attribute."""
    values = {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(attributes))
    }
    for index, selector in enumerate(selectors):
        if selector.tag != tag:
            continue
        if selector.attribute is None:
            yield index, None
        elif selector.attribute in values and selector.accepts(
            value := _unescape_attribute(values[selector.attribute])
        ):
            yield index, value


def _unescape_attribute(value: str) -> str:
    """Unescape an attribute value. Unlike in text, an entity name followed by ``=``, a letter or a digit is literal."""

    def decode_reference(match: re.Match) -> str:
        return (
            entities.html5.get(match[1], match[0]) if match[1] else unescape(match[0])
        )

    return _CHARACTER_REFERENCE.sub(decode_reference, value)
