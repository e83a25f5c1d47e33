"""Slow, pure-Python reference implementations of file parsing, HTML extraction and graph traversal.

They are written independently of the library so that tests can verify its results.
"""

import base64
import csv
import datetime as dt
import io
import json
import re
import zipfile
from collections import defaultdict
from decimal import Decimal
from html.parser import HTMLParser
from xml.dom import minidom
from xml.sax.saxutils import escape


def decode_base64(text):
    try:
        return None if text is None else base64.b64decode(text, validate=True)
    except ValueError:
        return None


def parse_delivery_rows(contents):
    """Yield the date, five dimensions and three measures of each valid row in the given CSV files."""
    dimensions = ["Source", "Country", "Channel", "Platform", "Campaign Name"]
    measures = ["Net Spend", "Impressions", "Clicks"]
    measure_patterns = [r"(-?[0-9]+(\.[0-9]+)?)?", "(-?[0-9]+)?", "(-?[0-9]+)?"]
    for content in filter(None, contents):
        try:
            reader = csv.DictReader(
                io.StringIO(content.decode("utf-8-sig"), newline="")
            )
        except UnicodeDecodeError:
            continue
        for row in (
            reader
            if {"Date", *dimensions, *measures} <= set(reader.fieldnames or ())
            else ()
        ):
            if (
                None in row
                or None in row.values()
                or not all(map(re.fullmatch, measure_patterns, map(row.get, measures)))
            ):
                continue
            try:
                date = dt.datetime.strptime(row["Date"], "%d/%m/%Y").date()
            except ValueError:
                continue
            yield date, *map(row.get, dimensions), *(
                Decimal(row[name] or 0) for name in measures
            )


def sum_delivery_rows(contents):
    totals = defaultdict(lambda: [0, 0, 0])
    for row in parse_delivery_rows(contents):
        if all(key := row[:6]):
            totals[key] = [total + value for total, value in zip(totals[key], row[6:])]
    return [
        (*key, round(spend, 2), int(impressions), int(clicks))
        for key, (spend, impressions, clicks) in totals.items()
    ]


def workbook_sheets(content):
    """Parse each sheet into {row number: {column letters: text or float}}, in tab order.

    Return None for a corrupt file.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return None

    def read_elements(part, tag):
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(element, tag="t"):
        return "".join(
            node.data
            for descendant in element.getElementsByTagName(tag)
            for node in descendant.childNodes
        )

    shared_strings = [
        get_text(item) for item in read_elements("sharedStrings.xml", "si")
    ]

    def parse_cell(cell):
        if cell.getAttribute("t") == "inlineStr":
            return get_text(cell)
        return (
            shared_strings[int(get_text(cell, "v"))]
            if cell.getAttribute("t") == "s"
            else float(get_text(cell, "v"))
        )

    parts_by_id = {
        rel.getAttribute("Id"): rel.getAttribute("Target")
        for rel in read_elements("_rels/workbook.xml.rels", "Relationship")
    }
    return {
        sheet.getAttribute("name"): {
            int(row.getAttribute("r")): {
                re.sub(r"\d", "", cell.getAttribute("r")): parse_cell(cell)
                for cell in row.childNodes
                if parse_cell(cell) != ""
            }
            for row in read_elements(parts_by_id[sheet.getAttribute("r:id")], "row")
        }
        for sheet in read_elements("workbook.xml", "sheet")
    }


def sheet_values(sheets, sheet_spec):
    """Return the row number and typed values of each non-empty data row.

    Return None if the sheet or a required header is missing.
    """
    rows = (sheets or {}).get(sheet_spec.name or next(iter(sheets or {}), None))
    if rows is None:
        return None
    column_letters = [
        next(
            (
                letter
                for letter, text in rows.get(1, {}).items()
                if text == column.header
            ),
            None,
        )
        for column in sheet_spec.layout
    ]
    if sheet_spec.headers_required and None in column_letters:
        return None
    converters = {
        ("string", str): str,
        ("digits", str): str,
        ("digits", float): lambda number: str(int(number)),
        ("bigint", float): int,
        ("double", float): float,
        ("date", float): lambda serial: dt.date(1899, 12, 30)
        + dt.timedelta(int(serial)),
    }
    return [
        (
            row_number,
            *(
                converters.get((column.type, type(row.get(letter))), lambda _: None)(
                    row.get(letter)
                )
                for column, letter in zip(sheet_spec.layout, column_letters)
            ),
        )
        for row_number, row in rows.items()
        if row_number > 1 and row
    ]


def make_workbook(sheets, shared_strings=()):
    """Build an XLSX workbook from {sheet name: rows}. Each cell is None, a number, a string, or raw XML as bytes."""

    def render_cell(letter, row_number, value):
        if isinstance(value, bytes):
            return value.decode()
        if isinstance(value, str):
            return f'<c r="{letter}{row_number}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return (
            "" if value is None else f'<c r="{letter}{row_number}"><v>{value}</v></c>'
        )

    column_letters = [
        prefix + letter
        for prefix in ("", "A")
        for letter in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    ]
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="link{i}"/>' for i, name in enumerate(sheets)
    )
    rels_xml = "".join(
        f'<Relationship Id="link{i}" Type="sheet" Target="/xl/s{i}.xml"/>'
        for i in range(len(sheets))
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="main" xmlns:r="links"><sheets>{sheets_xml}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr(
            "xl/sharedStrings.xml",
            f"<sst>{''.join(f'<si>{item}</si>' for item in shared_strings)}</sst>",
        )
        for i, rows in enumerate(sheets.values()):
            rows_xml = "".join(
                f'<row r="{row_number}">{"".join(render_cell(letter, row_number, value) for letter, value in zip(column_letters, row))}</row>'
                for row_number, row in enumerate(rows, 1)
            )
            archive.writestr(
                f"xl/s{i}.xml",
                f'<worksheet xmlns="main"><sheetData>{rows_xml}</sheetData></worksheet>',
            )
    return buffer.getvalue()


class Element:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.parent = parent
        self.children = []
        self.attributes = {name: value or "" for name, value in reversed(attributes)}
        self.classes = self.attributes.get("class", "").split()

    def find(self, tag):
        for child in self.children:
            if isinstance(child, Element):
                yield from [child] if child.tag == tag else []
                yield from child.find(tag)

    @property
    def text(self):
        fragments = (
            child.text if isinstance(child, Element) else child
            for child in self.children
        )
        return "" if self.tag in ("script", "style") else "".join(fragments)


class Page(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.current = Element("", [], None)
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        self.current.children.append(Element(tag, attrs, self.current))
        if tag not in ("img", "br", "meta"):
            self.current = self.current.children[-1]

    def handle_endtag(self, tag):
        element = self.current
        while element and element.tag != tag:
            element = element.parent
        self.current = element.parent if element else self.current

    def handle_data(self, data):
        self.current.children.append(data)

    def cards(self):
        cards = [
            div
            for div in self.root.find("div")
            if div.classes == ["tile", "result-card", "wide"]
        ]
        for position, card in enumerate(cards, 1):
            title = next(
                (
                    heading.text
                    for heading in card.find("h3")
                    if "tile-title" in heading.classes
                ),
                None,
            )
            fields = (
                next(
                    (
                        element.attributes[name]
                        for element in card.find(tag)
                        if name in element.attributes
                    ),
                    None,
                )
                for tag, name in (("a", "href"), ("img", "src"), ("img", "alt"))
            )
            yield position, title, *fields

    def elements(self):
        selectors = {
            "h1": ("h1", None, lambda element: True),
            "a[href]": ("a", "href", lambda element: "href" in element.attributes),
            "img[alt]": ("img", "alt", lambda element: "alt" in element.attributes),
            "div.ad": ("div", "class", lambda element: "ad" in element.classes),
        }
        for selector, (tag, attribute, predicate) in selectors.items():
            for position, element in enumerate(
                filter(predicate, self.root.find(tag)), 1
            ):
                yield selector, position, element.attributes.get(
                    attribute
                ), element.text


def flatten_json(record, prefix=""):
    json_types = {
        str: "string",
        int: "number",
        bool: "boolean",
        list: "array",
        type(None): "null",
    }
    for key, value in record.items():
        if isinstance(value, dict):
            yield from flatten_json(value, f"{prefix}{key}_")
        else:
            is_null_or_string = value is None or isinstance(value, str)
            yield prefix + key, json_types[type(value)], (
                value
                if is_null_or_string
                else json.dumps(value, separators=",:", ensure_ascii=False)
            )


def json_records(payload):
    try:
        response = json.loads(payload or "")
    except ValueError:
        return []
    records = response.get("value", [response]) if isinstance(response, dict) else []
    return [(index, record) for index, record in enumerate(records) if "id" in record]


def shortest_file_paths(edges, root):
    """Map each file reachable from `root` to its set of shortest paths, as (depth, path, name) tuples.

    Runs a breadth-first search over (parent, target, name, kind) edges.
    """
    children = defaultdict(list)
    for parent, *child in edges:
        children[parent].append(child)
    shortest_paths, visited, frontier = {}, {root}, {(root, ())}
    while frontier:
        level_paths = defaultdict(set)
        next_frontier = set()
        for folder, path in frontier:
            for target, name, kind in children[folder]:
                if kind == "file":
                    level_paths[target].add((len(path), "/".join(path), name))
                elif target not in visited:
                    next_frontier.add((target, (*path, name or "")))
        shortest_paths, frontier = level_paths | shortest_paths, next_frontier
        visited.update(folder for folder, _ in frontier)
    return shortest_paths
