"""Write a stream of rows as an ``.xlsx`` archive. Runs on executors."""

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from heapq import merge
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from xml.sax.saxutils import escape, quoteattr

DATE_STYLE, TIME_STYLE = 1, 2

# Namespaces and content types defined by the Office Open XML standard.
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'

SHEET_START = f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN_NS}"><sheetData>'
SHEET_END = "</sheetData></worksheet>"
TEXT_START = '<c t="inlineStr"><is><t xml:space="preserve">'
TEXT_END = "</t></is></c>"

_STYLES_XML = f"""<styleSheet xmlns="{_MAIN_NS}">
<numFmts count="2">
<numFmt numFmtId="164" formatCode="dd/mm/yy"/><numFmt numFmtId="165" formatCode="dd/mm/yy hh:mm:ss"/>
</numFmts>
<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>
<fills count="2"><fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill></fills>
<borders count="1"><border/></borders>
<cellStyleXfs count="1"><xf/></cellStyleXfs>
<cellXfs count="3"><xf/><xf numFmtId="164" applyNumberFormat="1"/><xf numFmtId="165" applyNumberFormat="1"/></cellXfs>
</styleSheet>"""


def write_workbook(
    stream: BinaryIO,
    headers: Mapping[str, Sequence[str]],
    rows: Iterable[tuple[int, str]],
) -> None:
    """Write one sheet per entry in ``headers``. ``rows`` are (sheet index, row XML) pairs, sorted by sheet index."""
    header_rows = [
        (i, _build_header_row(column_names))
        for i, column_names in enumerate(headers.values())
    ]
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for part_path, content in _build_static_parts(list(headers)).items():
            archive.writestr(part_path, _XML_DECLARATION + content)
        for i, content in groupby(
            merge(header_rows, rows, key=itemgetter(0)), itemgetter(0)
        ):
            with io.TextIOWrapper(
                archive.open(f"xl/{_sheet_part_path(i)}", "w"), "utf-8", newline=""
            ) as sheet:
                sheet.write(SHEET_START)
                sheet.writelines(map(itemgetter(1), content))
                sheet.write(SHEET_END)


def _build_header_row(column_names: Sequence[str]) -> str:
    cells = (f"{TEXT_START}{escape(name)}{TEXT_END}" for name in column_names)
    return f"<row>{''.join(cells)}</row>"


def _build_static_parts(sheet_names: Sequence[str]) -> dict[str, str]:
    part_types = {_sheet_part_path(i): "worksheet" for i in range(len(sheet_names))} | {
        "styles.xml": "styles"
    }
    overrides = "".join(
        f'<Override PartName="/xl/{part_path}" ContentType="{_CONTENT_TYPE_PREFIX}.{part_type}+xml"/>'
        for part_path, part_type in (
            part_types | {"workbook.xml": "sheet.main"}
        ).items()
    )
    rels_type = '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    sheets = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{i}" r:id="rId{i}"/>'
        for i, name in enumerate(sheet_names, 1)
    )
    return {
        "[Content_Types].xml": f'<Types xmlns="{_PACKAGE_NS}/content-types">{rels_type}{overrides}</Types>',
        "_rels/.rels": _links({"xl/workbook.xml": "officeDocument"}),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _links(part_types),
        "xl/styles.xml": _STYLES_XML,
    }


def _links(part_types: Mapping[str, str]) -> str:
    relationships = (
        f'<Relationship Id="rId{i}" Type="{_RELATIONSHIPS_NS}/{part_type}" Target="{part_path}"/>'
        for i, (part_path, part_type) in enumerate(part_types.items(), 1)
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{"".join(relationships)}</Relationships>'


def _sheet_part_path(sheet_index: int) -> str:
    return f"worksheets/sheet{sheet_index + 1}.xml"
