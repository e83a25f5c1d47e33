import random
import re
import textwrap
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import pytest

from mediatally.llm import queries
from mediatally.llm.license_templates import TEMPLATES, LicenseTemplate, read_templates
from mediatally.llm.licenses import scan_licenses
from tests.llm.corpora import documents, random_text, with_clashing_columns
from tests.support import fetch_sql_rows

LICENSE_TEXTS_DIR = Path("/usr/share/common-licenses")
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def scan_texts(spark, texts, **options):
    return scan_licenses(documents(spark, texts), **options).orderBy("doc_id").collect()


def test_detects_every_template_embedded_in_text(spark):
    prefix = " ".join(random_text(1, 80))
    suffix = " ".join(random_text(2, 80))
    rows = scan_texts(
        spark, [f"{prefix}.\n{template.text}\n{suffix}" for template in TEMPLATES]
    )
    actual = [
        [(match.license_id, match.dice, match.start) for match in row.licenses]
        for row in rows
    ]
    assert actual == [[(template.license_id, 1.0, 80)] for template in TEMPLATES]


def test_distinguishes_similar_licenses_by_name_and_version(spark):
    header = """This library is free software; you can redistribute it and/or
        modify it under the terms of the GNU {} Public
        License as published by the Free Software Foundation; either
        version {} of the License, or (at your option) any later version."""
    # The proprietary licence and the future versions are fictional.
    expected = {
        "This work is licensed under the\nAcme Proprietary License.": None,
        "Distributed under the terms of the\nEclipse Public License.": None,
        "This work is licensed under CC BY-NC 3.0.": "CC-BY-NC-3.0",
        "This work is licensed under CC BY-NC 5.0.": None,
        header.format("Lesser General", "2.1"): "LGPL-2.1-or-later",
        header.format("General", "2"): "GPL-2.0-or-later",
        header.format("General", "4"): None,
        "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0-or-later",
        "# SPDX-License-Identifier: MIT-0": "MIT-0",
        "# SPDX-License-Identifier: BSD-3-Clause-Clear": None,
        "This project is licensed under the MIT License - see the LICENSE file for details.": "MIT",
        "Our code is freely available under the GPLv3 or later, as always.": "GPL-3.0-or-later",
        "These images are not licensed under the MIT License.": None,
        "We discuss the GNU General Public License, version 3.": None,
    }
    assert (
        dict(
            zip(expected, (row.license_id for row in scan_texts(spark, list(expected))))
        )
        == expected
    )


@pytest.mark.skipif(
    not LICENSE_TEXTS_DIR.is_dir(), reason="this system keeps no licence texts"
)
def test_identifies_full_texts_by_title_or_custom_template(spark, tmp_path):
    expected = {
        name: name
        for name in "Apache-2.0 CC0-1.0 GFDL-1.2 GFDL-1.3 LGPL-2.1 MPL-1.1 MPL-2.0".split()
    }
    expected |= {
        name: f"{name}.0" for name in "GPL-1 GPL-2 GPL-3 LGPL-2 LGPL-3".split()
    } | {"BSD": "BSD-3-Clause"}
    texts = {
        license_id: (LICENSE_TEXTS_DIR / name).read_text()
        for name, license_id in expected.items()
    }
    detected_ids = [
        re.sub("-only|-or-later", "", row.license_id)
        for row in scan_texts(spark, list(texts.values()))
    ]
    assert detected_ids == list(texts)

    for license_id in ("GPL-2.0", "LGPL-2.0", "LGPL-2.1"):
        (tmp_path / f"{license_id}.txt").write_text(texts[license_id])
    (untitled_row,) = scan_texts(
        spark, [texts["LGPL-2.0"][900:]], templates=read_templates(str(tmp_path))
    )
    assert [match.license_id for match in untitled_row.licenses] == ["LGPL-2.0"]


def test_matching_tolerates_formatting_spelling_and_small_edits(spark):
    license_text = (
        TEMPLATES[3]
        .text.replace("the copyright holder", "Example Ltd")
        .replace('"AS IS"', "“AS IS”")
    )
    comment = textwrap.indent(textwrap.fill(license_text, 50), " * ")
    texts = [
        f"/* (c) 2020 Example Ltd. All rights reserved.\n{comment}\n */",
        "LICENCED UNDER THE MIT LICENCE",
    ]
    rows = scan_texts(
        spark,
        [
            *texts,
            "We talked about whether the MIT license suits a project of this kind at all.",
        ],
    )
    assert [[match.license_id for match in row.licenses] for row in rows] == [
        ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"],
        ["MIT"],
        [],
    ]
    assert rows[0].license_id == "BSD-3-Clause" and 0.95 < rows[0].licenses[0].dice < 1


def test_pruning_preserves_best_match(spark):
    rng = random.Random(0)
    template_texts = [
        random_text(seed, size, 10**9)
        for seed, size in enumerate([4, 8, 12, 20, 40, 60])
    ]

    def generate_sentences(seed):
        words = [
            word if rng.random() < 0.93 else f"changed{i}"
            for i, word in enumerate(rng.choice(template_texts))
        ]
        words = [
            *random_text(100 + seed, rng.randrange(9)),
            *words,
            *random_text(900 + seed, rng.randrange(9)),
        ]
        boundaries = [
            0,
            *(i for i in range(1, len(words)) if rng.random() < 0.25),
            len(words),
        ]
        return [words[start:stop] for start, stop in pairwise(boundaries)]

    def find_best_match(sentences):
        words, matches = sum(sentences, []), []
        for template_id, template_bigrams in enumerate(
            set(pairwise(text)) for text in template_texts
        ):
            boundaries = (
                range(len(words) + 1)
                if len(template_bigrams) < 50
                else accumulate(map(len, sentences), initial=0)
            )
            for start, stop in (
                combinations(boundaries, 2)
                if template_bigrams & set(pairwise(words))
                else ()
            ):
                span_bigrams = set(pairwise(words[start:stop]))
                if (
                    dice := 2
                    * len(span_bigrams & template_bigrams)
                    / (len(span_bigrams) + len(template_bigrams))
                ) >= 0.8:
                    matches.append(
                        (
                            len(span_bigrams ^ template_bigrams)
                            - len(span_bigrams & template_bigrams),
                            start,
                            stop,
                            str(template_id),
                            dice,
                        )
                    )
        return [min(matches)[3:]] if matches else []

    cases = [generate_sentences(seed) for seed in range(300)]
    templates = [
        LicenseTemplate(str(template_id), " ".join(text))
        for template_id, text in enumerate(template_texts)
    ]
    rows = scan_texts(
        spark,
        [". ".join(map(" ".join, sentences)) for sentences in cases],
        templates=templates,
    )
    assert [[tuple(match)[:2] for match in row.licenses[:1]] for row in rows] == [
        find_best_match(sentences) for sentences in cases
    ]
    assert 50 < sum(bool(row.licenses) for row in rows) < 250


def test_edge_case_rows(spark):
    long_text = " ".join(random_text(3, 200_000)) + "\nAll rights reserved." * 500
    docs_df = documents(
        spark, [(None, None), (1, ""), (2, "word"), (3, long_text), (3, long_text)]
    )
    rows = (
        scan_licenses(with_clashing_columns(docs_df, "licenses", "license_id"))
        .orderBy("doc_id")
        .collect()
    )
    assert [len(row.licenses) for row in rows] == [0, 0, 0, 500, 500] and rows[
        0
    ].license_id is None
    assert scan_texts(spark, []) == []
    with pytest.raises(ValueError):
        scan_texts(spark, [], templates=[LicenseTemplate("short", "word")])


def test_document_licenses_query_finds_notices_without_false_positives(spark, tables):
    texts = dict(
        fetch_sql_rows(tables, "SELECT doc_id, coalesce(text, '') FROM documents")
    )
    rows = queries.document_licenses(spark, tables).collect()
    assert len(rows) == len(texts) and any(row.licenses for row in rows)
    for row in rows:
        lines = texts[row.doc_id].split("\n")
        assert {match.license_id for match in row.licenses} >= {
            NOTICES[line] for line in lines if line in NOTICES
        }
        assert not row.licenses or re.search("(?i)license|rights", texts[row.doc_id])
