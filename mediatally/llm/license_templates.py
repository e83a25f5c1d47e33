"""Templates for common licence texts and licence notices, labelled with their SPDX identifiers."""

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a licence. A licence may have several templates.

    Related licences share most of their wording, so a passage matches only if it also contains every bigram in
    ``marks``: the required phrases, such as the name and version, that distinguish this licence from the others.
    """

    license_id: str
    text: str
    marks: tuple[str, ...] = ()


# Names that notices use to refer to each licence.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "MIT-0": ["the MIT No Attribution License"],
    "ISC": ["the ISC License"],
    "0BSD": ["the BSD Zero Clause License"],
    "BSD-2-Clause": [
        "the BSD 2-Clause License",
        "the 2-Clause BSD License",
        "the Simplified BSD License",
    ],
    "BSD-3-Clause": [
        "the BSD 3-Clause License",
        "the 3-Clause BSD License",
        "the New BSD License",
    ],
    "BSD-4-Clause": ["the BSD 4-Clause License"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ],
    "MPL-1.1": ["the Mozilla Public License, version 1.1"],
    "MPL-2.0": [
        "the Mozilla Public License, version 2.0",
        "the Mozilla Public License 2.0",
    ],
    "EPL-1.0": ["the Eclipse Public License 1.0", "the Eclipse Public License v1.0"],
    "EPL-2.0": ["the Eclipse Public License 2.0", "the Eclipse Public License v2.0"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "Artistic-2.0": ["the Artistic License 2.0"],
    "Zlib": ["the zlib License"],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": ["CC0 1.0", "the CC0 1.0 Universal Public Domain Dedication"],
}
# GNU licences as (abbreviation, version, full name, date in the title of the full text).
_GNU_LICENSES = (
    ("GPL", "1", "General Public", "February 1989"),
    ("GPL", "2", "General Public", "June 1991"),
    ("GPL", "3", "General Public", "29 June 2007"),
    ("LGPL", "2", "Library General Public", "June 1991"),
    ("LGPL", "2.1", "Lesser General Public", "February 1999"),
    ("LGPL", "3", "Lesser General Public", "29 June 2007"),
    ("AGPL", "3", "Affero General Public", "19 November 2007"),
    ("GFDL", "1.2", "Free Documentation", "November 2002"),
    ("GFDL", "1.3", "Free Documentation", "3 November 2008"),
)
# Creative Commons licence names, and the jurisdiction label used by each version.
_CC_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# Standard full texts for short licences, and standard headers for long ones.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_MIT_NOTICE = "this permission notice shall be included"
_JSON_LICENSE_CLAUSE = "The Software shall be used for Good, not Evil."
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ADVERTISING = """
3. All advertising materials mentioning features or use of this software must display the following acknowledgement:
This product includes software developed by the copyright holder.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} License as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version.
"""
_GNU_DOCUMENT_HEADER = """
Permission is granted to copy, distribute and/or modify this document under the terms of the GNU {name} License,
Version {version} or any later version published by the Free Software Foundation.
"""
# Opening titles of the remaining long licences, plus two standalone statements.
_LICENSE_TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "MPL-1.1": "Mozilla Public License Version 1.1 1. Definitions",
    "MPL-2.0": "Mozilla Public License Version 2.0 1. Definitions",
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
    "Artistic-1.0": "The Artistic License Preamble The intent of this document is to state the conditions",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}


def read_templates(folder: str) -> list[LicenseTemplate]:
    """Load full-text templates from a driver-local directory containing one ``<identifier>.txt`` file per licence."""
    return [
        LicenseTemplate(path.stem, path.read_text(encoding="utf-8"))
        for path in sorted(Path(folder).glob("*.txt"))
    ]


def _build_notice_templates(
    license_id: str, names: list[str]
) -> Iterator[LicenseTemplate]:
    """Yield templates for a licence's SPDX tag and "Licensed under ..." notices. Only the notice's verb may vary."""
    spdx_tag = f"SPDX-License-Identifier: {license_id}"
    yield LicenseTemplate(license_id, spdx_tag, (spdx_tag,))
    for phrase in (
        f"{prefix} {name}"
        for name in names
        for prefix in ("under", "under the terms of")
    ):
        yield LicenseTemplate(license_id, f"Licensed {phrase}.", (phrase,))


def _build_gnu_templates(
    abbrev: str, version: str, name: str, date: str
) -> Iterator[LicenseTemplate]:
    base_id = f"{abbrev}-{float(version)}"
    title = f"GNU {name} License Version {version}, {date}"
    aliases = [
        f"the GNU {name} License, version {version}",
        f"the GNU {name} License v{float(version)}",
    ]
    aliases += [f"the GNU {abbrev} v{version}", f"the {abbrev}v{version}"]
    header = (_GNU_DOCUMENT_HEADER if abbrev == "GFDL" else _GNU_HEADER).format(
        name=name, version=version
    )
    yield LicenseTemplate(
        f"{base_id}-or-later",
        header,
        (f"GNU {name} License", f"version {version}", "any later version"),
    )
    yield LicenseTemplate(f"{base_id}-only", title, (title,))
    yield from _build_notice_templates(f"{base_id}-only", aliases)
    or_later_aliases = [
        f"{aliases[0]} or any later version",
        *(f"{alias} or later" for alias in aliases),
    ]
    yield from _build_notice_templates(f"{base_id}-or-later", or_later_aliases)


def _build_cc_templates(abbrev: str, version: str) -> Iterator[LicenseTemplate]:
    name = (
        _CC_LICENSES[abbrev]
        if version == "4.0"
        else _CC_LICENSES[abbrev].replace("NoDerivatives", "NoDerivs")
    )
    full_name = f"a Creative Commons {name} {version} {_CC_VERSIONS[version]} License"
    return _build_notice_templates(
        f"CC-{abbrev}-{version}", [f"CC {abbrev} {version}", full_name]
    )


TEMPLATES = (
    LicenseTemplate("MIT", _MIT, (_MIT_NOTICE,)),
    LicenseTemplate("ISC", _ISC, ("notice appear in all copies",)),
    LicenseTemplate("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    LicenseTemplate(
        "BSD-3-Clause",
        _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
        ("endorse or promote",),
    ),
    LicenseTemplate(
        "BSD-4-Clause",
        _BSD_CONDITIONS + _BSD_ADVERTISING + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
        ("All advertising",),
    ),
    LicenseTemplate(
        "JSON",
        _MIT.replace("THE SOFTWARE IS", f"{_JSON_LICENSE_CLAUSE} THE SOFTWARE IS"),
        (_JSON_LICENSE_CLAUSE,),
    ),
    LicenseTemplate("Apache-2.0", _APACHE_HEADER, ("Apache License, Version 2.0",)),
    LicenseTemplate("MPL-2.0", _MOZILLA_HEADER, ("Mozilla Public License, v. 2.0",)),
    *(
        LicenseTemplate(license_id, title, (title,))
        for license_id, title in _LICENSE_TITLES.items()
    ),
    *(
        template
        for entry in _LICENSE_NAMES.items()
        for template in _build_notice_templates(*entry)
    ),
    *(
        template
        for gnu_license in _GNU_LICENSES
        for template in _build_gnu_templates(*gnu_license)
    ),
    *(
        template
        for abbrev in _CC_LICENSES
        for version in _CC_VERSIONS
        for template in _build_cc_templates(abbrev, version)
    ),
)
