"""Licences in documents, by the digest of their canonical text.

Texts are brought to one form first: lower case, no punctuation, no copyright
lines, one spelling for words that licences spell in several ways. The digest
of a whole document, of each of its lines, and of each wrapped standard header
is then looked up among the digests of known licence texts and notices. Long
texts are in the folder ``license_texts``, one file for each SPDX identifier.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.llm.staging import free_name

#: Spellings that mean the same, and the one that is kept. Applied in this order to lower-case text without punctuation.
SPELLINGS = {
    "licence": "license",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "acknowledgement": "acknowledgment",
    "merchantibility": "merchantability",
    "favour": "favor",
    "organisation": "organization",
    "per cent": "percent",
    "copyright owner": "copyright holder",
    "https": "http",
}

#: Names under which notices mention a licence, by SPDX identifier.
NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache-2.0", 'the Apache License, Version 2.0 (the "License")'],
    "MIT": ["the MIT License", "MIT"],
    "ISC": ["the ISC License", "ISC"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "BSD-2-Clause"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "BSD-3-Clause"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "MPL-2.0"],
    "GPL-2.0-only": ["the GNU General Public License, version 2", "the GNU General Public License v2.0", "GPL-2.0"],
    "GPL-3.0-only": ["the GNU General Public License, version 3", "the GNU General Public License v3.0", "GPL-3.0"],
    "LGPL-3.0-only": ["the GNU Lesser General Public License, version 3", "LGPL-3.0"],
    "AGPL-3.0-only": ["the GNU Affero General Public License, version 3", "AGPL-3.0"],
    "CC0-1.0": ["CC0 1.0", "the CC0 1.0 Universal Public Domain Dedication"],
    "CC-BY-4.0": ["CC BY 4.0", "the Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "the Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "the Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "the Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0", "the Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
}

#: GNU licences have an identifier for one version, and one for this or any later version.
_GNU = ["GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-1.0", "AGPL-3.0", "GFDL-1.1", "GFDL-1.2", "GFDL-1.3"]
for _name in _GNU:
    NAMES.setdefault(f"{_name}-only", [_name]).append(f"{_name}-only")
    NAMES[f"{_name}-or-later"] = [f"{_name}-or-later"]
for _name in ("0BSD", "MPL-1.1", "Artistic-1.0-Perl"):
    NAMES[_name] = [_name]

#: What stands before the name in a notice.
OPENINGS = [
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
    "This work is released under",
    "This project is licensed under",
    "This file is licensed under",
    "SPDX-License-Identifier:",
]

_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
)
_ISC_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL '
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN "
    "ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF "
    "THIS SOFTWARE."
)
_MIT_BODY = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
    'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
    "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
    "Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice "
    'shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY '
    "OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR "
    "PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
    "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR "
    "THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution. "
)
_BSD_THIRD = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission. "
)
_BSD_WARRANTY = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, '
    "BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT "
    "SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL "
    "DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
    "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
    "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies. "

#: Whole licence texts, without title and copyright line.
TEXTS = {
    "MIT": _MIT_BODY,
    "ISC": _GRANT + _ISC_CONDITION + _ISC_WARRANTY,
    "0BSD": _GRANT + ". " + _ISC_WARRANTY,
    "BSD-2-Clause": _BSD_OPENING + _BSD_WARRANTY,
    "BSD-3-Clause": _BSD_OPENING + _BSD_THIRD + _BSD_WARRANTY,
}
#: Titles that may stand above a licence text.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License"],
}

_APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
)
_GNU_HEADER = (
    "This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by the "
    "Free Software Foundation{version}"
)
_GNU_VERSIONS = {
    "only": ["; version {0} of the License.", ", version {0} of the License.", ", either version {0} of the License."],
    "or-later": ["; either version {0} of the License, or (at your option) any later version."],
}
_GNU_NAMES = {
    "GPL": ("General Public License", {"1.0": "1", "2.0": "2", "3.0": "3"}),
    "LGPL": ("Lesser General Public License", {"2.1": "2.1", "3.0": "3"}),
    "AGPL": ("Affero General Public License", {"3.0": "3"}),
}
#: Standard headers of source files, by SPDX identifier.
HEADERS = {"Apache-2.0": [_APACHE_HEADER, f"{_APACHE_HEADER} You may obtain a copy of the License at"]} | {
    f"{short}-{full}-{kind}": [
        _GNU_HEADER.format(work=work, name=name, version=ending.format(version))
        for work in ("program", "library", "file", "software")
        for ending in endings
    ]
    for short, (name, versions) in _GNU_NAMES.items()
    for full, version in versions.items()
    for kind, endings in _GNU_VERSIONS.items()
}
#: From the first line of a standard header that goes on in the next line, up to a line without words.
_WRAPPED = (
    r"(?im)^[^\n]*(?:is free software[;:,]|licensed under the apache license, version 2\.0 \(the .license.\);[^\n]*[a-z])[ \t]*"
    # possessive, or else the pattern would recurse once for each line
    r"(?:you can[^\n]*)?(?:\n[^\n]*[\p{L}\p{N}][^\n]*)++"
)

#: Addresses of the Free Software Foundation in copies of its licences.
_ADDRESS = re.compile(r"51 Franklin St(?:reet)?, Fifth Floor, Boston, MA\s+02110-1301,?\s+USA")
_ADDRESSES = [
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
    "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
    "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA",
    "675 Mass Ave, Cambridge, MA 02139, USA",
    "<https://fsf.org/>",
]
_END_OF_TERMS = re.compile(r"END OF TERMS AND CONDITIONS")

#: Every known text has one of these words, so only units that have one need their canonical form.
SIGNS = ("licen", "permission", "under", "redistribution")

_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}©(\n]*(?:copyright[ \t]*(?:\(c\)|©|[0-9]{4}|[<\[{])|\(c\)[ \t]*[0-9]{4}|©|all rights reserved)[^\n]*$"
)

#: A copyright line without a year, if it is a paragraph of its own.
_HOLDER_LINE = r"(?:\A|\n[ \t]*\r?\n)[^\p{L}\p{N}\n]*copyright [^\n]*(?=\n[ \t]*\r?\n)"
#: Names of a company or university in place of the copyright holder, and numbers where other copies have bullets.
_VARIANTS = {
    "neither the name": (
        r"neither the names? of .{1,120}? nor the names? of (?:its|the|their|any|other| )*contributors",
        "neither the name of the copyright holder nor the names of its contributors",
    ),
    "redistributions": (r"\b[0-9a-d] (?=redistributions |neither the name )", ""),
}


def canonical(text: Column) -> Column:
    """The text as it is compared: what differs between copies of one licence is gone."""
    lower = F.lower(text)
    dated = lower.contains("copyright") | lower.contains("(c)") | lower.contains("©") | lower.contains("all rights reserved")
    plain = F.when(dated, F.regexp_replace(lower, _COPYRIGHT_LINE, " ")).otherwise(lower)
    plain = F.when(plain.contains("copyright "), F.regexp_replace(plain, _HOLDER_LINE, "\n\n")).otherwise(plain)
    plain = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))
    for other, kept in SPELLINGS.items():
        plain = F.replace(plain, F.lit(other), F.lit(kept))
    for sign, (pattern, kept) in _VARIANTS.items():
        plain = F.when(plain.contains(sign), F.regexp_replace(plain, pattern, kept)).otherwise(plain)
    return plain


def long_texts() -> list[tuple[str, str]]:
    """``license_id, text`` of the packaged texts, also with other addresses and without the appendix on how to apply them."""
    found = []
    for file in files("pedalcast.llm").joinpath("license_texts").iterdir():
        if file.name.endswith(".txt"):
            text = file.read_text("utf-8")
            copies = {text, *(_ADDRESS.sub(address, text) for address in _ADDRESSES)}
            for copy in copies:
                ends = [m.span() for m in _END_OF_TERMS.finditer(copy)]
                found += [(file.name.removesuffix(".txt"), copy[:end]) for end in {len(copy), *(e for span in ends for e in span)}]
    return found


def known_licenses(spark: SparkSession, more: Mapping[str, Iterable[str]] | None = None) -> DataFrame:
    """``digest, license_id`` of every known text and notice, and of the texts in ``more``, by identifier."""
    notices = [(name, f"{opening} {known}") for name, variants in NAMES.items() for known in variants for opening in OPENINGS]
    texts = [(name, f"{title} {text}") for name, text in TEXTS.items() for title in ("", *TITLES[name])]
    given = [(name, text) for known in (HEADERS, more or {}) for name, variants in known.items() for text in variants]
    table = spark.createDataFrame(notices + texts + given + long_texts(), "license_id string, text string")
    return table.select(F.md5(canonical(F.col("text")).cast("binary")).alias("digest"), "license_id").distinct()


def _wrapped_headers(content: Column) -> Column:
    """``number, unit`` of the standard headers that span several lines, each with the number of its first line."""
    found = F.regexp_extract_all(content, F.lit(_WRAPPED), F.lit(0))

    def placed(header: Column, at: Column) -> Column:
        nth = F.size(F.filter(F.slice(found, 1, at + 1), lambda other: other == header))
        before = F.call_function("substring_index", content, header, nth)
        return F.struct(F.size(F.split(before, "\n")).alias("number"), header.alias("unit"))

    return F.filter(F.transform(found, placed), lambda header: header["unit"] != F.rtrim(content))


def find_licenses(
    docs: DataFrame, text: str = "text", key: str = "doc_id", more: Mapping[str, Iterable[str]] | None = None
) -> DataFrame:
    """``key, license_id, line_no, digest`` for every document or line that is a known licence text or notice.

    ``line_no`` is 0 where the whole document is the licence, else the line's
    number from 1; of a standard header that is wrapped, the first line's. A
    document of one line is reported as a whole only. Null and empty texts match
    nothing; repeated rows are reported each time. ``more`` has further licence
    texts by identifier; they are found if they have one of the words in ``SIGNS``.
    """
    unit, number = free_name(docs, "unit"), free_name(docs, "number")
    content = F.col(text)
    lines = F.when(content.contains("\n"), F.concat(F.array(content), F.split(content, "\n"))).otherwise(F.array(content))
    units = docs.select(F.col(key), F.posexplode(lines).alias(number, unit))
    headed = docs.where(F.lower(content).rlike(r"is free software|\(the .license.\);"))
    headers = headed.select(F.col(key), F.inline(_wrapped_headers(content)).alias(number, unit))
    named = F.lower(F.col(unit)).rlike("|".join(SIGNS))
    digests = units.unionByName(headers).where(named).select(
        key, F.col(number).alias("line_no"), F.md5(canonical(F.col(unit)).cast("binary")).alias("digest")
    )
    return digests.join(F.broadcast(known_licenses(docs.sparkSession, more)), "digest").select(key, "license_id", "line_no", "digest")
