"""License notices and full license texts in documents, found by conditional compression.

Every word on rights opens candidate blocks: for each template, the words that stand
where the template's would if this were its first word on rights. Each template
compresses its block as a raw dictionary; templates are ranked by the share of bytes they save, and
the first whose wording surrounds the word on rights wins. Its differences in words are
reported: up to ``TOLERATED_PERCENT`` of a template's words, so short notices must be exact.
Words that tell one license from another, such as versions, never differ, and "or later"
behind a GNU license belongs to the notice. The mere name of a license is no notice.

The work for a text grows with its length and its words on rights, and needs no shuffle.

Defined results: a null or empty text has no notices; equal savings go to the first
name; repeated rows are scanned alike; an empty table gives an empty table.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from servicebay.llm.tables import read_corpus

TOLERATED_PERCENT = 10

# A word, after the one before it, that decides which license is meant.
DECISIVE = re.compile(r"(?:version|v|license) \d[\d.]*|.* v\d[\d.]*|gnu library"
                      r"|.* \S*(?:lesser|affero|non-?commercial|share-?alike|no-?deriv)\S*")

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def gnu_notice(license: str, version: str, work: str = "program") -> str:
    return f"""This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {license}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""


# Names that follow "under the" or "under the terms of the": (license, name).
NAMES = (
    ("AGPL-3.0", "GNU Affero General Public License v3.0"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "Apache 2.0 License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("GPL-2.0", "GNU General Public License v2.0"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-3.0", "GNU General Public License v3.0"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("ISC", "ISC License"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    ("MIT", "MIT License"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("Unlicense", "Unlicense"),
)
GNU = ("AGPL-3.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0")
# Licenses that tags name as they are; GNU licenses have further forms.
TAGGED = ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC0-1.0", "ISC", "MIT", "MPL-2.0",
          "Unlicense", *GNU)
LATER = re.compile(r"or (?:at your option )?(?:any )?later(?: version)?\b")

# Wordings by which works state their license: (license, text).
TEMPLATES = (
    *((license, f"under the {name}") for license, name in NAMES),
    *((license, f"under the terms of the {name}") for license, name in NAMES),
    *((license, f"SPDX-License-Identifier: {license}") for license in TAGGED),
    *((license, f"SPDX-License-Identifier: {license}-only") for license in GNU),
    *((f"{license}-or-later", f"SPDX-License-Identifier: {license}{later}") for license in GNU for later in ("+", "-or-later")),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "MIT License Copyright"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("AGPL-3.0-or-later", gnu_notice("Affero General Public License", "3")),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", f"{BSD_CONDITIONS} {BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{BSD_CONDITIONS} {BSD_NAMES} {BSD_DISCLAIMER}"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "Licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring
rights to this software to the public domain worldwide. This software is distributed without any warranty."""),
    ("CC0-1.0", """To the greatest extent permitted by, but not in contravention of, applicable law, Affirmer hereby
overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of Affirmer's Copyright
and Related Rights"""),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-2.0-or-later", gnu_notice("General Public License", "2")),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-3.0-or-later", gnu_notice("General Public License", "3")),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("LGPL-2.0-or-later", gnu_notice("Library General Public License", "2", "library")),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-2.1-or-later", gnu_notice("Lesser General Public License", "2.1", "library")),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-3.0-or-later", gnu_notice("Lesser General Public License", "3")),
    ("MIT", "Released under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at"""),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""),
    ("all-rights-reserved", "All rights reserved."),
)
RIGHTS = re.compile(r"licen[sc]e|rights\s+reserved|redistribut|permission|public\s+domain|waives|\bcc0\b", re.IGNORECASE)
WORD = re.compile(r"\w+(?:[.-]\w+)*\+?")
FOUND = ("array<struct<license: string, line: int, start: int, end: int, saved: double, "
         "added: array<string>, missing: array<string>>>")


class Notice(NamedTuple):
    """A license at characters ``start`` to ``end`` of a text, and how its wording differs from the template."""

    license: str
    line: int
    start: int
    end: int
    saved: float
    added: list[str]
    missing: list[str]


def decides(words: list[str], at: int) -> bool:
    """Whether word ``at`` tells one license from another."""
    return DECISIVE.fullmatch(f"{words[at - 1] if at else ''} {words[at]}") is not None


def wording(template: list[str], block: list[str], at: int) -> tuple[int, int, list[str], list[str]] | None:
    """(first, end, added, missing): where ``block`` holds the template's words around its word ``at``.

    None if too many differ, or one that decides the license.
    """
    same = SequenceMatcher(None, template, block, autojunk=False).get_matching_blocks()[:-1]
    allowed = len(template) * TOLERATED_PERCENT // 100
    # stray words ahead of the notice may match its opening: try every start
    for k, (_, first, _) in enumerate(same):
        held = same[k:]
        if len(template) - sum(m.size for m in held) > allowed:
            return None
        end = held[-1].b + held[-1].size
        in_template = {i for m in held for i in range(m.a, m.a + m.size)}
        in_block = {i for m in held for i in range(m.b, m.b + m.size)}
        added = [i for i in range(first, end) if i not in in_block]
        missing = [i for i in range(len(template)) if i not in in_template]
        if (len(added) + len(missing) <= allowed and first <= at < end
                and not any(decides(block, i) for i in added) and not any(decides(template, i) for i in missing)):
            return first, end, [block[i] for i in added], [template[i] for i in missing]
    return None


class Template(NamedTuple):
    """A wording with its first word on rights, the differences it tolerates, and its compressor."""

    license: str
    words: list[str]
    rights: int
    allowed: int
    given: zstandard.ZstdCompressor


class NoticeFinder:
    """Finds the notices of a text; holds each template as a compression dictionary."""

    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES):
        self.plain = zstandard.ZstdCompressor(level=9)
        self.templates = []
        for name, text in sorted(templates):
            words = WORD.findall(text.lower())
            known = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=9)
            hit = RIGHTS.search(text).start()
            rights = sum(m.start() <= hit for m in WORD.finditer(text)) - 1
            self.templates.append(Template(name, words, rights, len(words) * TOLERATED_PERCENT // 100,
                                           zstandard.ZstdCompressor(level=9, dict_data=known)))

    def best(self, words: list[str], at: int) -> tuple[str, float, int, int, list[str], list[str]] | None:
        """(license, saved share, first, end, added, missing) of the template that saves most around word ``at``."""
        ranked = []
        for k, t in enumerate(self.templates):
            # short wordings must be exact, so their word on rights must stand here
            if not t.allowed and words[at] != t.words[t.rights]:
                continue
            start = max(0, at - t.rights - t.allowed)
            block = words[start:at - t.rights + len(t.words) + t.allowed]
            data = " ".join(block).encode()
            ranked.append((len(t.given.compress(data)) / len(self.plain.compress(data)) - 1, k, start, block))
        for cost, k, start, block in sorted(ranked):
            t = self.templates[k]
            if cost < 0 and (held := wording(t.words, block, at - start)):
                first, end, added, missing = held
                license, end = t.license, start + end
                if license in GNU and (later := LATER.match(" ".join(words[end:end + 7]))):
                    license, end = f"{license}-or-later", end + len(later[0].split())
                return license, -cost, start + first, end, added, missing
        return None

    def find(self, text: str) -> list[Notice]:
        """All notices of ``text``, in order and without overlaps."""
        hits = [m.start() for m in RIGHTS.finditer(text)]
        if not hits:
            return []
        spans = [m.span() for m in WORD.finditer(text)]
        starts = [a for a, _ in spans]
        longest = max(len(t.words) + t.allowed for t in self.templates)
        found, done = [], 0
        for hit in hits:
            at = bisect_right(starts, hit) - 1
            if at < done:
                continue
            begin = max(done, at - longest)
            best = self.best([text[a:b].lower() for a, b in spans[begin:at + longest]], at - begin)
            if best:
                name, saved, first, end, added, missing = best
                start, done = starts[begin + first], begin + end
                found.append(Notice(name, text.count("\n", 0, start), start, spans[done - 1][1], saved, added, missing))
        return found


def license_notices(text: Column | str) -> Column:
    """The notices of every text, in order (lines and characters are numbered from 0)."""
    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        finder, strings = NoticeFinder(), pa.list_(pa.string())
        kind = pa.list_(pa.struct([("license", pa.string()), ("line", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("saved", pa.float64()), ("added", strings), ("missing", strings)]))
        return pa.array([[n._asdict() for n in finder.find(t.as_py() or "")] for t in texts], kind)

    return scan(text)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices of every document."""
    return read_corpus(spark, root, "documents", "doc_id", "text").select("doc_id", license_notices("text").alias("notices"))
