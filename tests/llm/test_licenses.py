"""Every notice is found by its own wording, and odd rows have defined results."""

import textwrap

import pytest

from servicebay.llm import licenses

FINDER = licenses.NoticeFinder()


def found(text):
    return [(n.license, n.added, n.missing) for n in FINDER.find(text)]


def test_every_template_is_found_by_its_own_wording():
    for name, text in licenses.TEMPLATES:
        assert found(text) == [(name, [], [])]
        # wrapped over many lines, amid other text
        # wrapped identifiers would no longer be tags
        lines = textwrap.fill(text, 40, break_on_hyphens=not text.startswith("SPDX"))
        wrapped = f"Wash and wax.\n{lines}\nOpen daily."
        [hit] = FINDER.find(wrapped)
        assert (hit.license, hit.line) == (name, 1)
        assert wrapped[hit.start:hit.end].split() == text.rstrip(".").split()


def test_differences_are_reported_and_limited():
    mit = dict(licenses.TEMPLATES)["MIT"]
    assert found(mit.replace("free of charge", "free of any charge").replace("merge, ", "")) == [("MIT", ["any"], ["merge"])]
    assert found(" ".join(mit.split()[:40])) == []
    assert found("Licensed under CC BY-ND 4.0.") == []
    assert found("The license plate was washed with permission.") == []


def test_words_that_decide_the_license_never_differ():
    gpl = dict(licenses.TEMPLATES)["GPL-3.0-or-later"]
    for new, name in (("General", "GPL-2.0-or-later"), ("Affero General", None), ("Lesser General", None)):
        assert [n for n, _, _ in found(gpl.replace("General", new).replace("version 3", "version 2"))] == [name] * bool(name)
    assert found(gpl.replace("GNU", "GNU Affero")) == [("AGPL-3.0-or-later", [], [])]
    assert found(gpl.replace("version 3", "version 4")) == []
    isc = dict(licenses.TEMPLATES)["ISC"]
    assert found(isc.replace("any purpose", "any non-commercial purpose")) == []
    assert found(isc.replace("any purpose", "any good purpose")) == [("ISC", ["good"], [])]


@pytest.mark.parametrize("text,license", [
    ("This project is licensed under the MIT License.", "MIT"),
    ("Licensed under the BSD 3-Clause License.", "BSD-3-Clause"),
    ("// SPDX-License-Identifier: MIT", "MIT"),
    ("# SPDX-License-Identifier: GPL-2.0+", "GPL-2.0-or-later"),
    ("Apache License Version 2.0, January 2004 http://www.apache.org/licenses/", "Apache-2.0"),
    ("Licensed under the GNU General Public License, version 3 or later.", "GPL-3.0-or-later"),
    ("Free software under the terms of the GNU General Public License, version 2, or (at your option) any later version.",
     "GPL-2.0-or-later"),
    ("Licensed under the GNU General Public License, version 3. Later versions differ.", "GPL-3.0"),
    ("MIT License\n\nCopyright (c) 2020 A Shop", "MIT"),
])
def test_everyday_notices(text, license):
    assert [n for n, _, _ in found(text)] == [license]


def test_texts_about_licenses_hold_no_notice():
    texts = ["The MIT License is short.", "Which license should I choose: Apache or BSD?", "A driving license under the seat.",
             "The GNU General Public License has had three versions.", "Licensed under the Shop License 2.0.",
             "SPDX-License-Identifier: Shop-1.0", "Ask for permission before washing.", "The public domain is large."]
    assert sum(len(found(t)) for t in texts) == 0


def test_several_notices_in_one_text():
    text = "Photo: all rights reserved. This page is licensed under CC BY-SA 4.0. " * 300
    assert [n.license for n in FINDER.find(text)] == ["all-rights-reserved", "CC-BY-SA-4.0"] * 300


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "Wash.\nReleased under the MIT License."), (None, "All rights reserved. Shop")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: [(n.license, n.line, n.start, n.end) for n in r.n]
           for r in docs.select("doc_id", licenses.license_notices("text").alias("n")).collect()}
    assert got == {1: [], 2: [], 3: [("MIT", 1, 6, 36)], None: [("all-rights-reserved", 0, 0, 19)]}
    assert docs.limit(0).select(licenses.license_notices("text")).count() == 0


def test_documents_with_a_notice_line(spark, sf01):
    lines = {text for _, text in licenses.TEMPLATES}
    want = {r.doc_id for r in spark.read.parquet(f"{sf01}/documents.parquet").collect() if lines & set(r.text.split("\n"))}
    got = {r.doc_id for r in licenses.document_licenses(spark, sf01).collect() if r.notices}
    assert want and want <= got
