"""Full licence texts are found with any holder. The holders are made up for the test."""

from __future__ import annotations

import textwrap

from skyledger.llm import licenses

MIT = """MIT License

Copyright (c) 2021 Ada Madeup

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""


def found(spark, texts, *known):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = licenses.scan_licenses(docs, licenses.known_digests(spark, *known)).collect()
    return [r.license_id for r in sorted(rows, key=lambda r: r.doc_id)]


def test_one_licence_in_any_wrapping(spark):
    paragraphs = [" ".join(p.split()) for p in MIT.split("\n\n")]
    wrapped = ["\n\n".join(textwrap.fill(p, width) for p in paragraphs) for width in (20, 34, 48, 60, 72, 100)]
    untitled = MIT.partition("\n")[2]
    texts = [*wrapped, " ".join(paragraphs), textwrap.fill(MIT, 40), MIT.replace("(c) 2021 Ada Madeup", "2019-2021 Madeup Works, Inc. All rights reserved.")]
    assert found(spark, texts, [("MIT", MIT)]) == ["MIT"] * len(texts)
    assert found(spark, [" ".join(untitled.split()), untitled], [("MIT", untitled)]) == ["MIT"] * 2


def test_full_texts_are_known(spark):
    full = {name: text for name, text in licenses.known_texts() if len(text) > 700}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "ISC", "MIT", "MPL-2.0"} <= full.keys()
    other = MIT.replace("Permission is hereby granted", "Permission is hereby denied")
    assert found(spark, [MIT, MIT.partition("\n")[2], other, *full.values()]) == ["MIT", "MIT", None, *full]
