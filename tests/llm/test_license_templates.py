import re

from oficina.llm import license_templates as lt


def brute(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places, labels = [], set()
    for phrase, label in lt.PHRASES.items():
        p = phrase.split()
        hits = [i for i in range(len(w)) if w[i:i + len(p)] == p]
        places += hits
        labels |= {label} if hits else set()
    return len(w), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_phrases_equal_brute_force_and_notices_add_labels(spark, tables, odd_rows):
    texts = ["The MIT License. mit-license; MIT licenses", "GNU GNU General Public License, version 3.",
             "Licensed under CC BY-NC 4.0.", "cc by", "É Apache\nLicense é cc\x00by", "mit " * 5000,
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this tool and "
             "its files, to deal in it", "Licensed under the Apache License, Version 2.0 (the License)",
             "GNU Lesser General Public License version 3", "gnu general public license version", "[cc`by]"]
    rows = odd_rows + [(100 + i, t, "en", "s", 1) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in lt.document_licenses(spark, tables(rows)).collect()}
    assert {k: tuple(r)[1:6] for k, r in got.items()} == {r[0]: brute(r[1]) for r in rows}
    assert [got[100 + i].labels for i in (1, 2, 6, 7, 8, 9)] == [
        "gpl,gpl-3.0", "cc-by,cc-by-nc", "mit", "apache,apache-2.0", "lgpl-3.0", "gpl"]
    assert [got[100 + i].score for i in (0, 1, 3)] == [0.5, 1.0, 0.0]


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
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
SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS
OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
BSD_START = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
ADVERTISING = """3. All advertising materials mentioning features or use of this software must
   display the following acknowledgement: This product includes software
   developed by the organization.
"""
NAMES = """4. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software without
   specific prior written permission.
"""
BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR
ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON
ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def test_whole_texts_are_told_from_changed_ones(spark, tables):
    # the clause on commercial use is made up for the test
    changed = MIT.replace("conditions:", "conditions:\n\nThe Software must not be used commercially.")
    texts = [MIT, changed, ISC, BSD_START + BSD_END, BSD_START + NAMES + BSD_END,
             BSD_START + ADVERTISING + NAMES + BSD_END, BSD_START]
    got = lt.document_licenses(spark, tables([(i, t, "en", "s", 1) for i, t in enumerate(texts)]))
    assert [(r.labels, r.score) for r in got.orderBy("doc_id").collect()] == [
        ("mit", 1.0), ("mit", 0.75), ("isc", 1.0), ("bsd,bsd-2-clause", 1.0), ("bsd,bsd-3-clause", 1.0),
        ("bsd,bsd-4-clause", 1.0), ("bsd", 0.75)]


def test_empty_table(spark, tables):
    assert lt.document_licenses(spark, tables([])).count() == 0


def test_ids_stay_exact_next_to_a_missing_one(spark, tables):
    rows = [(i, "one", None, None, 1) for i in (None, 2**60 + 1, 2**60 + 3)]
    assert {r["doc_id"] for r in lt.document_licenses(spark, tables(rows)).collect()} == {r[0] for r in rows}
