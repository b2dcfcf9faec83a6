"""Finding licenses by templates with optional and replaceable wording.

A template is written in words: ``[[...]]`` may be missing, and ``{{n}}`` stands for up to ``n``
words of any kind, such as a name. All templates are compiled into one token automaton. A text
matches where the mandatory words follow each other exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oficina.sources.tables import read_table

#: Names of licenses, and the label each stands for.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by",
           "mit license": "mit"}
#: First sentences of license texts. Alone they do not say which terms follow.
OPENINGS = {
    "permission is hereby granted free of charge to any person obtaining a copy of {{12}} to deal in":
        "mit",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd",
    "permission to use copy modify and or distribute {{6}} for any purpose with or without fee is "
    "hereby granted": "isc",
}
_BSD_START = (
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met {{1}} redistributions of source code must retain "
    "the above copyright notice this list of conditions and the following disclaimer {{1}} "
    "redistributions in binary form must reproduce the above copyright notice this list of conditions "
    "and the following disclaimer in the documentation and or other materials provided with the "
    "distribution ")
_BSD_ADVERTISING = (
    "{{1}} all advertising materials mentioning features or use of this software must display the "
    "following [[acknowledgement]] [[acknowledgment]] this product includes software developed by {{20}} ")
_BSD_NAMES = (
    "{{1}} neither the [[name]] [[names]] of {{20}} nor the names of {{8}} contributors may be used to "
    "endorse or promote products derived from this software without specific prior written permission ")
_BSD_END = (
    "this software is provided by {{20}} as is and any express or implied warranties including but not "
    "limited to the implied warranties of merchantability and fitness for a particular purpose are "
    "disclaimed in no event shall {{20}} be liable for any direct indirect incidental special exemplary "
    "or consequential damages including but not limited to procurement of substitute goods or services "
    "loss of use data or profits or business interruption however caused and on any theory of liability "
    "whether in contract strict liability or tort including negligence or otherwise arising in any way "
    "out of the use of this software even if advised of the possibility of such damage")
#: Notices and whole license texts.
NOTICES = {
    "gnu general public license [[as published by the free software foundation]] [[either]] "
    "version 3": "gpl-3.0",
    "gnu lesser general public license [[as published by the free software foundation]] [[either]] "
    "version 3": "lgpl-3.0",
    "gnu general public license [[as published by the free software foundation]] [[either]] "
    "version 2": "gpl-2.0",
    "licensed under the apache license version 2 0": "apache-2.0",
    "[[creative commons]] cc by nc [[sa]] {{1}} 0": "cc-by-nc",
    "permission is hereby granted free of charge to any person obtaining a copy of {{12}} to deal in "
    "the {{2}} without restriction including without limitation the rights to use copy modify merge "
    "publish distribute sublicense and or sell copies of the {{2}} and to permit persons to whom the "
    "{{2}} is furnished to do so subject to the following conditions the above copyright notice and this "
    "permission notice [[including the next paragraph]] shall be included in all copies or substantial "
    "portions of the {{2}} the {{2}} is provided as is without warranty of any kind express or implied "
    "including but not limited to the warranties of merchantability fitness for a particular purpose and "
    "[[noninfringement]] [[non infringement]] in no event shall {{20}} be liable for any claim damages or "
    "other liability whether in an action of contract tort or otherwise arising from out of or in "
    "connection with the {{2}} or the use or other dealings in the": "mit",
    _BSD_START + _BSD_END: "bsd-2-clause",
    _BSD_START + _BSD_NAMES + _BSD_END: "bsd-3-clause",
    _BSD_START + _BSD_ADVERTISING + _BSD_NAMES + _BSD_END: "bsd-4-clause",
    "permission to use copy modify and or distribute {{6}} for any purpose with or without fee is "
    "hereby granted provided that the above copyright notice and this permission notice appear in all "
    "copies the software is provided as is and {{12}} [[disclaims]] [[disclaim]] all warranties with "
    "regard to this software including all implied warranties of merchantability and fitness in no event "
    "shall {{12}} be liable for any special direct indirect or consequential damages or any damages "
    "whatsoever resulting from loss of use data or profits whether in an action of contract negligence or "
    "other tortious action arising out of or in connection with the use or performance of this software":
        "isc",
}
_SEPARATED = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32
                   for c in range(256))


class Automaton:
    """All templates as one nondeterministic automaton over words."""

    def __init__(self, templates: Sequence[str]) -> None:
        self.steps: list[dict[bytes | None, list[int]]] = [{}]
        self.skips: list[list[int]] = [[]]
        self.accepts: dict[int, int] = {}
        for number, template in enumerate(templates):
            state, opened = self._state(), None
            self.skips[0].append(state)
            for part in re.findall(r"\[\[|\]\]|\{\{\d+\}\}|[^\s\[\]{}]+", template):
                if part == "[[":
                    opened = state
                elif part == "]]":
                    self.skips[opened].append(state)
                elif part.startswith("{{"):
                    before = [state]
                    for _ in range(int(part[2:-2])):
                        before.append(self._step(before[-1], None))
                    state = self._state()
                    for s in before:
                        self.skips[s].append(state)
                else:
                    state = self._step(state, part.encode())
            self.accepts[state] = number
        self.start = self._closed([0])
        self.first = {w for s in self.start for w in self.steps[s]}
        if None in self.first or self.start & self.accepts.keys():
            raise ValueError("a template begins with a mandatory word")

    def _state(self) -> int:
        self.steps.append({})
        self.skips.append([])
        return len(self.steps) - 1

    def _step(self, state: int, word: bytes | None) -> int:
        after = self._state()
        self.steps[state].setdefault(word, []).append(after)
        return after

    def _closed(self, states: Sequence[int]) -> set[int]:
        found, todo = set(states), list(states)
        while todo:
            new = [s for s in self.skips[todo.pop()] if s not in found]
            found.update(new)
            todo += new
        return found

    def match(self, words: list[bytes], at: int) -> set[int]:
        """The templates that match from word ``at`` on."""
        states, found = self.start, set()
        while states and at < len(words):
            word, at = words[at], at + 1
            states = self._closed([t for s in states for w in (word, None)
                                   for t in self.steps[s].get(w, ())])
            found.update(self.accepts[s] for s in states if s in self.accepts)
        return found


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  openings: dict[str, str] = OPENINGS, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """The licenses each document names or carries: one row per document.

    ``n_base`` counts all places of ``phrases``; ``first_word`` and ``last_word`` are the first and
    last of them, counted in words. ``labels`` also has those of ``notices`` and ``openings``. ``score``
    is 1 for a notice or a whole license text, 0.75 for a text that only begins like one, 0.5 for a mere
    name, 0 for none of them. NULL counts as empty. Words are runs of letters and digits, A-Z
    lower-cased; all characters beyond ASCII belong to words.
    """
    templates = [*phrases.items(), *notices.items(), *openings.items()]
    scores = [0.5] * len(phrases) + [1.0] * len(notices) + [0.75] * len(openings)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = Automaton([t for t, _ in templates])
        begins = re.compile(rb"(?<![^ ])(?:" + b"|".join(map(re.escape, sorted(automaton.first)))
                            + rb")(?![^ ])")
        for batch in batches:
            rows = []
            for data in batch["text"]:
                plain = (data or b"").translate(_SEPARATED)
                words, places, found = plain.split(), [], set()
                if begins.search(plain):
                    for at, word in enumerate(words):
                        if word in automaton.first:
                            hits = automaton.match(words, at)
                            places += [at for h in hits if h < len(phrases)]
                            found |= hits
                base = {templates[h][1] for h in found if h < len(phrases)}
                rows.append((len(words), len(places), min(places, default=None),
                             max(places, default=None), ",".join(sorted(base)),
                             ",".join(sorted({templates[h][1] for h in found})),
                             max((scores[h] for h in found), default=0.0)))
            out = pd.DataFrame(rows, columns=["n_words", "n_base", "first_word", "last_word",
                                              "base_labels", "labels", "score"])
            yield out.astype({"first_word": "Int64", "last_word": "Int64"}).assign(
                doc_id=batch["doc_id"].to_numpy())

    return docs.selectExpr(f"CAST(`{doc_id}` AS STRING) AS doc_id", f"CAST(`{text}` AS BINARY) AS text").mapInPandas(
        scan, "doc_id string, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double").withColumn("doc_id", F.col("doc_id").cast("bigint"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Under which licenses do the documents say they are?"""
    return find_licenses(read_table(spark, tables_dir, "documents"))
