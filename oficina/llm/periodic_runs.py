"""Stretches of a text that repeat the same few words over and over.

A run of period ``q`` holds the same words at a distance of ``q``, at least ``3 * q`` times in a row.
So every run shows itself by groups of words that occur again one period later: groups of five words
for periods up to five, of ten for periods up to ten, and so on in doubling steps. Each such pair is
a seed on the diagonal of its distance, which is extended as far as the words agree; what a diagonal
has covered is not extended again. Groups that do not recur in their document are dropped before the
next step, so ordinary prose costs little more than one pass.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least this many words, and at least this many periods.
SHORTEST, PERIODS = 6, 4
#: Words of the first groups; a run agrees with itself, one period on, in at least as many words.
GROUP = 5
#: Documents are worked on together until they have this many words.
PORTION = 1 << 20

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of pairs of neighbours."""
    x = left * np.uint64(0x9E3779B97F4A7C15) + right
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _seeds(words: np.ndarray, document: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Group size, places and distances of groups that recur at most one group size later."""
    one = _joined(document.astype(np.uint64), words.astype(np.uint64))
    two = _joined(one[:-1], one[1:])
    hashes = _joined(_joined(two[:-3], two[2:-1]), one[4:])
    places, size, nearest = np.arange(len(hashes)), GROUP, 1
    while len(places):
        own = hashes[places]
        order = np.argsort(own, kind="stable")
        again = np.flatnonzero(own[order[1:]] == own[order[:-1]])
        first, second = places[order[again]], places[order[again + 1]]
        near = (second - first >= nearest) & (second - first <= size)
        yield size, first[near], (second - first)[near]

        recurs = np.zeros(len(hashes) + size, bool)
        recurs[first] = recurs[second] = True
        places = np.flatnonzero(recurs[:-size] & recurs[size:])
        hashes[places] = _joined(hashes[places], hashes[np.minimum(places + size, len(hashes) - 1)])
        nearest, size = size + 1, size * 2


def find_runs(words: np.ndarray, document: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) in a row of documents, by period and start.

    ``words`` has a number for each word and, between documents, numbers found nowhere else.
    """
    runs: list[tuple[int, int, int]] = []
    if len(words) < SHORTEST:
        return runs
    covered: dict[int, int] = {}
    for size, places, distances in _seeds(words, document):
        order = np.lexsort((places, distances))
        places, distances = places[order], distances[order]
        # seeds that overlap on one diagonal are one stretch
        cut = np.flatnonzero((np.diff(distances) != 0) | (np.diff(places) > size)) + 1
        begins = np.concatenate(([0], cut))[:len(places)]
        ends = np.concatenate((cut, [len(places)]))[:len(begins)] - 1
        for a, b, q in zip(places[begins].tolist(), (places[ends] + size).tolist(), distances[begins].tolist()):
            if a < covered.get(q, 0):
                continue
            while a and words[a - 1] == words[a - 1 + q]:
                a -= 1
            while b + q < len(words) and words[b] == words[b + q]:
                b += 1
            covered[q] = b
            if b - a + q >= max(SHORTEST, PERIODS * q):
                runs.append((a, b - a + q, q))
    return runs


def _collapse(texts: list[list[bytes]]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """The runs of each text and its words without the repetitions."""
    number = defaultdict(count().__next__)
    flat, starts = [], []
    for k, text in enumerate(texts):
        starts.append(len(flat))
        flat.extend(map(number.__getitem__, text))
        flat.append(-1 - k)
    document = np.repeat(np.arange(len(texts)), np.diff([*starts, len(flat)]))
    found = defaultdict(list)
    for start, length, period in find_runs(np.array(flat, np.int64), document):
        k = int(document[start])
        found[k].append((start - starts[k], length, period))
    for k, text in enumerate(texts):
        runs = sorted(found[k], key=lambda r: (r[0], r[2])) if k in found else []
        if runs:
            kept = np.ones(len(text), bool)
            for start, length, period in runs:
                kept[start + period:start + length] = False
            text = [text[i] for i in np.flatnonzero(kept)]
        yield runs, b" ".join(text)


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: ``doc_id``, ``n_words``, ``runs`` and ``collapsed``, the text without repetitions.

    Words are separated by white space. ``runs`` (start, length and period in words, by start, then
    period) has every stretch whose words recur at the distance of its smallest period, at least four
    periods and six words long. Of each run, the first period stays; a word goes if any run drops it.
    NULL and blank texts have no runs and an empty rest. Each row is judged alone, whatever its id.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, runs, rest, portion, size = [], [], [], [], 0
            last = batch.num_rows - 1
            for k in range(batch.num_rows):
                portion.append((batch.column(1)[k].as_py() or b"").split())
                counts.append(len(portion[-1]))
                size += counts[-1]
                if size >= PORTION or k == last:
                    for r, t in _collapse(portion):
                        runs.append([dict(zip(("start", "length", "period"), x)) for x in r])
                        rest.append(t)
                    portion, size = [], 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(runs, RUNS), pa.array(rest, pa.binary())],
                ["doc_id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("binary").alias("text"))
    found = rows.mapInArrow(work, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, "
                                  "runs array<struct<start:long,length:long,period:long>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def strongest_runs(docs: DataFrame) -> DataFrame:
    """Which documents repeat themselves, and how often does their strongest run go round?

    Returns the run with the most periods of each document (``start``, ``length``, ``period`` and
    ``exponent_milli``, a thousandth of a period; of equal ones the first, then that of the smaller
    period; NULL without a run), their number, and digests of all runs and of the collapsed text.
    """
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    best = F.reduce("runs", none, lambda a, r: F.when(
        a.isNull() | (r["length"] * a["period"] > a["length"] * r["period"]), r).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return (collapse_runs(docs).withColumn("best", best)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
