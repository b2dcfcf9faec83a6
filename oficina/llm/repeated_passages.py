"""Removing passages that repeat anywhere in the corpus, found by sorting suffixes.

A passage is a string of ``length`` bytes that starts at two places or more. Sorting a suffix for
every byte would cost many times the corpus, so only suffixes at anchors are sorted. The anchor of a
passage is where, among its pieces of ``PIECE`` bytes, the one with the least hash starts; equal
passages have equal anchors. Anchors whose piece occurs once in the corpus go at once.

The other suffixes are sorted within each task and written as runs in which every suffix leaves out
what it shares with the one before. Runs for the same range of hashes meet in one task, and a loser
tree merges them. It knows how much each suffix shares with the last one put out, and looks only at
bytes beyond that. Suffixes that share at least a piece follow each other in the merged order, and
among them the passages around their anchors are compared in full.

Two cases would fill a task this way and are found by other means. Where a text repeats itself at a
short distance, the stretch is repeated as it stands, and one of its anchors is enough. Pieces with many
anchors, such as those of a footer, have the passages around them counted by digest.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oficina.session import materialize
from oficina.sources.tables import read_table

LENGTH, PIECE = 400, 200
#: Anchors with one piece that meet in one task; the passages around more are counted by digest.
TOGETHER = 5_000
#: Passages of a text are looked at in portions of this many starts.
PORTION = 1 << 19
_BYTES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15


def _powers(step: int) -> np.ndarray:
    powers = np.full(PORTION + LENGTH, np.uint64(step))
    powers[0] = 1
    return np.multiply.accumulate(powers)


_UP, _DOWN = _powers(_STEP), _powers(pow(_STEP, -1, 2**64))


def anchors(data: bytes) -> np.ndarray:
    """Rows (hash of the piece, anchor, first and last start of the passages it stands for).

    A row with the anchor -1 is a stretch, from its third to its fourth number, that repeats itself.
    """
    rows = [np.empty((0, 4), np.int64)]
    wide = LENGTH - PIECE + 1
    for at in range(0, len(data) - LENGTH + 1, PORTION):
        part = np.frombuffer(data, np.uint8, min(PORTION + LENGTH - 1, len(data) - at), at)
        sums = np.concatenate(([np.uint64(0)], np.add.accumulate(_BYTES[part] * _UP[:len(part)])))
        hashes = (sums[PIECE:] - sums[:-PIECE]) * _DOWN[:len(part) - PIECE + 1]
        hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(29)
        # the least hash in every window, the leftmost of equals: minima from both ends of blocks
        ranked = (hashes & ~np.uint64(2 * PORTION - 1)) | np.arange(len(hashes), dtype=np.uint64)
        blocks = np.full(-(-len(ranked) // wide) * wide, np.uint64(2**64 - 1))
        blocks[:len(ranked)] = ranked
        blocks = blocks.reshape(-1, wide)
        right = np.minimum.accumulate(blocks, axis=1).ravel()
        left = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        starts = len(ranked) - wide + 1
        least = np.minimum(left[:starts], right[wide - 1:wide - 1 + starts])
        least = (least & np.uint64(2 * PORTION - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        last = np.concatenate((first[1:] - 1, [starts - 1]))
        rows.append(_without_inner(data, np.stack([hashes[least[first]].view(np.int64), least[first] + at,
                                                   first + at, last + at], axis=1)))
    return np.concatenate(rows)


def _without_inner(data: bytes, rows: np.ndarray) -> np.ndarray:
    """Replace the anchors within stretches of a short period by the stretch and one anchor.

    An anchor in there stands for as many passages as the period has bytes, so for all different ones.
    """
    steps = np.where(rows[1:, 0] == rows[:-1, 0], np.diff(rows[:, 1]), 0)
    edges = np.flatnonzero(np.diff(steps, prepend=-1, append=-1))
    long = np.flatnonzero((np.diff(edges) > 8) & (steps[edges[:-1]] > 0))
    kept, stretches = np.ones(len(rows), bool), []
    for low, high in zip(edges[long], edges[long + 1]):
        period, begin, end = int(steps[low]), int(rows[low, 1]), int(rows[high, 1]) + PIECE
        if end - begin < LENGTH + period or data[begin:end - period] != data[begin + period:end]:
            continue
        inner = low + np.flatnonzero((rows[low:high, 2] >= begin) & (rows[low:high, 3] + LENGTH <= end))
        whole = inner[rows[inner, 3] - rows[inner, 2] + 1 >= period]
        if len(whole):
            kept[inner] = False
            kept[whole[0]] = True
            stretches.append((0, -1, begin, end))
    return np.concatenate([rows[kept], np.array(stretches, np.int64).reshape(-1, 4)])


def shared_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of ``a`` and ``b``, which share ``known`` bytes."""
    end, step = min(len(a), len(b)), 8
    while known < end and step:
        if a[known:known + step] == b[known:known + step]:
            known, step = min(known + step, end), step * 2
        else:
            end, step = min(end, known + step - 1), step // 2
            step = min(step, end - known) or (1 if known < end else 0)
    return known


def merge_runs(runs: list[Iterator[tuple[int, bytes, tuple]]]) -> Iterator[tuple[int, bytes, tuple]]:
    """Merge sorted runs of (bytes shared with the one before, string, value) into one such run.

    A loser tree: each inner node keeps the string that lost there and what it shares with the
    winner. Of two strings, the one that shares more with the last output is the smaller one.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads = [next(r, None) for r in runs] + [None] * (size - len(runs))
    shared, losers = [0] * size, [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs."""
        if heads[b] is None:
            return a, b
        if heads[a] is None:
            return b, a
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        x, y = heads[a][1], heads[b][1]
        n = shared_prefix(x, y, shared[a])
        if n == len(x) or n < len(y) and x[n] < y[n]:
            shared[b] = n
            return a, b
        shared[a] = n
        return b, a

    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    while heads[best] is not None:
        yield shared[best], *heads[best][1:]
        heads[best] = next(runs[best], None)
        shared[best] = heads[best][0] if heads[best] else 0
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def _repeated_starts(group: list[tuple[bytes, tuple]]) -> Iterator[tuple[int, int, int]]:
    """(text, start, end) of repeated passages around suffixes that share their first piece.

    Each suffix comes with (text, anchor, first, last); its string is followed by the bytes from
    ``first`` to the anchor, so every passage it stands for can be cut from it.
    """
    # places with the same bytes around them are looked at once
    around: dict[tuple[bytes, int, int], list[tuple[int, int]]] = {}
    for string, (text, anchor, first, last) in group:
        around.setdefault((string, anchor - first, anchor - last), []).append((text, anchor))
    shapes = [(s[len(s) - far:] + s[:len(s) - far], far, near, len(places))
              for (s, far, near), places in around.items()]
    found: list[list[int]] = [[] for _ in shapes]
    for back in range(max(x[1] for x in shapes), min(x[2] for x in shapes) - 1, -1):
        here = [(k, s[far - back:far - back + LENGTH], n)
                for k, (s, far, near, n) in enumerate(shapes) if near <= back <= far]
        counts: Counter[bytes] = Counter()
        for _, passage, n in here:
            counts[passage] += n
        for k, passage, _ in here:
            if counts[passage] > 1:
                found[k].append(back)
    for places, backs in zip(around.values(), found):
        runs = []
        for back in backs:
            if runs and runs[-1][1] == back + 1:
                runs[-1][1] = back
            else:
                runs.append([back, back])
        for text, anchor in places:
            for far, near in runs:
                yield text, anchor - far, anchor - near + LENGTH


def _runs(batches: Iterator[pd.DataFrame], ranges: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        suffixes: dict[int, list] = {}
        for text, data, places in zip(batch["digest"], batch["text"], batch["places"]):
            for p in places:
                anchor, first, last = p["anchor"], p["first"], p["last"]
                suffixes.setdefault(p["hash"] % ranges, []).append(
                    (data[anchor:last + LENGTH] + data[first:anchor], (text, anchor, first, last)))
        rows = []
        for number, run in suffixes.items():
            run.sort()
            shared = [0] + [shared_prefix(a[0], b[0], 0) for a, b in zip(run, run[1:])]
            rows.append((number, shared, [s[n:] for n, (s, _) in zip(shared, run)],
                         [x for _, place in run for x in place]))
        yield pd.DataFrame(rows, columns=["range", "shared", "rest", "places"])


def _read_run(shared, rest, places) -> Iterator[tuple[int, bytes, tuple]]:
    string = b""
    for k, (n, tail) in enumerate(zip(shared, rest)):
        string = string[:n] + tail
        yield int(n), string, tuple(int(x) for x in places[4 * k:4 * k + 4])


def _merged(runs: pd.DataFrame) -> pd.DataFrame:
    found, group = [], []
    for shared, string, place in merge_runs(
            [_read_run(*r) for r in zip(runs["shared"], runs["rest"], runs["places"])]):
        if shared < PIECE and group:
            found += _repeated_starts(group)
            group = []
        group.append((string, place))
    if group:
        found += _repeated_starts(group)
    return pd.DataFrame(found, columns=["digest", "begin", "end"]).astype("int64")


def _spans_by_digest(texts: DataFrame, places: DataFrame) -> DataFrame:
    """Repeated spans around ``places`` (``digest``, ``first``, ``last``), from counts of digests.

    Equal surroundings are looked at once. Nothing that many documents share is collected.
    """
    length = F.lit(LENGTH)
    grouped = places.groupBy("digest").agg(F.collect_list(F.struct("first", "last")).alias("places"))
    around = F.substr("text", (F.col("p.first") + 1).cast("int"), (F.col("p.last") - F.col("p.first")).cast("int") + length)
    held = materialize(texts.join(grouped, "digest").dropDuplicates(["digest"])
                       .select("digest", "text", F.explode("places").alias("p"))
                       .select("digest", F.col("p.first").alias("begin"), around.alias("around"))
                       .withColumn("key", F.md5("around")), "surroundings")
    starts = F.sequence(F.lit(0), F.octet_length("around") - length)
    passages = materialize(
        held.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.first("around").alias("around"))
        .select("key", "n", F.posexplode(F.transform(
            starts, lambda k: F.md5(F.substr("around", k + 1, length)))).alias("at", "passage")), "passages")
    repeated = passages.groupBy("passage").agg(F.sum("n").alias("n")).where("n > 1")
    row = F.row_number().over(Window.partitionBy("key").orderBy("at"))
    runs = (passages.join(repeated, "passage", "left_semi").withColumn("run", F.col("at") - row)
            .groupBy("key", "run").agg(F.min("at").alias("low"), F.max("at").alias("high")))
    return held.join(runs, "key").select("digest", (F.col("begin") + F.col("low")).alias("begin"),
                                         (F.col("begin") + F.col("high") + length).alias("end"))


def repeated_spans(texts: DataFrame, together: int = TOGETHER) -> DataFrame:
    """Spans (``digest``, ``begin``, ``end``) of different texts that also occur elsewhere.

    ``texts`` has ``digest`` and the UTF-8 bytes ``text``; copies of a text count once here.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [anchors(data) for data in batch["text"]]
            out = pd.DataFrame(np.concatenate(found), columns=["hash", "anchor", "first", "last"])
            yield out.assign(digest=np.repeat(batch["digest"].to_numpy(), [len(x) for x in found]))

    found = materialize(texts.mapInPandas(
        find, "hash long, anchor long, first long, last long, digest long"), "anchors")
    periodic = found.where("anchor < 0").select("digest", F.col("first").alias("begin"), F.col("last").alias("end"))
    places = found.where("anchor >= 0")
    one = F.xxhash64("digest", "anchor", "first")
    shared = materialize(places.groupBy("hash").agg(F.min(one).alias("a"), F.max(one).alias("b"),
                                                    F.count(F.lit(1)).alias("n"))
                         .where("a <> b").select("hash", (F.col("n") > together).alias("common")), "shared-pieces")
    wanted = materialize(places.join(shared.where("NOT common"), "hash").distinct().groupBy("digest").agg(
        F.collect_list(F.struct("hash", "anchor", "first", "last")).alias("places")), "suffixes")
    ranges = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    runs = (texts.join(wanted, "digest").dropDuplicates(["digest"])
            .mapInPandas(lambda batches: _runs(batches, ranges),
                         "range long, shared array<int>, rest array<binary>, places array<long>"))
    common = places.join(shared.where("common"), "hash").select("digest", "first", "last").distinct()
    return (runs.groupBy("range").applyInPandas(_merged, "digest long, begin long, end long")
            .union(_spans_by_digest(texts, common)).union(periodic))


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                             together: int = TOGETHER) -> DataFrame:
    """Take every byte out that a repeated passage of 400 bytes covers, in all places.

    Returns ``doc_id``, ``n_bytes``, ``kept`` (the bytes left, in order) and ``spans``, the removed
    runs as pairs of begin and end. NULL counts as empty; texts below 400 bytes stay whole, and of
    longer texts that occur more than once nothing stays.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = docs.select(F.col(f"`{doc_id}`").cast("string").alias("doc_id"), F.xxhash64(body).alias("digest"),
                       body.cast("binary").alias("text"))
    spans = materialize(repeated_spans(rows.select("digest", "text"), together), "repeated-spans")
    copies = rows.where(F.octet_length("text") >= LENGTH).groupBy("digest").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.octet_length("text")).cast("bigint").alias("end"))
    every = spans.union(copies.where("n > 1").select("digest", F.lit(0).cast("bigint"), "end"))
    removed = materialize(every.groupBy("digest").agg(
        F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("found")), "removed-spans")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept, spans = [], []
            for data, found in zip(batch["text"], batch["found"]):
                merged: list[list[int]] = []
                for s in found if found is not None else ():
                    if merged and s["begin"] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], s["end"])
                    else:
                        merged.append([s["begin"], s["end"]])
                edges = [0, *(x for s in merged for x in s), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append(merged)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["text"].map(len),
                                "kept": kept, "spans": spans})

    return rows.join(removed, "digest", "left").mapInPandas(
        cut, "doc_id string, n_bytes long, kept binary, spans array<array<long>>").withColumn(
        "doc_id", F.col("doc_id").cast("bigint"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that occur elsewhere?"""
    left = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("bigint").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"),
                       F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
