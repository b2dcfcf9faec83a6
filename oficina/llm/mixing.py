"""Mixing sources to target weights, to the word.

Each source gets a budget of words. Whole copies of the source use up most of it; the rest is a
subset-sum problem on the counts of documents by exact length. An equal share of every length
comes first, then long documents while they fit, and a bounded-knapsack program over the last
stretch, for which short documents were held back, finds the counts that meet the budget as closely as the lengths allow. Documents of a
length are then drawn by a seeded hash, so a rerun takes the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oficina.llm.numbering import number_rows, turn
from oficina.llm.words import words
from oficina.session import materialize
from oficina.sources.tables import read_table

#: Words at the end of a budget that are filled exactly; the work grows with it.
STRETCH = 20_000
BUCKETS = 64


def budgets(sizes: Sequence[float], weights: Sequence[float], share: float, least: float = 0.0,
            most: float = 2.0) -> list[float]:
    """Split ``share`` of all words by weight, each source between ``least`` and ``most`` copies.

    What a bound takes from a source or adds to it is shared anew among the others by weight: the
    budgets are ``level * weight`` within the bounds, for the level at which they add up.
    """
    total = share * sum(sizes)

    def at(level: float) -> list[float]:
        return [min(max(level * w, least * s), most * s) for s, w in zip(sizes, weights)]

    steps = sorted({k * s / w for s, w in zip(sizes, weights) for k in (least, most)} | {0.0})
    below = max((x for x in steps if sum(at(x)) <= total), default=0.0)
    here, above = at(below), next((x for x in steps if x > below), None)
    if above is None:
        return here
    moved = sum(at(above)) - sum(here)
    part = (total - sum(here)) / moved if moved else 0.0
    return [a + max(0.0, part) * (b - a) for a, b in zip(here, at(above))]


def fill_exactly(budget: int, counts: dict[int, int]) -> dict[int, int]:
    """How many documents of each length to take so that their sum comes closest below ``budget``.

    ``counts`` has the documents there are by length. Sums are bits of one large number, and each
    power-of-two batch of a length shifts it once; reading the batches backwards gives the counts.
    """
    reached, batches, goal = 1, [], (1 << (budget + 1)) - 1
    for length in sorted(counts):
        left, batch = min(counts[length], budget // length), 1
        while left > 0 and not reached >> budget & 1:
            batch = min(batch, left)
            batches.append((length, batch, reached))
            reached = (reached | reached << length * batch) & goal
            left, batch = left - batch, batch * 2
    at, taken = reached.bit_length() - 1, {}
    for length, batch, before in reversed(batches):
        if not before >> at & 1:
            at -= length * batch
            taken[length] = taken.get(length, 0) + batch
    return taken


def choose_counts(budget: int, counts: dict[int, int]) -> dict[int, int]:
    """Documents to take of each length for any ``budget`` up to the sum of all lengths."""
    def add_long(taken: dict[int, int], left: int, spare: int) -> tuple[dict[int, int], int]:
        """Long documents first, as long as ``spare`` words stay free."""
        taken = dict(taken)
        for length in sorted(taken, reverse=True):
            more = min(counts[length] - taken[length], max(0, left - spare) // length)
            taken[length] += more
            left -= more * length
        return taken, left

    def fill_last(taken: dict[int, int], left: int) -> tuple[dict[int, int], int]:
        """The last stretch filled exactly, and the words that are still missing."""
        taken = dict(taken)
        for length in sorted(taken):  # short documents back, for the program to choose from
            back = min(taken[length], max(0, STRETCH - left) // length)
            taken[length] -= back
            left += back * length
        for length, n in fill_exactly(min(left, STRETCH), {
                x: counts[x] - taken[x] for x in taken if counts[x] > taken[x]}).items():
            taken[length] += n
            left -= n * length
        return taken, left

    whole = sum(length * n for length, n in counts.items())
    taken = {length: n * budget // whole for length, n in counts.items()} if whole else {}
    left = budget - sum(length * n for length, n in taken.items())
    start = add_long(taken, left, STRETCH)
    best, missing = fill_last(*start)
    if missing:  # a document longer than the stretch may still fit into all that is left
        other, still = fill_last(*add_long(*start, 0))
        best = other if still < missing else best
    return best


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
        least: float = 0.0, most: float = 2.0, seed: int = 0, source: str = "source",
        doc_id: str = "doc_id", size: Column | None = None,
        keep: list[str] | None = None) -> DataFrame:
    """Decide how often each document goes into the mix: a column ``doc`` and a column ``mixed``.

    ``doc`` holds the input columns named in ``keep`` (all by default). ``mixed`` has ``size`` (by
    default the words of ``text``), ``source_size``, ``target`` and ``copies``. Sources in code
    point order, NULL last, take ``weights`` in turn. A source of no words, and a document of no
    words in a mixed source, gets the whole copies only. Rows that repeat id, text and source share one
    fate. The driver sees one row per source.
    """
    size = F.size(words(F.col("text"))).cast("bigint") if size is None else size
    # the hash that decides which documents of a length get another copy
    draw = F.xxhash64(F.lit(seed), f"`{doc_id}`", *([F.xxhash64("text")] if "text" in docs.columns else []))
    rows = materialize(docs.select(F.col(f"`{source}`").alias("source"), size.alias("size"), draw.alias("draw")),
                       "mix-sizes")
    lengths = materialize(rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")),
                          "mix-lengths")
    totals = sorted(lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("size"))
                    .collect(), key=lambda r: (r.source is None, r.source))
    spark = docs.sparkSession
    shares = budgets([r.size for r in totals],
                     [weights[k % len(weights)] for k in range(len(totals))], share, least, most)
    targets = spark.createDataFrame(
        [(r.source, r.size, float(t), int(t // r.size) if r.size else 0)
         for r, t in zip(totals, shares)],
        "s string, source_size long, target double, whole int")

    def choose(of_source: pd.DataFrame) -> pd.DataFrame:
        first = of_source.iloc[0]
        counts = {int(x): int(n) for x, n in zip(of_source["size"], of_source["n"]) if x}
        rest = round(first["target"] - first["whole"] * first["source_size"])
        taken = choose_counts(rest, counts)
        return of_source.assign(extra=[taken.get(int(x), 0) for x in of_source["size"]])

    plan = (lengths.join(targets, F.col("source").eqNullSafe(F.col("s"))).drop("s")
            .groupBy("source").applyInPandas(
                choose, "source string, size long, n long, source_size long, target double, "
                        "whole int, extra long"))
    # documents move as numbers only; their texts meet the small table of what to take of each length
    drawn = number_rows(rows, ["source", "size"], F.col("draw"), "place", BUCKETS)
    same = F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))
    cuts = (drawn.join(plan.where("extra > 0").select(F.col("source").alias("s"), F.col("size").alias("z"), "extra"), same)
            .where("place = extra - 1").select("s", "z", turn(F.col("draw"), "place", BUCKETS).alias("last")))
    plan = materialize(plan.join(cuts, same, "left").select(
        F.col("source").alias("s"), F.col("size").alias("z"), "source_size", "target", "whole", "last"), "mix-plan")
    extra = F.coalesce((turn(F.col("draw"), "place", BUCKETS) <= F.col("last")).cast("int"), F.lit(0))
    taken = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("doc"),
                        F.col(f"`{source}`").alias("source"), size.alias("size"), draw.alias("draw"))
    return taken.join(plan, same).select("doc", F.struct("size", "source_size", "target", (F.col("whole") + extra).alias("copies"))
                                         .alias("mixed"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words does each document give to a mix of one and a half times the corpus?"""
    m = F.col("mixed")
    return mix(read_table(spark, tables_dir, "documents"), keep=["doc_id"]).select(
        "doc.doc_id", m["size"].alias("size"), m["source_size"].alias("source_size"),
        m["target"].alias("target"), (m["size"] * m["copies"]).alias("taken"))
