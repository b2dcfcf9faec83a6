"""Hard negatives: rows of other labels that score almost as high as an anchor's own kind.

Vectors are scaled to whole numbers, so scores are exact. Anchors meet the other rows in tiles of
bounded size, first those of their label for the positives, then all for the negatives.

Within a tile several rows are packed into one wide number per component: every component is lifted
above zero and put into a field of its own, wide enough for a whole score. Multiplying by an anchor's
components and adding up then scores all packed rows at once, and the fields are read off.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oficina.session import materialize

#: Rows of each side that meet in one task, and the fewest worth a task of their own.
TILE, SMALL_TILE = 16_384, 1_024
#: Scores held at a time.
PORTION = 1 << 22
#: Whole numbers up to this many bits are exact in floating point, which multiplies them fastest.
EXACT_BITS = 53


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, one row per anchor. Exact; a score that 64 bits can't
    hold counts as the largest or smallest that they can."""
    if not rows.size or not anchors.size:
        return np.zeros((len(anchors), len(rows)), np.int64)
    low_a, low_r = int(anchors.min()), int(rows.min())
    largest = anchors.shape[1] * (int(anchors.max()) - low_a) * (int(rows.max()) - low_r)
    bits = max(1, largest.bit_length())
    height = anchors.shape[1] * max(abs(low_a), abs(int(anchors.max()))) * max(abs(low_r), abs(int(rows.max())))
    fields = EXACT_BITS // bits if height < 2**60 else 0
    if fields:
        padded = np.zeros((-(-len(rows) // fields) * fields, rows.shape[1]), np.int64)
        padded[:len(rows)] = rows - low_r
        steps = np.int64(1) << (np.arange(fields, dtype=np.int64) * bits)
        wide = (padded.reshape(-1, fields, rows.shape[1]) * steps[:, None]).sum(axis=1)
        product = ((anchors - low_a).astype(float) @ wide.T.astype(float)).astype(np.int64)
        scores = (product[:, :, None] >> (np.arange(fields) * bits)) & ((1 << bits) - 1)
        scores = scores.reshape(len(anchors), -1)[:, :len(rows)]
        return (scores + low_r * anchors.sum(axis=1)[:, None] + low_a * rows.sum(axis=1)
                - anchors.shape[1] * low_a * low_r)
    # too wide for that: all rows in one number without a limit
    size = -(-bits // 8)
    wide = [int.from_bytes(b"".join((int(x) - low_r).to_bytes(size, "little") for x in column), "little")
            for column in rows.T]
    row_sums = [sum(map(int, r)) for r in rows]
    scores = np.empty((len(anchors), len(rows)), np.int64)
    for k, anchor in enumerate(anchors):
        values = [int(x) for x in anchor]
        product = sum((x - low_a) * w for x, w in zip(values, wide)).to_bytes(size * len(rows), "little")
        shift = low_r * sum(values) - len(values) * low_a * low_r
        for j, total in enumerate(row_sums):
            score = int.from_bytes(product[j * size:(j + 1) * size], "little") + shift + low_a * total
            scores[k, j] = min(max(score, -(2**63 - 1)), 2**63 - 1)
    return scores


def _matrix(vectors: pd.Series, width: int, scale: float) -> np.ndarray:
    """One row of whole numbers per vector; short ones end in zeros."""
    values = np.zeros((len(vectors), width))
    for k, v in enumerate(vectors):
        values[k, :len(v)] = v
    values = np.floor(values * scale)
    return values.astype(np.int64) if np.abs(values).max(initial=0) < 2**62 else np.array(
        [[int(x) for x in row] for row in values], object)


def _highest(scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the highest scores, the earlier one first where they are equal."""
    at = np.arange(len(scores))
    if len(scores) > most:
        at = np.flatnonzero(scores >= np.partition(scores, -most)[-most])
    return at[np.argsort(-scores[at], kind="stable")][:most]


def _portions(anchors: pd.DataFrame, rows: pd.DataFrame, scale: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each anchor's place and its scores with all rows; a few million scores are held at a time."""
    width = max((len(v) for side in (anchors, rows) for v in side["vector"]), default=0)
    right = _matrix(rows["vector"], width, scale)
    step = max(1, PORTION // max(1, len(rows)))
    for begin in range(0, len(anchors), step):
        left = _matrix(anchors["vector"].iloc[begin:begin + step], width, scale)
        yield from enumerate(packed_scores(left, right), begin)


def _in_tiles(anchors: DataFrame, rows: DataFrame, work, schema: str) -> DataFrame:
    """``work`` on both sides cut into blocks within each ``part``, every block of one with all of the other."""
    tasks, n = anchors.sparkSession.sparkContext.defaultParallelism, F.count(F.lit(1))
    above = anchors.groupBy("part").agg(F.ceil(n / TILE).cast("int").alias("above"))
    across = rows.groupBy("part").agg(F.greatest(F.ceil(n / TILE), F.least(
        F.lit(tasks), F.ceil(n / SMALL_TILE))).cast("int").alias("across"))
    sizes = materialize(above.join(across, "part"), "tile-counts")

    def deal(side: DataFrame, own: str, other: str):
        dealt = (side.join(sizes, "part").withColumn(f"own_{own}", F.pmod(F.xxhash64("id"), own).cast("int"))
                 .withColumn(f"own_{other}", F.explode(F.sequence(F.lit(0), F.col(other) - 1))))
        # both sides stem from one table: new names keep their columns apart
        return dealt.select(*[F.col(c).alias(c) for c in dealt.columns]).groupBy("part", "own_above", "own_across")

    return deal(anchors, "above", "across").cogroup(deal(rows, "across", "above")).applyInPandas(work, schema)


def _best(found: DataFrame, groups: list[str], score: str, other: str, most: int) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        lowest: int = 80, highest: int = 100, scale: float = 256.0,
                        vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` in a band of scores.

    Components become ``floor(scale * x)``; a score is the inner product with the anchor. Higher scores
    come first, then smaller ids. Positives are the best other rows of the anchor's label. Negatives have
    another label and ``lowest`` to ``highest`` percent of the positive's score.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows with a NULL id, label or vector, or with a component that is NULL or not
    finite, take no part. Of rows that share an id, the one with the smallest label and vector counts.
    The shorter one of two vectors is taken to end in zeros.
    """
    row = F.struct(F.col(f"`{label}`").alias("label"), F.col(f"`{vector}`").alias("vector"))
    finite = F.forall("row.vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    known = (vectors.select(F.col(f"`{vec_id}`").cast("long").alias("id"), row.alias("row"), is_anchor.alias("anchor"))
             .where(F.col("id").isNotNull() & F.col("row.label").isNotNull() & finite))
    rows = materialize(known.groupBy("id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor"))
                       .select("id", "row.*", "anchor"), "vectors")
    anchors = rows.where("anchor").drop("anchor")
    rows = rows.drop("anchor")

    def nearest(some: pd.DataFrame, of_label: pd.DataFrame) -> pd.DataFrame:
        of_label = of_label.sort_values("id")
        ids, own, found = of_label["id"].to_numpy(), some["id"].to_numpy(), []
        for k, scores in _portions(some, of_label, scale):
            best = _highest(scores, positives + 1)
            best = best[ids[best] != own[k]][:positives]
            found.append(pd.DataFrame({"anchor_id": own[k], "positive_id": ids[best], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["anchor_id", "positive_id", "score"])

    found = _in_tiles(anchors.withColumn("part", F.col("label")), rows.withColumn("part", F.col("label")),
                      nearest, "anchor_id long, positive_id long, score long")
    best = (_best(found, ["anchor_id"], "score", "positive_id", positives).groupBy(F.col("anchor_id").alias("id"))
            .agg(F.collect_list("positive_id").alias("positives"), F.collect_list("score").alias("scores")))
    paired = materialize(anchors.join(best, "id"), "anchors")

    def hardest(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        others = others.sort_values("id")
        ids, labels, found = others["id"].to_numpy(), others["label"].to_numpy(), []
        for k, scores in _portions(some, others, scale):
            anchor = some.iloc[k]
            unlike = np.flatnonzero(labels != anchor["label"])
            theirs = scores[unlike]
            for positive, score in zip(anchor["positives"], map(int, anchor["scores"])):
                least, most = -(-lowest * score // 100), highest * score // 100
                inside = np.flatnonzero((theirs >= least) & (theirs <= most))
                hard = inside[_highest(theirs[inside], negatives)]
                found.append(pd.DataFrame({
                    "anchor_id": anchor["id"], "positive_id": positive, "positive_score": score,
                    "negative_id": ids[unlike[hard]], "negative_score": theirs[hard]}))
        return pd.concat(found) if found else pd.DataFrame(
            columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    found = _in_tiles(paired.withColumn("part", F.lit(0)), rows.withColumn("part", F.lit(0)), hardest,
                      "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return (_best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
