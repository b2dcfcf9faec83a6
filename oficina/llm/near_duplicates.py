"""Near-duplicate documents by a chosen-path set similarity join.

Texts with the same set of word shingles are one item. Every item starts at the root of several
independent trees. A node that is too large branches on minwise tokens that the node's own hash
chooses, so similar sets take the same branches while chance company thins out. All items in a node
that is small enough are compared by their signatures.

Copies of one text stay together however often they branch. So branching stops twice. After a few levels
large nodes are cut into blocks, and the best partners found there and in the small nodes are confirmed:
that joins the copies of a text into one group. Then only nodes that still hold several groups branch on,
until the members outside their largest group are few enough to be compared with all others.

Pairs are confirmed on the full sets. Where most pairs of a node look promising, as among pages made from one
template, the sets are brought to the node and compared there, so that the pairs need not be listed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oficina.llm.components import components
from oficina.llm.shingles import shingle_set, signature, similar
from oficina.session import materialize
from oficina.sources.tables import read_table

TREES = 12
#: Nodes up to this size are compared many at a time, those up to a tile one by one.
SMALL, TILE = 40, 1_000
#: Levels of branching before the first links are confirmed.
LEVELS = 3
TOKENS = 128
#: A node with more promising pairs per member than this is compared on full sets.
DENSE = 4
#: Ids are matched by this many hash values before texts are moved; the list never gets longer.
MARKS = 1 << 20
#: An estimate may fall this far below the wanted similarity; three standard errors of 128 tokens.
SLACK = 0.10


def _items(docs: DataFrame, width: int) -> DataFrame:
    """``id``, ``n`` (size of the set), ``digest`` of the set, ``roots``, a minwise token of 4 bytes
    for each tree, and ``sketch``, the lowest byte of all 128 tokens. A byte is enough to tell sets
    apart below the root and to estimate their similarity, and moves a quarter of the data."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(x.as_py(), width) for x in batch.column("text")]
            tokens = [signature(s, TOKENS) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([None if t is None else t[:TREES].tobytes() for t in tokens], pa.binary()),
                pa.array([None if t is None else t.astype(np.uint8).tobytes() for t in tokens], pa.binary())],
                ["id", "n", "digest", "roots", "sketch"])

    return materialize(docs.mapInArrow(
        measure, "id long, n long, digest binary, roots binary, sketch binary"), "shingle-sets")


def _sized(paths: DataFrame) -> DataFrame:
    """``node``, ``id`` and ``n``, the node's size, for nodes with company."""
    # written first, so that the join can split a large node among tasks
    sizes = materialize(paths.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "node-sizes")
    return materialize(paths.join(sizes, "node"), "paths")


def _branches(large: DataFrame, sketches: DataFrame) -> DataFrame:
    """The next nodes of the members of ``large`` ones."""
    # the node's hash picks the next token, and a second one for every fifth node
    picks = F.filter(F.array(F.lit(0), F.lit(1)), lambda k: (k == 0) | (F.pmod("node", F.lit(5)) == 0))
    at = F.pmod(F.xxhash64("node", "k"), F.lit(TOKENS)).cast("int")
    return (large.join(sketches, "id").select("id", "sketch", "node", F.explode(picks).alias("k"))
            .select("id", F.xxhash64("node", at.alias("at"), F.substring("sketch", at + 1, F.lit(1))).alias("node")))


def _meeting_places(items: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Nodes for bulk comparison, tiles, and nodes still larger than a tile after the first levels."""
    paths = items.select("id", F.explode(F.array(*[
        F.xxhash64(F.lit(t), F.substring("roots", t * 4 + 1, 4)) for t in range(TREES)])).alias("node"))
    small, tiles = [], []
    for level in range(LEVELS + 1):
        paths = _sized(paths)
        small.append(paths.where(F.col("n") <= SMALL).select("node", "id"))
        tiles.append(paths.where((F.col("n") > SMALL) & (F.col("n") <= TILE)).select("node", "id"))
        large = paths.where(F.col("n") > TILE)
        if level == LEVELS or large.isEmpty():
            break
        paths = _branches(large, items.select("id", "sketch"))
    for more_small, more_tiles in zip(small[1:], tiles[1:]):
        small[0], tiles[0] = small[0].union(more_small), tiles[0].union(more_tiles)
    return small[0], tiles[0], large


def _matches(some: np.ndarray, every: np.ndarray) -> np.ndarray:
    """Share of equal tokens for each of ``some`` sketches with each of ``every``."""
    return np.stack([(every == row).sum(axis=1) for row in some]) / every.shape[1]


def _sketches(members) -> np.ndarray:
    return np.frombuffer(b"".join(members), np.uint8).reshape(len(members), -1)


def _members(nodes: DataFrame, *columns: str) -> DataFrame:
    """One row per node with its members; comparing them is work that little data stands for, so
    the nodes are dealt out to all tasks."""
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return nodes.repartition(tasks, "node").groupBy("node").agg(
        F.collect_list(F.struct(*columns)).alias("members"))


def _partners(ids: np.ndarray, sketches: np.ndarray, least: float) -> pd.DataFrame:
    """Each member with its most similar one and with the most central one, where they are alike."""
    same = _matches(sketches, sketches)
    np.fill_diagonal(same, 0)
    every, pairs = np.arange(len(ids)), []
    for partner in (same.argmax(axis=1), np.full(len(ids), same.sum(axis=1).argmax())):
        good = same[every, partner] >= least
        pairs.append(pd.DataFrame({"a": ids[good], "b": ids[partner[good]]}))
    return pd.concat(pairs)


def _best_partners(small: DataFrame, tiles: DataFrame, least: float) -> DataFrame:
    def in_bulk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_partners(np.array([m["id"] for m in members]), _sketches([m["sketch"] for m in members]), least)
                     for members in batch["members"]]
            yield pd.concat(found or [pd.DataFrame({"a": [], "b": []})]).astype("int64").drop_duplicates()

    def in_tile(tile: pd.DataFrame) -> pd.DataFrame:
        return _partners(tile["id"].to_numpy(), _sketches(tile["sketch"]), least)

    return (_members(small, "id", "sketch").mapInPandas(in_bulk, "a long, b long")
            .union(tiles.groupBy("node").applyInPandas(in_tile, "a long, b long")))


def _across(ids: np.ndarray, sketches: np.ndarray, group: np.ndarray, least: float) -> np.ndarray:
    """Promising pairs of members of different groups; the largest group isn't compared with itself."""
    values, counts = np.unique(group, return_counts=True)
    if len(values) == 1:
        return np.empty((0, 2), "int64")
    some = np.flatnonzero(group != values[counts.argmax()])
    i, j = np.nonzero((_matches(sketches[some], sketches) >= least) & (group[some][:, None] != group))
    return np.stack([ids[some[i]], ids[j]], axis=1)


def _pairs_between_groups(small: DataFrame, tiles: DataFrame, least: float) -> DataFrame:
    """Promising pairs (``a``, ``b``) of different groups. For a dense ``node`` its promising members
    come instead, each paired with itself."""
    def in_bulk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.empty((0, 2), "int64")]
            for members in batch["members"]:
                found.append(_across(np.array([m["id"] for m in members]), _sketches([m["sketch"] for m in members]),
                                     np.array([m["component"] for m in members]), least))
            pairs = pd.DataFrame(np.concatenate(found), columns=["a", "b"]).drop_duplicates()
            yield pairs.assign(node=0)[["node", "a", "b"]]

    def in_tile(tile: pd.DataFrame) -> pd.DataFrame:
        pairs = _across(tile["id"].to_numpy(), _sketches(tile["sketch"]), tile["component"].to_numpy(), least)
        if len(pairs) > DENSE * len(tile):
            pairs = np.stack([np.unique(pairs)] * 2, axis=1)
        return pd.DataFrame({"node": tile["node"].iloc[0], "a": pairs[:, 0], "b": pairs[:, 1]})

    return (_members(small, "id", "sketch", "component").mapInPandas(in_bulk, "node long, a long, b long")
            .union(tiles.groupBy("node").applyInPandas(in_tile, "node long, a long, b long")))


def _open_places(large: DataFrame, sketches: DataFrame, grouped) -> DataFrame:
    """Tiles in which all members of different groups of the ``large`` nodes meet."""
    places = large.select("node", "id").limit(0)
    half = TILE // 2
    while not large.isEmpty():
        members = materialize(grouped(large.select("node", "id")), "open-nodes")
        nodes = (members.groupBy("node", "component").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("node").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("most"))
                 .where("n > most.n"))
        members = materialize(members.join(nodes, "node"), "open-members")
        few = (F.col("n") <= TILE) | (F.col("n") - F.col("most.n") <= half)
        # those outside the largest group go to every block of it
        blocks = F.when(F.col("n") <= TILE, 1).otherwise(F.ceil(F.col("most.n") / half)).cast("int")
        block = F.when(F.col("component") == F.col("most.component"), F.array(F.pmod(F.xxhash64("id"), blocks).cast("int"))
                       ).otherwise(F.sequence(F.lit(0), blocks - 1))
        places = places.union(members.where(few).select("node", "id", F.explode(block).alias("k"))
                              .select(F.xxhash64("node", "k").alias("node"), "id"))
        large = _sized(_branches(members.where(~few).select("node", "id"), sketches))
    return places


def _texts_of(source: DataFrame, ids: DataFrame) -> DataFrame:
    """``id`` and ``text`` of the documents in ``ids``."""
    ids = materialize(ids.distinct(), "promising-ids")
    mark = F.pmod(F.xxhash64("id"), F.lit(MARKS)).cast("int")
    marked = source.withColumn("mark", mark).join(
        F.broadcast(ids.select(mark.alias("mark")).distinct()), "mark", "left_semi").drop("mark")
    return materialize(marked.join(ids, "id").groupBy("id").agg(F.min("text").alias("text")), "promising-texts")


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = [similar(shingle_set(x, width), shingle_set(y, width), percent)
                    for x, y in zip(batch["x"], batch["y"])]
            yield batch.loc[kept, ["a", "b"]]

    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("x")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("y")), "b"))
    return both.select("a", "b", "x", "y").mapInPandas(check, "a long, b long")


def shared_counts(sets: list[np.ndarray], columns: int = 1 << 13) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(n > 1) - 1  # what only one set has is in no intersection
    owner, place = owner[n[place] > 1], shared[place[n[place] > 1]]
    order = np.argsort(place, kind="stable")
    owner, place, total = owner[order], place[order], np.zeros((len(sets), len(sets)), np.int64)
    for begin in range(0, int(place[-1]) + 1 if len(place) else 0, columns):
        a, b = np.searchsorted(place, (begin, begin + columns))
        held = np.zeros((len(sets), columns), np.float32)
        held[owner[a:b], place[a:b] - begin] = 1
        total += (held @ held.T).astype(np.int64)
    return total


def _linked_in_nodes(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Every member of a dense ``node`` with the smallest one that links within it lead to."""
    def link(node: pd.DataFrame) -> pd.DataFrame:
        node = node.sort_values("id")
        sets = [shingle_set(x, width) for x in node["text"]]
        size, shared = np.array([len(s) for s in sets]), shared_counts(sets)
        linked = 100 * shared >= percent * (size[:, None] + size - shared)
        np.fill_diagonal(linked, True)
        least = np.arange(len(sets))
        while True:
            new = np.where(linked, least, len(sets)).min(axis=1)
            if (new == least).all():
                break
            least = new
        ids = node["id"].to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[least]})[least != np.arange(len(ids))]

    return members.join(texts, "id").groupBy("node").applyInPandas(link, "a long, b long")


def link_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80,
                         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose sets of ``width``-word shingles share ``percent`` of their union.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to. A
    text with fewer words is one shingle; documents without words are linked with nothing. Rows
    with a NULL id come back with a NULL component; of texts that share an id, links are confirmed on
    the smallest. Links are confirmed on full sets; a pair just at the limit meets in some tree with a
    high probability, not with certainty.
    """
    source = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").cast("binary").alias("text"))
    every = _items(source, width)
    items = materialize(every.where("n > 0 AND id IS NOT NULL").groupBy("digest").agg(
        F.min(F.struct("id", "roots", "sketch")).alias("i")).select("digest", "i.*"), "distinct-sets")
    least, sketches = percent / 100 - SLACK, items.select("id", "sketch")
    small, tiles, large = _meeting_places(items)
    small = materialize(small.join(sketches, "id"), "small-nodes")
    blocks = large.select(F.xxhash64("node", F.pmod(F.xxhash64("id", "node"), F.ceil(F.col("n") / TILE))).alias("node"), "id")

    best = _best_partners(small, tiles.union(blocks).join(sketches, "id"), least)
    best = materialize(best.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .where("a <> b").distinct(), "promising-pairs")
    texts = _texts_of(source, best.select(F.explode(F.array("a", "b")).alias("id")))
    first = materialize(_confirmed(best, texts, width, percent), "links")
    known = components(first)

    def grouped(members: DataFrame) -> DataFrame:
        return members.join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))

    tiles = tiles.union(_open_places(large, sketches, grouped))
    rest = materialize(_pairs_between_groups(grouped(small), grouped(tiles.join(sketches, "id")), least), "remaining-pairs")
    dense = rest.where("a = b").select("node", F.col("a").alias("id"))
    rest = (rest.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
            .join(best, ["a", "b"], "left_anti"))
    texts = _texts_of(source, rest.select(F.explode(F.array("a", "b")).alias("id")).union(dense.select("id")))
    links = first.union(_confirmed(rest, texts, width, percent)).union(_linked_in_nodes(dense, texts, width, percent))
    joined = items.join(components(links), "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component"))
    return (every.join(joined, "digest", "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents say nearly the same, and which one of each group to keep?"""
    linked = link_near_duplicates(read_table(spark, tables_dir, "documents"), width=3, percent=85)
    return linked.withColumn("kept", F.col("doc_id") == F.col("component_id"))
