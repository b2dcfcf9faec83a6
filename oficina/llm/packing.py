"""Packing documents into training sequences of several permitted lengths.

Documents are dealt into groups of bounded size, and each group is packed by best fit, longest
document first: into the open sequence with the least room that suffices, or else into a new
sequence of the permitted length that costs least per token it can expect to hold. At the end each
sequence shrinks to the smallest permitted length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oficina.llm.words import words
from oficina.session import materialize
from oficina.sources.tables import read_table

LENGTHS = (1024, 2048, 4096, 8192)
#: Cost of a sequence: a constant for its launch, its tokens, and attention over pairs of tokens.
LAUNCH, PAIRS = 64.0, 1 / 32768
#: Documents packed together by one task; more would waste no noticeable room less.
GROUP_ROWS = 50_000


def cost(length: int) -> float:
    return LAUNCH + length + PAIRS * length * length


def pack(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> tuple[list[tuple], list[int]]:
    """Pack ``sizes``, none above the largest length: a (sequence, offset) for each, and the final
    length of each sequence.

    Sequences with the same free room share a stack, and one number has a bit for every free room
    in use, so the best fit is its lowest bit from the wanted size on.
    """
    lengths = sorted(lengths)
    places: list[tuple] = [(None, None)] * len(sizes)
    stacks: dict[int, list[int]] = {}
    used: list[int] = []
    opened: list[int] = []
    rooms, rest = 0, sum(sizes)
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        size = sizes[k]
        rest -= size
        if fits := rooms >> size:
            room = size + (fits & -fits).bit_length() - 1
            at = stacks[room].pop()
            if not stacks[room]:
                rooms ^= 1 << room
        else:
            # later documents are no longer than this one and will fill the room they can
            room = min((x for x in lengths if x >= size),
                       key=lambda x: (cost(x) / (size + min(x - size, rest) or 1), x))
            at = len(used)
            used.append(0)
            opened.append(room)
        places[k] = (at, used[at])
        used[at] += size
        if left := room - size:
            stacks.setdefault(left, []).append(at)
            rooms |= 1 << left
    return places, [next(x for x in lengths if x >= n) for n in used]


def pack_documents(docs: DataFrame, lengths: Sequence[int] = LENGTHS, doc_id: str = "doc_id",
                   size: Column | None = None, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Place every document in a sequence: one row per piece of a document.

    Returns ``doc_id``, ``piece`` (0 for the first), ``size``, ``sequence``, ``position`` of its
    first token, and ``length`` of the sequence. ``size`` is by default the words of ``text``; pass
    the column with a tokenizer's counts to pack tokens. Documents above the largest length are cut
    into full sequences and a rest. Documents of no size keep a row without a sequence.
    """
    lengths = sorted(lengths)
    longest = lengths[-1]
    size = F.size(words(F.col("text"))) if size is None else size
    rows = materialize(docs.select(F.col(f"`{doc_id}`").cast("string").alias("doc_id"),
                                   F.coalesce(size.cast("bigint"), F.lit(0)).alias("whole")),
                       "pack-sizes")
    pieces = rows.select(
        "doc_id", "whole", F.explode(F.sequence(F.lit(0), F.greatest(
            F.ceil(F.col("whole") / longest) - 1, F.lit(0)))).alias("piece"))
    pieces = pieces.select("doc_id", F.col("piece").cast("bigint").alias("piece"), F.least(
        F.lit(longest), F.col("whole") - F.col("piece") * longest).alias("size"))
    groups = -(-pieces.count() // group_rows) or 1
    dealt = pieces.withColumn("pack", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece", "size"], kind="stable").reset_index(drop=True)
        full = group["size"] > 0
        places, final = pack(group.loc[full, "size"].tolist(), lengths)
        at, offset = np.array(places, dtype="int64").reshape(-1, 2).T
        out = group.assign(sequence=pd.Series(pd.NA, group.index, dtype="Int64"),
                           position=pd.Series(pd.NA, group.index, dtype="Int64"),
                           length=pd.Series(pd.NA, group.index, dtype="Int64"))
        out.loc[full, "sequence"] = group["pack"].iloc[0] * 2**32 + at
        out.loc[full, "position"] = offset
        out.loc[full, "length"] = np.array(final, dtype="int64")[at]
        return out.drop(columns="pack")

    return dealt.groupBy("pack").applyInPandas(
        packed, "doc_id string, piece long, size long, sequence long, position long, length long").withColumn(
        "doc_id", F.col("doc_id").cast("bigint"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which training sequence holds each document, and from where on?"""
    return pack_documents(read_table(spark, tables_dir, "documents"))
