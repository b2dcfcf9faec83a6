"""Copies of a text, white space aside, found by sorting the texts themselves.

Sampled splitters deal the texts out in ranges of their first characters and a hash that spreads
texts with a common beginning. Each range is sorted, so equal texts become neighbours, and a full
comparison of neighbours decides where a group of copies ends. Only DataFrame functions are used.

A text that many documents hold is cut into slices by document id, each sorted like a text of its own.
The slices of one text are few, and their first rows are compared in full once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oficina.llm.words import GAP
from oficina.session import materialize
from oficina.sources.tables import read_table

#: A text in more than one of this many rows is sliced. At most this many texts can be, which bounds
#: the table of them that every task holds.
SHARES = 4096
#: Splitters hold this many characters of a text and its hash, however long it is.
BEGINNING = 16


def normalised(text: Column) -> Column:
    """The text with each stretch of white space as one space; NULL is the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), GAP, " ")


def _sliced_texts(rows: DataFrame, shares: int) -> DataFrame:
    """``hash`` and number of ``slices`` of the texts held by more than one row in ``shares``."""
    counts = materialize(rows.groupBy("hash").agg(F.count(F.lit(1)).alias("n")), "text-counts")
    even = max(1.0, (counts.agg(F.sum("n")).first()[0] or 0) / shares)
    return counts.where(F.col("n") > even).select("hash", F.ceil(F.col("n") / even).alias("slices"))


def match_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shares: int = SHARES) -> DataFrame:
    """For each row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Rows are copies if their normalised texts are identical; NULL, empty and no text are the same, a
    blank text is one space. The smallest id of a group is its ``keep_id``, and one row with it is
    ``kept``, also when rows repeat an id. Rows without an id are copies too, but stay only if their whole group has none. Other columns play no part.
    """
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), normalised(F.col(f"`{text}`")).alias("text"))
    rows = rows.withColumn("hash", F.xxhash64("text"))
    slices = F.coalesce("slices", F.lit(1))
    dealt = (rows.join(F.broadcast(_sliced_texts(rows, shares)), "hash", "left")
             .select("id", "text", "hash", F.substring("text", 1, BEGINNING).alias("beginning"),
                     (slices > 1).alias("sliced"), F.pmod(F.xxhash64("id"), slices).alias("slice"))
             .repartitionByRange("beginning", "hash", "slice"))

    # the ranges already hold each group whole, so the windows only sort and compare neighbours
    copies = Window.partitionBy("beginning", "hash", "slice", "text")
    by_id = copies.orderBy(F.asc_nulls_last("id"))
    found = materialize(
        dealt.withColumn("place", F.row_number().over(by_id)).withColumn("least", F.first("id").over(by_id))
        .withColumn("n", F.count(F.lit(1)).over(copies))
        .select("id", "place", "least", "n", F.sha2("text", 256).alias("sha256"),
                F.when(F.col("sliced") & (F.col("place") == 1), F.col("text")).alias("head")), "sorted-texts")

    whole = (found.where("head IS NOT NULL").groupBy("head")
             .agg(F.first("sha256").alias("sha256"), F.struct(F.min("least").alias("least"), F.sum("n").alias("n")).alias("whole"))
             .select("sha256", "whole"))
    own = F.struct("least", "n")
    group = F.coalesce("whole", own)
    return (found.join(F.broadcast(whole), "sha256", "left")
            .select(F.col("id").alias("doc_id"), group["least"].alias("keep_id"), group["n"].alias("group_size"),
                    ((F.col("place") == 1) & F.col("least").eqNullSafe(group["least"])).alias("kept"),
                    F.col("sha256").alias("text_sha256")))


def documents_without_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another one word for word, and which one of each group stays?"""
    return match_copies(read_table(spark, tables_dir, "documents"))
