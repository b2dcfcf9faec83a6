"""Dropping lines that recur across documents, found as templates like those of log lines.

A tree of fixed depth sorts lines by their number of words and their first words, words with digits
counting as a variable field. Only leaves that several texts reach can hold a recurring template, so
all other lines are left behind after counting one number each. Within a leaf a word is part of the
template where enough texts have it in the same place, and a variable field otherwise. A template
that recurs in enough texts and consists mostly of fixed words is boilerplate.

Copies of a text count once. A document made up mostly of recurring lines is itself a copy of
others; taking its lines away would destroy every copy, so it stays whole for deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oficina.llm.words import bind, words
from oficina.session import materialize
from oficina.sources.tables import read_table

VARIABLE = "\u0000"


def _lines(text: Column) -> Column:
    """The different lines of a text that have a word."""
    return F.array_distinct(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))


def _leaf(line: Column, depth: int) -> Column:
    """Where the tree puts a line: the hash of its number of words and its first ``depth`` words."""
    return bind(words(line), lambda w: F.xxhash64(F.size(w), F.array_join(F.transform(
        F.slice(w, 1, depth), lambda x: F.when(x.rlike("[0-9]"), VARIABLE).otherwise(x)), " ")))


def recurring_lines(texts: DataFrame, documents: int, depth: int = 3,
                    fixed: float = 0.7) -> DataFrame:
    """The lines (``text``, ``line``) whose template is in at least ``documents`` texts.

    ``texts`` has the columns ``digest`` (of the text) and ``text``.
    """
    # written first, so that the join can split a large leaf among tasks
    leaves = materialize(texts.select("digest", F.explode(F.array_distinct(F.transform(
        _lines(F.col("text")), lambda x: _leaf(x, depth)))).alias("leaf"))
        .groupBy("leaf").agg(F.countDistinct("digest").alias("n")).where(F.col("n") >= documents),
        "line-leaves")
    lines = texts.select("digest", F.explode(_lines(F.col("text"))).alias("line"))
    found = materialize(
        lines.withColumn("leaf", _leaf(F.col("line"), depth)).join(leaves.select("leaf"), "leaf")
        .distinct(), "recurring-leaves")

    # the words of each different line, and in how many texts a word stands in that place
    lines = found.groupBy("leaf", "line").agg(F.count(F.lit(1)).alias("texts"))
    placed = lines.select("leaf", "line", "texts", F.posexplode(words(F.col("line"))))
    known = (placed.groupBy("leaf", "pos", "col").agg(F.sum("texts").alias("n"))
             .where((F.col("n") >= documents) & ~F.col("col").rlike("[0-9]"))
             .select("leaf", "pos", "col", F.lit(True).alias("known")))
    word = F.when(F.col("known"), F.col("col")).otherwise(VARIABLE)
    templates = (placed.join(known, ["leaf", "pos", "col"], "left")
                 .groupBy("leaf", "line").agg(
                     F.sort_array(F.collect_list(F.struct("pos", word.alias("word")))).alias("words"),
                     F.avg(F.col("known").isNotNull().cast("int")).alias("fixed"))
                 .where(F.col("fixed") >= fixed)
                 .select("leaf", "line", F.xxhash64("words.word").alias("template")))
    held = materialize(found.join(templates, ["leaf", "line"]), "line-templates")
    recurring = (held.groupBy("leaf", "template").agg(F.countDistinct("digest").alias("n"))
                 .where(F.col("n") >= documents).select("leaf", "template"))
    return held.join(recurring, ["leaf", "template"]).select("digest", "line")


def drop_recurring_lines(docs: DataFrame, documents: int = 10, most: float = 0.5,
                         text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Take boilerplate out of every document: a column ``doc`` and a column ``cleaned``.

    ``doc`` holds the input columns named in ``keep`` (all by default); ``cleaned`` has ``text``
    without the lines whose template recurs in at least ``documents`` different texts, ``n_lines``
    and ``n_dropped``. A document keeps all its lines if more than the share ``most`` of its words
    is in recurring ones. NULL stays NULL, and texts without a recurring line stay as they are.
    """
    body = F.col(f"`{text}`")
    lines = recurring_lines(docs.select(F.xxhash64(body).alias("digest"), body.alias("text")),
                            documents)
    dropped = lines.groupBy("digest").agg(F.collect_set("line").alias("recurring"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("doc"),
                       body.alias("text"), F.xxhash64(body).alias("digest"))
    parts = F.split("text", "\n")
    rest = F.array_join(F.filter(parts, lambda x: ~F.array_contains("recurring", x)), "\n")
    kept = rows.join(dropped, "digest", "left").withColumn("rest", rest)
    few = F.size(words(F.col("rest"))) >= F.size(words(F.col("text"))) * (1 - most)
    changed = F.coalesce(few & F.col("recurring").isNotNull(), F.lit(False))
    return kept.select("doc", F.struct(
        F.when(changed, F.col("rest")).otherwise(F.col("text")).alias("text"),
        F.coalesce(F.size(parts), F.lit(0)).alias("n_lines"),
        F.when(changed, F.size(parts) - F.size(F.filter(
            parts, lambda x: ~F.array_contains("recurring", x)))).otherwise(0).alias("n_dropped"),
    ).alias("cleaned"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without lines that recur across the corpus."""
    return drop_recurring_lines(read_table(spark, tables_dir, "documents"), keep=["doc_id"]).select(
        "doc.doc_id", "cleaned.*")
