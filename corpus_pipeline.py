"""From crawled documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns the documents table anew;
the last returns the place of every document in the training sequences. Between stages the table is
written, so that a stage can be run again on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oficina.llm.line_templates import drop_recurring_lines
from oficina.llm.mixing import mix
from oficina.llm.near_duplicates import link_near_duplicates
from oficina.llm.packing import pack_documents
from oficina.llm.quality_rules import judge
from oficina.session import materialize
from oficina.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules, taken together, hold for good."""
    return judge(docs).where("quality.kept").select("doc.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that recur across them."""
    text = F.col("cleaned.text")
    new = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return drop_recurring_lines(docs).select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Of rows that repeat an id and its text, one stays. Documents without an id are compared with each
    other only, and go if their whole text repeats; NULL and empty texts count as equal.
    """
    others = link_near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    named = F.concat_ws(" ", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.coalesce("text", F.lit("")))
    rows = (docs.join(others, "doc_id", "left_anti")
            .select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.md5(named).alias("row")))
    repeated = materialize(docs.select(F.md5(named).alias("row")).groupBy("row").agg(F.count(F.lit(1)).alias("n"))
                           .where("n > 1").select("row"), "repeated-rows")
    once = rows.join(repeated, "row", "left_semi").dropDuplicates(["row"])
    return rows.join(repeated, "row", "left_anti").unionByName(once).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document once, and favoured sources up to twice, half as much again in all."""
    mixed = mix(docs, least=1.0)
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("mixed.copies")))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training sequence and position of every document."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
