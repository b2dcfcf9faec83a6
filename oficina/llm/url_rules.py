"""Allow and block rules for URLs, looked up by hash like a safe-browsing list.

A rule such as ``example.com/en/`` fits its host and all subdomains when the path starts with the
rule's. Each URL is expanded into the host suffixes and path prefixes that a rule could name. They
meet the rules in an equi-join on the first four bytes of their SHA-256, the whole digest confirms
a hit, and the longest rule wins. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oficina.llm.words import bind
from oficina.sources.tables import read_table

RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block"))
#: Hosts that sell or track; they count where no rule fits.
UNWANTED = ("cheap-pills.example.com/", "free-bets.example.com/", "spam-farm.example.org/",
            "ads-track.example.org/")
#: A rule list is sent to every executor; 10,000 rules take about 1 MB.
MOST_RULES = 10_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path without query and fragment; empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _expressions(host: Column, path: Column, labels: int, depth: int) -> Column:
    """Every ``suffix/prefix/`` of a URL with at most ``labels`` host labels and ``depth`` folders."""
    def build(parts: Column, folders: Column) -> Column:
        suffixes = F.transform(
            F.filter(F.array(*[F.lit(k) for k in range(1, labels + 1)]), lambda k: k <= F.size(parts)),
            lambda k: F.array_join(F.slice(parts, F.size(parts) - k + 1, k), "."))
        prefixes = F.transform(
            F.filter(F.array(*[F.lit(k) for k in range(1, depth + 2)]), lambda k: k < F.size(folders)),
            lambda k: F.concat(F.array_join(F.slice(folders, 1, k), "/"), F.lit("/")))
        return F.flatten(F.transform(suffixes, lambda s: F.transform(
            prefixes, lambda p: F.concat(s, p))))

    return bind(F.split(host, r"\."), lambda a: bind(F.split(path, "/"), lambda b: build(a, b)))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url",
               unwanted: Sequence[str] = (), otherwise: str = "allow") -> DataFrame:
    """Judge every URL: a column ``page`` with the input row and a column ``ruling``.

    ``ruling`` has ``host``, ``path``, ``rule`` (the longest that fits, else NULL), ``verdict`` and
    ``unwanted``. Where no rule fits, ``unwanted`` expressions block and the rest gets
    ``otherwise``. A URL that is NULL or has no ``://`` fits nothing, nor does one without a path.
    Rules end in ``/``; of a rule given twice the last counts. Input columns may have any names.
    """
    known = {**{r: ("", "block") for r in unwanted}, **{r: (r, v) for r, v in rules}}
    if len(known) > MOST_RULES:
        raise ValueError(f"more than {MOST_RULES} rules")
    if wrong := [r for r in known if not r.endswith("/") or r.startswith("/")]:
        raise ValueError(f"a rule has the form host/ or host/folder/: {wrong[0]!r}")
    order = sorted(known, key=lambda r: (known[r][0] != "", len(r), r))
    labels = max((r.split("/")[0].count(".") + 1 for r in order), default=1)
    depth = max((r.count("/") - 1 for r in order), default=0)
    spark = pages.sparkSession
    listed = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("expression"), F.lit(n).alias("rank")) for n, r in enumerate(order)]
        or [F.struct(F.lit("").alias("expression"), F.lit(-1).alias("rank"))])))
    listed = listed.select("rank", F.sha2("expression", 256).alias("digest"))
    listed = F.broadcast(listed.select("*", F.substring("digest", 1, 8).alias("prefix")))

    host, path = host_and_path(F.col(f"`{url}`"))
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"),
                        host.alias("host"), path.alias("path"),
                        F.monotonically_increasing_id().alias("row"))
    asked = rows.select("*", F.explode_outer(_expressions(F.col("host"), F.col("path"), labels, depth))
                        .alias("expression")).withColumn("asked", F.sha2("expression", 256))
    best = (asked.join(listed, F.substring("asked", 1, 8) == F.col("prefix"), "left")
            .groupBy("row", "page", "host", "path")
            .agg(F.max(F.when(F.col("asked") == F.col("digest"), F.col("rank"))).alias("rank")))
    rule, verdict = (F.get(F.array(*[F.lit(x) for x in values] or [F.lit("")]), F.col("rank"))
                     for values in zip(*[known[r] for r in order])) if order else (F.lit(None),) * 2
    return best.select("page", F.struct(
        "host", "path", F.nullif(rule, F.lit("")).alias("rule"),
        F.coalesce(verdict, F.lit(otherwise)).alias("verdict"),
        F.coalesce(rule == "", F.lit(False)).alias("unwanted")).alias("ruling"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crawled pages may be used, by the rule that decides?"""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, RULES, unwanted=UNWANTED).select("page.page_id", "ruling.*")
