"""Quality filtering by weak supervision.

Several rules look at each document and vote good, bad, or abstain. No rule is trusted by itself:
expectation-maximisation over the counts of vote patterns estimates how often each rule casts each
vote on good and on bad documents, and a document is kept when its posterior probability of being
good reaches a threshold. A doubtful sign that good documents often show thus weighs little.

The texts are read once. Their measurements are written to the session's checkpoint folder, and
the estimation sees only the vote patterns, of which there are at most ``3 ** number of rules``
however many documents there are.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oficina.llm.words import bind, words
from oficina.session import materialize
from oficina.sources.tables import read_table

BAD, ABSTAIN, GOOD = -1, 0, 1
VOTES = (BAD, ABSTAIN, GOOD)

#: How rules are believed to vote before any document is seen, on bad and on good documents, in
#: the order of VOTES. It also says which of the two classes is the good one.
PRIOR_VOTES = {"bad": (0.40, 0.25, 0.35), "good": (0.01, 0.14, 0.85)}
PRIOR_GOOD = 0.85
#: Weight of these beliefs in every estimate, as a share of the number of documents.
PRIOR_WEIGHT = 0.02


def _repeated_window_words(w: Column) -> Column:
    """Words that lie in a window of three words found at least twice in the list ``w``.

    Each window becomes one number, its hash above its position, so that sorting plain numbers
    brings equal windows together. Neighbours with equal upper bits are then compared word by word.
    A repeated window adds the words up to the next one, three at most.
    """
    width = F.ceil(F.log2(F.size(w) + F.lit(1))).cast("int")
    low = F.call_function("shiftleft", F.lit(1).cast("bigint"), width) - F.lit(1)

    def tagged(low: Column) -> Column:
        high = F.bitwise_not(low)
        numbers = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
            .bitwiseAND(high).bitwiseOR(i.cast("bigint")))
        return bind(F.sort_array(numbers), lambda s: repeats(s, low))

    def repeats(s: Column, low: Column) -> Column:
        near = F.filter(F.sequence(F.lit(1), F.size(s) - 1),
                        lambda k: F.get(s, k).bitwiseXOR(F.get(s, k - 1)).between(F.lit(0), low))
        pairs = F.transform(near, lambda k: F.array(
            F.get(s, k - 1).bitwiseAND(low).cast("int"), F.get(s, k).bitwiseAND(low).cast("int")))
        equal = F.filter(pairs, lambda p: F.slice(w, p[0] + 1, 3) == F.slice(w, p[1] + 1, 3))
        return bind(F.sort_array(F.array_distinct(F.flatten(equal))), covered)

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(3)),
                                                     F.lit(3)).cast("bigint"))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda a, b: a + b)

    return F.when(F.size(w) < 4, F.lit(0).cast("bigint")).otherwise(bind(low, tagged))


def measures(text: Column) -> Column:
    """Everything the rules look at, as one struct; all zero for NULL and empty texts."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # what is left of a text without its ordinary characters is short, so it is cheap to look at
    marks = F.regexp_replace(text, r"[^\p{Lu}!#*$%&|<>]+", "")

    def of(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            F.size(F.filter(w, lambda x: F.length(x).between(2, 3))).cast("bigint")
            .alias("short_words"),
            bind(marks, lambda m: F.struct(
                F.length(F.regexp_replace(m, r"[^#*$%&|<>]+", "")).cast("bigint").alias("symbols"),
                F.length(F.regexp_replace(m, r"[^!]+", "")).cast("bigint").alias("shouts"),
                F.length(F.regexp_replace(m, r"[!#*$%&|<>]+", "")).cast("bigint").alias("capitals"),
            )).alias("marks"),
            bind(lines, lambda x: F.struct(
                F.size(x).cast("bigint").alias("n"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("repeated"),
            )).alias("lines"),
            _repeated_window_words(w).alias("n_repeat_words"))

    return bind(words(text), of)


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN).cast("int")


def votes(m: Column) -> dict[str, Column]:
    """The rules: each maps the measurements ``m`` to a vote."""
    n, marks, lines = m["n_words"], m["marks"], m["lines"]
    return {
        "symbols": _vote(marks["symbols"] * 5 > n, marks["symbols"] * 50 <= n),
        "shouting": _vote(marks["shouts"] * 5 > n, marks["shouts"] * 50 <= n),
        "capitals": _vote(marks["capitals"] * 2 > m["word_chars"],
                          marks["capitals"] * 8 <= m["word_chars"]),
        "repeated_words": _vote(m["n_repeat_words"] * 2 > n, m["n_repeat_words"] * 4 <= n),
        "repeated_lines": _vote((lines["repeated"] * 3 > lines["n"]) & (lines["n"] > 3),
                                lines["repeated"] * 10 <= lines["n"]),
        # articles, prepositions and the like: running text has many, lists and debris few
        "short_words": _vote(m["short_words"] * 20 < n, m["short_words"] * 8 >= n),
        "word_length": _vote((m["word_chars"] < n * 2) | (m["word_chars"] > n * 20),
                             (m["word_chars"] >= n * 3) & (m["word_chars"] <= n * 12)),
    }


def base_failed(m: Column) -> Column:
    """Too short to judge, or mostly repeated windows: out whatever the votes say."""
    return (m["n_words"] < 50) | (m["n_repeat_words"] * 100 > m["n_words"] * 50)


def posterior(rules: list[str], model: dict) -> Column:
    """Probability that a document is good, from its vote columns and the estimated ``model``."""
    odds = F.lit(math.log(model["good"] / (1 - model["good"])))
    for rule in rules:
        weights = [math.log(g / b) for g, b in zip(model[rule]["good"], model[rule]["bad"])]
        odds = odds + F.element_at(F.array(*map(F.lit, weights)), F.col(rule) + 2)
    return 1 / (1 + F.exp(-odds))


def estimate(patterns: DataFrame, rules: list[str], iterations: int = 12) -> dict:
    """Fit the vote probabilities to ``patterns``: one column per rule and the count ``n``."""
    model = {"good": PRIOR_GOOD, **{rule: PRIOR_VOTES for rule in rules}}
    for _ in range(iterations):
        q = posterior(rules, model)
        sums = [F.sum("n").alias("all"), F.sum(F.col("n") * q).alias("good")]
        for rule in rules:
            for vote in VOTES:
                n = F.when(F.col(rule) == vote, F.col("n")).otherwise(0)
                sums += [F.sum(n * q).alias(f"{rule} {vote} good"),
                         F.sum(n * (1 - q)).alias(f"{rule} {vote} bad")]
        got = patterns.agg(*sums).first()
        if not got["all"]:
            break
        weight = PRIOR_WEIGHT * got["all"]
        of = {"good": got["good"], "bad": got["all"] - got["good"]}
        model = {"good": (of["good"] + weight * PRIOR_GOOD) / (got["all"] + weight)}
        for rule in rules:
            model[rule] = {k: tuple((got[f"{rule} {vote} {k}"] + weight * p) / (of[k] + weight)
                                    for vote, p in zip(VOTES, PRIOR_VOTES[k])) for k in of}
    return model


def judge(docs: DataFrame, text: str = "text", threshold: float = 0.5,
          keep: list[str] | None = None) -> DataFrame:
    """Judge every document: a column ``doc`` with the input row and a column ``quality``.

    ``keep`` names the input columns that ``doc`` needs; others are not written or returned.

    ``quality`` holds the measurements, each rule's vote, ``base_failed``, ``posterior`` and
    ``kept``. NULL, empty and very short texts fail the base rules. Input columns may have any
    names. Equal texts get equal verdicts, and an empty input gives an empty result.
    """
    m = F.col("m")
    rules = votes(m)
    judged = materialize(
        docs.select(F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("doc"),
                    measures(F.col(f"`{text}`")).alias("m"))
        .select("doc", "m", *[v.alias(k) for k, v in rules.items()]), "quality")
    # base failures are out already; the rules are judged on the documents left to them
    patterns = materialize(judged.where(~base_failed(m)).groupBy(*rules)
                           .agg(F.count(F.lit(1)).alias("n")), "vote-patterns")
    good = posterior(list(rules), estimate(patterns, list(rules)))
    return judged.select("doc", F.struct(
        "m.*", *rules, base_failed(m).alias("base_failed"), good.alias("posterior"),
        (~base_failed(m) & (good >= threshold)).alias("kept")).alias("quality"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are worth training on, and what speaks against the others?"""
    q = F.col("quality")
    return judge(read_table(spark, tables_dir, "documents"), keep=["doc_id"]).select(
        "doc.doc_id", q["n_words"].alias("n_words"), q["word_chars"].alias("word_chars"),
        q["marks"]["symbols"].alias("n_symbols"), q["lines"]["repeated"].alias("n_dup_lines"),
        q["n_repeat_words"].alias("n_repeat_words"), q["base_failed"].alias("base_failed"),
        q["kept"].alias("kept"), q["posterior"].alias("posterior"))
