"""Exact top-k search by BM25 with all words of the query.

Document frequencies and the mean length are counted over all documents. Queries are sent to the
tasks in portions of bounded size. Every task inverts its own documents, a batch at a time, and keeps
the best ones for each query. As all tasks score with the same statistics, the best of their answers
are exact, and no index is moved or written.

Queries of many words are scored many at a time: what common words add is a matrix product of queries
and documents, and only the other words go through their postings.

A query of few words adds up its postings lists from the one that can add most to the one that can add
least. Once the lists that are left cannot lift a new document into the top k, only documents that are
still in reach are looked up in them. These are the long lists of common words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oficina.llm.shingles import word_hashes
from oficina.llm.words import words
from oficina.session import materialize
from oficina.sources.tables import read_table

K1, B = 1.2, 0.75
#: Scores of a word are multiples of 1 / UNIT, so that their sums are exact in any order and equal
#: documents get equal scores.
UNIT = 1 << 32
#: Pairs of a query and a word that are sent to the tasks at once: about 50 MB.
PAIRS = 1 << 22
#: Queries of up to this many words are scored one by one.
FEW = 16
#: Words in more than this share of a task's documents are common, at most COLUMNS of them.
COMMON, COLUMNS = 1 / 16, 1024
#: Scores and postings that are held at once while queries are scored together: about 100 MB.
CELLS = 1 << 21
#: Bits that mark wanted terms: 2 MB however many terms there are.
MARKS = 1 << 24


def _wanted(terms: DataFrame):
    """A broadcast bitmap in which every term of ``terms`` has its bit."""
    spark = terms.sparkSession
    slots = terms.select(F.pmod("term", F.lit(MARKS)).cast("int").alias("m")).distinct()
    # bytes of the map, put together by Spark, so that the driver gets no more than the map
    parts = slots.groupBy(F.floor(F.col("m") / 8).cast("int").alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), 7 - F.col("m") % 8)).alias("bits")).toPandas()
    bits = np.zeros(MARKS // 8, np.uint8)
    bits[parts["at"].to_numpy(int)] = parts["bits"].to_numpy(int)
    return spark.sparkContext.broadcast(bits.tobytes())


def _count_terms(batch: pd.DataFrame, bits: np.ndarray | None) -> pd.DataFrame:
    """Postings (``term``, ``doc``, ``n`` times, ``length`` of the document) of the marked terms."""
    terms, counts, sizes, lengths = [], [], [], []
    for data in batch["text"]:
        found = word_hashes(data or b"").view(np.int64)
        length = len(found)
        if bits is not None:
            found = found[bits[found % MARKS] == 1]
        term, n = np.unique(found, return_counts=True)
        terms.append(term)
        counts.append(n)
        sizes.append(len(term))
        lengths.append(length)
    return pd.DataFrame({"term": np.concatenate(terms), "doc": np.repeat(batch["doc"].to_numpy(), sizes),
                         "n": np.concatenate(counts), "length": np.repeat(lengths, sizes)})


def _terms(docs: DataFrame) -> DataFrame:
    """The different terms of each document, one a row."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _count_terms(batch, None)[["doc", "term"]]

    return docs.mapInPandas(read, "doc long, term long")


def _document_counts(docs: DataFrame, wanted) -> DataFrame:
    """``df``, the documents that have a term, for all wanted terms."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.unpackbits(np.frombuffer(wanted.value, np.uint8))
        for batch in batches:
            term, n = np.unique(_count_terms(batch, bits)["term"].to_numpy(), return_counts=True)
            yield pd.DataFrame({"term": term, "n": n})

    return docs.mapInPandas(read, "term long, n long").groupBy("term").agg(F.sum("n").alias("df"))


def _postings(batch: pd.DataFrame, terms: np.ndarray, idf: np.ndarray, mean: float
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Postings lists by the term's place in ``terms``: where each starts (and the last ends) in the
    rows of the batch and their scores."""
    found = _count_terms(batch.assign(doc=np.arange(len(batch))), None)
    place = np.minimum(np.searchsorted(terms, found["term"].to_numpy()), len(terms) - 1)
    known = terms[place] == found["term"].to_numpy()
    found, place = found[known], place[known]
    order = np.argsort(place, kind="stable")
    place, row = place[order], found["doc"].to_numpy()[order]
    n, length = found["n"].to_numpy()[order], found["length"].to_numpy()[order]
    score = np.rint(UNIT * idf[place] * n * (K1 + 1) / (n + K1 * (1 - B + B * length / mean))) / UNIT
    return np.concatenate(([0], np.cumsum(np.bincount(place, minlength=len(terms))))), row, score


def score_together(postings: tuple[np.ndarray, np.ndarray, np.ndarray], wanted: list[np.ndarray],
                   rows: int) -> Iterator[np.ndarray]:
    """The scores of all ``rows`` for each query in ``wanted`` (places of its terms), in order.

    Words that many rows have are added up by a matrix product, all others by their postings.
    """
    first, row, score = postings
    size = np.diff(first)
    common = np.flatnonzero(size > rows * COMMON)
    common = common[np.argsort(-size[common], kind="stable")[:COLUMNS]]
    column = np.full(len(size), -1)
    column[common] = np.arange(len(common))
    table = np.zeros((len(common), rows))
    for k, t in enumerate(common.tolist()):
        table[k, row[first[t]:first[t + 1]]] = score[first[t]:first[t + 1]]
    rare = np.where(column < 0, size, 0)
    cost = np.cumsum([rows + len(common) + rare[places].sum() for places in wanted]) // CELLS
    for some in np.split(np.arange(len(wanted)), np.flatnonzero(np.diff(cost)) + 1):
        place = np.concatenate([wanted[q] for q in some])
        query = np.repeat(np.arange(len(some)), [len(wanted[q]) for q in some])
        asked = np.zeros((len(some), len(common)))
        known = column[place] >= 0
        asked[query[known], column[place[known]]] = 1
        known = rare[place] > 0
        place, query = place[known], query[known]
        n = size[place]
        at = np.arange(n.sum()) + np.repeat(first[place] - np.cumsum(n) + n, n)
        sums = np.bincount(np.repeat(query * rows, n) + row[at], score[at], len(some) * rows)
        yield from asked @ table + sums.reshape(len(some), rows)


def _best_rows(sums: np.ndarray, rows: np.ndarray, k: int, ids: np.ndarray) -> list[tuple[float, int]]:
    """The ``k`` best (score, id) of ``rows`` with the scores ``sums``; of rows with one id the best counts."""
    order = np.lexsort((rows, -sums))
    names = ids[rows[order]]
    first = np.sort(np.unique(names, return_index=True)[1])[:k]
    return list(zip(sums[order][first].tolist(), names[first].tolist()))


def _reached(sums: np.ndarray, starts: np.ndarray, k: int, floor: float) -> float:
    """What the k-th best document has at least; the rows of each begin at ``starts``."""
    each = sums if len(starts) == len(sums) else np.maximum.reduceat(sums, starts)
    return max(floor, float(np.partition(each, -k)[-k])) if len(each) >= k else floor


def best_of_shard(lists: list[tuple[np.ndarray, np.ndarray, float]], k: int, ids: np.ndarray,
                  floor: float = 0.0) -> list[tuple[float, int]]:
    """The ``k`` best (score, id) of postings lists: rows in order, their scores, the best score.

    ``ids`` has the id of every row, in order; of rows with one id the best counts. Documents that
    score less than ``floor`` may be left out.
    """
    lists = sorted(lists, key=lambda x: -x[2])
    # the most that the lists from each one on can add
    left = np.cumsum([0.0, *(x[2] for x in reversed(lists))])[::-1]
    starts = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))

    def added(some: list[tuple]) -> np.ndarray:
        return np.bincount(np.concatenate([x[0] for x in some]), np.concatenate([x[1] for x in some]),
                           len(ids)) if some else np.zeros(len(ids))

    half = len(lists) // 2
    sums = added(lists[:half])
    floor = _reached(sums, starts, k, floor)
    cut = max(half, int((left[:-1] > floor / 2).sum()))
    sums += added(lists[half:cut])
    floor = _reached(sums, starts, k, floor)
    rows = np.flatnonzero((sums > 0) & (sums + left[cut] >= floor))
    sums = sums[rows]
    for docs, scores, _ in lists[cut:]:
        at = np.minimum(np.searchsorted(docs, rows), len(docs) - 1)
        sums += np.where(docs[at] == rows, scores[at], 0.0)
    return _best_rows(sums[sums >= floor], rows[sums >= floor], k, ids)


def _answers(docs: DataFrame, asked: DataFrame, k: int, mean: float) -> DataFrame:
    """The best documents of each task for the queries ``asked`` (``query``, ``term``, ``idf``)."""
    table = asked.toArrow()
    query, term, idf = (table[c].to_numpy() for c in ("query", "term", "idf"))
    terms, first, place = np.unique(term, return_index=True, return_inverse=True)
    order = np.lexsort((place, query))
    names, starts = np.unique(query[order], return_index=True)
    sent = docs.sparkSession.sparkContext.broadcast(
        (terms, idf[first], names, starts, place[order].astype(np.int32)))

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms, idf, names, starts, place = sent.value
        wanted = np.split(place, starts[1:]) if len(names) else []
        short = [q for q, places in enumerate(wanted) if len(places) <= FEW]
        long = [q for q, places in enumerate(wanted) if len(places) > FEW]
        best: list[list[tuple[float, int]]] = [[] for _ in wanted]

        def floor(q: int) -> float:
            return best[q][-1][0] if len(best[q]) == k else 0.0

        def add(q: int, found: list[tuple[float, int]]) -> None:
            scores: dict[int, float] = {}
            for score, doc in best[q] + found:
                scores[doc] = max(score, scores.get(doc, 0.0))
            best[q] = sorted(((s, d) for d, s in scores.items()), key=lambda x: (-x[0], x[1]))[:k]

        for batch in batches:
            if not len(batch) or not wanted:
                continue
            batch = batch.sort_values("doc", kind="stable")
            ids = batch["doc"].to_numpy()
            first, row, score = postings = _postings(batch, terms, idf, mean)
            for q in short:
                ends = [(first[t], first[t + 1]) for t in wanted[q] if first[t] < first[t + 1]]
                if ends:
                    add(q, best_of_shard([(row[a:b], score[a:b], float(score[a:b].max())) for a, b in ends],
                                         k, ids, floor(q)))
            begins = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
            for q, sums in zip(long, score_together(postings, [wanted[q] for q in long], len(ids))):
                rows = np.flatnonzero(sums >= floor(q)) if floor(q) else np.flatnonzero(sums)
                if len(rows) > 4 * k:
                    rows = rows[sums[rows] >= _reached(sums, begins, k, floor(q))]
                if len(rows):
                    add(q, _best_rows(sums[rows], rows, k, ids))
        yield pd.DataFrame([(q, d, s) for q, found in zip(names.tolist(), best) for s, d in found],
                           columns=["query_id", "doc_id", "score"])

    return docs.mapInPandas(answer, "query_id long, doc_id long, score double")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id",
           text: str = "text") -> DataFrame:
    """The ``k`` best documents for each query text, as ``query_id``, ``rank``, ``doc_id``, ``score``.

    ``queries`` has the same columns as ``docs``. Every different word of a query counts once. Equal
    scores rank by id. A query that shares no word with any document gets no rows; documents without
    an id are left out.
    """
    def named(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(f"`{doc_id}`").alias("doc"), F.col(f"`{text}`").cast("binary").alias("text")
                           ).where("doc IS NOT NULL")

    source = named(docs)
    asked = materialize(_terms(named(queries)).distinct(), "query-terms")
    total, mean = source.agg(F.count(F.lit(1)), F.avg(F.size(words(F.col("text").cast("string"))))).first()
    idf = F.log(1 + (F.lit(total) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    terms = materialize(asked.join(_document_counts(source, _wanted(asked)), "term").select(
        F.col("doc").alias("query"), "term", idf.alias("idf")), "search-terms")

    portions = -(-terms.count() // PAIRS) or 1
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    answers = []
    for portion in range(portions):
        some = terms.where(F.pmod(F.xxhash64("query"), F.lit(portions)) == portion)
        # rows with one id may lie in several tasks; the best of them counts
        found = _answers(source, some, k, mean or 1.0).groupBy("query_id", "doc_id").agg(
            F.max("score").alias("score"))
        answers.append(materialize(found.withColumn("rank", rank).where(F.col("rank") <= k).select(
            "query_id", "rank", "doc_id", "score"), "answers"))
    return reduce(DataFrame.union, answers)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth document, the ten that a search for its whole text finds."""
    docs = read_table(spark, tables_dir, "documents")
    return search(docs, docs.where("doc_id % 100 = 0"))
