import math
import random
from collections import Counter

import numpy as np
import pytest

from oficina.llm import text_search as ts


def test_pruned_search_equals_scoring_everything():
    rng = random.Random(12)
    for _ in range(60):
        lists, scores = [], Counter()
        for scale in rng.choices((1, 1, 8, 64), k=rng.randint(1, 12)):
            docs = sorted(rng.sample(range(2000), rng.choice((1, 30, 500))))
            w = [rng.choice((0.5, 1.0, rng.randint(1, ts.UNIT) / ts.UNIT)) * scale for _ in docs]
            lists.append((docs, w))
        for d in {d for docs, _ in lists for d in docs}:
            scores[d] = math.fsum(w[docs.index(d)] for docs, w in lists if d in docs)
        want = sorted(((s, d) for d, s in scores.items()), key=lambda x: (-x[0], x[1]))[:7]
        arrays = [(np.array(docs), np.array(w), max(w)) for docs, w in lists]
        assert ts.best_of_shard(arrays, 7, np.arange(2000)) == want
        assert ts.best_of_shard(arrays, 7, np.arange(2000), floor=want[-1][0])[:len(want)] == want


def test_queries_scored_together_equal_sums_of_their_words(monkeypatch):
    monkeypatch.setattr(ts, "COLUMNS", 5)  # fewer columns than common words
    monkeypatch.setattr(ts, "CELLS", 900)  # several blocks of queries
    rng = np.random.default_rng(14)
    rows, shares = 200, [0.9, 0.5, 0.5, 0.3, 0.2, 0.1, 0.1, 0.02, 0.01, 0.0] * 4
    table = np.array([(rng.random(rows) < s) * rng.integers(1, 1 << 36, rows) / ts.UNIT for s in shares])
    place, row = np.nonzero(table)
    first = np.concatenate(([0], np.cumsum((table > 0).sum(1))))
    wanted = [np.sort(rng.choice(len(shares), n, replace=False)) for n in (1, 40, 17, 3, 25, 9)]
    got = list(ts.score_together((first, row, table[place, row]), wanted, rows))
    assert [g.tolist() for g in got] == [table[places].sum(0).tolist() for places in wanted]


def test_results_equal_brute_force_with_all_words(spark, tables, odd_rows, monkeypatch):
    monkeypatch.setattr(ts, "PAIRS", 40)  # several portions of queries
    rng = random.Random(13)
    vocabulary = [f"w{int(rng.paretovariate(0.6)) % 500}" for _ in range(3000)]
    lengths = [rng.randint(1, 60) if i % 100 else 200 for i in range(400)]
    rows = odd_rows + [(100 + i, " ".join(rng.choices(vocabulary, k=n)), "en", "s", 1)
                       for i, n in enumerate(lengths)]
    rows += [(1000 + i, rows[6][1], "en", "s", 1) for i in range(15)]
    got = ts.similar_documents(spark, tables(rows)).collect()
    texts = {r[0]: (r[1] or "").split() for r in rows}
    df = Counter(w for t in texts.values() for w in set(t))
    mean = sum(map(len, texts.values())) / len(texts)
    idf = {w: math.log(1 + (len(rows) - n + 0.5) / (n + 0.5)) for w, n in df.items()}
    by_query = {}
    for r in got:
        by_query.setdefault(r.query_id, []).append(r)
    assert set(by_query) == {q for q in texts if q % 100 == 0 and texts[q]}
    assert max(len(set(texts[q])) for q in by_query) > 30
    for q, found in by_query.items():
        terms = set(texts[q])
        scores = {}
        for d, t in texts.items():
            c = Counter(t)
            s = sum(idf[w] * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * len(t) / mean)) for w in terms if c[w])
            if s:
                scores[d] = s
        want = sorted(scores.values(), reverse=True)[:10]
        found.sort(key=lambda r: r.rank)
        assert [r.score for r in found] == pytest.approx(want)
        assert len({r.doc_id for r in found}) == len(found)


def test_empty_table(spark, tables):
    assert ts.similar_documents(spark, tables([])).count() == 0


def test_an_id_in_several_shards_is_found_once(spark):
    rows = [(i % 5, f"red fox {i % 5}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    got = ts.search(docs, docs.where("doc_id = 0").limit(1), k=10).collect()
    assert sorted(r.doc_id for r in got) == [0, 1, 2, 3, 4]
    assert [r.doc_id for r in sorted(got, key=lambda r: r.rank)][0] == 0


def test_a_word_of_one_document_finds_it(spark):
    rows = [(i, "red fox") for i in range(20)] + [(20, "red lynx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    asked = spark.createDataFrame([(1, "lynx fox")], "doc_id long, text string")
    assert ts.search(docs, asked, k=3).orderBy("rank").first().doc_id == 20


def test_many_rows_with_one_id_leave_room_for_others(spark):
    rows = [(1, "red fox")] * 30 + [(2, "red hen in a barn"), (3, "a red barn door")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = ts.search(docs, docs.where("doc_id = 1").limit(1), k=3).collect()
    assert sorted(r.doc_id for r in got) == [1, 2, 3]
