import random
import zlib

from oficina.llm import sharding


def smallest_capacity(sizes, shards):
    def shards_for(capacity):
        n, room = 1, capacity
        for s in sizes:
            if s > room:
                n, room = n + 1, capacity
            room -= s
        return n
    return next(c for c in range(max(sizes), sum(sizes) + 1) if shards_for(c) <= shards)


def test_equal_texts_stay_together_and_the_largest_shard_is_minimal(spark, tables, odd_rows):
    rng = random.Random(3)
    rows = odd_rows + [(100 + i, rng.choice("abcd") * rng.choice((1, 5, 40, 90)), "en", "s", 1)
                       for i in range(150)] + [(7, "é" * 30, None, None, 1)] * 2
    docs = spark.read.parquet(tables(rows) + "/documents.parquet")
    got = sharding.shard_documents(docs, shards=4).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    text = {r[0]: (r[1] or "").encode() for r in rows}
    of_text, slots, groups = {}, {}, {}
    for r in got:
        t = text[r.doc_id]
        assert (r.size, r.text_crc32) == (len(t) + 1, zlib.crc32(t))
        assert of_text.setdefault(t, r.shard) == r.shard
        slots.setdefault(r.shard, []).append(r.slot)
        groups[t] = groups.get(t, 0) + r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    h = {r.text: r.h for r in docs.selectExpr("coalesce(text, '') text", "xxhash64(coalesce(text, '')) h")
         .collect()}
    ordered = [groups[t.encode()] for t in sorted(h, key=h.get)]
    loads = {}
    for t, size in groups.items():
        loads[of_text[t]] = loads.get(of_text[t], 0) + size
    assert max(loads.values()) == smallest_capacity(ordered, 4)


def test_a_large_group_leaves_the_other_shards_even(spark, tables):
    rows = [(i, "x" * 99, None, None, 1) for i in range(200)]
    rows += [(1000 + i, f"{i:099}", None, None, 1) for i in range(400)]
    loads = {}
    for r in sharding.document_shards(spark, tables(rows)).collect():
        loads[r.shard] = loads.get(r.shard, 0) + r.size
    *others, hot = sorted(loads.values())
    assert len(others) == 7 and hot == 20_000
    assert max(others) < 2 * min(others)


def test_empty_table_and_one_text(spark, tables):
    assert sharding.document_shards(spark, tables([])).count() == 0
    got = sharding.document_shards(spark, tables([(i, "x", None, None, 1) for i in range(9)])).collect()
    assert {r.shard for r in got} == {got[0].shard} and sorted(r.slot for r in got) == list(range(9))
