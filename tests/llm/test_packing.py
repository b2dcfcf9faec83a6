import random

from oficina.llm import packing


def test_best_fit_leaves_little_room_and_never_overlaps():
    rng = random.Random(2)
    sizes = [rng.choice((rng.randint(1, 300), rng.randint(1, 8192))) for _ in range(3000)]
    places, lengths = packing.pack(sizes)
    ends = {}
    for (at, offset), size in sorted(zip(places, sizes)):
        assert offset == ends.get(at, 0)
        ends[at] = offset + size
    assert all(ends[k] <= n and n in packing.LENGTHS for k, n in enumerate(lengths))
    assert sum(sizes) > 0.97 * sum(lengths)


def test_every_token_has_one_place(spark, tables, odd_rows):
    rows = odd_rows + [(10 + i, "w " * (i * 37 % 500), None, None, 1) for i in range(200)]
    rows += [(900, "w " * 20_000, None, None, 1), (901, "w " * 8192, None, None, 1)]
    docs = spark.read.parquet(tables(rows) + "/documents.parquet")
    got = packing.pack_documents(docs, group_rows=60).collect()
    held, taken = {}, set()
    for r in got:
        held[r.doc_id] = held.get(r.doc_id, 0) + r.size
        assert (r.size == 0) == (r.sequence is None)
        if r.size:
            assert r.position + r.size <= r.length
            spots = {(r.sequence, p) for p in range(r.position, r.position + r.size)}
            assert not spots & taken
            taken |= spots
    assert held == {r[0]: len((r[1] or "").split()) for r in rows}


def test_empty_table(spark, tables):
    assert packing.packed_sequences(spark, tables([])).count() == 0


def test_ids_stay_exact_next_to_a_missing_one(spark, tables):
    rows = [(i, "one", None, None, 1) for i in (None, 2**60 + 1, 2**60 + 3)]
    assert {r["doc_id"] for r in packing.packed_sequences(spark, tables(rows)).collect()} == {r[0] for r in rows}
