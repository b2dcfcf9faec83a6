import random

import corpus_pipeline


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdeilmnorst", k=rng.choice((2, 3, 5, 7, 9))))
                    for _ in range(n))


def test_each_stage_takes_effect(spark, tables, odd_rows):
    rng = random.Random(6)
    clean = [prose(rng, 120) for _ in range(40)]
    texts = [f"{t}\nRead more on our home page today" for t in clean]
    texts += [clean[0] + " end"] * 2 + [" ".join(w + "###" for w in clean[1].split())]
    rows = odd_rows + [(100 + i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts)]
    folder = tables(rows)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        left[name] = sorted(r.doc_id for r in docs.collect())
    assert left["quality rules"] == left["line dedup"] == list(range(100, 142))
    assert left["near-duplicates"] == list(range(100, 140)) == sorted(set(left["source mix"]))
    assert len(left["source mix"]) > 50
    assert {r.text for r in docs.collect()} == set(clean)
    packed = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in packed) == left["source mix"]


def test_repeated_rows_and_missing_ids_leave_one_copy(spark, tables):
    rng = random.Random(7)
    a, b, c = (prose(rng, 60) for _ in range(3))
    rows = [(1, a, "x"), (1, a, "y"), (1, b, "z"), (2, a, "x"), (None, c, "x"), (None, c, "y"), (None, None, "x")]
    docs = spark.read.parquet(tables(rows, "doc_id long, text string, row string") + "/documents.parquet")
    out = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in out) == sorted([(1, a), (1, b), (0, c), (0, "")])


def test_empty_table(spark, tables):
    assert corpus_pipeline.run(spark, tables([])).count() == 0
