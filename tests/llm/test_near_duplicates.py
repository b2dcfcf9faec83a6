import random
import re

import numpy as np
from pyspark.sql import functions as F

from oficina.llm import near_duplicates, shingles
from oficina.llm.components import components


def brute_set(text, width):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def brute_components(rows, width, percent):
    sets = {r[0]: brute_set(r[1], width) for r in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(sets[i]), root(i)) for i in ids}


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"x{rng.random()}"
    return " ".join(words)


def test_components_equal_brute_force(spark, tables, odd_rows):
    rng = random.Random(8)
    vocabulary = [f"w{k}" for k in range(400)]
    common = " ".join(rng.choices(vocabulary, k=12))
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(3, 90))) + "\n" + common for _ in range(150)]
    for size in (2, 3, 9, 110):  # copies that are similar to the original, less so to each other
        original = rng.choices(vocabulary, k=200)
        texts += [edited(rng, original, rng.randint(0, 9)) for _ in range(size - 1)] + [" ".join(original)]
    texts += [texts[0].upper(), texts[0].replace(" ", "\t\x0b"), "É a", "é a", "a b", "A\nb", " "]
    rows = odd_rows + [(100 + i, t, "en", "s", 1) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    got = near_duplicates.near_duplicate_documents(spark, tables(rows)).collect()
    want = brute_components(rows, 3, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(rows)


def test_close_pairs_in_a_large_family_of_similar_pages(spark, tables, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 300)
    # pages of one template: two of a pair share 0.887 of their shingles, all others 0.835
    template = [f"w{k}" for k in range(302)]
    rows = []
    for page in range(1600):
        words = list(template)
        for slot in range(9):
            words[5 + 30 * slot] = f"{slot}-{page // 2 if slot < 3 else f'page{page}'}"
        rows.append((2**60 + page, " ".join(words), None, None, 1))
    rows.append((None, rows[0][1], None, None, 1))
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_documents(spark, tables(rows)).collect()}
    assert len(got) == 1601 and all(r.component_id in (i, i and i - 1) for i, r in got.items())
    found = sum(got[2**60 + page].component_id == 2**60 + page - 1 for page in range(1, 1600, 2))
    assert found >= 0.99 * 800


def test_intersections_equal_brute_force():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 50, n).astype(np.uint64)) for n in (0, 1, 5, 30, 80, 80)]
    want = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    got = shared = near_duplicates.shared_counts(sets, columns=7)
    assert all(shared[i][j] == want[i][j] for i in range(6) for j in range(6) if i != j) and got.shape == (6, 6)


def test_empty_table_and_null_ids(spark, tables):
    assert near_duplicates.near_duplicate_documents(spark, tables([])).count() == 0
    rows = [(None, "a b c d", None, None, 1), (4, "a b c d", None, None, 1), (3, "a b c d", None, None, 1)]
    got = near_duplicates.near_duplicate_documents(spark, tables(rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, None), (3, 3), (4, 3)]


def test_words_are_hashed_alike_wherever_a_text_is_cut(monkeypatch):
    text = b"One two  three\n\tfour " * 30 + b"x" * 50 + b" end"
    whole = shingles.word_hashes(text)
    monkeypatch.setattr(shingles, "PIECE", 16)
    assert np.array_equal(whole, shingles.word_hashes(text)) and len(whole) == 122


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 80)] + [(200, 200)]
    random.Random(0).shuffle(links)
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in got} == {**{i: 0 for i in range(1, 61)},
                                                **{100 + i: 100 for i in range(1, 80)}}
    assert components(spark.range(0).select(F.col("id").alias("a"), F.col("id").alias("b"))).count() == 0
