import hashlib
import random
import re

import pytest

from oficina.llm import exact_copies


def brute(rows):
    texts = {}
    for doc_id, text, *_ in rows:
        texts.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    out = []
    for text, ids in texts.items():
        known = [i for i in ids if i is not None]
        least = min(known, default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, least, len(ids), digest) for i in ids]
    return sorted(out, key=repr)


@pytest.mark.parametrize("shares", [4096, 5])
def test_copies_equal_brute_force_with_and_without_slices(spark, tables, odd_rows, shares):
    rng = random.Random(5)
    long = "início " * 4_000
    texts = ["a b", "a  b", "a\tb", "a b", " a b", "a b ", long, long + "x", long.replace(" ", "\n"), "A b"]
    rows = odd_rows + [(100 + i, rng.choice(texts), "en", "s", 1) for i in range(200)]
    rows += [(1000 + i, "hot  text", None, None, 1) for i in range(300)]
    rows += [(100, rows[6][1], "en", "s", 1), (None, "a b", None, None, 1), (None, "alone", None, None, 1),
             (None, "alone", None, None, 1), (2**60 + 1, "big", None, None, 1), (2**60 + 3, "big", None, None, 1)]
    docs = spark.read.parquet(tables(rows) + "/documents.parquet").selectExpr("*", "1 AS id", "2 AS text_", "3 AS n")
    got = exact_copies.match_copies(docs, shares=shares).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=repr) == brute(rows)
    kept = [r for r in got if r.kept]
    assert len(kept) == len({r.text_sha256 for r in got}) == len({r.text_sha256 for r in kept})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_empty_table(spark, tables):
    assert exact_copies.documents_without_copies(spark, tables([])).count() == 0
