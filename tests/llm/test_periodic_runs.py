import hashlib
import random
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from oficina.llm import periodic_runs as pr


def brute(words):
    """Every stretch that keeps a period and cannot grow, unless a smaller period fits it too."""
    runs, n = [], len(words)
    for q in range(1, n // 4 + 1):
        same = [words[i] == words[i + q] for i in range(n - q)] + [False]
        start = None
        for i, s in enumerate(same):
            if s and start is None:
                start = i
            if not s and start is not None:
                if i - start + q >= max(6, 4 * q):
                    runs.append((start, i - start + q, q))
                start = None
    def smallest(a, length, q):
        return not any(all(words[i] == words[i + p] for i in range(a, a + length - p)) for p in range(1, q))
    return sorted((r for r in runs if smallest(*r)), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for a, length, q in runs for i in range(a + q, a + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.text("abc", min_size=1, max_size=9), st.integers(1, 7)), max_size=8), st.integers(0, 3))
def test_runs_equal_brute_force(parts, doubled):
    words = "".join(w * n for w, n in parts)
    words = list((words * (doubled + 1))[:400])
    encoded = [w.encode() for w in words]
    together = list(pr._collapse([encoded, [], encoded[::-1], encoded]))
    want = brute(words)
    assert [r for r, _ in together] == [want, [], brute(words[::-1]), want]
    assert together[0][1].decode() == collapsed(words, want)


def test_documents(spark, tables, odd_rows, monkeypatch):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(60)]
    texts += ["ä  b\tc\n" * 12 + "d", " ".join(map(str, range(50))) * 1, " ".join(str(i % 37) for i in range(200)),
              "x " * 3000, "menu home " * 5 + "text " + "menu home " * 5]
    rows = odd_rows + [(2**60 + 1 + i, t, "en", "s", 1) for i, t in enumerate(texts)] + [(None, "z " * 9, None, None, 1)]
    docs = spark.read.parquet(tables(rows) + "/documents.parquet").selectExpr("*", "1 AS runs", "2 AS best")
    got = {r.doc_id: r for r in pr.strongest_runs(docs).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        want = brute(words)
        best = max(want, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        r = got[doc_id]
        assert r.n_runs == len(want)
        assert (r.start, r.length, r.period) == (best or (None,) * 3)
        assert r.exponent_milli == (best and 1000 * best[1] // best[2])
        assert r.runs_sha256 == digest("".join(f"{a},{b},{c}\n" for a, b, c in want))
        assert r.collapsed_sha256 == digest(collapsed(words, want))


def test_empty_table(spark, tables):
    docs = spark.read.parquet(tables([]) + "/documents.parquet")
    assert pr.strongest_runs(docs).count() == 0
