import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oficina.llm import repeated_passages as rp


def brute(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 399):
            if seen[d[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        spans = sum(1 for i, x in enumerate(gone) if x and (i == 0 or not gone[i - 1]))
        kept = bytes(x for x, g in zip(d, gone) if not g)
        out.append((len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.binary(max_size=5).map(lambda x: bytes(c % 3 for c in x)), max_size=6), max_size=6))
def test_runs_merge_in_order_with_true_prefixes(runs):
    def run(strings):
        strings = sorted(strings)
        return iter([(rp.shared_prefix(a, b, 0), b, ()) for a, b in zip([b"", *strings], strings)])
    got = list(rp.merge_runs([run(r) for r in runs])) if runs else []
    assert [s for _, s, _ in got] == sorted(s for r in runs for s in r)
    for (_, a, _), (n, b, _) in zip(got, got[1:]):
        assert a[:n] == b[:n] and (n == min(len(a), len(b)) or a[n] != b[n])


@pytest.mark.parametrize("together", [0, 12, rp.TOGETHER])
def test_removed_bytes_equal_brute_force(spark, tables, odd_rows, monkeypatch, together):
    monkeypatch.setattr(rp.remove_repeated_passages, "__defaults__", ("doc_id", "text", together))
    rng = random.Random(9)

    def prose(n):
        return "".join(rng.choices("abcdeé ", k=n))
    shared = [prose(n) for n in (350, 380, 395, 420, 700, 1500)]
    texts = [prose(rng.randint(0, 900)) for _ in range(20)]
    for _ in range(60):
        parts = [prose(rng.randint(0, 300))]
        for s in rng.sample(shared, 2):
            a = rng.choice((0, 0, rng.randint(0, 200)))
            parts += [s[a:a + rng.choice((2000, rng.randint(300, 900)))], prose(rng.randint(0, 150))]
        texts.append("".join(parts))
    texts += [texts[3] + "!", "ab" * 700, "x" * 399, "x" * 400, "y" * 401, texts[25], texts[25], "z" * 3000,
              prose(300) + "=" * 2500 + prose(50), prose(9) + "=" * 450 + prose(500), "-+-=" * 600 + prose(90),
              "+-=-" * 101 + prose(90), prose(420) + "abcdefghijklm" * 200, "ghijklmabcdef" * 32]
    rows = odd_rows + [(100 + i, t, "en", "s", 1) for i, t in enumerate(texts)]
    got = {r[0]: tuple(r)[1:5] for r in rp.documents_without_repeats(spark, tables(rows)).collect()}
    want = dict(zip([r[0] for r in rows], brute([r[1] for r in rows])))
    assert got == want


def test_a_long_line_of_one_character_has_few_anchors():
    data = b"start" * 99 + b"=" * 3_000_000 + b"end" * 99
    rows = rp.anchors(data)
    assert len(rows) < 10_000
    assert rows[rows[:, 1] < 0][:, 3].max() > 3_000_000


def test_ids_stay_exact_next_to_a_missing_one(spark, tables):
    rows = [(None, "a", None, None, 1), (2**60 + 1, "b", None, None, 1), (2**60 + 3, "c", None, None, 1)]
    out = rp.documents_without_repeats(spark, tables(rows)).collect()
    assert {(r["doc_id"], r["text"]) for r in out} == {r[:2] for r in rows}


def test_empty_table(spark, tables):
    assert rp.documents_without_repeats(spark, tables([])).count() == 0
