import random
import re
from collections import Counter

from oficina.llm import quality_rules


def brute(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
    hit = {i + k for i in range(len(w) - 2) if seen[tuple(w[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n = len(w)
    return (n, sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(hit), n < 50 or 100 * len(hit) > 50 * n)


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdeilmnorst", k=rng.choice((2, 3, 5, 7, 9))))
                    for _ in range(n))


def test_measures_equal_brute_force_and_junk_goes(spark, tables, odd_rows):
    rng = random.Random(5)
    good = [prose(rng, rng.randint(60, 300)) for _ in range(60)]
    junk = [" ".join(x + "###" for x in prose(rng, 80).split()) for _ in range(6)]
    junk += [" ".join(x.upper() + "!!" for x in prose(rng, 80).split()) for _ in range(6)]
    texts = good + junk + ["a b " * 40, "x a b c\ny a b c\r\nz\x0ba b  c\nz\nz", "a a a a",
                           "\U0001f600 é|é\n\n \n", "a b c a b c a b", "w " * 3000]
    rows = odd_rows + [(100 + i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in quality_rules.document_quality(spark, tables(rows)).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        assert tuple(got[doc_id])[1:7] == brute(text), text
    assert all(got[100 + i].kept for i in range(len(good)))
    assert not any(got[100 + len(good) + i].kept for i in range(len(texts) - len(good)))


def test_empty_table_and_clashing_names(spark):
    schema = "text string, quality int, m int, n_words int, kept int, doc struct<doc:int>"
    assert quality_rules.judge(spark.createDataFrame([], schema)).count() == 0
    row = quality_rules.judge(spark.createDataFrame([("a b", 1, 2, 3, 4, (5,))], schema)).first()
    assert row.doc.kept == 4 and row.doc.quality == 1 and not row.quality.kept
