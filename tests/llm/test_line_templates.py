import random

from oficina.llm import line_templates


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdeilmnorst", k=rng.randint(2, 9))) for _ in range(n))


def test_templates_go_and_copies_stay_whole(spark, tables, odd_rows):
    rng = random.Random(4)
    texts, want = [], []
    for i in range(40):
        lines = [prose(rng, 30) for _ in range(4)]
        boiler = [f"Page {i} of 40 in this very long report", "All rights reserved."]
        if i % 2:  # a field without digits, one value per document
            boiler.append(f"Written for the weekly bulletin of our town by {prose(rng, 1)} and sons")
        texts.append("\n".join([boiler[0], *lines, *boiler[1:]]))
        want.append("\n".join(lines))
    copies = "\n".join(prose(rng, 20) for _ in range(5))
    near = ["\n".join([copies, prose(rng, 5)]) for _ in range(30)]
    listed = "\n".join(f"the item number {k} is here" for k in range(50))
    other = [copies] * 20 + near + [listed]
    rows = odd_rows + [(100 + i, t, "en", "s", 1) for i, t in enumerate(texts + other)]
    got = {r.doc_id: r for r in
           line_templates.documents_without_boilerplate(spark, tables(rows)).collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(want + other):
        assert got[100 + i].text == text
    assert [got[k].text for k in range(1, 7)] == [r[1] for r in odd_rows]
    assert got[101].n_dropped == 3 and got[101].n_lines == 7


def test_empty_table_and_clashing_names(spark, tables):
    assert line_templates.documents_without_boilerplate(spark, tables([])).count() == 0
    docs = spark.createDataFrame([("a\nb", 1, 2, 3)], "text string, digest int, rest int, recurring int")
    row = line_templates.drop_recurring_lines(docs, documents=1, most=1.0).first()
    assert row.doc.digest == 1 and row.cleaned.text == ""
