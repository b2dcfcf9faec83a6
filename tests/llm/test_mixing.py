import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oficina.llm import mixing


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 12), st.integers(1, 3), max_size=4), st.integers(0, 60))
def test_counts_reach_the_best_sum(counts, budget):
    taken = mixing.fill_exactly(budget, counts)
    assert all(n <= counts[x] for x, n in taken.items())
    sums = {sum(x * n for x, n in zip(counts, ns))
            for ns in itertools.product(*[range(n + 1) for n in counts.values()])}
    assert sum(x * n for x, n in taken.items()) == max(s for s in sums if s <= budget)


def test_a_very_long_document_is_taken_when_it_fits():
    assert mixing.choose_counts(119_000, {100_000: 1, 100_001: 1}) == {100_000: 0, 100_001: 1}
    assert mixing.choose_counts(119_000, {50: 300, 100_000: 1, 100_001: 1}) == {
        50: 300, 100_000: 0, 100_001: 1}


def test_budgets_share_what_bounds_leave():
    # 150 % of 100 words; the first source would get 93.75 and is capped at 20
    assert mixing.budgets([10, 45, 45], [5, 2, 1], 1.5) == pytest.approx([20, 260 / 3, 130 / 3])
    assert mixing.budgets([0, 0], [5, 2], 1.5) == [0, 0]
    assert mixing.budgets([10, 90], [5, 2], 1.5, least=1) == pytest.approx([20, 130])


def test_sources_come_near_their_targets(spark, tables, odd_rows):
    rng = random.Random(1)
    rows = odd_rows + [(100 + i, "w " * rng.choice((0, 1, 7, 50, 400)), "en", rng.choice("aabBé"), 1)
                       for i in range(400)] + [(900, "w " * 30_000, None, None, 1)]
    folder = tables(rows)
    got = mixing.source_mix(spark, folder).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.source_mix(spark, folder).collect()))
    source = {r[0]: r[3] for r in rows}
    order = sorted({s for s in source.values() if s is not None}) + [None]
    assert len(got) == len(rows)
    size, taken, target = {}, {}, {}
    for r in got:
        assert r.taken <= 2 * r.size and r.size == len((next(x[1] for x in rows if x[0] == r.doc_id) or "").split())
        s = source[r.doc_id]
        size[s], taken[s], target[s] = size.get(s, 0) + r.size, taken.get(s, 0) + r.taken, r.target
    want = mixing.budgets([size[s] for s in order], [(5, 2, 1)[k % 3] for k in range(len(order))], 1.5)
    assert [target[s] for s in order] == pytest.approx(want)
    for s in order[:-1]:
        assert abs(taken[s] - target[s]) <= 1


def test_empty_table(spark, tables):
    assert mixing.source_mix(spark, tables([])).count() == 0
