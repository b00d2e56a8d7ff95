"""Hard negatives against a brute-force search, and exact packed products."""

import math
import random

import numpy as np
import pytest

from lurelens.llm import hard_negatives


@pytest.mark.parametrize("largest", [1, 300, 30_000, 1 << 22])
def test_packed_products_are_exact(largest):
    rng = np.random.default_rng(largest)
    a, o = rng.integers(-largest, largest + 1, (7, 64)), rng.integers(-largest, largest + 1, (13, 64))
    assert (hard_negatives.packed_products(a, o) == a @ o.T).all()
    assert (hard_negatives.packed_products(np.abs(a), -np.abs(o)) == np.abs(a) @ -np.abs(o).T).all()
    assert hard_negatives.packed_products(a[:0], o).shape == (0, 13)


def brute_force(rows, every):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for own, label, vector in rows:
        if own % every == 0:
            scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in rows)
            for ps, positive, _ in [s for s in scored if s[2] == label and s[1] != own][:5]:
                fits = [s for s in scored if s[2] != label and 50 * -ps <= 100 * -s[0] <= 95 * -ps][:3]
                out += [(own, positive, rank, i, -ps, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


def test_negatives_equal_brute_force(spark, monkeypatch):
    rng = random.Random(1)
    centres = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(3)]
    rows = []
    for i in range(150):  # made-up vectors around three centres, some of them equal
        label = rng.choice([0, 0, 0, 1, 2])
        vector = [x + rng.choice([0, 0.05, -0.1]) for x in centres[i % 3]]
        rows.append((i, centres[0] if i % 11 == 0 else vector, label))
    rows += [(200, None, 1), (250, [0.1] * 7 + [None], 1), (300, [0.1] * 7 + [math.nan], 1), (350, [math.inf] * 8, 0),
             (400, centres[1], None), (None, centres[1], 1), (450, [0.0] * 8, 5)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4)
    exact = [(r.vec_id, r.embedding, r.label) for r in table.collect()]  # as 32-bit floats
    want = brute_force(exact, 10)
    got = hard_negatives.mine(table, 10)
    assert want and sorted(map(tuple, got.collect())) == want
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 9)
    assert sorted(map(tuple, hard_negatives.mine(table, 10).collect())) == want
    assert hard_negatives.mine(table.limit(0)).count() == 0
