"""Metrics: hand-worked values, brute force, and layout independence."""

import itertools
import random

import pytest

from lurelens.operators import metrics as M

PAIRS = [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.4), (0, 0.3), (0, 0.1)]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "g string, label int, score double, prediction double")


def test_hand_worked_accuracy_and_auroc(spark):
    rows = [("a", y, s, 1.0 if s > 0.5 else 0.0) for y, s in PAIRS]
    df = _frame(spark, rows)
    acc = M.accuracy(df, ["g"]).first()
    assert acc.rows == 6 and acc.accuracy == pytest.approx(4 / 6)
    assert M.auroc(df, ["g"]).first().auroc == pytest.approx(7.5 / 9)
    assert M.auroc_binned(df, ["g"]).first().auroc == pytest.approx(7.5 / 9)


def _brute_auroc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y != 1]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("ranges", [1, 3, 16])
def test_auroc_matches_brute_force_for_any_range_count(spark, ranges):
    rng = random.Random(7)
    rows = []
    for g in ("a", "b", "c", "only_pos"):
        for _ in range(300):
            y = 1 if g == "only_pos" else rng.randint(0, 1)
            s = round(rng.random(), 2) if g != "c" else rng.choice([0.0, 0.05, 0.5, 1.0])
            rows.append((g, y, s, 0.0))
    df = _frame(spark, rows)
    counts = M._score_counts(df, ["g"], "label", "score")
    got = {r.g: r.auroc for r in M._area(M.running_totals(counts, ["g"], "score", ["neg"], ranges), ["g"]).collect()}
    for g in ("a", "b", "c", "only_pos"):
        expected = _brute_auroc([(y, s) for gg, y, s, _ in rows if gg == g])
        if expected is None:
            assert got[g] is None
        else:
            assert got[g] == pytest.approx(expected, rel=1e-12)


def test_binned_auroc_within_two_percent(spark):
    rng = random.Random(3)
    rows = [("a", y, min(1.0, max(0.0, rng.gauss(0.35 + 0.3 * y, 0.2))), 0.0)
            for y in (rng.randint(0, 1) for _ in range(5000))]
    df = _frame(spark, rows)
    exact = M.auroc(df, ["g"]).first().auroc
    binned = M.auroc_binned(df, ["g"], num_bins=1000).first().auroc
    assert binned == pytest.approx(exact, rel=0.02)
    coarse = M.auroc_binned(df, ["g"], num_bins=4).first().auroc
    assert coarse != pytest.approx(exact, rel=1e-9)


def test_select_best_ties_go_to_logistic(spark):
    metrics = spark.createDataFrame([
        ("r1", M.LOGISTIC, 0.8), ("r1", M.FOREST, 0.9),
        ("r2", M.LOGISTIC, 0.8), ("r2", M.FOREST, 0.8),
        ("r3", M.LOGISTIC, 0.9), ("r3", M.FOREST, 0.8)], "run_id string, model string, accuracy double")
    best = {r.run_id: r.best_model for r in M.select_best(metrics).collect()}
    assert best == {"r1": M.FOREST, "r2": M.LOGISTIC, "r3": M.LOGISTIC}
    chosen = {(r.run_id, r.model) for r in M.choose_best(metrics, ["run_id"]).collect() if r.is_best}
    assert chosen == {("r1", M.FOREST), ("r2", M.LOGISTIC), ("r3", M.LOGISTIC)}


def test_verdict_any_nonzero_class(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (None,)], "prediction double")
    assert [r.v for r in df.select(M.verdict("prediction").alias("v")).collect()] == [False, True, True, None]


def test_running_totals_keep_every_group_when_range_bounds_would_move(spark):
    # Range bounds are sampled from rows whose order within a partition is
    # not fixed after a shuffle; every group must still come back exactly.
    rng = random.Random(5)
    rows = []
    for g in range(16):
        for _ in range(1300):
            s = rng.random() if g % 2 else round(rng.random() * 20) / 20
            rows.append((f"g{g}", rng.randint(0, 1), s, 0.0))
    df = _frame(spark, rows).repartition(8)
    got = {r.g: r.auroc for r in M.auroc(df, ["g"]).collect()}
    assert len(got) == 16
    for g, value in got.items():
        assert value == pytest.approx(_brute_auroc([(y, s) for gg, y, s, _ in rows if gg == g]), rel=1e-12)
