"""Calibrated scores, feature weights and tuned settings."""

import math
import random
from fractions import Fraction

import pytest

from lurelens.operators import metrics as M
from lurelens.operators.calibration import calibrate
from lurelens.operators.detector import cross_validate
from lurelens.operators.store import DetectorStore
from lurelens.operators.tuning import Candidate, tune
from lurelens.plans import detection, evaluation
from lurelens.sources import tables

SCORED = "run_id string, model string, score double, label int"


def isotonic(counts):
    """The largest, over starts, of the smallest mean, over ends, of the scores around."""
    sums = [(0, 0)]
    for _, n, p in counts:
        sums.append((sums[-1][0] + n, sums[-1][1] + p))

    def mean(a, b):
        return Fraction(sums[b][1] - sums[a][1], sums[b][0] - sums[a][0])
    return [max(min(mean(a, b) for b in range(i + 1, len(sums))) for a in range(i + 1)) for i in range(len(counts))]


def test_calibration_equals_brute_force(spark):
    rng = random.Random(5)
    rows = [("r", m, round(rng.random(), 2), int(rng.random() < chance)) for m, chance in (("a", 0.3), ("b", 0.7)) for _ in range(150)]
    rows += [("r", "up", s / 10, int(s > 4)) for s in range(10)] + [("r", "down", s / 10, int(s < 5)) for s in range(10)]
    rows += [("r", "small", 0.2, 1), ("r", "small", 0.4, 0), ("r", "small", 0.9, 1)]
    got = calibrate(spark.createDataFrame(rows, SCORED), ["run_id", "model"], ranges=7).collect()
    for model in {r[1] for r in rows}:
        found = sorted((r.score, r.rows, r.positives, r.calibrated) for r in got if r.model == model)
        labels = {}
        for _, m, score, label in rows:
            if m == model:
                labels.setdefault(score, []).append(label)
        counts = [(s, len(v), sum(v)) for s, v in sorted(labels.items())]
        assert [f[:3] for f in found] == counts
        assert [f[3] for f in found] == [float(v) for v in isotonic(counts)]


def test_calibrated_scores_hold(spark, sf001):
    rows = evaluation.calibrate_scores(spark, sf001).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.run_id, r.model), []).append(r)
    scores = tables.holdout_scores(spark, sf001)
    assert sum(r.rows for r in rows) == scores.count() and len(rows) == scores.select("run_id", "model", "score").distinct().count()
    for found in groups.values():
        found.sort(key=lambda r: r.score)
        assert all(0 <= a.calibrated <= b.calibrated <= 1 for a, b in zip(found, found[1:]))
        assert math.isclose(sum(r.rows * r.calibrated for r in found), sum(r.positives for r in found))


def test_feature_weights_give_the_detectors_probabilities(spark, sf0001):
    weights = sorted(detection.detector_feature_weights(spark, sf0001).collect())
    detector, _ = detection.saved_detector(spark, sf0001)
    assert [w.position for w in weights] == list(range(len(weights)))
    rows = detector.transform(tables.labeled_texts(spark, sf0001).filter("text IS NOT NULL").limit(20)).collect()
    if weights[0].model == M.LOGISTIC:
        assert weights[-1].feature == "intercept"
        for r in rows:
            z = weights[-1].weight + sum(w.weight * x for w, x in zip(weights, r.features.toArray()))
            assert r.probability[1] == pytest.approx(1 / (1 + math.exp(-z)) if z > -700 else 0)
    else:
        assert sum(w.weight for w in weights) == pytest.approx(1) and len(weights) == len(rows[0].features)


def test_tuning_ignores_the_fold_held_out(spark):
    # Made-up texts: those of class 1 say "hurry".  Fold 4 has the classes the other way round.
    rows = [(f"{'hurry now' if (i % 2) else 'plain words'} number {i % 7}", (i % 2) ^ (fold == 4), fold) for fold in range(5) for i in range(20)]
    detector, table = tune(spark.createDataFrame(rows, "text string, label_index int, fold int"), held_out=4,
                           candidates=(Candidate(M.LOGISTIC, 0.01), Candidate(M.FOREST, 5.0)))
    assert [tuple(r) for r in table.collect()] == [(M.LOGISTIC, 0.01, 1.0, True, 0.0), (M.FOREST, 5.0, 1.0, False, None)]
    assert detection.model_kind(detector) == M.LOGISTIC


def test_tuned_detector_is_saved_apart(spark, sf0001, tmp_path):
    in_service = detection.saved_detector(spark, sf0001)[1]
    rows = detection.tune_detector(spark, sf0001, str(tmp_path)).collect()
    assert [(r.model, r.setting) for r in rows] == [(M.LOGISTIC, s) for s in (0.0, 0.01, 0.1)] + [(M.FOREST, s) for s in (5.0, 10.0)]
    assert [r.test_accuracy is not None for r in rows] == [r.is_best for r in rows]
    best = max(rows, key=lambda r: r.mean_accuracy)
    assert best.is_best and sum(r.is_best for r in rows) == 1
    assert detection.saved_detector(spark, sf0001)[1] == in_service
    assert DetectorStore(spark, str(tmp_path)).history() == [] and len(list(tmp_path.glob("attempt-*/_COMPLETE"))) == 1


def test_texts_are_read_once_for_all_folds(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch
    rows = spark.createDataFrame([(f"{'hurry' if i % 2 else 'plain'} number {i % 9}", i % 2, i % 3) for i in range(90)],
                                 "text string, label_index int, fold int").mapInArrow(counted, "text string, label_index int, fold int")
    found = cross_validate(rows, max_iter=5, num_trees=3).collect()
    assert sorted((r.fold, r.train_rows, r.test_rows) for r in found) == [(k, 60, 30) for k in range(3) for _ in range(2)]
    assert all(r.accuracy == 1.0 for r in found) and read.value == 90
