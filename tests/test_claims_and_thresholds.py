"""Thresholds, labels to review and pressure claims over time, on made-up rows."""

import datetime as dt
from fractions import Fraction

from pyspark.sql import functions as F

from lurelens.functions.lexicons import SCARCITY, URGENCY
from lurelens.operators import keywords, metrics as M


def test_threshold_by_hand(spark):
    rows = [("r", "m", s, label, float(s >= 0.5)) for s, label in
            ((0.9, 1), (0.8, 0), (0.7, 1), (0.4, 1), (0.4, 0), (0.1, 0))] + [("r", "none", 0.5, 0, 1.0)]
    got = {r.model: tuple(r)[2:] for r in M.choose_threshold(
        spark.createDataFrame(rows, "run_id string, model string, score double, label int, prediction double"),
        ("run_id", "model")).collect()}
    assert got == {"m": (0.4, 3 / 5, 1.0, 6 / 8, 4 / 6), "none": (None,) * 5}


def test_equal_f1_goes_to_the_higher_threshold(spark):
    rows = [(1, 0.9, 1, 1.0), (1, 0.5, 0, 0.0), (1, 0.4, 0, 0.0), (1, 0.3, 1, 0.0)]  # 2/3 at 0.9 and at 0.3
    got = M.choose_threshold(spark.createDataFrame(rows, "g int, score double, label int, prediction double"), ["g"]).first()
    assert (got.threshold, got.f1) == (0.9, 2 / 3)


def test_fractions_that_floats_cannot_tell_apart(spark):
    pairs = [(4_000_000_000, 8_000_000_001), (3_999_999_999, 7_999_999_999), (1, 2), (4_000_000_000, 8_000_000_000), (0, 5), (5, 5)]
    assert len({a / b for a, b in pairs}) < len({Fraction(a, b) for a, b in pairs}) + 1
    df = spark.createDataFrame(pairs, "a long, b long")
    rows = df.select("a", "b", M._quotient_digits(F.col("a"), F.col("b")).alias("q")).collect()
    assert all((x.q < y.q) == (Fraction(x.a, x.b) < Fraction(y.a, y.b)) for x in rows for y in rows)


def test_claims_are_counted_by_day_seen(spark):
    def fetch(fid, url, day, hour, body, code=200):
        return fid, url, dt.datetime(2026, 2, day, hour, 30), code, body
    rows = [fetch(1, "u", 2, 1, b"<p>Only 2 left, hurry</p>"), fetch(1, "u", 2, 1, b"<p>Only 2 left, hurry</p>"),
            fetch(2, "u", 2, 23, b"<p>ONLY today</p>"), fetch(3, "u", 4, 0, b"<p>I know</p>"),
            fetch(4, "u", 5, 0, b"<p>only</p>", 404), fetch(5, "U", 9, 0, b"<p>Limited</p>"), fetch(6, "v", 9, 0, b"")]
    got = {tuple(r) for r in keywords.standing_claims(spark.createDataFrame(
        rows, "fetch_id long, url string, fetched_at timestamp, status_code int, body binary")).collect()}
    d2, d4, d9 = (dt.date(2026, 2, d) for d in (2, 4, 9))
    assert got == {("u", "urgency", "hurry", 1, 2, d2, d2), ("u", "urgency", "today", 1, 2, d2, d2),
                   ("u", "urgency", "now", 1, 2, d4, d4), ("u", "scarcity", "only", 1, 2, d2, d2),
                   ("u", "scarcity", "left", 1, 2, d2, d2), ("U", "urgency", "limited", 1, 1, d9, d9),
                   ("U", "scarcity", "limited", 1, 1, d9, d9)}
    assert "limited" in URGENCY and "limited" in SCARCITY


def test_one_right_prediction_keeps_a_page_off_the_review_list(spark):
    rows = [("a", "x", 1, 1, 0.2, 0.0), ("a", "y", 1, 1, 0.4, 0.0), ("b", "x", 1, 1, 0.3, 0.0),
            ("a", "x", 2, 0, 0.9, 1.0), ("b", "x", 2, 0, 0.1, 0.0)]
    got = M.always_wrong(spark.createDataFrame(
        rows, "run_id string, model string, page_id long, label int, score double, prediction double")).collect()
    assert [(r.page_id, r.label, r.runs, round(r.mean_score, 9)) for r in got] == [(1, 1, 2, 0.3)]
