"""Snapshot merges and restartable streams: results equal the batch jobs,
including after a stop and a restart from the checkpoint."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from lurelens.operators import fetchlog
from lurelens.plans.pages import apply_fetch_batch, page_snapshot
from lurelens.sources.tables import PAGE_FETCHES, URL_SUBMISSIONS
from lurelens.streaming import jobs

T0 = dt.datetime(2026, 2, 2, 12, 0, 0)


def _fetch(fid, url, minutes, code=200, body=b"<p>Hurry, only 2 left</p>"):
    # Made-up fetch-log rows.
    return (fid, url, url, T0 + dt.timedelta(minutes=minutes), code, "text/html", body if code else None,
            None if code else "timeout", 10)


FETCHES = [
    _fetch(1, "https://a.example/x", 0),
    _fetch(2, "https://a.example/x", 30, body=b"<p>Plain shirt</p>"),
    _fetch(3, "https://b.example/y", 5, code=404, body=b"<p>gone</p>"),
    _fetch(4, "https://b.example/y", 50),
    _fetch(5, "https://c.example/z", 10, code=None),
    _fetch(2, "https://a.example/x", 30, body=b"<p>Plain shirt</p>"),
    _fetch(6, "https://a.example/x", 20, body=b"<p>late row</p>"),
    _fetch(7, "https://d.example/", 1, body=b"<script>x</script>"),
]


@pytest.fixture()
def fetch_df(spark):
    return spark.createDataFrame(FETCHES, PAGE_FETCHES)


def test_snapshot_is_order_independent_and_idempotent(spark, fetch_df, tmp_path):
    batches = {name: fetch_df.filter(F.col("fetch_id").isin(*ids)) for name, ids in
               (("a", [1, 3]), ("b", [2, 4, 5]), ("c", [6, 7]))}
    for order in ("abc", "cbacb"):
        # Two writers that know nothing of each other share the table.
        writers = [page_snapshot(spark, str(tmp_path / order)) for _ in range(2)]
        assert writers[0].read().count() == 0
        for i, name in enumerate(order):
            apply_fetch_batch(writers[i % 2], batches[name], name if i % 3 else None)
        latest = {r.url: (r.fetch_id, r.status_code) for r in writers[0].read().collect()}
        assert latest == {"https://a.example/x": (2, 200), "https://b.example/y": (4, 200), "https://c.example/z": (5, None),
                          "https://d.example/": (7, 200)}


def _land(df, path):
    df.coalesce(1).write.mode("overwrite").parquet(path)


def test_extract_stream_equals_batch_after_restart(spark, fetch_df, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    _land(fetch_df.filter("fetch_id <= 3"), landing + "/p0")

    def run():
        stream = jobs.read_fetch_stream(spark, landing + "/*", max_files_per_trigger=1)
        jobs.start_extract_pages(stream, out, ckpt, available_now=True).awaitTermination()

    run()
    _land(fetch_df.filter("fetch_id > 2"), landing + "/p1")
    run()
    run()
    got = sorted(tuple(r) for r in spark.read.parquet(out).select(
        "fetch_id", "url", "fetched_at", "status", "text").collect())
    assert [(r[0], *r[3:]) for r in got] == [
        (1, "ok", "Hurry, only 2 left"), (2, "ok", "Plain shirt"), (3, "failed", None), (4, "ok", "Hurry, only 2 left"),
        (5, "failed", None), (6, "ok", "late row"), (7, "failed", None)]


def test_distinct_url_stream_counts_each_submission_once(spark, tmp_path):
    # Made-up submissions: one repeated delivery, one late row, one refused URL.
    rows = [(1, " https://A.example/x#f", T0, T0, "api"), (2, "https://a.example/x", T0, T0, "api"),
            (2, "https://a.example/x", T0, T0, "api"), (3, "ftp://a.example/", T0, T0, "api"),
            (4, "https://a.example/x", T0 - dt.timedelta(days=3), T0, "web_form")]
    df = spark.createDataFrame(rows, URL_SUBMISSIONS)
    landing, table_path, ckpt = (str(tmp_path / n) for n in ("landing", "table", "ckpt"))
    _land(df.filter("submission_id <= 2"), landing + "/p0")

    def run():
        stream = jobs.read_submission_stream(spark, landing + "/*", max_files_per_trigger=1)
        jobs.start_distinct_urls(stream, table_path, ckpt, available_now=True).awaitTermination()

    run()
    _land(df.filter("submission_id > 2"), landing + "/p1")
    run()
    got = jobs.distinct_url_table(spark, table_path).read().collect()
    assert [(r.url, r.submissions, r.first_submitted_at) for r in got] == \
        [("https://a.example/x", 3, T0 - dt.timedelta(days=3))]


def test_streams_go_on_after_a_crash_before_the_commit(spark, tmp_path):
    rows = [(i, f"https://a.example/{i % 2}", T0, T0, "api") for i in range(4)]  # made-up submissions
    landing, table_path, answers = (str(tmp_path / n) for n in ("landing", "table", "answers"))
    _land(spark.createDataFrame(rows, URL_SUBMISSIONS), landing + "/p0")
    results = spark.createDataFrame([("https://a.example/0", "ok", True, "Positive")],
                                    "url string, status string, verdict boolean, sentiment string")

    def run(checkpoint):
        stream = jobs.read_submission_stream(spark, landing + "/*")
        jobs.start_distinct_urls(stream, table_path, f"{checkpoint}/urls", available_now=True).awaitTermination()
        jobs.start_analyze_submissions(stream, results, answers, f"{checkpoint}/answers",
                                       available_now=True).awaitTermination()
        table = jobs.distinct_url_table(spark, table_path)
        return (sorted((r.url, r.submissions) for r in table.read().collect()),
                sorted(r.submission_id for r in jobs.read_answers(spark, answers).collect()))

    want = ([("https://a.example/0", 2), ("https://a.example/1", 2)], [0, 1, 2, 3])
    assert run(str(tmp_path / "first")) == want
    # As after a crash between writing a batch and recording that it is done.
    shutil.copytree(tmp_path / "first", tmp_path / "crashed", ignore=shutil.ignore_patterns("commits"))
    assert run(str(tmp_path / "crashed")) == want
    # A new checkpoint starts over from batch 0 and still adds its rows to the answers.
    assert run(str(tmp_path / "new")) == (want[0], sorted(want[1] * 2))


def test_answer_submissions_marks_invalid_and_unknown(spark):
    subs = spark.createDataFrame([(1, "https://a.example/x"), (2, "mailto:x"), (3, "https://new.example/")],
                                 "submission_id long, url string")
    results = spark.createDataFrame([("https://a.example/x", "ok", True, "Positive")],
                                    "url string, status string, verdict boolean, sentiment string")
    got = {r.submission_id: (r.url, r.status, r.verdict, r.sentiment)
           for r in jobs.answer_submissions(subs, results).collect()}
    assert got == {1: ("https://a.example/x", "ok", True, "Positive"), 2: (None, "invalid", None, None),
                   3: ("https://new.example/", "failed", None, None)}


def test_rescore_upsert_only_changes_what_changed(spark, fetch_df, tmp_path):
    from lurelens.operators import detector as D
    from lurelens.operators import split
    from lurelens.plans.detection import rescore_into, verdict_table
    # Made-up training texts for a tiny detector.
    rows = [(i, (f"hurry only {i} left" if i % 2 else f"plain cotton shirt {i}"), i % 2) for i in range(40)]
    train = split.hash_split(spark.createDataFrame(rows, "page_id long, text string, label_index int"))
    model = D.train_detector(train, num_trees=3).detector
    outputs = spark.createDataFrame([(4, "seqcls-2026.01", [0.1, 0.9], 5)],
                                    "fetch_id long, model_version string, logits array<float>, input_tokens int")
    table = verdict_table(spark, str(tmp_path / "verdicts"))
    first = fetch_df.filter("fetch_id <= 5")
    latest = fetchlog.latest_fetches(first, ("fetch_id", "fetched_at", "status_code", "body"))
    assert rescore_into(table, latest, model, outputs)
    assert not rescore_into(table, latest, model, outputs)
    assert len(list((tmp_path / "verdicts").glob("batch=*"))) == 1
    everything = fetchlog.latest_fetches(fetch_df, ("fetch_id", "fetched_at", "status_code", "body"))
    assert rescore_into(table, everything, model, outputs)
    got = {r.url: (r.fetch_id, r.status, r.sentiment) for r in table.read().collect()}
    assert got["https://b.example/y"] == (4, "ok", "Positive")
    assert got["https://c.example/z"] == (5, "failed", None)
    assert got["https://d.example/"] == (7, "failed", None)
