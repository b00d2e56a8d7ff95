"""Report jobs checked against brute-force Python over the same tables."""

import math
import os
import re

import duckdb
import pytest

from conftest import data_root
from lurelens.functions import html as H
from lurelens.functions.lexicons import entries
from lurelens.plans import detection, pages
from lurelens.plans.corpus_sql import TRAINING_ROWS_SQL


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request):
    return os.path.join(data_root(), request.param)


def _latest_ok_pages(tables_dir):
    con = duckdb.connect()
    rows = con.execute(f"SELECT DISTINCT ON (fetch_id) fetch_id, url, fetched_at, status_code, body "
                       f"FROM read_parquet('{tables_dir}/page_fetches.parquet') ORDER BY fetch_id").fetchall()
    latest = {}
    for fid, url, at, code, body in rows:
        if url not in latest or (at, fid) > latest[url][:2]:
            latest[url] = (at, fid, code, body)
    out = {}
    for url, (_, fid, code, body) in latest.items():
        text = H.body_text(bytes(body)) if code == 200 and body is not None else None
        if text:
            out[url] = (fid, text)
    return out


def _training_texts(tables_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW labeled_texts AS SELECT * FROM read_parquet('{tables_dir}/labeled_texts.parquet')")
    return [r[1] for r in con.execute(TRAINING_ROWS_SQL).fetchall()]


def _tokens(text):
    return re.findall(r"[a-z0-9]+", (text or "").lower())


def _vocabulary(texts, size=1000):
    total, docs = {}, {}
    for t in texts:
        toks = _tokens(t)
        for w in toks:
            total[w] = total.get(w, 0) + 1
        for w in set(toks):
            docs[w] = docs.get(w, 0) + 1
    kept = sorted((w for w in total if docs[w] >= 2), key=lambda w: (-total[w], w))[:size]
    n = len(texts)
    return {w: math.log((n + 1) / (docs[w] + 1)) for w in kept}


def test_lexicon_entry_hits(spark, tables_dir):
    texts = [t.lower() for t in _training_texts(tables_dir)]
    ok = [text.lower() for _, text in _latest_ok_pages(tables_dir).values()]
    got = {(r.category, r.position): r for r in pages.lexicon_entry_hits(spark, tables_dir).collect()}
    assert len(got) == 43
    for cat, pos, term in entries():
        r = got[(cat, pos)]
        assert r.term == term
        assert r.documents == sum(1 for t in texts if term in t)
        assert r.pages == sum(1 for t in ok if term in t)


def test_page_top_terms_and_coverage(spark, tables_dir):
    idf = _vocabulary(_training_texts(tables_dir))
    ok = _latest_ok_pages(tables_dir)
    top = {}
    for r in detection.page_top_terms(spark, tables_dir).collect():
        top.setdefault(r.url, []).append((r.rank, r.term, r.tfidf))
    coverage = {r.url: r for r in detection.vocabulary_coverage(spark, tables_dir).collect()}
    assert set(coverage) == set(ok)
    for url, (_, text) in ok.items():
        toks = _tokens(text)
        counts = {}
        for w in toks:
            if w in idf:
                counts[w] = counts.get(w, 0) + 1
        weights = sorted(((-c * idf[w], w) for w, c in counts.items() if c * idf[w] > 0))[:5]
        expected = [(i + 1, w, -neg) for i, (neg, w) in enumerate(weights)]
        got = sorted(top.get(url, []))
        assert [(k, w) for k, w, _ in got] == [(k, w) for k, w, _ in expected], url
        assert [v for *_, v in got] == pytest.approx([v for *_, v in expected])
        c = coverage[url]
        assert c.tokens == len(toks) and c.in_vocab == sum(counts.values())
        assert c.coverage == (pytest.approx(c.in_vocab / c.tokens) if toks else None)


def test_submissions_with_results_and_analysis(spark, tables_dir):
    swr = pages.submissions_with_results(spark, tables_dir).collect()
    assert len(swr) == len({r.submission_id for r in swr})
    extracted = {r.url: r for r in pages.extract_pages(spark, tables_dir).collect()}
    for r in swr:
        if r.url is None:
            assert r.status == "invalid" and r.fetch_id is None
        else:
            assert (r.status, r.fetch_id) == (extracted[r.url].status, extracted[r.url].fetch_id)
    analysed = {r.url: r for r in detection.analyze_pages(spark, tables_dir).collect()}
    assert set(analysed) == set(extracted)
    con = duckdb.connect()
    logits = dict(con.execute(f"SELECT fetch_id, logits FROM read_parquet('{tables_dir}/sentiment_outputs.parquet') "
                              f"WHERE model_version = 'seqcls-2026.01'").fetchall())
    for url, row in analysed.items():
        assert row.status == extracted[url].status
        if row.status != "ok":
            assert row.verdict is None and row.sentiment is None
        else:
            assert row.verdict is not None
            lg = logits.get(extracted[url].fetch_id)
            expected = None if lg is None else ("Positive" if lg[1] > lg[0] else "Negative")
            assert row.sentiment == expected


def test_binned_auroc_close_to_exact_on_recorded_scores(spark, tables_dir):
    from lurelens.plans import evaluation
    exact = {(r.run_id, r.model): r.auroc for r in evaluation.auroc(spark, tables_dir).collect()}
    binned = {(r.run_id, r.model): r.auroc for r in evaluation.auroc_binned(spark, tables_dir).collect()}
    assert set(exact) == set(binned)
    for key, value in exact.items():
        if value is None:
            assert binned[key] is None
        else:
            assert binned[key] == pytest.approx(value, rel=0.02)


def test_materialize_spreads_and_keeps(spark, tables_dir):
    from lurelens.plans import corpus
    df = corpus.materialize(spark, tables_dir)
    try:
        assert df.rdd.getNumPartitions() == 10 and df.is_cached
        assert df.count() == corpus.drop_bad_labels(spark, tables_dir).count()
    finally:
        df.unpersist()


def test_a_kept_table_is_released_with_its_last_use(spark):
    from lurelens.operators.prepare import kept_while_used

    def is_kept():
        same = spark.range(10).withColumnRenamed("id", "kept_row")
        return "InMemoryTableScan" in same._jdf.queryExecution().executedPlan().toString()

    table = kept_while_used(spark.range(10).withColumnRenamed("id", "kept_row"))
    assert table.count() == 10 and is_kept()
    del table
    assert not is_kept()


def test_verdicts_by_host_agree_with_page_scores(spark, tables_dir):
    from lurelens.operators import detector as D, fetchlog
    from lurelens.functions.urls import url_host
    from lurelens.sources import tables
    model, _ = detection.saved_detector(spark, tables_dir)
    scored = D.score_texts(model, fetchlog.ok_pages(tables.page_fetches(spark, tables_dir))) \
        .withColumn("host", url_host("url")).collect()
    expected = {}
    for r in scored:
        n, flagged = expected.get(r.host, (0, 0))
        expected[r.host] = (n + 1, flagged + int(r.verdict))
    got = {r.host: (r.pages, r.flagged_pages) for r in detection.verdicts_by_host(spark, tables_dir).collect()}
    assert got == expected
    drift = detection.detector_drift(spark, tables_dir).collect()
    ok_fetches = pages.text_gate(spark, tables_dir).filter("status = 'ok'").count()
    assert sum(r.pages for r in drift) == ok_fetches
