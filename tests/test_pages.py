"""HTML extraction, charset detection and the fetch-log jobs."""

import html as htmllib
import os
import re

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import data_root
from lurelens.functions import html as H
from lurelens.functions.pages import _per_page, decoded_page, page_text
from lurelens.operators import fetchlog
from lurelens.plans import pages

HTML_CASES = [
    ("<title>Sale</title><p>Only <b>2</b> left</p>", "Sale Only 2 left"),
    ("<script>var t='</p>';</script><style>p{}</style><!-- hurry --><p>Hi</p>", "Hi"),
    ("<p>Hur<b>ry</b></p>", "Hur ry"),
    ("<p>best\n  seller</p>", "best\n  seller"),
    ("<p>A &amp;amp; B&nbsp;</p>", "A &amp; B"),
    ("<a title='a>b'>x</a>", "x"),
    ("<p style='display:none'>hurry</p>", "hurry"),
    ("<p> </p>", ""),
    ("<!DOCTYPE html><TEMPLATE><p>t</p></TEMPLATE><SCRIPT>x</SCRIPT>ok", "ok"),
    ("<title>Tom &amp</title>", "Tom &"),
    ("<p>&#72;&#x69; &copy; &middot;</p>", "Hi © ·"),
]


@pytest.mark.parametrize("html,text", HTML_CASES)
def test_visible_text_cases(html, text):
    assert H.visible_text(html) == text


def test_charset_rules():
    bom = b"\xef\xbb\xbf<p>caf\xc3\xa9</p>"
    assert H.decode_body(bom) == ("utf-8", "<p>café</p>")
    latin_meta = b'<meta charset="ISO-8859-1"><p>caf\xe9</p>'
    assert H.decode_body(latin_meta) == ("windows-1252", '<meta charset="ISO-8859-1"><p>café</p>')
    equiv = b'<meta http-equiv="Content-Type" content="text/html; charset=windows-1252"><p>\x93hi\x94</p>'
    assert H.decode_body(equiv)[0] == "windows-1252" and "“hi”" in H.decode_body(equiv)[1]
    assert H.decode_body(b"<p>caf\xc3\xa9</p>") == ("utf-8", "<p>café</p>")
    assert H.decode_body(b"<p>caf\xe9</p>") == ("windows-1252", "<p>café</p>")
    assert H.decode_body(b"<p>\x81</p>") == ("windows-1252", "<p>�</p>")
    assert H.decode_body(b"") == ("utf-8", "")


def test_udfs_on_spark(spark):
    bodies = [(1, b"<p>Only <b>2</b> left</p>"), (2, None), (3, b"\xef\xbb\xbf<p>x</p>")]
    df = spark.createDataFrame(bodies, "id int, body binary")
    rows = {r.id: r for r in df.select("id", page_text("body").alias("t"), decoded_page("body").alias("d")).collect()}
    assert rows[1].t == "Only 2 left" and rows[2].t is None and rows[3].t == "x"
    assert rows[3].d.charset == "utf-8" and rows[2].d.charset is None


def test_every_page_is_parsed_once(spark):
    fetches = spark.createDataFrame([(i, 200, f"<p>page {i}</p>".encode() if i % 7 else None) for i in range(450)],
                                    "fetch_id int, status_code int, body binary").coalesce(1)
    rows = fetchlog.ok_fetches(fetches)
    assert rows._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert {r.fetch_id: r.text for r in rows.collect()} == {i: f"page {i}" for i in range(450) if i % 7}


def test_few_pages_are_python_objects_at_a_time(spark):
    class Parsed(str):
        alive = most = 0

        def __init__(self, _):
            Parsed.alive += 1
            Parsed.most = max(Parsed.most, Parsed.alive)

        def __del__(self):
            Parsed.alive -= 1

    udf = _per_page(lambda page: [Parsed(page.decode())], T.ArrayType(T.StringType()), pages_at_once=20)
    found = udf.func(pa.array([b"%d" % i for i in range(105)]))
    assert found.to_pylist() == [[str(i)] for i in range(105)] and Parsed.most <= 20


# A regular-expression extractor used as an independent check on the test
# pages (not a general HTML parser): markup runs split the text, entities are
# decoded per piece, and pieces are stripped and joined with one space.
_MARKUP = re.compile(r"""(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>"""
                     r"""|<template\b.*?</template\s*>|<![^>]*>|</?[a-z][^\s/>]*(?:[^>"']|"[^"]*"|'[^']*')*>""")


def _oracle(html_doc: str) -> str:
    pieces = (htmllib.unescape(p).strip() for p in _MARKUP.split(html_doc))
    return " ".join(p for p in pieces if p)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_html_to_text_matches_regex_oracle(spark, scale):
    tables_dir = os.path.join(data_root(), scale)
    got = {r.fetch_id: r.text for r in pages.html_to_text(spark, tables_dir).collect()}
    con = duckdb.connect()
    rows = con.execute(f"SELECT DISTINCT fetch_id, body FROM read_parquet('{tables_dir}/page_fetches.parquet') "
                       f"WHERE body IS NOT NULL").fetchall()
    assert len(got) == len({r[0] for r in rows})
    mismatched = [fid for fid, body in rows if got[fid] != _oracle(H.decode_body(bytes(body))[1])]
    assert not mismatched, mismatched[:5]


@pytest.fixture(scope="module")
def fetch_frame(spark):
    return os.path.join(data_root(), "odd")


def _py_fetches(tables_dir):
    con = duckdb.connect()
    cols = "fetch_id, url, fetched_at, status_code, body, error, elapsed_ms"
    rows = con.execute(f"SELECT DISTINCT ON (fetch_id) {cols} FROM read_parquet('{tables_dir}/page_fetches.parquet') "
                       f"ORDER BY fetch_id").fetchall()
    out = []
    for fid, url, at, code, body, err, ms in rows:
        text = H.body_text(bytes(body)) if code == 200 and body is not None else None
        out.append(dict(fetch_id=fid, url=url, fetched_at=at, status_code=code, text=text,
                        status="ok" if text else "failed", elapsed_ms=ms))
    return out


def _host(url):
    m = re.search(r"://([^/?#:]*)", url)
    return (m.group(1) if m else "").lower()


def test_fetch_health_by_host_brute_force(spark, fetch_frame):
    expected = {}
    for f in _py_fetches(fetch_frame):
        h = expected.setdefault(_host(f["url"]), [0, 0, 0, 0, 0, []])
        h[0] += 1
        code = f["status_code"]
        if f["status"] == "ok":
            h[1] += 1
        elif code is None:
            h[3] += 1
        elif code != 200:
            h[2] += 1
        else:
            h[4] += 1
        if f["elapsed_ms"] is not None:
            h[5].append(f["elapsed_ms"])
    got = {r.host: r for r in pages.fetch_health_by_host(spark, fetch_frame).collect()}
    assert set(got) == set(expected)
    for host, (att, ok, http, transport, empty, ms) in expected.items():
        r = got[host]
        assert (r.attempts, r.ok, r.http_errors, r.transport_errors, r.empty_pages) == (att, ok, http, transport, empty)
        assert r.ok + r.http_errors + r.transport_errors + r.empty_pages == r.attempts
        if ms:
            assert r.avg_elapsed_ms == pytest.approx(sum(ms) / len(ms))
        else:
            assert r.avg_elapsed_ms is None


def _latest_ok_pages(tables_dir):
    latest = {}
    for f in _py_fetches(tables_dir):
        cur = latest.get(f["url"])
        if cur is None or (f["fetched_at"], f["fetch_id"]) > (cur["fetched_at"], cur["fetch_id"]):
            latest[f["url"]] = f
    return {u: f for u, f in latest.items() if f["status"] == "ok"}


def test_keyword_matches_and_scores_by_host(spark, fetch_frame):
    from lurelens.functions.lexicons import lexicon
    ok = _latest_ok_pages(fetch_frame)
    lex = lexicon()
    got = {r.url: r for r in pages.keyword_matches(spark, fetch_frame).collect()}
    assert set(got) == set(ok)
    for url, f in ok.items():
        low = f["text"].lower()
        for cat, col in (("urgency", "urgency_terms"), ("scarcity", "scarcity_terms"),
                         ("social_proof", "social_proof_terms")):
            assert got[url][col] == [t for t in lex[cat] if t in low]
    by_host = {r.host: r for r in pages.keyword_scores_by_host(spark, fetch_frame).collect()}
    hosts = {}
    for url, f in ok.items():
        low = f["text"].lower()
        hosts.setdefault(_host(url), []).append(sum(1 for t in lex["urgency"] if t in low))
    assert set(by_host) == set(hosts)
    for host, scores in hosts.items():
        assert by_host[host].pages == len(scores)
        assert by_host[host].urgency_pages == sum(1 for s in scores if s > 0)
        assert by_host[host].avg_urgency == pytest.approx(sum(scores) / len(scores))


def test_text_gate_and_page_scores(spark, fetch_frame):
    expected = {f["fetch_id"]: f for f in _py_fetches(fetch_frame)}
    gate = {r.fetch_id: r.status for r in pages.text_gate(spark, fetch_frame).collect()}
    assert gate == {k: v["status"] for k, v in expected.items()}
    scores = pages.page_keyword_scores(spark, fetch_frame).collect()
    accepted = {k for k, v in expected.items() if v["status_code"] == 200 and v["text"] is not None}
    assert {r.fetch_id for r in scores} == accepted
    for r in scores:
        text = expected[r.fetch_id]["text"]
        assert r.text_length == len(text.split())


def test_extract_pages_every_url_once(spark, fetch_frame):
    out = pages.extract_pages(spark, fetch_frame)
    rows = out.collect()
    assert len(rows) == len({r.url for r in rows})
    assert all((r.status == "ok") == bool(r.text) for r in rows)
    assert all(r.text is None for r in rows if r.status_code != 200)
    fetched = pages.fetch_pages(spark, fetch_frame).filter(F.col("fetch_id").isNull()).collect()
    assert all(r.error == "not_fetched" for r in fetched)
