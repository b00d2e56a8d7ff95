"""Claims on pages over time and across shops, compared with plain Python over the same
rows, and judging labelled pages as they stood."""

import datetime as dt
import re
from collections import defaultdict

import pytest

from lurelens.functions.html import body_nodes, body_text
from lurelens.functions.lexicons import entries
from lurelens.functions.text import WHITE_SPACE_CHARS
from lurelens.operators import claims, history
from lurelens.plans import detection, pages
from lurelens.sources import tables

FETCHES = "fetch_id long, url string, fetched_at timestamp, status_code int, body binary"
TERMS = {term.lower() for *_, term in entries()}


def fetched(spark, tables_dir):
    """Distinct status-200 fetches with a body."""
    rows = tables.page_fetches(spark, tables_dir).select("fetch_id", "url", "fetched_at", "status_code", "body").collect()
    return list({r.fetch_id: r for r in rows}.values())


def nodes(row):
    return body_nodes(bytes(row.body)) if row.status_code == 200 and row.body is not None else []


def worded(node):
    return re.sub(f"[{re.escape(WHITE_SPACE_CHARS)}]+", " ", re.sub("[0-9]+", "#", node.lower()))


def is_claim(node):
    return any(term in node.lower() for term in TERMS)


def latest(rows):
    best = {}
    for r in rows:
        best[r.url] = max(best.get(r.url, r), r, key=lambda x: (x.fetched_at, x.fetch_id))
    return best


@pytest.mark.parametrize("scale", ["sf0001", "sf001"])
def test_counters_equal_plain_python(spark, scale, request):
    tables_dir = request.getfixturevalue(scale)
    seen = defaultdict(list)
    for r in sorted(fetched(spark, tables_dir), key=lambda x: (x.fetched_at, x.fetch_id)):
        values = defaultdict(set)
        for node in filter(is_claim, nodes(r)):
            if re.search("[0-9]", node):
                values[worded(node)].add(tuple(map(int, re.findall("[0-9]+", node))))
        for wording, found in values.items():
            if len(found) == 1:
                seen[r.url, wording] += found
    want = {k: (len(v), len(set(v)), sum(a < b for a, b in zip(v, v[1:])), sum(a > b for a, b in zip(v, v[1:])))
            for k, v in seen.items() if len(v) > 1}
    got = {(r.url, r.wording): tuple(r)[2:] for r in pages.track_counter_claims(spark, tables_dir).collect()}
    assert want and got == want


def test_shared_wordings_equal_plain_python(spark, sf001):
    found = defaultdict(set)
    for url, r in latest(fetched(spark, sf001)).items():
        for node in filter(is_claim, nodes(r)):
            found[worded(node)].add(url)
    hosts = {w: {re.split("[/?#:]", u.partition("://")[2])[0].lower() for u in urls} for w, urls in found.items()}
    want = {w: (len(hosts[w]), len(urls)) for w, urls in found.items() if len(hosts[w]) > 1}
    got = {r.wording: (r.hosts, r.pages) for r in pages.shared_claim_wordings(spark, sf001).collect()}
    assert want and got == want


def test_counter_values_are_whole_numbers_of_any_length(spark):
    def fetch(fid, minute, body):
        return fid, "u", dt.datetime(2026, 2, 2, 10 + minute // 60, minute % 60), 200, body
    rows = [fetch(1, 0, b"<p>Only 9 left</p>"), fetch(2, 1, b"<p>ONLY  10 left</p>"), fetch(2, 1, b"<p>ONLY  10 left</p>"),
            fetch(3, 2, b"<p>only 010 left</p>"), fetch(4, 90, b"<p>only 9 left</p><p>only 8 left</p>"),
            fetch(5, 200, b"<p>only 123456789012345678901234567890 left</p>"), fetch(6, 260, b"<p>only 7 left</p>"),
            fetch(7, 0, b"<p>only 7 days</p>")]
    got = claims.counter_changes(claims.counter_readings(spark.createDataFrame(rows, FETCHES))).collect()
    assert [tuple(r) for r in got] == [("u", "only # left", 5, 4, 2, 1)]


def test_passages_make_up_the_page(spark, sf0001):
    want = {url: body_text(bytes(r.body)) for url, r in latest(fetched(spark, sf0001)).items() if nodes(r)}
    rows = detection.score_passages(spark, sf0001).collect()
    found, judged = defaultdict(dict), defaultdict(set)
    for r in rows:
        found[r.url][r.position] = r.passage
        judged[r.passage].add((r.probability, r.verdict))
    assert {u: " ".join(p[i + 1] for i in range(len(p))) for u, p in found.items()} == want
    assert all(len(values) == 1 for values in judged.values())


def test_last_fetch_before_an_event(spark):
    day = dt.datetime(2026, 2, 2)

    def at(minutes):
        return day + dt.timedelta(minutes=minutes)
    fetches = [("u", at(5), 1, "a"), ("u", at(5), 2, "b"), ("u", at(5), 2, "b"), ("u", at(400), 3, "c"), ("v", at(9), 4, "d")]
    events = [(1, "u", at(4)), (2, "u", at(5)), (3, "u", at(399)), (4, "u", at(400)), (5, "u", at(5000)), (6, "v", at(8)), (7, "w", at(9))]
    got = history.last_fetch_before(
        spark.createDataFrame(events, "page_id long, url string, labeled_at timestamp"),
        spark.createDataFrame(fetches, "url string, fetched_at timestamp, fetch_id long, said string"), "labeled_at").collect()
    assert {r.page_id: (r.fetch.fetch_id, r.fetch.said) for r in got} == {2: (2, "b"), 3: (2, "b"), 4: (3, "c"), 5: (3, "c")}


def test_live_audit_judges_the_page_a_person_saw(spark, sf001):
    classes, train = defaultdict(set), set()
    for r in detection.split.hash_split(detection.training_rows(spark, sf001)).collect():
        classes[r.page_id].add(r.label_index)
        if r.split == "train":
            train.add(r.page_id)
    by_url = defaultdict(list)
    for r in fetched(spark, sf001):
        if nodes(r):
            by_url[r.url].append((r.fetched_at, r.fetch_id))
    scores = {r.fetch_id: (r.probability, r.verdict) for r in detection.score_texts(spark, sf001).collect()}
    want = {}
    for r in tables.labeled_pages(spark, sf001).collect():
        before = [f for f in by_url[r.url] if f[0] <= r.labeled_at]
        if before and len(classes[r.page_id]) == 1:
            fetch = max(before)[1]
            want[r.page_id] = (r.url, fetch, *classes[r.page_id], r.page_id in train, *scores[fetch])
    rows = detection.audit_live_verdicts(spark, sf001).collect()
    assert want and len(rows) == len(want) and {r.page_id: tuple(r)[1:] for r in rows} == want
