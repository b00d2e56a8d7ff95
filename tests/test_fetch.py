"""Fetching through an injected transport (no network is used)."""

from lurelens.operators import fetchlog
from lurelens.sources.fetch import FetchError, Response, fetch_urls

# Made-up responses keyed by URL, standing in for remote shops.
PAGES = {
    "https://ok.example/": (200, b"<p>Hurry, only 2 left</p>"),
    "https://empty.example/": (200, b"<script>x</script>"),
    "https://gone.example/": (404, b"<p>Not found</p>"),
    "https://nothing.example/": (204, b""),
    "https://broken.example/": (500, b"<p>error</p>"),
}


def test_every_url_gets_one_row(spark):
    def transport(url, timeout, max_bytes):
        if url == "https://down.example/":
            raise FetchError("timeout")
        code, body = PAGES[url]
        return Response(code, body, "text/html")

    urls = list(PAGES) + ["https://down.example/", " HTTPS://OK.example/#x", "http://localhost/", "ftp://x/"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    fetched = fetch_urls(df, transport=transport, partitions=3)
    rows = {r.url: r for r in fetched.collect()}
    assert set(rows) == set(PAGES) | {"https://down.example/"}
    assert rows["https://down.example/"].error == "timeout" and rows["https://down.example/"].status_code is None
    assert rows["https://gone.example/"].status_code == 404
    gated = {r.url: r.status for r in fetchlog.with_page_text(fetched).collect()}
    assert gated == {"https://ok.example/": "ok", "https://empty.example/": "failed",
                     "https://gone.example/": "failed", "https://nothing.example/": "failed",
                     "https://broken.example/": "failed", "https://down.example/": "failed"}
