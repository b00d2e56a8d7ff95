"""Which hosts may be asked.  No request is made: names resolve by a table."""

import pytest

from lurelens.functions.http import FetchError, Response, fetch_public, public_address
from lurelens.sources.fetch import fetch_with

# Made-up names and addresses.
ADDRESSES = {"shop.example": ["93.184.216.34"], "shop.example.": ["93.184.216.34"], "inside.example": ["10.0.0.8"],
             "mixed.example": ["93.184.216.34", "192.168.1.1"], "six.example": ["fd00::1"],
             "mapped.example": ["::ffff:127.0.0.1"], "nat.example": ["64:ff9b::a00:1"]}


def resolve(host):
    if host not in ADDRESSES:
        raise OSError("unknown host")
    return ADDRESSES[host]


@pytest.mark.parametrize("host", [
    "inside.example", "mixed.example", "six.example", "mapped.example", "nat.example", "127.1", "2130706433", "0x7f.1",
    "0177.0.0.1", "127.0.0.1.", "\uff11\uff12\uff17.1", "0.0.0.0", "[::1]", "[::ffff:10.0.0.1]", "[::10.0.0.1]", "[fe80::1%25eth0]",
    "[2002:a00:1::]", "169.254.169.254", "localhost", "localhost.", "a.localhost", "user:pass@10.0.0.1:80",
    "shop.example@inside.example"])
def test_private_hosts_are_refused(host):
    with pytest.raises(FetchError, match="private_host"):
        public_address(f"http://{host}/", resolve)


def test_public_hosts_give_the_address_to_connect_to():
    assert public_address("https://SHOP.example:8443/x@y", resolve) == "93.184.216.34"
    assert public_address("https://shop.example./x", resolve) == "93.184.216.34"
    assert public_address("http://8.8.2056/", resolve) == "8.8.8.8"
    with pytest.raises(FetchError, match="dns"):
        public_address("http://unknown.example/", resolve)
    with pytest.raises(FetchError, match="bad_url"):
        public_address("ftp://shop.example/", resolve)


def test_every_redirect_is_checked_before_it_is_followed():
    moves = {"http://shop.example/a": "/b", "http://shop.example/b": "//2130706433/admin", "http://shop.example/c": "c"}
    asked = []

    def send(url, address):
        asked.append((url, address))
        return Response(302 if url in moves else 200, b"x", location=moves.get(url))
    with pytest.raises(FetchError, match="private_host"):
        fetch_public("http://shop.example/a", send, resolve)
    assert asked == [("http://shop.example/a", "93.184.216.34"), ("http://shop.example/b", "93.184.216.34")]
    with pytest.raises(FetchError, match="too_many_redirects"):
        fetch_public("http://shop.example/c", send, resolve)
    assert fetch_public("http://shop.example/d", send, resolve).final_url == "http://shop.example/d"


def test_one_failing_url_is_one_row(spark):
    known = dict(ADDRESSES)

    def find(host):
        return known[host]

    def send(url, address, row):
        if row["note"] == "boom":
            raise ValueError("no")
        return Response(row["code"], bytes(10) * 3000 if row["code"] else None)
    rows = [("http://shop.example/1", 200, ""), ("http://shop.example/2", 404, "boom"), ("http://inside.example/", 200, ""),
            ("http://shop.example/3", 503, ""), ("http://other.example/", 200, "")]
    got = {r.url: (r.status_code, len(r.body or b""), r.error) for r in
           fetch_with(spark.createDataFrame(rows, "url string, code int, note string"), send, find).collect()}
    assert got == {
        "http://shop.example/1": (200, 30000, None), "http://shop.example/2": (None, 0, "ValueError: no"),
        "http://inside.example/": (None, 0, "private_host"), "http://shop.example/3": (503, 30000, None),
        "http://other.example/": (None, 0, "KeyError: 'other.example'")}
