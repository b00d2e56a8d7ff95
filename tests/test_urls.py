"""URL validation: hand cases, and the one-pattern predicate against the
staged rule set."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from lurelens.functions.urls import check_urls, fetchable_url, normalize_url, url_host

CASES = [
    (None, None, "missing"),
    ("", None, "missing"),
    ("  \t\n", None, "missing"),
    ("www.shop.example/x", None, "bad_scheme"),
    ("ftp://shop.example/x", None, "bad_scheme"),
    ("javascript:alert(1)", None, "bad_scheme"),
    ("https://", None, "bad_host"),
    ("http://:80/x", None, "bad_host"),
    ("http://localhost:8080/admin", None, "private_host"),
    ("http://LOCALHOST/", None, "private_host"),
    ("https://[::1]/deals", None, "private_host"),
    ("http://127.0.0.1/", None, "private_host"),
    ("http://10.1.2.3:99999/", None, "private_host"),
    ("http://172.16.0.1/", None, "private_host"),
    ("http://172.32.0.1/", "http://172.32.0.1/", None),
    ("http://192.168.1.1/", None, "private_host"),
    ("http://169.254.0.1/", None, "private_host"),
    ("http://127.0.0.300/", "http://127.0.0.300/", None),
    ("http://shop.example:0/", None, "bad_port"),
    ("http://shop.example:65536/", None, "bad_port"),
    ("http://shop.example:/", None, "bad_port"),
    ("http://shop.example:8a/", None, "bad_port"),
    ("http://shop.example:65535/x", "http://shop.example:65535/x", None),
    ("http://[2001:db8::1]:8080/x", "http://[2001:db8::1]:8080/x", None),
    ("http://[::1]x/", None, "bad_port"),
    (" HTTPS://WWW.Shop.EXAMPLE/Path?Q=1#frag \n", "https://www.shop.example/Path?Q=1", None),
    ("https://bücherstube.example/a", "https://bücherstube.example/a", None),
]


@pytest.fixture(scope="module")
def checked(spark):
    df = spark.createDataFrame([(i, raw) for i, (raw, _, _) in enumerate(CASES)], "i int, url string")
    out = check_urls(df.withColumn("raw", F.col("url")), "raw", "norm", "reason") \
        .withColumn("ok", fetchable_url("raw"))
    return {r.i: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_hand_cases(checked, i):
    raw, url, reason = CASES[i]
    row = checked[i]
    assert (row.norm, row.reason) == (url, reason), raw
    assert row.ok == (reason is None), raw


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_single_pattern_agrees_with_rule_set(spark, scale):
    subs = spark.read.parquet(os.path.join(data_root(), scale, "url_submissions.parquet"))
    raw = subs.select(F.col("url").alias("raw")).distinct()
    out = check_urls(raw, "raw", "norm", "reason").select(
        "raw", "norm", "reason", fetchable_url("raw").alias("ok"),
        F.when(fetchable_url("raw"), normalize_url("raw")).alias("fast_norm"))
    bad = out.filter((F.col("ok") != F.col("reason").isNull())
                     | ~F.col("norm").eqNullSafe(F.col("fast_norm"))).collect()
    assert not bad, bad[:5]


def test_host_of_normalised_url(spark):
    df = spark.createDataFrame([("https://www.shop.example:8080/x",), ("http://a.test?q=1",)], "url string")
    assert [r.h for r in df.select(url_host("url").alias("h")).collect()] == ["www.shop.example", "a.test"]
