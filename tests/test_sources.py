"""Tab-separated corpora, in-memory texts and result folders."""

import os

from pyspark.sql import types as T

from lurelens.operators import prepare
from lurelens.sources import results, tsv
from lurelens.sources.memory import texts_to_frame

# Made-up corpus rows with the quirks of a hand-edited export.
DIRTY = [
    (1, "Hurry now", "1"),
    (2, None, "1"),
    (3, "Plain shirt", None),
    (4, "Odd label", "abc"),
    (5, "   ", "0"),
    (6, "Decimal label", "1.0"),
    (7, "Hurry now", "1"),
    (8, 'He said "only 2 left"\nand\tleft', " 1"),
    (9, "Café ÉTÉ 😀 a b", "0"),
]


def test_tsv_round_trip_keeps_quirky_texts(spark, tmp_path):
    df = spark.createDataFrame(DIRTY, "page_id long, text string, label string")
    path = str(tmp_path / "corpus")
    tsv.write_labeled_tsv(df, path)
    back = {r.page_id: r for r in tsv.read_labeled_tsv(spark, path).collect()}
    assert len(back) == len(DIRTY)
    for pid, text, label in DIRTY:
        assert back[pid].text == text and back[pid].label == label


def test_dirty_labels_clean_under_ansi(spark):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    df = spark.createDataFrame(DIRTY, "page_id long, text string, label string")
    kept = {r.page_id: r.label_index for r in prepare.drop_bad_labels(df).collect()}
    assert kept == {1: 1, 5: 0, 6: 1, 7: 1, 8: 1, 9: 0}


def test_texts_to_frame_keeps_order_nulls_and_repeats(spark):
    rows = texts_to_frame(spark, ["a", None, "a"]).orderBy("id").collect()
    assert [(r.id, r.text) for r in rows] == [(0, "a"), (1, None), (2, "a")]


def test_result_folders_round_trip(spark, tmp_path):
    schema = T.StructType([T.StructField("url", T.StringType()), T.StructField("status", T.StringType()),
                           T.StructField("status_code", T.IntegerType()), T.StructField("text", T.StringType())])
    rows = [("https://a.example/", "ok", 200, 'Line one\nline "two"\ttab É'),
            ("https://b.example/", "failed", 404, None),
            ("https://c.example/", "ok", 200, "  padded  ")]
    df = spark.createDataFrame(rows, schema)
    for fmt in results.FORMATS:
        path = os.path.join(str(tmp_path), fmt)
        results.write_results(df, path, fmt)
        results.write_results(df, path, fmt, mode="overwrite")
        back = sorted(tuple(r) for r in results.read_results(spark, path, fmt, schema).collect())
        assert back == sorted(rows), fmt


def test_command_line_lists_and_runs(spark, tmp_path):
    from lurelens.__main__ import JOBS, main
    assert "analyze_pages" in JOBS and "page_keyword_scores" in JOBS
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = str(tmp_path / "scores")
    assert main(["page_keyword_scores", tables_dir, out, "--format", "csv"]) == 0
    assert spark.read.option("header", "true").csv(out).count() > 0
