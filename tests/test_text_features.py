"""Text features: hand cases, the two lexicon presets, and property tests
against Python's own string methods."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lurelens.functions.lexicons import SCARCITY, SOCIAL_PROOF, SOCIAL_PROOF_EXTENDED, URGENCY, entries
from lurelens.functions.text import (caps_ratio, clean_text, keyword_hits, keyword_score,
                                     text_feature_columns, tokenize, word_count)

# text, urgency, scarcity, social proof, words, caps ratio (4 places), tokens
HAND_CASES = [
    ("Hurry! Only 2 left, limited stock", 2, 4, 0, 6, 0.0606, ["hurry", "only", "2", "left", "limited", "stock"]),
    ("Plain cotton shirt", 0, 0, 0, 3, 0.0556, ["plain", "cotton", "shirt"]),
    ("I know nothing", 1, 0, 0, 3, 0.0714, ["i", "know", "nothing"]),
    ("commonly operating breakfast", 1, 1, 1, 3, 0.0, ["commonly", "operating", "breakfast"]),
    ("TRENDING", 1, 0, 2, 1, 1.0, ["trending"]),
    ("now now now", 1, 0, 0, 3, 0.0, ["now", "now", "now"]),
    ("Now or never", 2, 0, 0, 3, 0.0833, ["now", "or", "never"]),
    ("last chance", 1, 1, 0, 2, 0.0, ["last", "chance"]),
    ("best-seller", 0, 0, 0, 1, 0.0, ["best", "seller"]),
    ("fake reviews", 0, 0, 1, 2, 0.0, ["fake", "reviews"]),
    ("Café ÉTÉ", 0, 0, 0, 2, 0.5, ["caf", "t"]),
    ("don't pay $9.99", 0, 0, 0, 3, 0.0, ["don", "t", "pay", "9", "99"]),
    ("a b", 0, 0, 0, 2, 0.0, ["a", "b"]),
    ("!!!", 0, 0, 0, 1, 0.0, []),
    ("   ", 0, 0, 0, 0, 0.0, []),
    ("", 0, 0, 0, 0, 0.0, []),
    (None, 0, 0, 0, 0, 0.0, []),
]


@pytest.fixture(scope="module")
def featurized(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(HAND_CASES)], "i int, text string")
    rows = df.withColumns(text_feature_columns("text")).collect()
    return {r.i: r for r in rows}


@pytest.mark.parametrize("i", range(len(HAND_CASES)))
def test_hand_cases(featurized, i):
    text, urgency, scarcity, social, words, caps, tokens = HAND_CASES[i]
    row = featurized[i]
    assert (row.urgency_score, row.scarcity_score, row.social_proof_score) == (urgency, scarcity, social)
    assert row.text_length == words
    assert round(row.caps_ratio, 4) == caps
    assert row.words_array == tokens
    assert row.text_cleaned == (None if text is None else text.lower().translate(
        {ord(c): " " for c in text.lower() if not (c.isascii() and (c.isalnum() or c in " \t\n\x0b\f\r"))}))


def test_extended_lexicon_adds_fake(spark):
    df = spark.createDataFrame([("fake reviews",)], "text string")
    row = df.withColumns(text_feature_columns("text", "extended")).first()
    assert row.social_proof_score == 2
    assert len(SOCIAL_PROOF_EXTENDED) == 14 and SOCIAL_PROOF_EXTENDED[-1] == "fake"


def test_lexicon_sizes_and_repeats():
    assert (len(URGENCY), len(SCARCITY), len(SOCIAL_PROOF)) == (16, 14, 13)
    assert SOCIAL_PROOF.count("trending") == 2
    assert len(entries()) == 43


def test_keyword_hits_match_scores(spark):
    df = spark.createDataFrame([("TRENDING now or never, only few left",)], "text string")
    row = df.select(keyword_hits("text", SOCIAL_PROOF).alias("s"), keyword_hits("text", URGENCY).alias("u"),
                    keyword_score("text", URGENCY).alias("n")).first()
    assert row.s == ["trending", "trending"]
    assert row.u == ["now", "ending", "now or never"]
    assert row.n == len(row.u)


def test_no_python_in_feature_plan(spark):
    df = spark.createDataFrame([("x",)], "text string").withColumns(text_feature_columns("text"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def _python_features(text):
    t = text or ""
    low = t.lower()
    cleaned = "".join(c if (c.isascii() and (c.isalnum() or c in " \t\n\x0b\f\r")) else " " for c in low)
    return (
        sum(1 for w in URGENCY if w in low),
        len(t.split()),
        sum(1 for c in t if c.isupper()) / max(len(t), 1),
        cleaned.split(),
        None if text is None else cleaned,
    )


ALPHABET = st.sampled_from(list("abcXYZ019 \t\n!-'$.,") + [" ", " ", "É", "é", "ß", "Σ", "　",
                                                           "now", "LIMITED", "flash", "Ⅻ", "😀", "​"])


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(ALPHABET, max_size=12).map("".join), min_size=1, max_size=8))
def test_features_match_python_string_methods(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    rows = df.select("i", keyword_score("text", URGENCY).alias("u"), word_count("text").alias("w"),
                     caps_ratio("text").alias("c"), tokenize("text").alias("tok"),
                     clean_text("text").alias("clean")).collect()
    for r in rows:
        u, w, c, tok, clean = _python_features(texts[r.i])
        assert (r.u, r.w, r.tok, r.clean) == (u, w, tok, clean), texts[r.i]
        assert r.c == pytest.approx(c, rel=1e-6, abs=1e-7)


def test_null_text_behaves_like_empty_except_cleaning(spark):
    df = spark.createDataFrame([(None,)], "text string")
    row = df.withColumns(text_feature_columns("text")).first()
    assert row.text_cleaned is None and row.words_array == [] and row.caps_ratio == 0.0


def test_word_separators_are_exactly_python_white_space(spark):
    candidates = [chr(c) for c in range(0x3100) if chr(c).isspace()] + ["​", "᠎", "­", "x", "﻿"]
    df = spark.createDataFrame([(i, "a" + c + "b") for i, c in enumerate(candidates)], "i int, text string")
    got = {r.i: r.n for r in df.select("i", word_count("text").alias("n")).collect()}
    for i, c in enumerate(candidates):
        assert got[i] == (2 if c.isspace() else 1), hex(ord(c))


def test_every_lexicon_entry_counts(spark):
    # Made-up texts: each lexicon entry once, in changing case, inside other words.
    from lurelens.functions.lexicons import lexicon
    lex = lexicon("extended")
    items = sorted({t for terms in lex.values() for t in terms})
    texts = [f"xx{t.upper() if i % 2 else t.title()}yy and more" for i, t in enumerate(items)]
    texts.append(" ".join(items))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    rows = df.select("i", *[keyword_score("text", lex[c]).alias(c) for c in lex]).collect()
    for r in rows:
        low = texts[r.i].lower()
        for c in lex:
            assert r[c] == sum(1 for t in lex[c] if t in low), (texts[r.i], c)


def test_special_case_mappings_match_python(spark):
    # Kelvin sign, dotted capital I, capital sharp s, final sigma, title case,
    # a roman numeral and a ligature.
    cases = ["K", "İstanbul", "ẞ", "ΟΔΟΣ ΟΔΟΣ", "ǅ", "Ⅻ", "ﬃ", "Σ"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    for r in df.select("t", clean_text("t").alias("c"), caps_ratio("t").alias("r"),
                       tokenize("t").alias("w")).collect():
        _, _, ratio, tokens, cleaned = _python_features(r.t)
        assert (r.c, r.w) == (cleaned, tokens), r.t
        assert r.r == pytest.approx(ratio, rel=1e-6)
