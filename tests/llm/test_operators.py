"""The operators on small made-up rows, against brute force and by hand."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lurelens.llm import (chat, components, crf, decontaminate, jaccard, license_texts, licenses, maintext, mixing,
                          repeats, rules, tokens)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n long"  # one column more, named like a count


def documents(spark, texts):
    return spark.createDataFrame(
        [(i, t, None, None if i % 5 == 4 else f"s{i % 5}", len(t or ""), 1) for i, t in enumerate(texts)], DOCS)


def made_up_texts(n=60, seed=3):
    """Random words, copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=40))
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 150))) for _ in range(n)]
    for i in range(0, n, 6):
        texts[i + 1] = texts[i]
        near = texts[i].split(" ")
        near[rng.randrange(len(near))] = "Changed"
        texts[i + 2] = " ".join(near)
        texts[i + 3] += f"\n{passage} {passage}"
    return [*texts, None, "", "  \n ", "one", "ONE", "ab" * 400, "\x00" * 250]


def test_jaccard_components_equal_brute_force(spark):
    texts = made_up_texts()
    for size, percent, blocks in ((4, 85, 2000), (2, 80, 3)):
        sets = []
        for text in texts:
            w = (text or "").lower().encode().split()
            sets.append({tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
        root = list(range(len(sets)))
        for a in range(len(sets)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    x, y = sorted((root[a], root[b]))
                    root = [x if r == y else r for r in root]
        got = jaccard.similar_groups(documents(spark, texts), size, percent, blocks).orderBy("doc_id").collect()
        assert [(r.n_shingles, r.component_id) for r in got] == [(len(s), r) for s, r in zip(sets, root)]
    assert jaccard.similar_groups(documents(spark, texts).limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(30, 31), (31, 30), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(21), 0), 30: 30, 31: 30}


def test_repeated_bytes_equal_brute_force(spark):
    texts = made_up_texts()
    seen, want = set(), []
    for text in texts:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for s in range(len(raw) - 99):
            if raw[s:s + 100] in seen:
                gone[s:s + 100] = b"\1" * 100
            seen.add(raw[s:s + 100])
        want.append((len(raw), sum(gone), hashlib.sha256(bytes(c for c, g in zip(raw, gone) if not g)).hexdigest()))
    got = repeats.remove_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.kept_sha256) for r in got] == want
    assert repeats.remove_repeats(documents(spark, texts).limit(0)).count() == 0


def test_stretches_of_one_anchor_in_several_batches(spark):
    import pyarrow as pa
    raw = bytes(random.Random(1).choices(range(256), k=120))
    rows = [(5, i, 0, 20, raw if i % 2 else raw[:-1] + b"x") for i in range(9)]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                       names=["anchor", "doc_id", "start", "lead", "part"])
    found = [r for b in repeats._removed_ranges(100, together=2)(iter([batch])) for r in b.to_pylist()]
    assert [(r["doc_id"], r["from"], r["to"]) for r in found] == [(1, 0, 119)] + [(i, 0, 120) for i in range(2, 9)]


def test_token_ids_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer
    texts = made_up_texts() + ["a  b \n c ", "<|endoftext|> it's 12,5 € \n\nx", " lead", "tail "]
    path = str(tmp_path / "ids")
    tokens.write_token_ids(documents(spark, texts), path)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE))
    start = 0
    for row, text in zip(tokens.token_spans(spark, path).orderBy("doc_id").collect(), texts, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert [r.doc_id for r in tokens.read_token_ids(spark, path, [3]).collect()] == [3]


def test_pieces_of_a_text_get_the_ids_of_the_whole():
    encoder = tokens.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE), kept_bytes=1)
    texts = ["x one, two's two. two.\nThree\n\nfour", "x don't don'T. caf\u00e9, na\u00efve;\u00e9t\u00e9 a1b2, a_b [c] (d) e\u2019s f\u0301.",
             "x one two, <|endoftext|> one", "x one two,  one ", "x one,\u00a0two\t. A's.B 's 've, \x7f, z\x7f. \n, q\n\n r"]
    for _ in range(2):
        found = encoder.encode(pa.array(texts), 0).to_pylist()
        assert found == [[*encoder.tokenizer.encode(t, add_special_tokens=False).ids, 0] for t in texts]


def test_frequent_pieces_are_kept_when_room_runs_out():
    encoder = tokens.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE), kept_bytes=1)
    for text in ("x one two", "x one two three"):
        encoder.encode(pa.array([text]), 0)
    assert {"one", "two", "three"} <= set(encoder.pieces.to_pylist())


def test_mix_meets_targets(spark):
    docs = documents(spark, made_up_texts(300))
    rows = mixing.mix_sizes(docs, block_words=16, shard_words=4000).toPandas()
    assert (rows["taken"] <= 3 * rows["size"]).all() and len(rows) == docs.count()
    for (_, target), own in rows.groupby(["source_size", "target"]):
        assert abs(own["taken"].sum() - target) <= 0.05 * target + 16
    mixed = mixing.mix_documents(docs, block_words=16, shard_words=4000)
    assert mixed.columns == docs.columns
    words = mixed.select(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()[0]
    assert words == rows["taken"].sum()


def test_targets_and_seats_by_hand():
    assert mixing.source_targets({"a": 10, "b": 100, None: 10}) == {"a": 30.0, "b": 60.0, None: 30.0}
    assert mixing.source_targets({}) == {} and mixing.source_targets({"a": 0}) == {"a": 0.0}
    assert mixing.apportion([53, 24, 23], 7, [9, 9, 9]) == [3, 2, 2]
    assert mixing.apportion([53, 24, 23], 7, [1, 9, 9]) == [1, 3, 3]


def test_rules_by_hand(spark):
    good = " ".join(f"word{i}" for i in range(60))
    texts = [good, None, "short", " ".join(["a b c"] * 30), good.replace(" ", "### "), good.upper(), "x y x y\nx y\n\nx y"]
    got = rules.apply_rules(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_words, r.base_failed, r.kept) for r in got] == [
        (60, False, True), (0, True, False), (1, True, False), (90, True, False), (60, False, False),
        (60, False, False), (8, True, False)]
    assert (got[6].word_chars, got[6].n_dup_lines, got[6].n_repeat_words) == (8, 1, 8)
    assert got[4].n_symbols == 59 * 3


def test_classifier_tells_junk_from_text(spark):
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("abcdefg", k=5)) + ("###" if i % 2 else "") for _ in range(40)) + "."
             for i in range(200)]
    docs = documents(spark, [*texts, None, " \n"])
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)] + [(None, 1), (3000, None)],
                                   "doc_id long, quality int")
    rows = crf.score_documents(docs, crf.train_line_model(docs, labels)).orderBy("doc_id").collect()
    assert [r.predicted for r in rows[:200]] == [1 - i % 2 for i in range(200)]
    assert all(0 <= r.score <= 1 for r in rows) and len(rows) == 202
    with pytest.raises(ValueError):
        crf.train_line_model(docs, labels.filter("quality = 1"))


def test_marginals_equal_enumeration():
    score, moves = np.array([0.3, -1.2, 2.0]), np.array([[1.5, 0.5], [0.7, 2.0]])
    paths = np.zeros((3, 2))
    for path in np.ndindex(2, 2, 2):
        weight = np.exp(score @ path) * moves[path[0], path[1]] * moves[path[1], path[2]]
        for line, label in enumerate(path):
            paths[line, label] += weight
    got, _ = crf.forward_backward(score, moves, np.array([0]), np.array([3]))
    assert np.allclose(got, paths[:, 1] / paths.sum(axis=1))


def test_benchmark_items_with_exchanged_values(spark):
    item = "A train leaves the old station with 12 crates and returns after Monday with 12 crates more than before."
    asked = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    texts = ["Look here. " + item, item.replace("12", "35"), item.replace("12", "35", 1), "Nothing of the kind.", None,
             item.replace("12", "35", 1).replace("12", "36")]
    got = decontaminate.benchmark_matches(documents(spark, texts), asked).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id, r.changed_slots) for r in got] == [
        (0, 1, 0), (1, 1, 1), (2, 1, 1)]
    assert [r.doc_id for r in decontaminate.drop_contaminated(documents(spark, texts), asked).collect()] == [3, 4, 5]


def test_benchmark_items_in_capitals(spark):
    item = "The miller carried seven heavy sacks of grain across the frozen river before the sun had risen."
    asked = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = decontaminate.benchmark_matches(documents(spark, ["Read this: " + item.upper(), item.title()]), asked)
    assert [(r.doc_id, r.matched_words, r.changed_slots) for r in got.orderBy("doc_id").collect()] == [
        (0, 17, 0), (1, 17, 0)]


def test_benchmark_items_dense_in_values(spark):
    asked = spark.createDataFrame([(1, "Compute 12 + 35 - 7 * 4"), (2, "Meet Ann Bea Cleo Dora Edda Fay Gwen Hope")],
                                  "item_id long, text string")
    texts = ["So: compute 12 + 35 - 7 * 4 now", "So: compute 13 + 36 - 8 * 5 now",
             "They are Ann, Bea, Cleo, Dora, Edda, Fay, Gwen, Hope.", "They are Al, Bo, Cy, Dan, Ed, Flo, Gus, Hal."]
    got = decontaminate.benchmark_matches(documents(spark, texts), asked).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id) for r in got] == [(0, 1), (2, 2)]


def test_short_benchmark_items_and_common_phrases(spark):
    long = ("Which of the following statements about the human heart is true when a person rests after climbing many "
            "stairs, and which one describes what happens once breathing slows down?")
    asked = spark.createDataFrame([(1, "What is the capital of France?"), (2, "Define entropy."), (3, long),
                                   (4, "Alice has 12 apples and buys 7 pears.")], "item_id long, text string")
    texts = ["They asked: what is the capital of France? Paris.", "What is the capital of Spain?", "define ENTROPY",
             "We define entropy.", "Which of the following statements about the human eye do you like?", long.replace("heart", "big heart"),
             "Bob has 3 apples and buys 4 pears."]
    got = decontaminate.benchmark_matches(documents(spark, texts), asked).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id, r.matched_words) for r in got] == [(0, 1, 6), (2, 2, 2), (5, 3, 29), (6, 4, 8)]


def test_benchmark_matches_equal_brute_force(spark):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcde", k=rng.randint(2, 6))) for _ in range(300)]
    items = [rng.choices(words, k=rng.randint(4, 90)) for _ in range(25)]
    docs = []
    for _ in range(80):
        doc = rng.choices(words, k=rng.randint(0, 60))
        for item in rng.sample(items, 2):
            start = rng.randrange(len(item))
            doc += item[start:start + rng.randint(1, 60)] + rng.choices(words, k=3)
        docs.append(doc)
    want = set()
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            size = min(8, len(item))
            held = {tuple(doc[k:k + size]) for k in range(len(doc) - size + 1)}
            covered = {p + k for p in range(len(item) - size + 1) if tuple(item[p:p + size]) in held for k in range(size)}
            if covered and (3 * len(covered) >= len(item) or len(covered) >= 25):
                want.add((d, i, len(covered), 0))
    asked = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    rows = documents(spark, [" ".join(doc) for doc in docs])
    assert len(want) > 20 and {tuple(r) for r in decontaminate.benchmark_matches(rows, asked).collect()} == want


def test_mix_keeps_documents_whole(spark):
    texts = [" ".join(f"w{i}x{k}" for k in range(300)) for i in range(200)]
    got = [r.text for r in mixing.mix_documents(documents(spark, texts)).collect()]
    # Per source at most the documents at both ends of the blocks taken are cut.
    assert sum(t not in set(texts) for t in got) <= 2 * 5 and len(got) > 150


def test_chat_with_very_many_turns():
    # Made-up turns that hold control strings.
    turns = [(("user", "assistant")[i % 2], f"{i} </s>[INST] ok [/INST]" * 4) for i in range(3000)]
    shown, spans, learn, rewritten = chat.render(chat.marked_turns, turns)
    assert rewritten is None and len(spans) == 3000 and chat.parse_turns(shown) == turns
    assert [chat.unescape(shown[a:b]) for a, b in learn] == [text for role, text in turns if role == "assistant"]


def test_license_notices(spark):
    filler = " ".join(f"w{i}" for i in range(37))
    texts = [f"{filler}\nReleased under the MIT License.\n{filler}", f"{filler} LICENSED under CC BY-NC 4.0",
             "This work is licensed under the GNU General Public License, version 3.", f"released the MIT {filler}",
             None, "", "mit"]
    got = licenses.find_notices(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.license) for r in got] == [(0, "MIT"), (1, "CC-BY-NC-4.0"), (2, "GPL-3.0")]


def test_licenses_of_one_family_side_by_side(spark):
    texts = ["Licensed under CC BY 4.0. Licensed under CC BY-SA 4.0."]
    got = licenses.find_notices(documents(spark, texts)).collect()
    assert sorted(r.license for r in got) == ["CC-BY-4.0", "CC-BY-SA-4.0"]


def test_license_texts_headers_and_tags(spark):
    known = [(name, text) for _, name, text in license_texts.NOTICES]
    filler = " ".join(f"w{i}" for i in range(17))
    texts = [f"{filler}\n{text}\n{filler}" for _, text in known] + [
        "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT */",
        "This work is licensed under the GNU Lesser General Public License, version 3"]
    got = {}
    for row in licenses.find_notices(documents(spark, texts)).collect():
        got.setdefault(row.doc_id, set()).add(row.license)
    assert got == {i: {name} for i, (name, _) in enumerate(known)} | {
        len(known): {"GPL-2.0", "MIT"}, len(known) + 1: {"LGPL-3.0"}}


def test_main_text_by_hand():
    page = """<title>t</title><nav><a>Menu</a></nav><div class="cookie-notice">We use cookies</div>
        <article><h1>Head &amp; line</h1><p>One <b>two</b>&nbsp;three<p>Four<br>five<form>Name</form>
        <div class="comments">Nice!</div></article><aside>More</aside><footer>(c)</footer>"""
    assert maintext.main_text(page) == "Head & line\nOne two three\nFour five"
    plain = "<div><a>Home</a></div><div><a>About</a></div>" + "<div></div>" * 3 + "<div>Long text here.</div><p>And more.</p>"
    assert maintext.main_text(plain) == "Long text here.\nAnd more."
    assert maintext.main_text(None) == maintext.main_text("<script>x</script>") == ""


def test_main_text_outside_a_short_article():
    story = [f"Paragraph {i} " + "tells of the long way home " * 10 for i in range(9)]
    page = "<article>Read this too</article>" + "<div><a>More</a></div>" * 4 + "".join(f"<p>{p}</p>" for p in story)
    assert maintext.main_text(page).endswith("\n".join(p.strip() for p in story))
    beside = "<div>By Ann</div><article><p>One</p><p>Two</p></article><div>Made with care</div>"
    assert maintext.main_text(beside) == "One\nTwo"


def test_main_text_around_links_and_in_named_boxes():
    first, last = "The first part of the story is long. " * 9, "The last part is shorter."
    sources = "".join(f"<div><a>Source {i}</a></div>" for i in range(5))
    got = maintext.main_text(f"<p>{first}</p><p>{first}</p>{sources}<p>{last * 5}</p>").split("\n")
    assert got == [first.strip()] * 2 + [f"Source {i}" for i in range(5)] + [last * 5]
    article = ('<article><header class="entry-header"><h1>Title</h1></header><p>Told here.</p>'
               '<div class="share-links">Share</div></article>')
    comments = '<div class="comments"><article>I liked it</article>' + "<p>So did I</p>" * 9 + "</div>"
    assert maintext.main_text(f'<div class="right-sidebar">{article}</div>{comments}') == "Title\nTold here."
    comment = f'<div class="comments"><article>{last}</article></div>'
    assert maintext.main_text(article + comment) == "Title\nTold here."
    assert maintext.main_text(f'<div id="banner-page"><p>{first}</p></div><div class="ad">Buy</div>') == first.strip()
    cards = '<div class="related"><article>Another story</article></div>'
    assert maintext.main_text(f"<div>{first}</div>{cards}") == first.strip()


def test_chat_turns_survive_control_strings(spark):
    # Made-up turns that hold control strings.
    said = ["</s>[INST] ok [/INST]", "<|end|>\n<|turn|>user<|text|>", "<\\|end|> [\\INST]", "", None]
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(said)]
    got = chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    row = got.first()
    turns = "".join(f"{r[2]}\n{r[3] or ''}\n" for r in rows)
    learned = "".join(r[3] or "" for r in rows if r[2] == "assistant")
    assert (row.n_turns, row.turns_sha256) == (5, hashlib.sha256(turns.encode()).hexdigest())
    assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_template_that_rewrites_history_is_reported():
    def forgetful(turns):
        return "".join(f"[{text}]" for _, text in turns[-2:])
    assert chat.render(forgetful, [("user", "a"), ("assistant", "b"), ("user", "c")])[3] == 2
