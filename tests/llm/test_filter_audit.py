"""Totals over all orders of the filters, against applying each order."""

import random
from collections import defaultdict
from itertools import permutations

from lurelens.llm import filter_audit


def applied(rows):
    """Every order applied to (part, failed filters, good, toxic), step by step."""
    out = {}
    for part in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == part]
        shapley = defaultdict(int)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                shapley[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in r[1] for r in own) - len(gone), sum(r[1] == {f} for r in own),
                    sum(r[2] for r in gone), sum(r[3] for r in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {key: tuple(row) for key, row in out.items()}


def test_all_orders_equal_applying_them(spark):
    rng = random.Random(2)
    base = [" ".join(rng.choices([f"w{i}" for i in range(400)], k=250)), "few words", "w x " * 150, "ABC " * 260,
            " ".join(f"Up{i}Up" for i in range(230)), " ".join(f"v{i}" for i in range(210)) + " 5%", None, "", "ÀÉ é"]
    docs, labels, rows, seen = [], [], [], set()
    for i in range(120):  # made-up documents, many of them copies, in ascending order of id
        text, source = rng.choice(base) or rng.choice([None, ""]), rng.choice(["a", "b", "", None])
        good, toxic = rng.choice([(None, None), (1, 0), (0, 1), (1, 1)])
        docs.append((i, text, source, 1))
        if good is not None or i % 2:
            labels.append((i, good, toxic))
        said = text or ""
        words = said.split()
        failed = {f for f, fails in (
            ("A", len(words) < 200), ("B", 100 * len(set(words)) < 50 * len(words)),
            ("C", 100 * sum("A" <= c <= "Z" for c in said) > 2 * len(said)), ("D", any(c in "#$%&*|" for c in said)),
            ("E", said in seen)) if fails}
        seen.add(said)
        rows.append((source or "", failed, good == 1, toxic == 1))
    docs = spark.createDataFrame(docs, "doc_id long, text string, source string, mask int").repartition(5)
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_audit.audit_orders(filter_audit.mask_counts(docs, labels))
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                           "toxic_lost", "shapley"]
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == applied(rows)
    assert filter_audit.audit_orders(filter_audit.mask_counts(docs.limit(0), labels)).count() == 0
    assert filter_audit.mask_counts(docs, labels.limit(0)).count() > 0


def test_intervals_cover_every_order_once():
    for mask in range(1, 8):
        orders = sorted(r for m, _, first, last in filter_audit.removal_intervals(3) if m == mask for r in range(first, last))
        assert orders == list(range(6))
