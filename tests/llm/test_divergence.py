"""Divergences of invented sources against a plain version in exact arithmetic."""

import random
import re
from collections import Counter

from panelkit.llm import divergence as d

NAMES = "doc_id long, text string, lang string, source string, term string, n long"


def expected(rows, top):
    docs = [tuple(v or "" for v in r[1:4]) for r in rows]
    out = []
    for lang in {r[1] for r in docs}:
        terms = [(s, re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), t))) for t, x, s in docs if x == lang]
        df = Counter(t for _, found in terms for t in set(found))
        kept = [t for t in df if df[t] >= 3]
        counts = {s: Counter() for s, _ in terms}
        for s, found in terms:
            counts[s].update(found)
        whole = sum(counts.values(), Counter())

        def p(c, t):
            return 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept))

        def f(p, q):
            return (p - q) * (p - q) // q

        for s, c in counts.items():
            pairs = [(sum(f(p(c, t), p(o, t)) for t in kept), x) for x, o in counts.items() if x != s]
            own = [(f(p(c, t), p(whole, t)), t) for t in kept if c[t] and p(c, t) > p(whole, t)]
            for part, found, most in (("pair", pairs, None), ("term", own, top)):
                found.sort(key=lambda v: (-v[0], v[1].encode()))
                out += [(lang, s, part, item, value, i) for i, (value, item) in enumerate(found[:most], 1)]
    return sorted(out)


def test_equals_exact_arithmetic(spark, monkeypatch):
    monkeypatch.setattr(d, "CELLS", 40)
    random.seed(3)
    words = [*"abcdefghij", "Été", "été", "x2y", "ÀB", "it's", "深度", "A"]
    rows = []
    for i in range(150):
        text = " ".join(random.choices(words, range(1, len(words) + 1), k=random.randrange(30)))
        rows.append((i, text, random.choice(["en", "de", None, ""]), random.choice(["web", "web", "web", "Books", None, "é"]), "x", 1))
    rows += [(1, None, "en", "silent", "x", 1), (2, "once only", "fr", "a", "x", 1), (None, "", "fr", "b", "x", 1), rows[0], rows[0]]
    found = d.source_divergences(spark.createDataFrame(rows, NAMES), top=4).collect()
    assert sorted(tuple(r) for r in found) == expected(rows, 4)


def test_long_texts_full_stripes_and_empty_tables(spark, monkeypatch):
    text = "Alpha beta " * 120_000 + "omega"
    rows = [(i, text, "en", "s", "x", 1) for i in range(3)]
    found = [tuple(r) for r in d.source_divergences(spark.createDataFrame(rows, NAMES)).collect()]
    assert found == expected(rows, 200) == []
    rows.append((4, "omega omega", "en", "t", "x", 1))
    assert sorted(tuple(r) for r in d.source_divergences(spark.createDataFrame(rows, NAMES)).collect()) == expected(rows, 200)
    assert d.source_divergences(spark.createDataFrame([], NAMES)).collect() == []


def test_shares_of_huge_counts_are_exact():
    import numpy as np

    count, total = np.array([3 * 10**13 + 7, 1, 0]), np.array([9 * 10**13 + 1] * 3)
    assert d.share(count, total).tolist() == [1 + 10**9 * int(c) // int(t) for c, t in zip(count, total, strict=True)]
