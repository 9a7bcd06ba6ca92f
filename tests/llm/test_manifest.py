"""The manifest against a plain recursive tree over invented rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from panelkit.llm import manifest as m

NAMES = "doc_id long, source string, lang string, n_chars int, text string, extra string"


def h(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    return h("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text))


def proofs(nodes):
    """The top node, and for each node its siblings level by level."""
    found, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            a = i - i % 8
            found[k] += nodes[a:i] + nodes[i + 1 : a + 8]
        nodes = [h(nodes[a : a + 8]) for a in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], found


def expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4])))
        trees[lang] = own, *proofs([leaf(r, r[4]) for r in own])
    root, above = proofs([trees[lang][1] for lang in langs])
    out = []
    for lang, up in zip(langs, above, strict=True):
        own, top, siblings = trees[lang]
        out += [(r[0], leaf(r, r[4]), top, root, h(s + up)) for r, s in zip(own, siblings, strict=True)]
    return out


@pytest.mark.parametrize("sizes", [(1,), (8, 1, 9), (70, 64, 65, 1, 2, 1, 1, 1, 1, 3)])
def test_equals_a_plain_tree(spark, monkeypatch, sizes):
    langs = [None, "", "de", "é", "en", "f", "g", "h", "i", "j"]
    rows = [(i * 7 % 101 + 1000 * k, "s:1", langs[k], i, None if i == 3 else f"Text é {i}", "x") for k, n in enumerate(sizes) for i in range(n)]
    rows += [(None, None, langs[0], None, None, "x"), (None, None, langs[0], None, "", "x"), rows[0]]
    docs = spark.createDataFrame(rows, NAMES)
    given = F.when(F.col("n_chars") % 2 == 0, F.lower("text")).otherwise(F.col("text"))
    found = m.manifest(docs, given).collect()
    assert sorted(map(str, ((r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in found))) == sorted(map(str, expected(rows)))
    whole = {leaf(r, r[4]) for r in rows if r[3] is None or r[3] % 2 or r[4] is None}
    assert all(r["verified"] == (r["leaf"] in whole) == (r["folded_root"] == r["root"]) for r in found)
    # A tampered row leads to the root of a dataset that holds it.
    changed = next(r for r in rows if r[3] == 0 and r is not rows[0]) if len(sizes) > 1 else None
    if changed:
        other = expected([(*r[:4], r[4].lower(), r[5]) if r is changed else r for r in rows])[0][3]
        assert {r["folded_root"] for r in found if r["leaf"] == leaf(changed, changed[4])} == {other}


def test_trees_of_several_blocks(spark):
    rows = [(i, None, "en" if i % 50 else "de", 1, str(i), "") for i in range(4200)]
    found = m.manifest(spark.createDataFrame(rows, NAMES)).collect()
    assert sorted(map(str, (tuple(r)[:5] for r in found))) == sorted(map(str, expected(rows)))
    assert all(r["verified"] for r in found)


def test_empty_table(spark):
    assert m.manifest(spark.createDataFrame([], NAMES)).collect() == []
