"""Fingerprints and their groups against plain versions."""

import random
import re

import xxhash

from panelkit.llm import hamming, text

NAMES = "doc_id long, text string, print long, label string"


def plain_print(value):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), value or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """The least index that steps of at most two bits lead to."""
    label = list(range(len(prints)))
    for i, x in enumerate(prints):
        for j in range(i):
            if (x ^ prints[j]).bit_count() <= 2:
                a, b = sorted((label[i], label[j]))
                label = [a if v == b else v for v in label]
    return label


def test_equals_plain_version_on_odd_texts(spark):
    base = "The quick  brown\tfox jumps over the lazy dog again and again until night falls on Zürich "
    texts = [None, "", " \n", "One", "one", "one two", "a b c", "\x1cA b", "ÀB àb", base * 3, base.upper() * 3, base * 3 + "end", base * 40, base * 40 + "x", base * 40 + "y"]
    rows = [(i + 10, t, 1, "x") for i, t in enumerate(texts)] + [(10, None, 1, "x"), (None, "One", 1, "x")]
    found = {}
    for r in hamming.near_copies(spark.createDataFrame(rows, NAMES)).collect():
        found.setdefault(r["doc_id"], []).append(tuple(r)[1:])
    prints = [plain_print(t) for t in texts]
    expected = {i + 10: (f"{p:016x}", 10 + label) for i, (p, label) in enumerate(zip(prints, plain_groups(prints), strict=True))}
    assert {k: v[0] for k, v in found.items() if k is not None} == expected
    assert found[None] == [expected[13]] and len(found[10]) == 2
    assert hamming.near_copies(spark.createDataFrame([], NAMES)).collect() == []


def test_no_group_of_near_fingerprints_is_lost(spark):
    random.seed(5)
    prints = []
    for _ in range(60):
        x = random.getrandbits(64)
        for _ in range(random.randrange(1, 12)):
            prints.append(x)
            x ^= sum(1 << k for k in random.sample(range(64), random.randrange(1, 5)))
    prints += [0, 1, 2**63, 2**63 + 1, 3 << 62, 3, 3 ^ (1 << 40), 7 ^ (1 << 41)]
    signed = [(x - 2**64 if x >> 63 else x,) for x in prints]
    table = spark.createDataFrame(signed, "print long").distinct()
    groups = {r["node"]: r["label"] for r in hamming.components(hamming.near_links(table)).collect()}
    labels = plain_groups(prints)
    same = {}
    for (x,), label in zip(signed, labels, strict=True):
        same.setdefault(label, set()).add(groups.get(x, x))
    assert all(len(v) == 1 for v in same.values()) and len({*map(frozenset, same.values())}) == len(same)


def test_long_texts_are_read_in_pieces(monkeypatch):
    value = ("Lorem ipsum  dolor sit amet \n" * 50).encode()
    whole = hamming.fingerprint(value)
    cut = list(text.pieces(value, hamming.SPACE, 100))
    assert b"".join(cut) == value and len(cut) > 5
    monkeypatch.setattr(hamming, "pieces", lambda t, gap: text.pieces(t, gap, 10))
    assert hamming.fingerprint(value) == whole == plain_print(value.decode())
