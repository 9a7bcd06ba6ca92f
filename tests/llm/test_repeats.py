import hashlib
import random
import re

import pytest

from panelkit.llm.line_dedup import dedup_lines
from panelkit.llm.repeats import read_words, without_repeats
from panelkit.llm.substring_dedup import _digest, dedup_passages


def covered(sequences, size, counts=lambda window: True):
    """Which items of each (id, items) a repeated window covers, by comparing all windows."""
    first = {}
    for doc, items in sorted(sequences):
        for i in range(len(items) - size + 1):
            first.setdefault(tuple(items[i : i + size]), (doc, i))
    out = {}
    for doc, items in sequences:
        gone = [False] * len(items)
        for i in range(len(items) - size + 1):
            window = tuple(items[i : i + size])
            if counts(window) and first[window] != (doc, i):
                gone[i : i + size] = [True] * size
        out[doc] = gone
    return out


def made_up_texts(seed, words=40):
    """Invented texts with shared passages, copies, periodic stretches and odd white space."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}é" for i in range(words)]
    passages = [rng.choices(vocabulary, k=rng.randint(5, 60)) for _ in range(12)]
    texts = []
    for _ in range(80):
        parts = []
        for _ in range(rng.randint(0, 6)):
            parts += rng.choice(passages)[rng.randint(0, 8) :] if rng.random() < 0.5 else rng.choices(vocabulary, k=rng.randint(1, 50))
        texts.append("".join(w + rng.choice([" ", " ", "\n", "  \t"]) for w in parts))
    texts += [None, "", "  ", "a " * 70, "b a " + "a " * 30, "a b " * 25, " ".join(vocabulary[:20]), texts[3], texts[3]]
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_words_covered_by_repeated_windows_go(spark, seed):
    texts = made_up_texts(seed)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, windows int")
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)]
    gone = covered(words, 20)
    fields = "n_words long, n_removed long, kept_sha256 string"
    found = without_repeats(docs.repartition(4), read_words(20), 20, _digest, fields).collect()
    assert len(found) == len(texts)
    for r in found:
        kept = " ".join(w for w, g in zip(words[r["doc_id"]][1], gone[r["doc_id"]]) if not g)
        assert (r["n_words"], r["n_removed"]) == (len(gone[r["doc_id"]]), sum(gone[r["doc_id"]]))
        assert r["kept_sha256"] == hashlib.sha256(kept.encode()).hexdigest()


def test_lines_covered_by_repeated_windows_go(spark):
    rng = random.Random(9)
    lines = [" ".join(rng.choices(["x", "yé", "z", "u", "v"], k=rng.choice([1, 3, 9]))) for _ in range(60)] + ["", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.choice([0, 1, 4, 20]))) + rng.choice(["", "\n"]) for _ in range(90)]
    texts += [texts[5], texts[5], None]
    names = "doc_id int, text string, key string, windows int, first_id int, copied int, copy_of int, row int"
    docs = spark.createDataFrame([(i, t, "k", 1, 2, 3, 4, 5) for i, t in enumerate(texts)], names)
    sequences = [(i, [x for x in (t or "").split("\n") if x.strip()]) for i, t in enumerate(texts)]
    gone = covered(sequences, 2, lambda window: len(" ".join(window).split()) >= 10)
    for r in dedup_lines(docs.repartition(3)).collect():
        flags = iter(gone[r["doc_id"]])
        parts = re.findall(r"[^\n]*\n|[^\n]+$", texts[r["doc_id"]] or "")
        assert r["text"] == "".join(x for x in parts if not (x.strip() and next(flags)))
        assert r["n_removed"] == sum(gone[r["doc_id"]]) and tuple(r[c] for c in names.replace(" int", "").split(", ")[3:]) == (1, 2, 3, 4, 5)


def test_long_lines_go_whatever_stands_around_them(spark):
    long = " ".join(f"word{i}" for i in range(12))
    texts = [f"one\n{long}\ntwo\n", f"three\n{long}\nfour\n{long}", long, "one\nfive\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["n_removed"]) for r in dedup_lines(docs).collect()}
    assert found == {0: (texts[0], 0), 1: ("three\nfour\n", 2), 2: ("", 1), 3: (texts[3], 0)}


def test_long_lines_and_pairs_go_together(spark):
    rng = random.Random(4)
    lines = [" ".join(rng.choices(["x", "yé", "z", "u", "v"], k=rng.choice([1, 3, 9, 10, 14]))) for _ in range(90)] + [""]
    texts = ["\n".join(rng.choices(lines, k=rng.choice([0, 1, 4, 9]))) for _ in range(50)]
    texts += [texts[5], texts[7], None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sequences = [(i, [x for x in (t or "").split("\n") if x.strip()]) for i, t in enumerate(texts)]
    one, two = (covered(sequences, n, lambda window: len(" ".join(window).split()) >= 10) for n in (1, 2))
    for r in dedup_lines(docs.repartition(3)).collect():
        flags = [a or b for a, b in zip(one[r["doc_id"]], two[r["doc_id"]])]
        left = [x for x, gone in zip(dict(sequences)[r["doc_id"]], flags) if not gone]
        assert [x for x in r["text"].split("\n") if x.strip()] == left and r["n_removed"] == sum(flags)


def test_rows_without_id_and_empty_tables(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(None, text), (4, text), (None, text + " x"), (4, text)], "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["text"]) for r in dedup_passages(docs).collect())
    assert found == [(0, ""), (0, text + " x"), (4, text), (4, text)]
    assert dedup_passages(docs.limit(0)).collect() == []
