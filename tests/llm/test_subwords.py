import os
import random

import numpy as np

from panelkit.llm.lattice import Pieces, cut
from panelkit.llm.subwords import decode, encode, vocabulary

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_best_cut_and_total_weight_match_one_pass_over_the_whole_text():
    rng = random.Random(2)
    names = [b"a", b"b", b"c", b"ab", b"bca", b"aab", b"cabca", b"bbbbbbb"]
    weights = np.array([-rng.random() * 5 for _ in names])
    pieces = Pieces(names, np.arange(len(names)), weights)
    texts = ["".join(rng.choices("abc", k=n)).encode() for n in (1, 5, 8, 9, 31, 32, 33, 64, 65, 700)]
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    starts = ends - [len(t) for t in texts]
    best, count, found = cut(pieces, data, starts, ends)
    whole = cut(pieces, data, starts, ends, np.logaddexp)[0]
    for text, weight, total, own in zip(texts, best, whole, np.split(found, np.cumsum(count)[:-1])):
        most, every = [0.0], [0.0]
        for end in range(1, len(text) + 1):
            steps = [(end - len(p), w) for p, w in zip(names, weights) if text[:end].endswith(p)]
            most.append(max(most[i] + w for i, w in steps))
            every.append(np.logaddexp.reduce([every[i] + w for i, w in steps]))
        assert np.isclose(weight, most[-1]) and np.isclose(total, every[-1])
        assert b"".join(names[i] for i in own) == text and np.isclose(weights[own].sum(), weight)


def test_round_trip(spark):
    texts = [None, "", " ", "Plain text.", "  é😀\n\n\tx  y", "word" * 9000, "日本語 テスト", "\x00\x7f", "a " * 999]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "1 as ids")
    rows = decode(encode(docs, PATH), PATH).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    assert encode(docs.limit(0), PATH).collect() == []
    names, ids, _ = vocabulary(PATH)
    plain = next(r["ids"] for r in rows if r["doc_id"] == 3)
    assert [dict(zip(ids.tolist(), names))[i] for i in plain] == [b"Pl", b"ain", b" text", b"."]
