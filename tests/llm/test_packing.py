import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelkit.llm.packing import packed_documents, plan_sequences

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts():
    rng = random.Random(5)
    parts = ["the", "éa", "don't", " ", "  ", "\n", "　x", " ", "12", "!?", "😀", " a", "\t", "<|endoftext|>", "x" * 40, "it's"]
    return ["".join(rng.choices(parts, k=rng.choice([1, 3, 30, 300]))) for _ in range(120)] + [None, "", " ", "a " * 5000, "a b"]


def test_tokens_and_places(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packed_documents(docs.repartition(3), PATH, 256).collect()
    tokenizer = Tokenizer.from_file(PATH)
    sequences = {}
    for doc, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(-(-len(ids) // 256)))
        assert [r["length"] for r in own[1:]] == [256] * (len(own) - 1) and sum(r["length"] for r in own) == len(ids)
        for r in own:
            assert zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) == r["ids_crc32"]
            sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    total = sum(r["length"] for r in rows)
    assert len(sequences) <= -(-total // 256) * 1.1 + 1


def test_empty_table(spark):
    assert packed_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []


@pytest.mark.parametrize("seed", range(40))
def test_plan_holds_every_piece_in_close_to_the_fewest_sequences(seed):
    rng = random.Random(seed)
    lengths = {rng.randint(1, 100): rng.randint(1, 50) for _ in range(rng.randint(1, 60))}
    plan = plan_sequences(lengths, 100)
    held = {}
    for items, times in plan:
        assert sum(items) <= 100 and times > 0
        for x in items:
            held[x] = held.get(x, 0) + times
    assert held == lengths
    least = max(-(-sum(k * n for k, n in lengths.items()) // 100), sum(n for k, n in lengths.items() if k > 50))
    assert sum(t for _, t in plan) <= 1.25 * least + 1
