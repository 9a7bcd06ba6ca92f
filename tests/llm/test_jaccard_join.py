import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from panelkit.llm.jaccard_join import _sketch, jaccard_components, near_pairs


def brute_force(rows, size=5, percent=80):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    label = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                old, new = label[i], label[j]
                label = [new if v == old else v for v in label]
    least = {v: min(r[0] for r, w in zip(rows, label) if w == v) for v in set(label)}
    return sorted((r[0], len(s), least[v]) for r, s, v in zip(rows, sets, label))


def made_up_rows(seed=3):
    """Invented texts: copies with a few words changed, a passage that many share, odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=30))
    texts = []
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([3, 5, 12, 60, 200]))
        for _ in range(rng.choice([1, 1, 2, 9])):
            own = list(base)
            for _ in range(rng.randrange(4)):
                own[rng.randrange(len(own))] = rng.choice(vocabulary)
            texts.append(" ".join(own) + (" " + passage if rng.random() < 0.3 else ""))
    texts += [None, "", " \n\t ", "One", "one", "a b c d e", "A  b\nc d E", "é ö x", texts[0], texts[3].upper()]
    texts.append(" ".join(f"long{i % 977}x{i}" for i in range(250_000)))
    texts.append(texts[-1] + " more")
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


def test_same_components_as_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(a, b, 1, "x") for a, b in rows], "doc_id long, text string, key int, label string")
    assert sorted(map(tuple, jaccard_components(docs.repartition(5)).collect())) == brute_force(rows)


def test_blocks_of_a_large_group_all_meet(spark, monkeypatch):
    monkeypatch.setattr("panelkit.llm.jaccard_join.BLOCK", 3)
    rows = made_up_rows(8)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, jaccard_components(docs).collect())) == brute_force(rows)


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_components(docs).collect() == []
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, "c")], "doc_id long, text string")
    found = sorted((tuple(r) for r in jaccard_components(docs).collect()), key=str)
    assert found == [(1, 1, 1), (1, 1, 1), (2, 1, 2), (None, 1, 1)]


def test_a_row_without_id_does_not_hide_equal_texts(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(None, text), (5, text), (6, text + " more")], "doc_id long, text string").coalesce(1)
    found = sorted((tuple(r) for r in jaccard_components(docs).collect()), key=str)
    assert found == [(5, 56, 5), (6, 57, 5), (None, 56, 5)]


class Members:
    """A group of texts in one task, whose comparison runs right here."""

    def __init__(self, n):
        rng = np.random.default_rng(2)
        self.sketches = np.tile(rng.integers(0, 256, 64, np.uint8), (n, 1))
        self.sketches[:, :4] = rng.integers(0, 256, (n, 4), np.uint8)
        zero = np.zeros(n, np.int64)
        columns = {"sig": zero, "cell": zero, "part": zero, "n": zero + 500, "key": np.arange(n), "label": np.arange(n)}
        columns |= {"own": zero + 9, "band": zero + 9}
        self.batch = pa.record_batch(columns | {"sketch": pa.array([x.tobytes() for x in self.sketches], pa.binary())})

    def mapInArrow(self, compare, fields):
        self.pairs = [tuple(p.values()) for found in compare(iter([self.batch])) for p in found.to_pylist()]
        return self

    def distinct(self):
        return self.pairs


def test_nearest_partners_take_no_room_for_all_pairs():
    members = Members(1500)
    tracemalloc.start()
    pairs = near_pairs(members, 80, nearest=True)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    far = np.bitwise_count(members.sketches[:, None, :4] ^ members.sketches[None, :, :4]).sum(2)
    assert len(pairs) == 1499 and all(far[b, a] == far[b, :b].min() for a, b in pairs)
    assert peak < 8_000_000


def test_pairs_meet_across_size_bands(spark):
    def text(name, n):
        return " ".join(f"{name}{i}" for i in range(n))

    texts = []
    for name, low, high in [("a", 500, 520), ("b", 1010, 1200), ("c", 2000, 2440), ("d", 2000, 2600)]:
        texts += [text(name, low), text(name, high)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = dict(jaccard_components(docs).select("doc_id", "component_id").collect())
    assert found == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 4, 6: 6, 7: 7}


def test_long_texts_with_one_passage_in_common_end_at_their_sketches():
    rng = np.random.default_rng(3)
    sets = [rng.integers(0, 2**64, 3000, np.uint64) for _ in range(40)]
    columns = {c: np.zeros(40, np.int64) for c in ("sig", "cell", "part")} | {"key": np.arange(40), "label": np.arange(40)}
    columns |= {"n": np.full(40, 3000), "own": np.full(40, 12), "band": np.full(40, 12)}
    members = Members(1)
    members.batch = pa.record_batch(columns | {"sketch": pa.array([_sketch(x, 1 << 12) for x in sets], pa.binary())})
    assert near_pairs(members, 80, nearest=False) == []
