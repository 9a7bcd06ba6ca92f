import hashlib
import random

from panelkit.llm.fingerprints import edited_fingerprints, fingerprint_groups


def test_edits_and_likeness(spark):
    rng = random.Random(4)
    texts = {3 * i: "é".join(rng.choices(["wa ", "to\n", "ki ", "su ", "no "], k=rng.choice([0, 1, 7, 300]))) for i in range(60)}
    texts |= {7: None, 8: texts[9], 10: "x"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "'b' as bucket")
    rows = {r["doc_id"]: r for r in edited_fingerprints(docs.repartition(3)).collect()}
    order = sorted(texts)
    assert sorted(rows) == order
    for doc, following in zip(order, order[1:] + order[:1]):
        text, size = texts[doc] or "", len(texts[doc] or "") // 4
        edited = text[: len(text) - size] + (texts[following] or "")[:size]
        assert rows[doc]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and rows[doc]["n_chars"] == len(text)
        assert 0 <= rows[doc]["near_next"] <= 1 and 0 <= rows[doc]["near_edited"] <= 1
    assert rows[8]["fingerprint"] == rows[9]["fingerprint"] and rows[8]["near_next"] == 1


def test_one_row_none_and_no_id(spark):
    docs = spark.createDataFrame([(5, "a b c d")], "doc_id long, text string")
    assert edited_fingerprints(docs).first()["near_next"] == 1
    assert edited_fingerprints(docs.limit(0)).collect() == []
    docs = spark.createDataFrame([(None, "a b c d"), (5, "a"), (5, "a"), (None, None)], "doc_id long, text string")
    assert edited_fingerprints(docs).count() == 4


def test_all_fingerprints_within_the_radius_meet(spark):
    rng = random.Random(1)
    prints = [rng.getrandbits(256) for _ in range(20)]
    prints += [p ^ (1 << rng.randrange(256)) ^ (1 << rng.randrange(256)) for p in prints for _ in range(3)]
    table = spark.createDataFrame([(f"{p:064x}",) for p in prints], "fingerprint string")
    found = {r["fingerprint"]: r["label"] for r in fingerprint_groups(table, 2).collect()}
    for i, x in enumerate(prints):
        for y in prints[:i]:
            if (x ^ y).bit_count() <= 2:
                assert found[f"{x:064x}"] == found[f"{y:064x}"]
    assert len(set(found.values())) == 20
