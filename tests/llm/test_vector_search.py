import math
import random

from pyspark.sql import functions as F

from panelkit.llm.vector_search import nearest


def test_same_as_all_scores(spark, monkeypatch):
    monkeypatch.setattr("panelkit.llm.vector_search.VECTORS", 50)
    monkeypatch.setattr("panelkit.llm.vector_search.QUERIES", 7)
    rng = random.Random(6)
    rows = [(i, [rng.choice([rng.gauss(0, 0.2), 0.0, 0.25]) for _ in range(rng.choice([6, 6, 6, 2]))]) for i in range(500)]
    rows += [(500 + i, rows[7 * i][1]) for i in range(60)]
    odd = [(600, None), (605, [None] * 6), (610, [math.nan] * 6), (615, [math.inf] + [0.0] * 5), (None, [0.5] * 6), rows[3], (620, [9.0])]
    rows += [(560 + i, [(-1.0) ** i * 2.0 ** (18 + 2 * i), 3.5, 0.0, -1.25, 0.5, 2.0**20]) for i in range(12)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(4)
    exact = table.where("vec_id < 600").distinct().collect()
    whole = {r["vec_id"]: [math.floor(64 * x) for x in r["embedding"]] for r in exact}
    found = {}
    for r in nearest(table, F.col("vec_id") % 5 == 0, k=9).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert sorted(found) == [i for i in sorted(whole) if i % 5 == 0]
    for query, own in found.items():
        every = [(-sum(map(int.__mul__, v, whole[query])), i) for i, v in whole.items() if i != query and len(v) == len(whole[query])]
        every = [(max(-(2**63) + 1, min(s, 2**63)), i) for s, i in every]
        assert sorted(own) == [(n + 1, i, -s) for n, (s, i) in enumerate(sorted(every)[:9])]
    assert nearest(table.limit(0), F.lit(True)).collect() == []
