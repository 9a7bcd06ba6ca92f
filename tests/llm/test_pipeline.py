import corpus_pipeline


def test_stages_in_turn(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.dtypes, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        assert docs.dtypes == columns and 0 < docs.count() <= left
        left = docs.count()
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == left


def test_one_row_of_near_copies_stays_with_or_without_id(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    rows = [(None, a), (7, b), (7, b), (None, b + " more"), (None, c), (None, c + " more"), (9, d), (8, d + " more")]
    rows += [(7, d + " " + a), (3, ""), (3, ""), (4, None), (None, " "), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()]
    full = [r for r in found if (r[1] or "").strip()]
    assert sorted(full, key=str) == sorted([(None, a), (7, b), next(r for r in full if r[1][:2] == "c0"), (8, d + " more"), (7, d + " " + a)], key=str)
    assert sorted(str(r[0]) for r in found if r not in full) == ["3", "4", "None"]
