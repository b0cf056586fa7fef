from corpus_pipeline import keep_one_of_each


def test_one_row_of_each_group_stays_whatever_its_id(spark, table, tmp_path):
    one, two, three, four = (" ".join(f"{name}{k}" for k in range(50)) for name in ("red", "green", "blue", "grey"))
    texts = [(None, one), (None, two), (None, two), (3, three), (3, three), (5, three), (1, four), (7, four), (7, one.upper())]
    table(texts).repartition(3).write.parquet(f"{tmp_path}/documents")
    kept = keep_one_of_each(spark, spark.read.parquet(f"{tmp_path}/documents"), str(tmp_path))
    assert kept.columns == table([]).columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted([(7, one.upper()), (None, two), (3, three), (1, four)], key=str)
