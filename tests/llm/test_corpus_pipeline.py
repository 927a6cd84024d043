import corpus_pipeline


def test_stages_keep_columns_and_only_remove(spark, data_dir):
    tables = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).checkpoint()
        after = docs.count()
        assert docs.columns == columns and 0.5 * before < after <= before, name
        before = after
    mixture = corpus_pipeline.mix_to_weights(spark, docs, tables)
    assert mixture.columns == [*columns, "taken"]
    assert 0 < mixture.count() <= before and mixture.where("taken <= 0").isEmpty()


def test_odd_rows(spark, data_dir):
    rows = [(None, "A good line of text, with some words.", None, None, None)] * 2 + [(i, None, "en", "s", 0) for i in range(3)] + [(7, "x\ny", None, None, 3)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for docs in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, f"{data_dir}/sf0.001").checkpoint()
