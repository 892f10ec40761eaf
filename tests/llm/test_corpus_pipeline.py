import corpus_pipeline


def test_every_stage_works_on_what_the_last_kept(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        left = docs.count()
        assert 0 < left < count or name == "source_mixing"
        count = left
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() <= count
    assert packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 1024
