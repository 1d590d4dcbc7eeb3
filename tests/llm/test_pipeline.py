"""The five stages in a row on the corpus of the smallest folder."""

import corpus_pipeline


def test_each_stage_keeps_the_columns_of_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialise(stage(spark, docs, folder), "test-stage")
        assert docs.columns == columns
        assert 0 < docs.count() <= before, name
        before = docs.count()
    mixed = corpus_pipeline.mix_sources(spark, docs, folder).collect()
    assert [r.position for r in mixed] == sorted(r.position for r in mixed)
