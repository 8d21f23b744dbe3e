import corpus_pipeline
from churnscope.llm.staging import stored


def test_stages_keep_the_columns_and_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), stored(stage(spark, kept, small_dir), name)
        assert kept.columns == docs.columns and 0.6 * before < kept.count() <= before
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, small_dir)
    assert packed.select("doc_id").distinct().count() == kept.count()


def test_documents_without_language_labels_stay(spark, small_dir):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !", None), (3, None, None), (4, "日本", None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, small_dir).collect()) == [1, 4]
