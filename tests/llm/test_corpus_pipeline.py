from corpus_pipeline import STAGES, run


def test_stages_pass_on_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    counts = [docs.count()]
    for _, stage in STAGES[:-1]:
        kept = stage(spark, docs, small_dir).checkpoint()
        assert dict(kept.dtypes) == dict(docs.dtypes)
        docs = kept
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and 0 < counts[-1] < counts[0]
    assert docs.where("text rlike '[a-z0-9]@[a-z0-9]+[.]example'").count() == 0
    assert run(spark, small_dir).select("doc_id").distinct().count() == counts[-1]
