import hashlib

from basketry.llm import jobs
from tests.llm.test_ranked_search import expected as expected_hits
from tests.llm.test_repeated_spans import expected as expected_cuts


def texts(spark, folder, name, key):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]


def test_repeated_passages_of_stored_documents(spark, small_dir):
    got = sorted(tuple(r) for r in jobs.repeated_passages(spark, small_dir).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect())
    want = [(i, n, sum(e - s for s, e in spans), len(spans), hashlib.sha256(kept).hexdigest())
            for i, n, spans, kept in expected_cuts(texts(spark, small_dir, "documents", "doc_id"))]
    assert got == want and any(r[2] for r in want)


def test_benchmark_matches_of_stored_documents(spark, small_dir):
    got = sorted(tuple(r) for r in jobs.benchmark_matches(spark, small_dir).select("item_id", "rank", "doc_id", "score").collect())
    assert got == expected_hits(texts(spark, small_dir, "documents", "doc_id"), texts(spark, small_dir, "benchmark", "item_id"), 20)
