import random

from pyspark.sql import functions as F

from basketry.llm.quality import RESULT_COLUMNS, drop_low_quality, fit_quality_model

WORDS = "river stone quiet garden morning letter window carries under bright silver evening paper travels".split()


def made_up_documents(spark, n=600, seed=4):
    """Sentences, and junk made up for the test: shouting, symbols or one word over and over."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        words = [rng.choice(WORDS) + rng.choice(["", "", ",", "."]) for _ in range(rng.randint(5, 200))]
        good = i % 5 != 0
        if not good:
            words = [[w.upper() + "!!" for w in words], [w + "$%#" for w in words], words[:1] * len(words)][i % 3]
        rows.append((i, " ".join(words), f"host{i % 3}", None if i % 4 else "path", int(good)))
    docs = spark.createDataFrame([r[:4] for r in rows], "doc_id long, text string, source string, lang string")
    return docs, spark.createDataFrame([(r[0], r[4]) for r in rows], "doc_id long, quality int")


def test_held_out_documents_are_told_apart(spark):
    docs, labels = made_up_documents(spark)
    judged = fit_quality_model(docs, labels.where("doc_id % 2 = 0")).judge(docs)
    right = judged.join(labels.withColumnRenamed("quality", "label"), "doc_id").where("doc_id % 2 = 1")
    assert right.where("kept = (label = 1)").count() >= 0.97 * right.count()


def test_a_large_bad_site_weighs_more_than_a_small_one(spark):
    docs, labels = made_up_documents(spark)
    bad = docs.where("doc_id % 5 = 0")
    places = (docs.union(bad.withColumn("source", F.lit("large")))
              .union(bad.orderBy("doc_id").limit(2).withColumn("source", F.lit("small"))))
    judged = fit_quality_model(places, labels).judge(places).groupBy("source").agg(F.avg("site_score")).collect()
    share = dict(map(tuple, judged))
    assert share["large"] < share["small"] < share["host0"]


def test_odd_rows_and_clashing_columns(spark):
    docs, labels = made_up_documents(spark, 60)
    odd = spark.createDataFrame([(None, None, None, None), (7, "", "new", "new"), (7, "", "new", "new"), (8, "w " * 90_000, "x", None)],
                                docs.schema)
    both = docs.union(odd).withColumn("kept", F.lit("own")).withColumn("_n", F.lit(1))
    judged = fit_quality_model(docs, labels).judge(both)
    assert judged.count() == 64 and judged.where("quality is null or isnan(quality)").count() == 0
    assert judged.columns == [*docs.columns, "_n", *RESULT_COLUMNS]
    stay = drop_low_quality(both, labels)
    assert stay.columns == both.columns and 0 < stay.count() < 64


def test_without_labels_or_documents_nothing_is_dropped(spark):
    docs, labels = made_up_documents(spark, 40)
    assert drop_low_quality(docs, labels.limit(0)).count() == 40
    assert drop_low_quality(docs.limit(0), labels).count() == 0
