import hashlib
import re

from pyspark.sql import functions as F

from basketry.llm.exact_copies import drop_exact_copies, mark_exact_copies


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[ \t\n\v\f\r]+", " ", text or ""), []).append(doc_id)
    out = []
    for text, ids in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, min(ids), len(ids), i == min(ids), digest) for i in ids]
    return sorted(out)


def marked(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    cols = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    return sorted(tuple(r) for r in mark_exact_copies(docs).select(*cols).collect())


def test_groups_equal_normalised_texts(spark):
    long_text = "word " * 40_000
    rows = [(9, "a  b"), (3, "a\tb"), (4, "a b"), (5, " a b"), (6, None), (7, ""), (8, "A b"),
            (10, long_text), (11, long_text + "x"), (2, long_text), (12, "a b"), (13, " "), (14, "\r\n")]
    assert marked(spark, rows) == expected(rows)


def test_text_with_a_third_of_all_rows_is_dealt_out_and_keeps_one(spark):
    rows = [(i, "the same  text" if i % 3 == 0 else f"text {i % 500}") for i in range(20, 3000)]
    assert marked(spark, rows) == expected(rows)


def test_empty_table_and_null_or_repeated_ids(spark):
    assert marked(spark, []) == []
    docs = spark.createDataFrame([(None, "x"), (None, "x"), (4, "x"), (4, "x"), (None, "y"), (None, "y")],
                                 "doc_id long, text string")
    kept = mark_exact_copies(docs).where("kept").select("text", "keep_id", "group_size").collect()
    assert sorted(map(tuple, kept)) == [("x", 4, 4), ("y", None, 2)]


def test_dropping_copies_keeps_every_input_column(spark):
    docs = (spark.createDataFrame([(1, "x", "a"), (2, "x", "b"), (3, None, "c")], "doc_id long, text string, kept string")
            .withColumn("_part", F.lit(7)))
    out = drop_exact_copies(docs)
    assert out.columns == ["doc_id", "text", "kept", "_part"]
    assert sorted(map(tuple, out.collect())) == [(1, "x", "a", 7), (3, None, "c", 7)]
