import random

import pytest

from basketry.llm.repeated_spans import cut_repeated_spans, longest_previous_factors


def expected(rows, length=50):
    """The definition, string by string."""
    first = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, text in texts:
        for s in range(len(text) - length + 1):
            gram = text[s:s + length]
            first[gram] = min(first.get(gram, i), i)
    out = []
    for i, text in texts:
        gone = bytearray(len(text))
        for s in range(len(text) - length + 1):
            if first[text[s:s + length]] < i:
                gone[s:s + length] = b"\1" * length
        spans = [(s, s + len(run)) for s, run in _runs(gone)]
        out.append((i, len(text), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(out)


def _runs(gone):
    at = 0
    while (at := gone.find(1, at)) >= 0:
        end = gone.find(0, at)
        end = len(gone) if end < 0 else end
        yield at, gone[at:end]
        at = end


def found(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return sorted((r["doc_id"], r["n_bytes"], [tuple(s) for s in r["removed"]], bytes(r["kept"]))
                  for r in cut_repeated_spans(docs, **options).collect())


def made_up_texts(seed, count):
    """Random words with passages, copies and overlapping repeats planted in them."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(60)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    passages = [prose(rng.randint(5, 40)) for _ in range(6)]
    rows = []
    for i in rng.sample(range(10 * count), count):
        kind = rng.random()
        if kind < 0.15 and rows:
            text = rng.choice(rows)[1]
        elif kind < 0.3 and rows:
            text = rng.choice(rows)[1]
            cut = rng.randint(0, len(text))
            text = text[:cut] + "#" + text[cut:]
        else:
            text = prose(rng.randint(0, 60)) + rng.choice(["", *passages]) + prose(rng.randint(0, 20)) + rng.choice(["", *passages])
        rows.append((i, text))
    return rows


def test_equals_the_definition(spark):
    rows = made_up_texts(1, 150) + [(5001, None), (5002, ""), (5003, "x" * 49), (5004, "x" * 50), (5005, "x" * 170), (5006, "x" * 51)]
    assert found(spark, rows) == expected(rows)


def test_other_length_and_small_volumes(spark):
    rows = made_up_texts(2, 60)
    assert found(spark, rows, length=24, volume_bytes=500) == expected(rows, 24)
    with pytest.raises(ValueError):
        cut_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string"), length=23)


def test_texts_longer_than_a_block_and_a_third_of_all_rows_alike(spark):
    rng = random.Random(3)
    long_text = "".join(rng.choices("abcdefgh ", k=300_000))
    rows = [(2, long_text), (1, long_text[100_000:290_000]), *((i, long_text[:70]) for i in range(10, 40)), (50, "other")]
    got = {r[0]: r[2] for r in found(spark, rows)}
    assert got[1] == [] and got[2] == [(100_000, 290_000)] and got[50] == []
    assert all(got[i] == [(0, 70)] for i in range(10, 40))


def test_repeated_and_null_identifiers_and_empty_table(spark):
    text, other = "the same passage of more than fifty bytes in each row", "a passage that only rows without identifier share, twice"
    rows = [(3, text), (3, text), (7, text), (None, text), (None, other), (None, other)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("kept", docs_column())
    got = sorted((str(r["doc_id"]), r["n_bytes"], len(r["kept"])) for r in cut_repeated_spans(docs).collect())
    assert got == sorted([("3", 53, 53), ("3", 53, 53), ("7", 53, 0), ("None", 53, 0), ("None", 56, 56), ("None", 56, 56)])
    assert found(spark, []) == []


def docs_column():
    from pyspark.sql import functions as F

    return F.lit("extra")


def test_longest_previous_factors():
    # Suffixes "aab", "ab", "abc", "b" of documents 3, 1, 2 and 1.
    assert longest_previous_factors([0, 1, 2, 0], [3, 1, 2, 1]) == [1, 0, 2, 0]
