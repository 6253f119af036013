import math
import random
import re
from collections import Counter

import pytest

from basketry.llm import ranked_search
from basketry.llm.ranked_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, queries, k):
    """Every document scored for every query."""
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    total, tokens = len(counted), sum(sum(c.values()) for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    out = []
    for name, text in queries:
        scored = []
        for i, c in counted:
            damping = 75 + 25 * sum(c.values()) * total // tokens
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * damping)) for t in terms(text) if c[t])
            if score > 0:
                scored.append((-score, i))
        out += [(name, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def found(spark, docs, queries, k):
    docs = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    queries = spark.createDataFrame(queries, "item_id long, text string")
    return sorted(tuple(r) for r in search_documents(docs, queries, k).select("item_id", "rank", "doc_id", "score").collect())


def made_up_corpus(seed, count):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéÀ1", k=rng.randint(1, 6))) for _ in range(400)]
    weights = [1 / (i + 1) for i in range(len(words))]

    def prose(n):
        return rng.choice([" ", ", ", "\x85", "-"]).join(w.upper() if rng.random() < 0.1 else w for w in rng.choices(words, weights, k=n))

    docs = [(i, prose(int(rng.paretovariate(0.8)) + 3)) for i in rng.sample(range(9 * count), count)]
    return docs + [(i + 10 * count, docs[0][1]) for i in range(count // 3)], [(i, prose(rng.randint(1, 40))) for i in range(25)]


def test_equals_scoring_every_document(spark, monkeypatch):
    docs, queries = made_up_corpus(1, 600)
    docs += [(90001, None), (90002, " .,"), (90003, "")]
    queries += [(100, None), (101, "!"), (102, "nowhere"), (103, docs[5][1])]
    want = expected(docs, queries, 5)
    assert found(spark, docs, queries, 5) == want
    monkeypatch.setattr(ranked_search, "FIRST_SEARCH", 30)
    monkeypatch.setattr(ranked_search, "BUCKET", 16)
    monkeypatch.setattr(ranked_search, "QUERY_BLOCK", 10)
    assert found(spark, docs, queries, 5) == want


def test_buckets_of_short_vectors_are_skipped(spark):
    docs = [(i, "rare find" if i < 3 else f"common word{i}") for i in range(50)]
    assert found(spark, docs, [(1, "rare common")], 3) == expected(docs, [(1, "rare common")], 3)


@pytest.mark.parametrize("docs, queries", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])])
def test_empty_tables(spark, docs, queries):
    assert found(spark, docs, queries, 3) == []


def test_null_and_repeated_identifiers(spark):
    docs = spark.createDataFrame([(None, "x y", 1), (4, "x y", 1), (4, "x y", 1), (9, "z", 1)], "doc_id int, text string, score int")
    queries = spark.createDataFrame([("q", "x"), (None, "x")], "item_id string, text string")
    rows = [(r["item_id"], r["rank"], r["doc_id"]) for r in search_documents(docs, queries, 3).collect()]
    assert sorted(rows, key=str) == sorted([(q, rank, i) for q in ("q", None) for rank, i in ((1, 4), (2, 4), (3, None))], key=str)
