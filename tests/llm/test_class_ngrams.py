import math
import random
from collections import Counter

import numpy as np
import pytest

from basketry.llm.class_ngrams import (CLASS_SHARE, WordNumbers, count_beside, exchange, fit_class_model, left_out_score,
                                       score_texts)


def two_languages(n=400, seed=2):
    """Texts made up for the test, each with words of one of two languages."""
    rng = random.Random(seed)
    kinds = ([f"a{i}" for i in range(40)], [f"b{i}" for i in range(40)])
    return [(i, " ".join(rng.choice(kinds[i % 2]) for _ in range(rng.randint(3, 60)))) for i in range(n)]


def test_neighbours_are_the_words_directly_beside(spark, monkeypatch):
    monkeypatch.setattr("basketry.llm.class_ngrams.PART", 2)
    texts = [[3, 1, 0, 0], [4, 3, 3, 0], [2, 0]]
    rows = spark.createDataFrame([(np.array(t, np.int32).tobytes(),) for t in texts], "movers binary").repartition(2)
    classes = np.array([0, 1, 1, 2, 0])
    after, before = np.zeros((5, 3)), np.zeros((5, 3))
    for text in texts:
        for a, b in zip([0, *text], text):
            after[a, classes[b]] += 1
            before[b, classes[a]] += 1
    found = count_beside(rows, classes, 3)
    assert (found[0] == after).all() and (found[1] == before).all()


def test_exchange_separates_words_that_follow_each_other():
    after = np.zeros((4, 2))
    classes = np.array([0, 1, 0, 1])
    pairs = np.array([[0, 0, 9, 0], [0, 0, 0, 9], [9, 0, 0, 0], [0, 9, 0, 0]])
    np.add.at(after.T, classes, pairs.T)
    before = np.zeros((4, 2))
    np.add.at(before.T, classes, pairs)
    moved = exchange(after, before, classes, 2, 4)
    assert moved[0] == moved[2] != moved[1] == moved[3]


def test_rare_words_join_the_words_they_resemble():
    """Ten rare words behave like word 0 and ten like word 1."""
    pairs = np.array([[50, 900], [900, 50]])
    after = np.concatenate([pairs, np.tile([[0, 3]], (10, 1)), np.tile([[3, 0]], (10, 1)), [[0, 0]]])
    before = np.concatenate([pairs.T, np.tile([[0, 3]], (10, 1)), np.tile([[3, 0]], (10, 1)), [[0, 0]]])
    moved = exchange(after, before, np.arange(23) % 2, 2, 2)
    assert set(moved[2:12]) == {moved[0]} != {moved[1]} == set(moved[12:22])


def test_left_out_score_prefers_classes_that_tell_something():
    strong, none = np.array([[5.0, 95.0], [95.0, 5.0]]), np.full((2, 2), 50.0)
    assert left_out_score(strong) > left_out_score(none)
    # Splitting classes without a difference between the halves only spreads the counts.
    assert left_out_score(np.kron(none, np.full((2, 2), 0.25))) + none.sum() * np.log(0.5) < left_out_score(none)


def test_scores_follow_their_definition(spark):
    rows = [*two_languages(), (900, None), (901, ""), (902, "A1 unseen\ta2"), (902, "A1 unseen\ta2"), (None, "b1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    train = docs.where("doc_id < 350")
    model = fit_class_model(train, choices=(2, 4))
    counts = Counter(w for i, t in rows if i is not None and i < 350 for w in [*t.split(), ""])
    n, v = sum(counts.values()), len(counts)
    assert (model.tokens, model.words) == (n, v)

    numbers = WordNumbers(model.held, model.shared)
    words = {bytes(r.word): (r.n, model.classes[numbers[bytes(r.word)]]) for r in model.vocabulary.collect()}
    assert {w.decode(): c for w, (c, _) in words.items()} == counts
    chance = {(k, w): (n + v) / (n + v + 1) * m * (CLASS_SHARE * model.transitions[k, c] / model.class_tokens[c] + (1 - CLASS_SHARE) / n)
              for k in range(len(model.transitions)) for w, (m, c) in words.items()}
    for k in range(len(model.transitions)):
        assert sum(chance[k, w] for w in words) + 1 / (n + v + 1) == pytest.approx(1)

    def by_hand(text):
        context, base, score = model.classes[0], 0.0, 0.0
        for w in [*(text or "").lower().split(), ""]:
            base += math.log10((counts[w] + 1) / (n + v + 1))
            score += math.log10(chance.get((context, w.encode()), 1 / (n + v + 1)))
            context = model.classes[numbers[w.encode()]]
        return base, score

    found = score_texts(docs, model).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        assert (r.base_score, r.score) == pytest.approx(by_hand(texts[r.doc_id]))
    assert {(r.n_tokens, r.n_known) for r in found if r.doc_id == 902} == {(4, 3)}
    held_out = [r for r in found if r.doc_id is not None and 350 <= r.doc_id < 400]
    assert sum(r.score for r in held_out) > 0.9 * sum(r.base_score for r in held_out)


def test_rare_words_are_joined(spark, monkeypatch):
    docs = spark.createDataFrame(two_languages(60), "doc_id long, text string")
    for name in ("SINGLY_SHARE", "OWN_SHARE"):
        monkeypatch.setattr(f"basketry.llm.class_ngrams.{name}", 60)
    whole = fit_class_model(docs, choices=(4,))
    monkeypatch.setattr("basketry.llm.class_ngrams.HELD_SHARE", 60)
    model = fit_class_model(docs, choices=(4,))
    assert 1 < len(model.held) < len(whole.held) == model.words
    joined = sorted(map(tuple, score_texts(docs, model).collect()))
    monkeypatch.undo()
    held = sorted(map(tuple, score_texts(docs, whole).collect()))
    assert [r[:3] for r in held] == [r[:3] for r in joined]
    assert np.array([r[3:] for r in held]) == pytest.approx(np.array([r[3:] for r in joined]))


def test_words_that_end_alike_move_together():
    numbers = WordNumbers({b"": 0, b"the": 1}, 1000)
    assert numbers[b"the"] == 1 and numbers[b"hopefully"] == numbers[b"carefully"] != numbers[b"hopeless"]
    assert min(map(numbers.__getitem__, [b"a", b"carefully"])) >= 2


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = fit_class_model(docs.limit(0))
    assert [tuple(r) for r in score_texts(docs, model).collect()] == [(1, 3, 0, 0.0, 0.0)]
    assert score_texts(docs.limit(0), model).count() == 0
