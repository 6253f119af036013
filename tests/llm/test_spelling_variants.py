import random
import re
from collections import Counter

import pytest

from basketry.llm.spelling_variants import PositionIndex, spelling_variants


def near(a, b):
    """Whether exactly one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts, min_letters=5, min_count=3):
    """Every word compared with every other."""
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if n >= min_count and len(w) >= min_letters}
    forms, sizes = {}, {}
    for word, n in counts.items():
        others = sorted((-counts[o], o) for o in counts if near(word, o))
        sizes[word] = len(others)
        forms[word] = others[0][1] if others and -others[0][0] >= 2 * n else None
    out = []
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.append((word, n, sizes[word], forms[word], counts.get(forms[word]), root))
    return sorted(out)


def found(spark, texts, **options):
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    rows = spelling_variants(docs, **options).select("word", "n", "n_near", "form", "form_n", "root").collect()
    return sorted(tuple(r) for r in rows)


def made_up_misspellings(seed, letters="abcé"):
    """Texts of a few words, many of them with letters dropped, doubled or replaced."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(80)]
    texts = []
    for _ in range(300):
        chosen = []
        for word in rng.choices(words, [2 ** -(i % 12) for i in range(80)], k=30):
            for _ in range(rng.choice([0, 0, 0, 1, 2])):
                at = rng.randrange(len(word) + 1)
                word = word[:at] + rng.choice(["", *letters]) + word[at + rng.randint(0, 1):]
            chosen.append(word.upper() if rng.random() < 0.2 else word)
        texts.append(rng.choice([" ", "-", "7"]).join(chosen))
    return texts


def test_equals_comparing_all_words(spark):
    texts = [*made_up_misspellings(1), None, "", "é" * 40_000]
    want = expected(texts)
    assert found(spark, texts) == want
    assert sum(r[3] is not None for r in want) > 100 and any(r[5] != r[3] for r in want if r[3])


def test_other_lengths_and_counts(spark):
    texts = made_up_misspellings(2, "ab")[:60]
    for letters in (2, 6):
        assert found(spark, texts, min_letters=letters, min_count=1) == expected(texts, letters, 1)


def test_ties_go_to_the_first_word(spark):
    texts = ["wordz worda " * 6 + "words " * 3]
    assert ("words", 3, 2, "worda", 6, "worda") in found(spark, texts)


def test_empty_table_and_invalid_options(spark):
    assert found(spark, []) == []
    with pytest.raises(ValueError):
        found(spark, ["a"], times=1)


def test_position_index():
    words = ["house", "mouse", "houses", "hose", "horse", "hous"]
    replaced, added, missing, agree = PositionIndex(words).neighbours("house", 2)
    marked = [[w for i, w in enumerate(words) if bits >> i & 1] for bits in (replaced, added, missing, agree)]
    assert marked == [["mouse", "horse"], ["houses"], ["hose", "hous"], ["house", "houses", "hose", "horse", "hous"]]
