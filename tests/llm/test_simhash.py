import random

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from basketry.llm.simhash import drop_near_copies, fingerprint, near_copies, plan_parts


def counted_bits(text, words):
    """The fingerprint by its definition, bit by bit."""
    found = text.encode().lower().split()
    shingles = [b" ".join(found[i:i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(prints, max_bits):
    """Smallest identifier reachable from each, comparing all pairs."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


@settings(max_examples=80, deadline=None)
@given(st.lists(st.sampled_from(["a", "B", "é", "word", "\t", " "]), max_size=40), st.integers(1, 5))
def test_fingerprint_follows_its_definition(words, length):
    text = " ".join(words)
    assert fingerprint(text, length) == counted_bits(text, length)


def test_long_texts_are_read_whole():
    text = "x " * 70_000 + "y z w q " * 9_000
    assert fingerprint(text, 4) == counted_bits(text, 4)


def test_parts_leave_no_close_pair_out():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 300, dtype=np.uint64)
    for total in (300, 10**6, 10**10):
        for max_bits in (0, 1, 4, 6):
            parts = plan_parts(base, total, max_bits)
            for _ in range(200):
                changed = sum(1 << int(b) for b in rng.choice(64, max_bits, replace=False))
                assert any((changed & p.bits).bit_count() <= p.threshold for p in parts)


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    rows = [(None, "no identifier"), (1, None), (2, ""), (3, " \n"), (3, " \n")]
    for i in range(10, 130):
        words = [rng.choice("abcdefghijkl") * rng.randint(1, 3) for _ in range(rng.randint(1, 90))]
        rows += [(i, " ".join(words)), (i + 1000, " ".join([*words, "tail"])), (i + 2000, " ".join(words).upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as print", "2 as component_id")
    prints = {i: fingerprint(t or "", 4) for i, t in rows if i is not None}
    label = reachable(prints, 4)
    found = near_copies(docs).collect()
    assert len(found) == len(rows)
    assert {(r["doc_id"], r["print"] % 2**64, r["component_id"]) for r in found if r["doc_id"] is not None} == {
        (i, prints[i], label[i]) for i in prints}
    assert len(set(label.values())) < len(label)
    stay = sorted(r["doc_id"] for r in drop_near_copies(docs).where("doc_id is not null").collect())
    assert stay == sorted(i for i, _ in rows if i is not None and label[i] == i)


def test_an_empty_table_gives_no_group(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
