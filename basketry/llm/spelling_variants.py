"""Groups of spelling variants: words that differ in one letter point to their most frequent neighbour.

Neighbours are found with a bit-sliced position index.  For every position and letter one bitset marks
the words that have the letter there.  Reading a word letter by letter, four bitsets follow all other
words at once: those without an error so far, and those with one letter replaced, added or missing,
whose bits are looked up at the same, the next or the previous position.

Two words that differ in one letter agree in their first or in their second half.  So the index is
built for each half word and length, and no word meets the whole vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from math import ceil, log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.columns import whole_text

# Letters of Western European languages; A-Z are put in lower case before.
LETTERS = re.compile("[a-zÀ-ÿ]+")

# Distinct words that a task counts before it passes its counts on.
_HELD_WORDS = 200_000


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``: runs of letters in all texts, with A-Z in lower case, and how often each occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch[0]:
                found.update(LETTERS.findall(text.as_py().encode().lower().decode()))
                if len(found) > _HELD_WORDS:
                    yield _counts(found)
                    found = Counter()
        yield _counts(found)

    counted = docs.select(whole_text(text_col)).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _counts(found: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])


class PositionIndex:
    """Bitsets of words for every position and letter; bit i stands for the i-th word."""

    def __init__(self, words: list[str]):
        self.every = (1 << len(words)) - 1
        self.letters: dict[tuple[int, str], int] = {}
        self.lengths: dict[int, int] = {}
        for i, word in enumerate(words):
            bit = 1 << i
            self.lengths[len(word)] = self.lengths.get(len(word), 0) | bit
            for place in enumerate(word):
                self.letters[place] = self.letters.get(place, 0) | bit

    def neighbours(self, word: str, head: int = 0) -> tuple[int, int, int, int]:
        """Words with one letter of ``word`` replaced, with one added and with one missing.

        The last bitset marks the words that agree in the first ``head`` letters.
        """
        at = self.letters.get
        exact, replaced, added, missing, agree = self.every, 0, 0, 0, self.every
        for i, letter in enumerate(word):
            here = at((i, letter), 0)
            replaced = replaced & here | exact & ~here
            added = (added | exact) & at((i + 1, letter), 0)
            missing = missing & at((i - 1, letter), 0) | exact
            exact &= here
            if i + 1 == head:
                agree = exact
        size = self.lengths.get
        return (replaced & size(len(word), 0), (added | exact) & size(len(word) + 1, 0),
                missing & size(len(word) - 1, 0), agree)


def _near_words(rows: Iterator[tuple[str, int, str, str, int]]) -> Iterator[tuple[str, int, str, int]]:
    """Word, near words found, and the most frequent of them with its count.

    ``rows`` come in order of side, shorter length and half; then the most frequent words go first, so
    that the lowest bit marks the best neighbour.
    """
    for (side, length, _), group in groupby(rows, key=lambda row: row[:3]):
        members = [row[3:] for row in group]
        if len(members) == 1:
            continue
        index = PositionIndex([word for word, _ in members])
        for word, _ in members:
            replaced, added, missing, agree = index.neighbours(word, length // 2)
            # Two words of one length are compared where that is the shorter length.
            near = replaced | added if len(word) == length else missing
            if side == "tail":
                near &= ~agree
            if near:
                best, n = members[(near & -near).bit_length() - 1]
                yield word, near.bit_count(), best, n


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``near_n`` and ``near``: how many words differ from it in one letter, and the
    most frequent of them (ties: the first in code-point order).  Words without any are left out.

    ``words`` has a row for each distinct ``word`` of two or more letters with its count ``n``.
    """
    size = F.char_length("word")
    halves = [F.struct(F.lit(side).alias("side"), short.alias("short"), half.alias("half"))
              for short in (size, size - 1)
              for side, half in (("head", F.substring("word", F.lit(1), F.floor(short / 2).cast("int"))),
                                 ("tail", F.right("word", short - F.floor(short / 2))))]
    dealt = (words.select(F.explode(F.array(*halves)).alias("place"), "word", "n").select("place.*", "word", "n")
             .repartition("side", "short", "half").sortWithinPartitions("side", "short", "half", F.desc("n"), "word"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found: list[tuple[str, int, str, int]] = []
        for result in _near_words(rows):
            found.append(result)
            if len(found) == 10_000:
                yield _near_batch(found)
                found = []
        yield _near_batch(found)

    found = dealt.mapInArrow(compare, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
            .select("word", "n_near", (-F.col("best.less")).alias("near_n"), "best.near"))


def _near_batch(found: list[tuple[str, int, str, int]]) -> pa.RecordBatch:
    types = {"word": pa.string(), "n_near": pa.int64(), "near": pa.string(), "near_n": pa.int64()}
    columns = zip(*found) if found else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3,
                      times: int = 2) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` for the words of all texts.

    Words have at least ``min_letters`` letters and occur at least ``min_count`` times.  A word's
    ``form`` is its most frequent near word, if that is at least ``times`` (2 or more) as frequent; ``root`` is
    the end of the chain of forms, or the word itself.  ``n_near`` is 0 for words without near words.
    Null and empty texts have no words, repeated rows count each, and an empty table gives an empty
    result.
    """
    if times < 2 or min_letters < 2:
        raise ValueError("times and min_letters must be at least 2")
    words = (count_words(docs, text_col).where((F.char_length("word") >= min_letters) & (F.col("n") >= min_count))
             .checkpoint())
    is_form = F.col("near_n") >= times * F.col("n")
    linked = (words.join(near_words(words), "word", "left")
              .select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                      F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n"))
              .checkpoint())
    # Counts double along a chain, so its length is bounded, and each pass doubles the steps taken.
    steps = log2(max(2, linked.agg(F.max("n")).first()[0] or 2)) + 1
    roots = linked.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(steps))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return (linked.join(roots, "word", "left")
            .select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")))
