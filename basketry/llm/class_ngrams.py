"""Log-probabilities of texts under a class-based n-gram model.

Every word has a class.  The exchange method moves each word to the class that makes the corpus most
likely, given how often the word stands directly after and before words of each class.  A word's
probability is that of its class after the class of the word directly before it, times the word's share
of its class, mixed with a little of its share of all tokens.  Classes are split in two as long as that raises the score of words left out of the counts.

Counts cover every word of the training texts.  Only words that make up a fixed share of the corpus are
known to each task, which bounds their number; the counts of the others are joined.  Frequent words move
between classes on their own, and rarer ones together with those that end alike, so that every word has a
class, also one that was never seen, and all classes fit into a small array however many words there are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import compress, crc32, decompress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.word_bpe import text_groups
from basketry.session import checkpoint_root

# Ends every text and counts as a token.
END = b""

# Numbers of classes to choose from, each twice the one before, and exchange passes for each.
CLASSES = (16, 32, 64)
PASSES = 3

# Words that make up at least one in so many tokens: those that move one after the other, those that
# move on their own, and those that tasks hold in memory.
SINGLY_SHARE = 20_000
OWN_SHARE = 200_000
HELD_SHARE = 2_000_000

# Share of the class model in a word's probability; the rest is the word's share of all tokens.
CLASS_SHARE = 0.95

# Bytes at the end of rarer words by which they move together, and numbers for such endings.
ENDING = 4
SHARED_NUMBERS = 2 ** 15

# Tokens and distinct words that a task gathers before it adds them up.
GATHERED_TOKENS = 2_000_000
GATHERED_WORDS = 500_000

# Numbers whose sums travel together.
PART = 1024


def token_list(texts: list[str | None]) -> list[bytes]:
    """Words of all texts in order, with A-Z lower-cased, and ``END`` after each text."""
    tokens: list[bytes] = []
    for text in texts:
        tokens += (text or "").encode().lower().split()
        tokens.append(END)
    return tokens


def ending(word: bytes) -> int:
    """A checksum that words with the same last ``ENDING`` bytes share."""
    return crc32(word[-ENDING:])


class WordNumbers(dict):
    """A number for every word: those of ``held`` words, and after them one of ``shared`` by its ending for any other."""

    def __init__(self, held: dict[bytes, int], shared: int):
        super().__init__(held)
        self.held, self.shared = len(held), shared

    def __missing__(self, word: bytes) -> int:
        number = self.held + ending(word) % self.shared
        if len(self) < self.held + GATHERED_WORDS:
            self[word] = number
        return number

    def of(self, tokens: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, tokens), dtype=np.int64, count=len(tokens))


def count_words(docs: DataFrame, text_col: str) -> DataFrame:
    """``word`` and ``n`` for every distinct token of the texts."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def passed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                              names=["word", "n"])

        for batch in batches:
            for texts in text_groups(batch.column(0)):
                counts.update(token_list(texts))
                if len(counts) > GATHERED_WORDS:
                    yield passed_on()
                    counts.clear()
        yield passed_on()

    return (docs.select(text_col).mapInArrow(gather, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))


def _movers_in_order(docs: DataFrame, text_col: str, held: dict[bytes, int], shared: int, movers: np.ndarray) -> DataFrame:
    """``movers``: the words of all texts in order, each as the number under which it moves between classes."""
    known = docs.sparkSession.sparkContext.broadcast((held, movers.astype(np.int32)))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, movers = known.value
        numbers = WordNumbers(held, shared)
        for batch in batches:
            for texts in text_groups(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array([movers[numbers.of(token_list(texts))].tobytes()], pa.binary())], names=["movers"])

    return docs.select(text_col).mapInArrow(number, "movers binary")


def count_beside(texts: DataFrame, classes: np.ndarray, n_classes: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each mover is followed and preceded by each class; before a text stands an end.

    Tasks add up whole texts, and the sums of a part of the movers are then added as they arrive.
    """
    size, shared = len(classes), texts.sparkSession.sparkContext.broadcast(classes.astype(np.int32))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, sums = shared.value, np.zeros((2, size * n_classes), dtype=np.int32)
        waiting: list[np.ndarray] = []

        def add_waiting() -> None:
            own = np.concatenate([np.zeros(1, np.int32), *waiting])
            first, second = own[:-1], own[1:]
            sums[0] += np.bincount(first * n_classes + classes[second], minlength=size * n_classes).astype(np.int32)
            sums[1] += np.bincount(second * n_classes + classes[first], minlength=size * n_classes).astype(np.int32)
            waiting.clear()

        for batch in batches:
            for row in batch.column(0):
                waiting.append(np.frombuffer(row.as_buffer(), dtype=np.int32))
                if sum(map(len, waiting)) > GATHERED_TOKENS:
                    add_waiting()
        add_waiting()
        table = sums.reshape(2, size, n_classes)
        for start in range(0, size, PART):
            part = table[:, start:start + PART]
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([start]), pa.array([part.tobytes()], pa.binary())], names=["start", "sums"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                merged[start] = merged.get(start, 0) + np.frombuffer(part.as_buffer(), dtype=np.int32).astype(np.int64)
        # Most sums are zero, and all of them go to the driver.
        for start, part in merged.items():
            yield pa.RecordBatch.from_arrays([pa.array([start]), pa.array([compress(part.tobytes(), 1)], pa.binary())], names=["start", "sums"])

    schema, beside = "start long, sums binary", np.zeros((2, size, n_classes))
    found = texts.mapInArrow(add, schema).repartition("start").mapInArrow(merge, schema).toArrow()
    for start, part in zip(found.column(0).to_pylist(), found.column(1)):
        beside[:, start:start + PART] = np.frombuffer(decompress(part.as_py()), dtype=np.int64).reshape(2, -1, n_classes)
    return beside[0], beside[1]


def _weighted_log(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def class_pairs(after: np.ndarray, classes: np.ndarray, n_classes: int) -> np.ndarray:
    """How often each class (row) is followed by each class (column)."""
    pairs = np.zeros((n_classes, n_classes))
    np.add.at(pairs, classes, after)
    return pairs


def exchange(after: np.ndarray, before: np.ndarray, classes: np.ndarray, n_classes: int, singly: int) -> np.ndarray:
    """Classes after every word has moved to where the corpus is most likely.

    ``after`` and ``before`` say how often each word is followed and preceded by each class.  The
    ``singly`` first words move one after the other.  All others are so rare that none of them changes
    the sums of a class much, so they choose at the same time.
    """
    classes, pairs, diagonal = classes.copy(), class_pairs(after, classes, n_classes), np.arange(n_classes)
    for word in range(singly):
        right, left, own = after[word], before[word], classes[word]
        pairs[own] = np.maximum(0, pairs[own] - right)
        pairs[:, own] = np.maximum(0, pairs[:, own] - left)
        now = _weighted_log(pairs)
        rows, columns = _weighted_log(pairs + right) - now, _weighted_log(pairs + left[:, None]) - now
        both = _weighted_log(pairs[diagonal, diagonal] + right + left) - now[diagonal, diagonal]
        gain = (rows.sum(axis=1) + columns.sum(axis=0) - rows[diagonal, diagonal] - columns[diagonal, diagonal] + both)
        for margin, change in ((pairs.sum(axis=1), right.sum()), (pairs.sum(axis=0), left.sum())):
            gain -= _weighted_log(margin + change) - _weighted_log(margin)
        classes[word] = best = int(gain.argmax())
        pairs[best] += right
        pairs[:, best] += left
    right, left, smooth = after[singly:], before[singly:], pairs + 1 / n_classes
    fit = right @ np.log(smooth / smooth.sum(axis=1, keepdims=True)).T + left @ np.log(smooth / smooth.sum(axis=0))
    seen = right.sum(axis=1) > 0
    chosen = fit.argmax(axis=1)
    # Words that the texts do not have count as the rare words of the commonest class.
    chosen[~seen] = np.bincount(chosen[seen], minlength=1).argmax()
    classes[singly:] = chosen
    return classes


def left_out_score(pairs: np.ndarray) -> float:
    """Log-likelihood of all tokens, each under the counts without it, but for a part that classes don't change."""
    tokens = pairs.sum(axis=0)
    share = (tokens + 1) / (pairs.sum() + len(pairs))
    chance = (np.maximum(pairs - 1, 0) + share) / np.maximum(pairs.sum(axis=1, keepdims=True), 1)
    return float((pairs * np.log(chance)).sum() - (tokens * np.log(np.maximum(tokens - 1, 1))).sum())


def learn_classes(texts: DataFrame, size: int, singly: int, choices: tuple[int, ...], passes: int) -> tuple[np.ndarray, np.ndarray]:
    """Class of each of ``size`` movers, and the class pairs, with the number of classes that scores best."""
    best_score, best = -np.inf, None
    for n_classes in choices:
        classes = np.arange(size) % n_classes if best is None else best[0] * 2 + np.arange(size) % 2
        for _ in range(passes):
            moved = exchange(*count_beside(texts, classes, n_classes), classes, n_classes, singly)
            if (moved == classes).all():
                break
            classes = moved
        pairs = class_pairs(count_beside(texts, classes, n_classes)[0], classes, n_classes)
        score = left_out_score(pairs)
        if score <= best_score:
            break
        best_score, best = score, (classes, pairs)
    return best


def _smoothed(pairs: np.ndarray) -> np.ndarray:
    """Probability of each class (column) after each class (row), mixed with one count of its overall share."""
    share = pairs.sum(axis=0) / max(pairs.sum(), 1)
    return (pairs + share) / (pairs.sum(axis=1, keepdims=True) + 1)


@dataclass(frozen=True)
class ClassModel:
    """``vocabulary`` has ``word`` and ``n`` of every training word.  ``held`` numbers the frequent words,
    ``held_counts`` are their counts, and ``classes`` has the class of every number of ``WordNumbers``.
    ``transitions`` is the probability of each class after each."""

    vocabulary: DataFrame
    held: dict[bytes, int]
    held_counts: np.ndarray
    shared: int
    classes: np.ndarray
    transitions: np.ndarray
    class_tokens: np.ndarray
    tokens: int
    words: int


def fit_class_model(docs: DataFrame, text_col: str = "text", choices: tuple[int, ...] = CLASSES, passes: int = PASSES) -> ClassModel:
    """Learn classes and their probabilities from all texts of ``docs``; null texts count as empty.

    ``choices`` are the numbers of classes to choose from, each twice the one before."""
    checkpoint_root(docs.sparkSession)
    vocabulary = count_words(docs, text_col).checkpoint()
    total, words = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    is_end = F.col("word") == F.lit(END)
    frequent = vocabulary.where((F.col("n") * HELD_SHARE >= total) | is_end).orderBy(F.desc(is_end), F.desc("n"), "word").toArrow()
    held = {END: 0} | {word: i for i, word in enumerate(frequent.column("word").to_pylist())}
    counts = frequent.column("n").to_numpy() if len(frequent) else np.zeros(1, np.int64)

    shared = min(SHARED_NUMBERS, words + 1)
    singly, own = (max(1, int((counts[1:] * share >= total).sum()) + 1) for share in (SINGLY_SHARE, OWN_SHARE))
    rarer = [own + ending(word) % shared for word in list(held)[own:]]
    movers = np.concatenate([np.arange(own), np.array(rarer, dtype=np.int64), own + np.arange(shared)])
    texts = _movers_in_order(docs, text_col, held, shared, movers).checkpoint()
    classes, pairs = learn_classes(texts, own + shared, singly, choices, passes)
    return ClassModel(vocabulary, held, counts, shared, classes[movers], _smoothed(pairs), pairs.sum(axis=0), int(total), words)


def score_texts(docs: DataFrame, model: ClassModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every row of ``docs``.

    Scores are sums of log10 probabilities over all tokens: under single-word counts with one added
    to each, and under the class model.  Both give an unknown word the same probability, one in
    the training tokens and words together.  Null texts count as empty, which leaves the end
    token.  Repeated or null identifiers each give a row.
    """
    size = float(model.tokens + model.words + 1)
    # Log-probability of each occurrence that a word has in the training texts, by the class before it and its own.
    in_class = CLASS_SHARE * model.transitions / np.maximum(model.class_tokens, 1) + (1 - CLASS_SHARE) / max(model.tokens, 1)
    log_class = np.log10(in_class * max(size - 1, 1) / size)
    shared = docs.sparkSession.sparkContext.broadcast((model.held, model.held_counts.astype(np.float64), model.classes, log_class))
    n_shared, id_type = model.shared, docs.schema[id_col].dataType.simpleString()
    names = ["row", "id", "word", "chance", "n_tokens", "n_known", "base_score", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, counts, classes, log_class = shared.value
        numbers = WordNumbers(held, n_shared)
        base, own = np.log10((counts + 1) / size), np.log10(np.maximum(counts, 1))
        for batch in batches:
            done = 0
            for texts in text_groups(batch.column(2)):
                tokens = token_list(texts)
                ids = numbers.of(tokens)
                ends = np.flatnonzero(ids == 0)
                starts, lengths = np.concatenate([[0], ends[:-1] + 1]), np.diff(ends, prepend=-1)
                chances = log_class[classes[np.concatenate([[0], ids[:-1]])], classes[ids]]
                known = ids < len(counts)
                known[known] = counts[ids[known]] > 0
                values = np.zeros((2, len(tokens)))
                values[0, known] = base[ids[known]]
                values[1, known] = own[ids[known]] + chances[known]
                sums = np.add.reduceat(values, starts, axis=1)
                others = np.flatnonzero(~known)
                at = np.repeat(np.arange(len(texts)), lengths)[others]
                rows = pa.array(np.concatenate([np.arange(len(texts)), at]) + done)
                row_ids = batch.column(0).take(rows)
                # A text's own sums travel under a word that no text has, each with another one.
                own_keys = [b" %d" % i for i in row_ids[:len(texts)].to_pylist()]
                nothing = np.zeros(len(others))
                yield pa.RecordBatch.from_arrays([
                    row_ids, batch.column(1).take(rows), pa.array([*own_keys, *(tokens[i] for i in others.tolist())], pa.binary()),
                    pa.array(np.concatenate([np.full(len(texts), np.nan), chances[others]]), from_pandas=True),
                    pa.array(np.concatenate([lengths, nothing]).astype(np.int64)),
                    pa.array(np.concatenate([np.add.reduceat(known, starts, dtype=np.int64), nothing]).astype(np.int64)),
                    pa.array(np.concatenate([sums[0], nothing])), pa.array(np.concatenate([sums[1], nothing]))], names=names)
                done += len(texts)

    parts = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col))
             .mapInArrow(score, f"row long, id {id_type}, word binary, chance double, n_tokens long, n_known long, "
                                "base_score double, score double"))
    rare = model.vocabulary.where((F.col("n") * HELD_SHARE < model.tokens) & (F.col("word") != F.lit(END)))
    is_word, unknown = F.col("chance").isNotNull(), F.lit(float(-np.log10(size)))
    found = parts.join(rare, "word", "left").select(
        "row", "id", "n_tokens", (F.col("n_known") + F.when(F.col("n").isNotNull(), 1).otherwise(0)).alias("n_known"),
        F.when(is_word, F.log10(F.coalesce("n", F.lit(0)) + 1) + unknown).otherwise(F.col("base_score")).alias("base_score"),
        F.when(is_word, F.coalesce(F.log10("n") + F.col("chance"), unknown)).otherwise(F.col("score")).alias("score"))
    return (found.groupBy("row", "id").agg(*[F.sum(c).alias(c) for c in names[4:]])
            .drop("row").withColumnRenamed("id", id_col))
