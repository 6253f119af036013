"""Ranked lexical search: the documents with the highest scores for each query.

A document's impact on a term grows with the term's share of the text and with its rarity in the
corpus; a score adds up the impacts of the query's terms.  That makes a score the inner product of
the query's term counts with the document's impact vector, and the best inner products are found
without scoring every document:

* Impact vectors are ordered by length and cut into buckets.  By the Cauchy-Schwarz inequality a
  bucket whose longest vector is too short for a query's current worst hit is skipped, and so are
  all later ones.
* Inside a bucket the impacts on the query's rarest terms are known, and the rest of the vector bounds
  what the other terms can add.
* Documents that pass both bounds are scored in whole numbers.

Queries are taken in blocks of bounded size.  Each block reads all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from basketry.llm.columns import shuffle_partitions, whole_text
from basketry.session import fresh_work_path

# Queries, and distinct terms, that are searched for in one pass over the documents.
QUERY_BLOCK = 4096
TERM_BLOCK = 200_000

# Documents of one bucket, and of the first search, which sets the scores to beat.
BUCKET = 2048
FIRST_SEARCH = 8192

# Rarest terms of a query whose impacts are looked up before a document is scored.
FOCUS = 8

# Room for rounding in bounds, which are floating-point numbers.
_ROOM = 1 + 1e-9

_LAST = np.iinfo(np.int64).max
_TO_TERMS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def terms_of(text: str) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.encode().translate(_TO_TERMS).split()


@dataclass(frozen=True)
class _Search:
    """Queries of one block with the corpus figures that scores depend on."""

    queries: list[tuple[np.ndarray, np.ndarray]]
    weights: np.ndarray
    documents: int
    tokens: int
    k: int

    def impacts(self, lengths: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Impact of each (document length, term, occurrences), in whole numbers."""
        damping = 75 + 25 * lengths * self.documents // self.tokens
        return self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * damping))

    def vectors(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """End of each document's entries, their terms and their impacts."""
        terms = batch["_terms"].flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        counts = batch["_counts"].flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        sizes = batch["_terms"].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        lengths = np.repeat(batch["_tokens"].to_numpy(zero_copy_only=False), sizes)
        return np.cumsum(sizes), terms, self.impacts(lengths, terms, counts)

    def lengths(self, batch: pa.RecordBatch) -> np.ndarray:
        """Length of each document's impact vector."""
        ends, _, impacts = self.vectors(batch)
        sums = np.r_[0.0, np.cumsum(impacts.astype(np.float64) ** 2)]
        return np.sqrt(np.maximum(sums[ends] - sums[np.r_[0, ends[:-1]]], 0.0)) if len(ends) else np.zeros(0)

    def search(self, batches: Iterator[pa.RecordBatch], to_beat: list[int]) -> Iterator[pa.RecordBatch]:
        """Each query's best documents of one partition, which is ordered by falling vector length."""
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(self.queries)
        to_beat = list(to_beat)
        for batch in batches:
            for at in range(0, batch.num_rows, BUCKET):
                self._search_bucket(batch.slice(at, BUCKET), best, to_beat)
        numbers = np.repeat(np.arange(len(best), dtype=np.int32), [len(b[0]) for b in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(numbers), pa.array(np.concatenate([b[1] for b in best])), pa.array(np.concatenate([b[0] for b in best]))],
            names=["_query", "_id", "score"])

    def _search_bucket(self, bucket: pa.RecordBatch, best: list[tuple[np.ndarray, np.ndarray]], to_beat: list[int]) -> None:
        ids = bucket["_id"].to_numpy(zero_copy_only=False)
        norms = bucket["_norm"].to_numpy(zero_copy_only=False)
        ends, terms, impacts = self.vectors(bucket)
        begins = np.r_[0, ends[:-1]]
        by_term = np.argsort(terms, kind="stable")
        sorted_terms = terms[by_term]
        owners = np.repeat(np.arange(len(ids)), ends - begins)[by_term]
        listed = impacts[by_term]
        wanted = np.zeros(len(self.weights), dtype=np.int64)
        for number, (own, repeats) in enumerate(self.queries):
            if not len(own) or np.sqrt(np.sum(repeats.astype(np.float64) ** 2)) * norms.max() * _ROOM < to_beat[number]:
                continue
            known, squares = np.zeros(len(ids)), np.zeros(len(ids))
            lows = np.searchsorted(sorted_terms, own[:FOCUS], "left")
            highs = np.searchsorted(sorted_terms, own[:FOCUS], "right")
            for low, high, times in zip(lows, highs, repeats):
                known[owners[low:high]] += times * listed[low:high].astype(np.float64)
                squares[owners[low:high]] += listed[low:high].astype(np.float64) ** 2
            rest = np.sqrt(np.sum(repeats[FOCUS:].astype(np.float64) ** 2))
            # Rounding of the squares counts against the whole vector's length.
            left = np.sqrt(np.maximum(norms ** 2 * _ROOM - squares, 0.0))
            passed = np.flatnonzero((known + rest * left) * _ROOM >= to_beat[number])
            sizes = (ends - begins)[passed]
            passed, sizes = passed[sizes > 0], sizes[sizes > 0]
            if not len(passed):
                continue
            firsts = np.cumsum(sizes) - sizes
            entries = np.repeat(begins[passed] - firsts, sizes) + np.arange(sizes.sum())
            wanted[own] = repeats
            scores = np.add.reduceat(impacts[entries] * wanted[terms[entries]], firsts)
            wanted[own] = 0
            good = scores >= to_beat[number]
            scores = np.r_[best[number][0], scores[good]]
            found = np.r_[best[number][1], ids[passed[good]]]
            order = np.lexsort((found, -scores))[:self.k]
            best[number] = scores[order], found[order]
            if len(order) == self.k:
                to_beat[number] = max(to_beat[number], int(scores[order[-1]]))


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple[object, list[bytes]]]]:
    """Identifier and terms of the queries, in blocks of bounded size."""
    block: list[tuple[object, list[bytes]]] = []
    seen: set[bytes] = set()
    for name, text in queries.toLocalIterator():
        terms = terms_of(text)
        if block and (len(block) == QUERY_BLOCK or len(seen) + len(set(terms)) > TERM_BLOCK):
            yield block
            block, seen = [], set()
        block.append((name, terms))
        seen.update(terms)
    if block:
        yield block


def _count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Number of terms of each document that has any, and how often it holds those of ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tokens, terms, counts = [], [], [], []
            for name, text in zip(batch["_id"].to_pylist(), batch["_text"]):
                found = terms_of(text.as_py())
                if found:
                    known = [(vocabulary[t], n) for t, n in Counter(found).items() if t in vocabulary]
                    ids.append(name)
                    tokens.append(len(found))
                    terms.append([t for t, _ in known])
                    counts.append([n for _, n in known])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(tokens, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32()))], names=["_id", "_tokens", "_terms", "_counts"])

    return docs.mapInArrow(count, "_id long, _tokens long, _terms array<int>, _counts array<int>")


def _search_block(docs: DataFrame, block: list[tuple[object, list[bytes]]], k: int) -> DataFrame:
    """``_query`` (place in ``block``), ``rank``, ``_id`` and ``score`` of each query's best documents."""
    spark = docs.sparkSession
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, terms in block for t in terms}))}
    path = fresh_work_path(spark, "search", "terms")
    _count_terms(docs, vocabulary).write.parquet(path)
    counted = spark.read.parquet(path)
    documents, tokens = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("_tokens"), F.lit(1))).first()
    holders = np.zeros(len(vocabulary), dtype=np.int64)
    for term, n in counted.select(F.explode("_terms").alias("t")).groupBy("t").count().collect():
        holders[term] = n
    weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], dtype=np.int64)
    queries = []
    for _, terms in block:
        own = sorted(Counter(vocabulary[t] for t in terms).items(), key=lambda item: (-weights[item[0]], item[0]))
        queries.append((np.array([t for t, _ in own], dtype=np.int64), np.array([n for _, n in own], dtype=np.int64)))
    plan = _Search(queries, weights, documents, tokens, k)

    @F.arrow_udf("double")
    def vector_length(tokens: pa.Array, terms: pa.Array, counts: pa.Array) -> pa.Array:
        return pa.array(plan.lengths(pa.RecordBatch.from_arrays([tokens, terms, counts], names=["_tokens", "_terms", "_counts"])))

    schema = "_query int, _id long, score long"
    measured = counted.withColumn("_norm", vector_length("_tokens", "_terms", "_counts"))
    longest_first = [F.col("_norm").desc(), F.col("_id")]
    # A score above 0 is always needed.
    to_beat = [1] * len(block)
    first = measured.orderBy(*longest_first).limit(FIRST_SEARCH)
    hits = first.mapInArrow(lambda batches: plan.search(batches, to_beat), schema)
    for number, n, least in hits.groupBy("_query").agg(F.count(F.lit(1)), F.min("score")).collect():
        if n == k:
            to_beat[number] = least
    ordered = measured.repartitionByRange(shuffle_partitions(docs), *longest_first).sortWithinPartitions(*longest_first)
    hits = ordered.mapInArrow(lambda batches: plan.search(batches, to_beat), schema)
    best_first = Window.partitionBy("_query").orderBy(F.col("score").desc(), "_id")
    return hits.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                     query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """``query_id_col``, ``rank``, ``id_col`` and ``score`` of the ``k`` best documents for each query.

    Only scores above 0 count, and equal scores go by ascending ``id_col``, which holds whole numbers.
    Ranks are unique and start at 1.  A term that the query repeats counts as often.  Null texts have no
    terms; a query without terms, or without a match, gives no row.  Every row of ``docs`` and of
    ``queries`` stands for itself, also when identifiers repeat; documents with a null identifier come
    last among equal scores.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType
    query_field = queries.schema[query_id_col]
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(int(_LAST))).alias("_id"), whole_text(text_col).alias("_text"))
    results = []
    for block in _query_blocks(queries.select(query_id_col, whole_text(query_text_col))):
        if not any(terms for _, terms in block):
            continue
        names = spark.createDataFrame([Row(i, name) for i, (name, _) in enumerate(block)],
                                      f"_query int, _name {query_field.dataType.simpleString()}")
        results.append(_search_block(texts, block, k).join(F.broadcast(names), "_query"))
    if not results:
        results = [spark.createDataFrame([], f"_name {query_field.dataType.simpleString()}, rank int, _id long, score long")]
    return reduce(DataFrame.unionByName, results).select(
        F.col("_name").alias(query_id_col), "rank",
        F.when(F.col("_id") != int(_LAST), F.col("_id")).cast(id_type).alias(id_col), "score")
