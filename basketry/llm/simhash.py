"""SimHash fingerprints of word shingles, and groups of documents whose fingerprints are close.

Close fingerprints are found by the general pigeonhole principle.  The 64 bits are cut into
parts of correlated bits, and each part has its own threshold; the thresholds add up so that two
fingerprints within the allowed distance agree, up to its threshold, in at least one part.  The
thresholds are those with the least work by dynamic programming over estimated numbers of
candidates.  The estimates come from a bounded sample and decide only the speed: every pair
within the distance is found whatever they say.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.components import connected_components
from basketry.session import checkpoint_root

BITS = 64
HASH_SEED = 42

# Fingerprints from which the parts and thresholds are planned.
PLANNING_SAMPLE = 2048

# Work of shuffling one probe, counted in comparisons of two fingerprints.
PROBE_COST = 20

# Shingles whose hashes are added up together.
_BLOCK = 255 * 256

# For each byte, a 64-bit number with one of its bits, highest first, in each byte.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a text's lower-cased word shingles, as an unsigned number.

    A-Z are lower-cased and words end at spaces and the control characters from tab to carriage
    return.  A text with fewer words is one shingle; a text without words has fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = (np.cumsum([len(w) + 1 for w in words]) - 1).tolist()
    starts = [0, *(e + 1 for e in ends[:-1])]
    last = ends[shingle_words - 1:] or ends[-1:]
    digest, counts = xxhash.xxh64_digest, np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(last), _BLOCK):
        hashes = b"".join([digest(joined[s:e], HASH_SEED) for s, e in zip(starts[at:at + _BLOCK], last[at:at + _BLOCK])])
        spread = _SPREAD[np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8)]
        sums = np.add.reduceat(spread, np.arange(0, len(spread), 255), axis=0)
        counts += sums.view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(last)).tobytes(), "big")


@dataclass(frozen=True)
class Part:
    """Bits that are compared together, and in how many of them two fingerprints may differ."""

    bits: int
    threshold: int

    def flips(self) -> list[int]:
        """Every change of at most ``threshold`` of the part's bits, as signed numbers."""
        own = [1 << b for b in range(BITS) if self.bits >> b & 1]
        return [_signed(sum(chosen)) for t in range(self.threshold + 1) for chosen in combinations(own, t)]


def _signed(number: int) -> int:
    return number - (1 << BITS) if number >> (BITS - 1) else number


def _correlated_groups(bits: np.ndarray, parts: int) -> list[np.ndarray]:
    """The columns of ``bits`` in groups of almost equal size, each of columns that vary together."""
    with np.errstate(invalid="ignore", divide="ignore"):
        alike = np.abs(np.nan_to_num(np.corrcoef(bits, rowvar=False)))
    left, groups = list(range(BITS)), []
    for part in range(parts):
        group = [left.pop(int(np.argmax(alike[np.ix_(left, left)].sum(axis=0))))]
        while len(group) < len(range(part, BITS, parts)):
            group.append(left.pop(int(np.argmax(alike[np.ix_(group, left)].sum(axis=0)))))
        groups.append(np.array(group))
    return groups


def plan_parts(sample: np.ndarray, total: int, max_bits: int) -> list[Part]:
    """Parts and thresholds with the least estimated work for ``total`` distinct fingerprints.

    With thresholds t1..tm whose sum is ``max_bits - m + 1``, two fingerprints that differ in
    more than ti bits of every part differ in more than ``max_bits`` bits altogether, so no pair
    within the distance is missed.  A threshold of -1 leaves a part out.
    """
    bits = np.unpackbits(sample.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="big")[:, ::-1]
    plans = []
    for parts in range(1, max_bits + 2):
        best: dict[int, tuple[float, tuple[Part, ...]]] = {0: (0.0, ())}
        for group in (_correlated_groups(bits, parts) if len(sample) > 1 else np.array_split(np.arange(BITS), parts)):
            mask, width = sum(1 << int(b) for b in group), len(group)
            own = sample & np.uint64(mask)
            apart = np.bincount(np.bitwise_count(own[:, None] ^ own[None]).ravel(), minlength=BITS + 1)
            pairs = max(1, len(own) * (len(own) - 1))
            after = dict(best)
            for t in range(max_bits + 1):
                flips = sum(comb(width, k) for k in range(t + 1))
                near = max(flips / 2**width, (apart[:t + 1].sum() - len(own)) / pairs)
                work = (total + 1) * (PROBE_COST * flips + total * near)
                for used, (cost, chosen) in best.items():
                    to = used + t + 1
                    if to <= max_bits + 1 and (to not in after or cost + work < after[to][0]):
                        after[to] = (cost + work, (*chosen, Part(mask, t)))
            best = after
        plans.append(best[max_bits + 1])
    return list(min(plans, key=lambda plan: plan[0])[1])


def close_fingerprints(prints: DataFrame, max_bits: int, id_col: str = "node", print_col: str = "print") -> DataFrame:
    """``a`` and ``b``: identifiers of every two rows of ``prints`` that differ in 1 to ``max_bits`` bits.

    ``prints`` has one row for each distinct fingerprint.  It is read several times, so pass a
    stored table.
    """
    sample = prints.select(print_col).orderBy(F.xxhash64(print_col)).limit(PLANNING_SAMPLE).collect()
    parts = plan_parts(np.array([r[0] for r in sample], dtype=np.int64).view(np.uint64), prints.count(), max_bits)

    def keys_of(number: int, part: Part, flips: list[int]) -> Column:
        own = F.col(print_col).bitwiseAND(F.lit(_signed(part.bits)))
        return F.transform(F.lit(flips), lambda flip: F.struct(F.lit(number).alias("part"),
                                                               own.bitwiseXOR(flip).alias("value")))

    def keyed(side: str, flips: bool) -> DataFrame:
        keys = [keys_of(i, part, part.flips() if flips else [0]) for i, part in enumerate(parts)]
        return (prints.select(F.col(id_col).alias(side), F.col(print_col).alias(f"{side}_print"),
                              F.explode(F.concat(*keys)).alias("key")).select(side, f"{side}_print", "key.*"))

    close = (F.col("a_print") < F.col("b_print")) & (
        F.bit_count(F.col("a_print").bitwiseXOR(F.col("b_print"))) <= max_bits)
    left, right = keyed("a", True), keyed("b", False)
    return (left.join(right, (left["part"] == right["part"]) & (left["value"] == right["value"]) & close)
            .select("a", "b").distinct())


def add_fingerprints(docs: DataFrame, shingle_words: int, text_col: str = "text", print_col: str = "print") -> DataFrame:
    """Add ``print_col`` with the SimHash of each whole text as a (signed) long; null counts as empty."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        values = np.fromiter((fingerprint(t.as_py() or "", shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pa.array(values.view(np.int64))

    return docs.withColumn(print_col, prints(F.col(text_col)))


def fingerprint_hex(print_col: str) -> Column:
    """The fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(print_col), 16, "0"))


def near_copies(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``print`` and ``component_id`` for every row of ``docs``.

    Fingerprints of ``shingle_words`` words link at ``max_bits`` or fewer differing bits;
    ``component_id`` is the smallest identifier reachable over links.  Null texts count as empty;
    texts without words have fingerprint zero and link like any other.  Equal fingerprints are
    compared once.  Rows with repeated identifiers each give a row; null identifiers never name a
    component, so a row linked only with such rows has a null ``component_id``.  An empty table
    gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    prints = add_fingerprints(docs.select(id_col, text_col), shingle_words, text_col).select(id_col, "print").checkpoint()
    distinct = prints.groupBy("print").agg(F.min(id_col).alias("node")).checkpoint()
    joined = connected_components(close_fingerprints(distinct, max_bits), "a", "b")
    groups = (distinct.join(joined, "node", "left")
              .select("print", F.coalesce("component", "node").alias("component_id")))
    return prints.join(groups, "print").select(id_col, "print", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay: the one with the smallest identifier of each component.

    Rows that repeat that identifier are one document and stay together; rows with a null
    identifier stay, since nothing tells them from another.
    """
    found = near_copies(docs.where(F.col(id_col).isNotNull()), shingle_words, max_bits, id_col, text_col)
    dropped = found.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_dropped")).distinct()
    return docs.join(dropped, F.col(id_col) == F.col("_dropped"), "left_anti")
