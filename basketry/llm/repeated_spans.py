"""Removal of passages that repeat an earlier document, by suffix order.

A string of ``length`` bytes is removed from a document if it also starts in a document with a
smaller identifier.  In the sorted order of all suffixes the nearest suffixes of earlier documents
stand at the previous and the next smaller position, so the longest previous factor of every
position, the longest string there that an earlier document holds too, follows from these two.

Suffixes are sorted in parts.  Every string of ``length`` bytes names the piece of ``ANCHOR`` bytes
in it that hashes lowest as its anchor.  Equal strings have equal anchors, so a part that holds all
strings of its anchors finds every match.  Three steps keep the parts small:

1. Documents are dealt into volumes, and each volume tells the parts the checksums of its anchors.
   Only strings whose anchor occurs twice can repeat.
2. Volumes send those strings, once for each text.  What repeats inside a volume is settled there,
   so a passage that very many documents share reaches its part once for each volume.
3. Parts sort the suffixes and send back the repeated runs, and volumes cut them out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.columns import shuffle_partitions, whole_text

ANCHOR = 24

# Text of one volume, and positions whose hashes are held at a time.
VOLUME_BYTES = 16 << 20
_BLOCK = 1 << 18

_LAST = np.iinfo(np.int64).max
_PLACE = np.uint64((1 << 20) - 1)

_STRINGS = np.dtype([("id", "<i8"), ("row", "<i4"), ("start", "<i8"), ("strings", "<i4"), ("anchor", "<i4")])
_RUNS = np.dtype([("row", "<i4"), ("start", "<i8"), ("strings", "<i8")])


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def anchored_strings(text: bytes, ends: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of neighbouring strings of ``length`` bytes with the same anchor, in blocks.

    ``text`` holds documents that end at ``ends``; no string crosses an end.  Gives the start of each
    run, its number of strings, the place of its anchor and the anchor's hash.
    """
    span = length - ANCHOR + 1
    for at in range(0, len(text) - length + 1, _BLOCK):
        part = text[at:at + _BLOCK + length - 1]
        eight = np.ndarray(len(part) - 7, "<u8", part, strides=(1,))
        pieces = len(part) - ANCHOR + 1
        hashes = np.zeros(pieces, dtype=np.uint64)
        for word in range(0, ANCHOR, 8):
            hashes = _mixed(hashes * np.uint64(0xD6E8FEB86659FD93) + eight[word:word + pieces])
        lowest = hashes & ~_PLACE | np.arange(pieces, dtype=np.uint64)
        width = 1
        while width * 2 <= span:
            lowest = np.minimum(lowest[:-width], lowest[width:])
            width *= 2
        if width < span:
            lowest = np.minimum(lowest[:width - span], lowest[span - width:])
        anchors = (lowest & _PLACE).astype(np.int64)
        inside = np.ones(len(anchors), dtype=bool)
        near = ends[np.searchsorted(ends, at, "right"):np.searchsorted(ends, at + len(part), "left")] - at
        crossing = (near[:, None] - np.arange(1, length)).ravel()
        inside[crossing[(crossing >= 0) & (crossing < len(anchors))]] = False
        starts = np.flatnonzero(inside)
        if len(starts):
            own = anchors[starts]
            first = np.flatnonzero(np.r_[True, (np.diff(starts) != 1) | (np.diff(own) != 0)])
            yield starts[first] + at, np.diff(np.r_[first, len(starts)]), own[first] + at, hashes[own[first]]


def longest_previous_factors(common: list[int], ids: list[int]) -> list[int]:
    """For every suffix in sorted order, the longest prefix shared with a suffix of smaller ``ids``.

    ``common[i]`` is the length of the prefix that suffixes i - 1 and i share.  One walk in each
    direction keeps the suffixes that can still be the nearest smaller one of a later suffix.
    """
    longest = [0] * len(ids)
    for order in (range(len(ids)), range(len(ids) - 1, -1, -1)):
        waiting: list[tuple[int, int]] = []
        down = order.step > 0
        for i in order:
            shared = common[i] if down else common[i + 1] if i + 1 < len(ids) else 0
            while waiting and waiting[-1][0] >= ids[i]:
                shared = min(shared, waiting.pop()[1])
            if waiting:
                longest[i] = max(longest[i], shared)
            waiting.append((ids[i], shared))
    return longest


def _repeated_in_earlier(texts: list[bytes], ids: np.ndarray, length: int) -> list[np.ndarray]:
    """For each text, which of its strings of ``length`` bytes a text with a smaller id holds too."""
    counts = np.array([len(t) - length + 1 for t in texts])
    owners = np.repeat(np.arange(len(texts)), counts)
    begins = np.cumsum([0, *map(len, texts)])[:-1]
    firsts = np.cumsum(counts) - counts
    starts = begins[owners] + np.arange(len(owners)) - firsts[owners]
    joined = np.frombuffer(b"".join(texts), dtype=np.uint8)
    padded = np.zeros((len(starts), ceil(length / 8) * 8), dtype=np.uint8)
    padded[:, :length] = np.lib.stride_tricks.sliding_window_view(joined, length)[starts]
    words = padded.view(">u8").astype(np.uint64)
    order = np.lexsort(words.T[::-1])
    ordered = padded[order, :length]
    differs = ordered[1:] != ordered[:-1]
    common = [0, *np.where(differs.any(axis=1), differs.argmax(axis=1), length).tolist()]
    found = np.zeros(len(starts), dtype=bool)
    found[order] = np.array(longest_previous_factors(common, ids[owners][order].tolist())) >= length
    return np.split(found, firsts[1:])


def _keys(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part of each anchor, and 32 bits of its hash that tell it from others there."""
    mixed = _mixed(hashes)
    return (mixed >> np.uint64(32)) % np.uint64(parts) << np.uint64(32) | mixed & np.uint64(0xFFFFFFFF)


class _Volume:
    """Some documents in order of identifier, as one text."""

    def __init__(self, table: pa.Table):
        ids = table["_id"].to_pylist()
        texts = table["_text"].to_pylist()
        order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0, texts[i]))
        self.ids = [ids[i] for i in order]
        self.texts = [texts[i] for i in order]
        self.ranks = np.array([_LAST if i is None else i for i in self.ids], dtype=np.int64)
        self.ends = np.cumsum([len(t) for t in self.texts], dtype=np.int64)
        self.begins = self.ends - [len(t) for t in self.texts]
        self.text = b"".join(self.texts)


def _by_part(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Places in ``keys`` (sorted) of each part."""
    parts = keys >> np.uint64(32)
    for chosen in np.split(np.arange(len(keys)), np.flatnonzero(np.diff(parts)) + 1):
        if len(chosen):
            yield int(parts[chosen[0]]), chosen


def _runs_of(found: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and length of each run of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, found, False].astype(np.int8)))
    yield from zip(edges[::2].tolist(), (edges[1::2] - edges[::2]).tolist())


def cut_repeated_spans(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text",
                       volume_bytes: int = VOLUME_BYTES) -> DataFrame:
    """``id_col``, ``n_bytes``, ``removed`` and ``kept`` for every row of ``docs``.

    Texts are UTF-8 bytes.  ``removed`` lists the maximal removed runs as ``start`` and ``end``
    (exclusive) in bytes, and ``kept`` is the rest, which can end inside a character.  ``length`` is
    at least 24, and identifiers are whole numbers.  Null texts count as empty.  Rows with equal
    identifiers are one document and leave each other whole; rows with a null identifier come last
    and leave each other whole, too.  An empty table gives an empty result.
    """
    if length < ANCHOR:
        raise ValueError(f"length must be at least {ANCHOR}")
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), whole_text(text_col).cast("binary").alias("_text"))
    total = rows.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    parts = max(2 * shuffle_partitions(docs), ceil(total / volume_bytes))
    volumes = rows.withColumn("_volume", F.pmod(F.xxhash64("_id", "_text"), F.lit(parts)).cast("int")).groupBy("_volume")

    def anchor_checksums(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        volume = _Volume(table)
        found = [np.unique(_keys(hashes, parts)) for *_, hashes in anchored_strings(volume.text, volume.ends, length)]
        keys = np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.uint64)
        sent = [(part, keys[chosen].astype("<u4").tobytes()) for part, chosen in _by_part(keys)]
        return pa.table({"part": pa.array([p for p, _ in sent], pa.int32()),
                         "_volume": pa.array([key[0].as_py()] * len(sent), pa.int32()),
                         "anchors": pa.array([a for _, a in sent], pa.binary())})

    def shared_anchors(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        own = [np.frombuffer(a, "<u4") for a in table["anchors"].to_pylist()]
        values, counts = np.unique(np.concatenate(own), return_counts=True)
        shared = values[counts > 1]
        sent = [(v, np.intersect1d(a, shared, assume_unique=True)) for v, a in zip(table["_volume"].to_pylist(), own)]
        sent = [(v, a) for v, a in sent if len(a)]
        return pa.table({"_volume": pa.array([v for v, _ in sent], pa.int32()),
                         "part": pa.array([key[0].as_py()] * len(sent), pa.int32()),
                         "anchors": pa.array([a.tobytes() for _, a in sent], pa.binary())})

    def candidate_strings(key: tuple[pa.Scalar, ...], table: pa.Table, shared: pa.Table) -> pa.Table:
        volume, number = _Volume(table), key[0].as_py()
        elsewhere = [np.uint64(p) << np.uint64(32) | np.frombuffer(a, "<u4").astype(np.uint64)
                     for p, a in zip(shared["part"].to_pylist(), shared["anchors"].to_pylist())]
        blocks = [(s, n, a, _keys(h, parts)) for s, n, a, h in anchored_strings(volume.text, volume.ends, length)]
        sent: list[tuple[int, bytes, bytes]] = []
        if blocks:
            starts, strings, anchors, keys = map(np.concatenate, zip(*blocks))
            values, counts = np.unique(keys, return_counts=True)
            wanted = np.union1d(values[counts > 1], np.concatenate(elsewhere) if elsewhere else values[:0])
            chosen = np.flatnonzero(np.isin(keys, wanted))
            owners = np.searchsorted(volume.ends, starts[chosen], "right")
            first: dict[bytes, int] = {}
            settled, open_, texts = [], [], []
            for i, start, count, row, rank in zip(chosen.tolist(), starts[chosen].tolist(), strings[chosen].tolist(),
                                                  owners.tolist(), volume.ranks[owners].tolist()):
                text = volume.text[start:start + count + length - 1]
                if first.setdefault(text, rank) < rank:
                    settled.append((row, start - int(volume.begins[row]), count))
                else:
                    open_.append(i)
                    texts.append(text)
            if settled:
                sent.append((-1 - number, np.array(settled, dtype=_RUNS).tobytes(), b""))
            places = np.array(open_, dtype=np.int64)
            order = np.argsort(keys[places], kind="stable")
            for part, among in _by_part(keys[places[order]]):
                own = places[order[among]]
                records = np.zeros(len(own), dtype=_STRINGS)
                records["row"] = np.searchsorted(volume.ends, starts[own], "right")
                records["id"] = volume.ranks[records["row"]]
                records["start"] = starts[own] - volume.begins[records["row"]]
                records["strings"], records["anchor"] = strings[own], anchors[own] - starts[own]
                sent.append((part, records.tobytes(), b"".join([texts[i] for i in order[among]])))
        return pa.table({"part": pa.array([s[0] for s in sent], pa.int32()),
                         "_volume": pa.array([number] * len(sent), pa.int32()),
                         "records": pa.array([s[1] for s in sent], pa.binary()),
                         "texts": pa.array([s[2] for s in sent], pa.binary())})

    def repeated_runs(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        numbers = table["_volume"].to_pylist()
        if key[0].as_py() < 0:
            return pa.table({"_volume": pa.array(numbers, pa.int32()), "runs": table["records"].combine_chunks()})
        received = []
        first: dict[bytes, tuple[int, int]] = {}
        for records, joined in zip(table["records"].to_pylist(), table["texts"].to_pylist()):
            records, at, texts = np.frombuffer(records, _STRINGS), 0, []
            for rank, count, anchor in zip(records["id"].tolist(), records["strings"].tolist(), records["anchor"].tolist()):
                text = joined[at:at + count + length - 1]
                at += len(text)
                texts.append(text)
                if text not in first or rank < first[text][0]:
                    first[text] = rank, anchor
            received.append((records, texts))
        alike: dict[bytes, list[bytes]] = {}
        for text, (_, anchor) in first.items():
            alike.setdefault(text[anchor:anchor + ANCHOR], []).append(text)
        unclear = [text for group in alike.values() if len(group) > 1 for text in group]
        found = dict(zip(unclear, _repeated_in_earlier(unclear, np.array([first[t][0] for t in unclear]), length))) if unclear else {}
        sent = []
        for number, (records, texts) in zip(numbers, received):
            runs = []
            for rank, row, start, count, text in zip(records["id"].tolist(), records["row"].tolist(), records["start"].tolist(),
                                                     records["strings"].tolist(), texts):
                if rank > first[text][0]:
                    runs.append((row, start, count))
                elif text in found:
                    runs += [(row, start + begin, n) for begin, n in _runs_of(found[text])]
            if runs:
                sent.append((number, np.array(runs, dtype=_RUNS).tobytes()))
        return pa.table({"_volume": pa.array([s[0] for s in sent], pa.int32()),
                         "runs": pa.array([s[1] for s in sent], pa.binary())})

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def cut(key: tuple[pa.Scalar, ...], table: pa.Table, repeated: pa.Table) -> pa.Table:
        volume = _Volume(table)
        runs = np.frombuffer(b"".join(repeated["runs"].to_pylist()), _RUNS)
        runs = runs[np.lexsort((runs["start"], runs["row"]))]
        # One byte between documents keeps their spans apart.
        shift = volume.begins + np.arange(len(volume.begins))
        starts = runs["start"] + shift[runs["row"]]
        ends = np.maximum.accumulate(starts + runs["strings"] + length - 1)
        opens = np.flatnonzero(np.r_[True, starts[1:] > ends[:-1]]) if len(runs) else np.zeros(0, dtype=np.int64)
        closes = ends[np.r_[opens[1:] - 1, len(runs) - 1]] if len(runs) else ends
        owners = runs["row"][opens]
        removed: list[list[dict]] = [[] for _ in volume.texts]
        for row, start, end in zip(owners.tolist(), (starts[opens] - shift[owners]).tolist(), (closes - shift[owners]).tolist()):
            removed[row].append({"start": start, "end": end})
        kept = []
        for text, spans in zip(volume.texts, removed):
            bounds = [0, *(b for s in spans for b in (s["start"], s["end"])), len(text)]
            kept.append(b"".join([text[a:b] for a, b in zip(bounds[::2], bounds[1::2])]))
        return pa.table({id_col: pa.array(volume.ids, pa.int64()),
                         "n_bytes": pa.array([len(t) for t in volume.texts], pa.int64()),
                         "removed": pa.array(removed, pa.list_(span)), "kept": pa.array(kept, pa.binary())})

    told = volumes.applyInArrow(anchor_checksums, "part int, _volume int, anchors binary")
    shared = told.groupBy("part").applyInArrow(shared_anchors, "_volume int, part int, anchors binary")
    strings = volumes.cogroup(shared.groupBy("_volume")).applyInArrow(
        candidate_strings, "part int, _volume int, records binary, texts binary")
    runs = strings.groupBy("part").applyInArrow(repeated_runs, "_volume int, runs binary")
    result = volumes.cogroup(runs.groupBy("_volume")).applyInArrow(
        cut, f"`{id_col}` long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
    return result.withColumn(id_col, F.col(id_col).cast(id_type))
