"""Byte-pair encoding with word ends, for documents in Spark columns.

A tokenizer file names the vocabulary and the merges in order of rank.  Words are encoded many
at a time: each is a row of adjacent part ids beside the ranks of its neighbouring pairs.  The
smallest rank of every row is merged by deleting one boundary and looking up the two ranks
beside it, until no pair of the row can merge.  Words longer than ``SHORT_WORD`` bytes would
make such scans slow, so a heap of pairs merges them in the same order.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SHORT_WORD = 64
NO_RANK = np.int32(2**31 - 1)
WORD_END = "</w>"

# Words, and pieces of text between white space, that a Python worker remembers; the older half is
# forgotten when a memory is full.
REMEMBERED_WORDS = 700_000

# Characters of text whose words are looked up together.
GROUP_CHARS = 2_000_000

# Text below this character is already composed, and its letters are the same in every version
# of Unicode.  Other text is split by the tokenizer library's own rules.
SETTLED_BELOW = "\u0250"

# Separators that str.split() takes for white space although Unicode does not.
_INFORMATION_SEPARATORS = regex.compile("[\x1c-\x1f]")
_WHITE_SPACE = regex.compile(r"\p{White_Space}+")


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: the byte's
    own character where that is visible, else the next one from U+0100 on."""
    visible = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one tokenizer file with word ends and lower-cased text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END or spec["decoder"]:
            raise ValueError(f"{path} is not a BPE vocabulary with word ends and no decoder")
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (vocab | self.special).items()}
        self.pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")
        self.rules = json.dumps(spec | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}})
        alphabet = byte_alphabet()
        self.inner = np.array([vocab[c] for c in alphabet], dtype=np.int64)
        self.last = np.array([vocab[c + WORD_END] for c in alphabet], dtype=np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self._prepare()

    def _prepare(self) -> None:
        self._words = regex.compile(self.pattern)
        self._library = Tokenizer.from_str(self.rules)
        self._bytes = {c: b for b, c in enumerate(byte_alphabet())}
        self._specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._known: dict[str, bytes] = {}
        self._special_ids: dict[str | bytes, bytes] = {name: i.to_bytes(4, "little") for name, i in self.special.items()}
        self._ids = dict(self._special_ids)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids; negative ids stand for no part."""
        keys = left << 32 | np.maximum(right, 0)
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        found = (self.pair_keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(found, self.pair_ranks[at], NO_RANK)

    def _encode_short(self, words: list[bytes], width: int) -> list[bytes]:
        """Ids of words of at most ``width`` bytes, as little-endian 32-bit numbers."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), dtype=np.uint8).reshape(-1, width)
        column = np.arange(width)
        parts = np.where(column < lengths[:, None], self.inner[raw], -1)
        rows = np.arange(len(words))
        parts[rows, lengths - 1] = self.last[raw[rows, lengths - 1]]
        parts = np.concatenate([parts, np.full((len(words), 1), -1)], axis=1)
        ranks = np.concatenate([self._ranks(parts[:, :-1], parts[:, 1:]),
                                np.full((len(words), 1), NO_RANK)], axis=1)
        done = np.full((len(words), width), -1, dtype=np.int64)
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            active = best < NO_RANK
            done[rows[~active]] = parts[~active, :width]
            rows, parts, ranks, at, best = rows[active], parts[active], ranks[active], at[active], best[active]
            own = np.arange(len(rows))
            source = np.minimum(np.arange(width + 1) + (np.arange(width + 1) > at[:, None]), width)
            parts = np.take_along_axis(parts, source, axis=1)
            ranks = np.take_along_axis(ranks, source, axis=1)
            parts[own, at] = self.merged[best]
            ranks[own, at] = self._ranks(parts[own, at], parts[own, at + 1])
            before = np.maximum(at - 1, 0)
            ranks[own, before] = np.where(at > 0, self._ranks(parts[own, before], parts[own, at]), ranks[own, before])
        counts = (done >= 0).sum(axis=1)
        ids = done[done >= 0].astype("<u4").tobytes()
        ends = np.cumsum(counts) * 4
        return [ids[a:b] for a, b in zip((ends - counts * 4).tolist(), ends.tolist())]

    def _encode_long(self, word: bytes) -> bytes:
        """Ids of one word of any length: pairs wait in a heap, by rank and then place."""
        parts = self.inner[np.frombuffer(word, dtype=np.uint8)].tolist()
        parts[-1] = int(self.last[word[-1]])
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        first = self._ranks(np.array(parts[:-1]), np.array(parts[1:])).tolist()
        waiting = [(r, i, parts[i], parts[i + 1]) for i, r in enumerate(first) if r < NO_RANK]
        heapq.heapify(waiting)
        while waiting:
            rank, i, left, right = heapq.heappop(waiting)
            j = after[i]
            if parts[i] != left or j >= len(parts) or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(parts):
                    r = int(self._ranks(np.array([parts[a]]), np.array([parts[b]]))[0])
                    if r < NO_RANK:
                        heapq.heappush(waiting, (r, a, parts[a], parts[b]))
        return np.array([p for p in parts if p >= 0], dtype="<u4").tobytes()

    def _words_of(self, pieces: list[str]) -> tuple[list[str], list[int], list[bytes]]:
        """The pieces, the end of each one's words, and the words, found in one pass over all pieces.

        Letters tell the words of one piece from the next one's, so nothing is returned if the pattern
        leaves any out.
        """
        lowered = " ".join(pieces).lower()
        words = self._words.findall(lowered)
        word_ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)))
        piece_ends = np.cumsum(np.fromiter(map(len, lowered.split(" ")), dtype=np.int64))
        if not words or word_ends[-1] != piece_ends[-1]:
            return [], [], []
        return list(pieces), np.searchsorted(word_ends, piece_ends, "right").tolist(), " ".join(words).encode().split(b" ")

    def _learn(self, chunks: Iterable[str]) -> None:
        """Encode text pieces without white space and remember their ids."""
        plain_pieces, others = [], []
        for chunk in chunks:
            plain = "<" not in chunk and (chunk.isascii() or max(chunk) < SETTLED_BELOW)
            (plain_pieces if plain else others).append(chunk)
        names, ends, words = self._words_of(plain_pieces)
        if len(names) < len(plain_pieces):
            others += plain_pieces
        for chunk in others:
            for part in self._specials.split(chunk) if "<" in chunk and self._specials else (chunk,):
                if part in self.special:
                    words.append(part)
                elif part and max(part) < SETTLED_BELOW:
                    words += map(str.encode, self._words.findall(part.lower()))
                elif part:
                    plain = self._library.normalizer.normalize_str(part)
                    words += [bytes(map(self._bytes.__getitem__, w))
                              for w, _ in self._library.pre_tokenizer.pre_tokenize_str(plain)]
            names.append(chunk)
            ends.append(len(words))
        ids = self._ids
        by_width: dict[int, list[bytes]] = {}
        for word in (w for w in set(words) if w not in ids):
            if len(word) > SHORT_WORD:
                ids[word] = self._encode_long(word)
            else:
                by_width.setdefault(max(8, 1 << (len(word) - 1).bit_length()), []).append(word)
        for width, same_width in by_width.items():
            ids.update(zip(same_width, self._encode_short(same_width, width)))
        encoded = [ids[w] for w in words]
        for chunk, start, end in zip(names, [0, *ends], ends):
            self._known[chunk] = encoded[start] if end == start + 1 else b"".join(encoded[start:end])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers; null counts as the empty text."""
        split = [_WHITE_SPACE.split(t) if _INFORMATION_SEPARATORS.search(t) else t.split() for t in (x or "" for x in texts)]
        chunks = set().union(*split)
        if len(self._known) + len(chunks) > REMEMBERED_WORDS:
            _forget_older_half(self._known)
        if len(self._ids) > REMEMBERED_WORDS:
            _forget_older_half(self._ids)
            self._ids.update(self._special_ids)
        self._learn([c for c in chunks if c not in self._known])
        return [b"".join(map(self._known.__getitem__, chunks)) for chunks in split]

    def decode(self, ids: np.ndarray) -> str:
        """The parts' strings joined by spaces, word ends included; unknown ids are left out."""
        get = self.tokens.get
        return " ".join([t for t in map(get, ids.tolist()) if t is not None])


def _forget_older_half(memory: dict) -> None:
    for name in list(islice(memory, len(memory) // 2)):
        del memory[name]


def text_groups(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about ``GROUP_CHARS`` characters."""
    group, chars = [], 0
    for text in texts:
        group.append(text.as_py())
        chars += len(group[-1] or "")
        if chars >= GROUP_CHARS:
            yield group
            group, chars = [], 0
    if group:
        yield group


def encode_texts(docs: DataFrame, tokenizer_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add ``ids_col`` (array of int) with the token ids of each whole text.

    The ids are those of the tokenizer file's own library without added special tokens; the
    strings of special tokens inside a text become those tokens.  Null and empty texts give an
    empty array.  A column of that name is replaced; all others stay.
    """
    model = docs.sparkSession.sparkContext.broadcast(WordBpe(tokenizer_path))

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoded = [x for group in text_groups(texts) for x in model.value.encode(group)]
        ends = np.cumsum([0, *(len(x) // 4 for x in encoded)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), dtype="<i4")))

    return docs.withColumn(ids_col, ids(F.col(text_col)))


def decode_ids(encoded: DataFrame, tokenizer_path: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add ``text_col`` with the text of each id array; null and empty arrays give the empty text."""
    model = encoded.sparkSession.sparkContext.broadcast(WordBpe(tokenizer_path))

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        empty = np.zeros(0, dtype=np.int32)
        return pa.array([model.value.decode(x.values.to_numpy(zero_copy_only=False) if x.is_valid else empty) for x in ids],
                        type=pa.string())

    return encoded.withColumn(text_col, text(F.col(ids_col)))
