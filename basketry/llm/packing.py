"""Training sequences of binary lengths that never cross documents.

Each document's ids are cut into full sequences and then into pieces whose lengths are the
powers of two in the rest's binary form.  Every piece is a sequence of its own, so there is no
padding and no attention across documents; a training run takes each batch from the bucket of
one length.  Documents are cut where they lie, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.word_bpe import WordBpe, text_groups

SEQUENCE_TOKENS = 2048

RESULT_COLUMNS = {"start": "long", "length": "long", "tokens": "binary", "doc_tokens": "long"}


def piece_lengths(n_tokens: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """Full sequences first, then the powers of two that make up the rest, largest first."""
    rest = n_tokens % longest
    return [longest] * (n_tokens // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, longest: int = SEQUENCE_TOKENS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per sequence: ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``tokens`` (its ids as little-endian 32-bit numbers), ``doc_tokens`` and ``sequence_id``.

    ``longest`` is a power of two.  A document's ids are followed by ``end_id``, so a null or
    empty text gives one sequence of one id.  Repeated or null identifiers are packed like any
    other; an empty table gives no sequence.  ``length`` names the bucket: write with
    ``partitionBy("length")`` to store the buckets apart.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest sequence must be a power of two, not {longest}")
    model = docs.sparkSession.sparkContext.broadcast(WordBpe(tokenizer_path))
    end = end_id.to_bytes(4, "little")
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_groups(batch.column(1)):
                rows, starts, lengths, tokens, totals = [], [], [], [], []
                for row, ids in enumerate(model.value.encode(texts), done):
                    ids += end
                    sizes = piece_lengths(len(ids) // 4, longest)
                    at = np.cumsum([0, *sizes]).tolist()
                    rows += [row] * len(sizes)
                    starts += at[:-1]
                    lengths += sizes
                    tokens += [ids[a * 4:b * 4] for a, b in zip(at, at[1:])]
                    totals += [at[-1]] * len(sizes)
                done += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                     pa.array(tokens, pa.binary()), pa.array(totals, pa.int64())], names=["doc_id", *RESULT_COLUMNS])

    schema = ", ".join([f"doc_id {id_type}", *(f"{name} {kind}" for name, kind in RESULT_COLUMNS.items())])
    return (docs.select(F.col(id_col), F.col(text_col)).mapInArrow(cut, schema)
            .withColumn("sequence_id", F.monotonically_increasing_id()))
