import os

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketry.llm.packing import pack_documents, piece_lengths

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@given(n=st.integers(0, 100_000), power=st.integers(0, 12))
def test_pieces_are_powers_of_two_and_add_up(n, power):
    sizes = piece_lengths(n, 1 << power)
    assert sum(sizes) == n
    assert all(s & (s - 1) == 0 and s <= 1 << power for s in sizes)
    assert sizes == sorted(sizes, reverse=True)


def test_sequences_hold_every_id_once(spark):
    texts = [None, "", "one two", "word " * 5000, "a, b. c!" * 40, "one two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = pack_documents(docs, PATH).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    library = Tokenizer.from_file(PATH)
    for doc_id, text in enumerate(texts):
        mine = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        ids = [int(i) for r in mine for i in np.frombuffer(r.tokens, "<u4")]
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in mine] == np.cumsum([0, *(r.length for r in mine)])[:-1].tolist()
        assert {r.doc_tokens for r in mine} == {len(ids)}


def test_empty_table_and_wrong_length(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, length int")
    assert pack_documents(docs, PATH).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(docs, PATH, longest=1000)
