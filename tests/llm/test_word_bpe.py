import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketry.llm.word_bpe import WordBpe, decode_ids, encode_texts

import numpy as np

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made up for the test: mixed scripts, odd white space, special tokens and very long words.
ODD_TEXTS = ["", " \n\t", "It's we'll THEY'RE 'S", "Straße ΟΔΥΣΣΕΥΣ İstanbul Ǆ", "áé ́x a\x1cb\x1f c",
             "x<|endoftext|>y <|startoftext|> <|ENDOFTEXT|>", "日本語 текст ١٢٣ 12345", "$$$$ !!! a.b,c;d " * 50,
             "abcdefgh" * 500, "$" * 3000, " a b　c\u0085d", "é<|endoftext|>́", "🙂👍🏽 zero​width"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def model():
    return WordBpe(PATH)


def test_ids_and_text_equal_the_library(spark, library):
    texts = [*ODD_TEXTS, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = decode_ids(encode_texts(docs, PATH), PATH).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_texts(docs.limit(0), PATH).collect() == []


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=200))
def test_any_text_equals_the_library(library, model, text):
    assert np.frombuffer(model.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
