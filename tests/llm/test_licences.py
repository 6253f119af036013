import random

import pytest

from basketry.llm.licences import NOTICES, fit_licence_model, scan_licences


@pytest.fixture(scope="module")
def corpus(spark):
    """Prose made up for the test from words that notices use as well."""
    rng = random.Random(1)
    words = "the of under this work is not free file may public letter code river in any version general library".split()
    lines = [" ".join(rng.choice(words) for _ in range(rng.randint(3, 40))) for _ in range(1500)]
    return spark.createDataFrame([(i, "\n".join(lines[i * 5:i * 5 + 5])) for i in range(300)], "doc_id long, text string")


@pytest.fixture(scope="module")
def model(spark, corpus):
    return fit_licence_model(spark, corpus)


def test_every_notice_is_found_at_its_place(spark, corpus, model):
    texts = [(f"é first line\n{t}\nlast line", family) for family, notices in NOTICES.items() for t in notices]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    found = scan_licences(docs, model).collect()
    assert [(r.doc_id, r.licence) for r in sorted(found)] == [(i, family) for i, (_, family) in enumerate(texts)]
    assert all(texts[r.doc_id][0].split("\n")[1] == texts[r.doc_id][0][r.start:r.end] for r in found)


def test_wrapped_notices_and_prose(spark, corpus, model):
    assert scan_licences(corpus, model).count() == 0
    wrapped = ("Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and associated\n"
               "documentation files, to deal in the Software without restriction")
    docs = spark.createDataFrame([(1, wrapped), (2, None), (3, ""), (None, wrapped), (1, wrapped), (4, "x " * 90_000 + "\n" + wrapped)],
                                 "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.licence) for r in scan_licences(docs, model).collect()) == [(0, "MIT"), (1, "MIT"), (1, "MIT"), (4, "MIT")]


def test_every_licence_of_a_paragraph_is_found(spark, model):
    mit, apache, gpl = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "Licensed under the GPL v3."
    either = "Licensed under the MIT License or "
    texts = [[("MIT", mit), ("Apache-2.0", apache)], [("Apache-2.0", apache), ("GPL", gpl), ("MIT", mit)],
             [("MIT", either.strip()), ("Apache-2.0", "the Apache License, Version 2.0.")],
             [("Apache-2.0", "Licensed under the Apache License, Version 2.0 or"), ("MIT", "the MIT License.")]]
    docs = spark.createDataFrame([(0, f"é\n{mit}\n{apache}\nend"), (1, f"{apache} {gpl}\n{mit}"),
                                  (2, f"{either}the Apache License, Version 2.0."),
                                  (3, "Licensed under the Apache License, Version 2.0 or the MIT License.")], "doc_id long, text string")
    text = {r.doc_id: r.text for r in docs.collect()}
    found = sorted(scan_licences(docs, model).collect())
    assert [[(r.licence, text[i][r.start:r.end]) for r in found if r.doc_id == i] for i in text] == texts


def test_empty_table(spark, corpus):
    assert scan_licences(corpus.limit(0), fit_licence_model(spark, corpus.limit(0))).count() == 0


def test_notices_of_no_known_family_are_unknown(spark, model):
    """Wordings of licences that the training never names, beside prose made up for the test."""
    notices = ["All rights reserved.", "Licensed under the Artistic License 2.0.",
               "This file is released under the zlib license.",
               "This library is distributed under the terms of the Microsoft Public License."]
    prose = ["The river was released from the dam in spring.", "She reserved a table for four.", "All of the rights and wrongs of the matter"]
    docs = spark.createDataFrame([(i, f"first line\n{t}\nlast line") for i, t in enumerate(notices + prose)], "doc_id long, text string")
    text = {r.doc_id: r.text for r in docs.collect()}
    found = sorted(scan_licences(docs, model).collect())
    assert [(r.doc_id, r.licence, text[r.doc_id][r.start:r.end]) for r in found] == [(i, "unknown", t) for i, t in enumerate(notices)]


def test_known_and_unknown_licences_side_by_side(spark, model):
    docs = spark.createDataFrame([(1, "Released under the MIT License.\nAll rights reserved.")], "doc_id long, text string")
    assert sorted((r.start, r.end, r.licence) for r in scan_licences(docs, model).collect()) == [(0, 31, "MIT"), (32, 52, "unknown")]


def test_every_paragraph_of_the_corpus_counts(spark):
    """Prose made up for the test, in which a word of notices is common in long paragraphs alone."""
    texts = [f"the river {i} ran on" for i in range(600)] + [f"software {i} " + "river stone " * 200 for i in range(300)]
    model = fit_licence_model(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert b"software" not in model.weights and b"license" in model.weights
