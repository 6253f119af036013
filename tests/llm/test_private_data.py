import re

from hypothesis import given, settings
from hypothesis import strategies as st

from basketry.llm.private_data import find_private_data, revealing_terms, withhold_private_data

# The plain form of each pattern; all personal data here is made up for the test.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
TEXTS = [None, "", "a@b.cd_e@f.gh.", "x@y x@y.z@w.v", "é 1.2.3.4.5.6.7.8 999.1.1.1 10.0.0.255", "12.34",
         "4111 1111 1111 1111, 4111111111111112 4111-1111-1111-1111", "+1 (212) 555-0153 +12 +4 5", "1 2 3 4" * 900, "a.b" * 20_000,
         "9" * 30_000, "🙂 me@home.example 🙂 +44 20 7946 0958.", "99999999999999999999.1.1.1", "@@a@b@c.d"]


def by_hand(text):
    def valid(kind, match):
        digits = [int(d) for d in re.sub("[^0-9]", "", match)]
        doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in match.split(".")),
                "card": 13 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0,
                "phone": 9 <= len(digits) <= 15}[kind]

    return [(kind, m.start(), m.end()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text or "")
            if valid(kind, m.group())]


def entities(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [[tuple(s) for s in r.private if s.kind in PLAIN] for r in find_private_data(docs).orderBy("doc_id").collect()]


def test_entities_equal_the_plain_patterns(spark):
    assert entities(spark, TEXTS) == [by_hand(t) for t in TEXTS]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="12+@.- ()ab_é", max_size=60), min_size=100, max_size=200))
def test_any_text_equals_the_plain_patterns(spark, texts):
    assert entities(spark, texts) == [by_hand(t) for t in texts]


def test_words_that_give_an_entity_away_are_withheld(spark):
    rows = [(i, f"word{i} called Tamsin{'!' * (i % 2)} at +1 212 555 0153 on day{i}") for i in range(6)]
    rows += [(10 + i, f"they called at noon on day{i % 7} and left") for i in range(200)]
    rows += [(300, "only TAMSIN knows"), (301, "Tamsinette called me@home.example twice"), (None, None), (302, "")]
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, private string")
    out = withhold_private_data(docs)
    assert out.columns == docs.columns
    texts = {r.doc_id: r.text for r in out.collect()}
    assert texts == dict(rows) | {i: f"word{i} called [term]{'!' * (i % 2)} at [phone] on day{i}" for i in range(6)} | {
        300: "only [term] knows", 301: "[term] called [email] [term]"}


def test_words_reveal_entities_that_occur_once_or_twice(spark):
    """Against counts by hand; all names and numbers are made up for the test."""
    texts = ["the invoice of Ondrell went to o@mill.example on monday", "the Varga family has +1 212 555 0153 on the door",
             "ring the Varga house at +1 212 555 0153 on sunday", "Varga and the mill", "the family went on monday",
             "Pell at 10.0.0.7 or p@mill.example", "Pell again", "the Quill, the quill: q@mill.example", None, ""]
    texts += ["ring at the door or house on sunday and the invoice of again has mill"] * 3
    words = [set(re.findall(r"[^\W_]+", (t or "").lower())) for t in texts]
    spans = [{(k, t[a:b]) for k, a, b in by_hand(t)} for t in texts]
    expected = set()
    for i, entities in enumerate(spans):
        for entity in entities:
            holds = {j for j, others in enumerate(spans) if entity in others}
            for word in words[i] - set(re.findall(r"[^\W_]+", " ".join(value.lower() for _, value in entities))):
                with_word = {j for j, others in enumerate(words) if word in others}
                if len(holds & with_word) * 2 >= max(len(holds), len(with_word)) + 0.5:
                    expected.add(word)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    terms = {r.doc_id: r.terms for r in revealing_terms(docs).collect()}
    assert {"ondrell", "varga", "quill"} <= expected and "pell" not in expected
    assert terms == {i: sorted(own & expected) for i, own in enumerate(words) if own & expected}


def test_empty_table(spark):
    assert withhold_private_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
