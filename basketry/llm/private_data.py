"""Personal data in documents, and the words that give it away.

Patterns find the protected entities: mail and network addresses, card and phone numbers.  What a
word reveals about one of them is measured over the whole corpus: their pointwise mutual
information, against the information in the entity and in the word.  Where hardly any of either
is left, each gives the other away, and the word is withheld wherever it appears.  Small counts
are discounted, and entities that occur once are treated like all others.

Everything is made of Spark's own expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.joins import bounded_broadcast
from basketry.session import checkpoint_root

# Patterns never go back over what they have read, so that long runs of one kind of character
# take linear time.  A run is entered at its start or where the last match ended.
MAIL_CHARACTERS = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": f"(?:(?<!{MAIL_CHARACTERS})|\\G){MAIL_CHARACTERS}++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++",
    "ip": "(?<![0-9])[0-9]++(?:\\.[0-9]++){3}",
    "card": "[0-9](?:[ -]?[0-9])++",
    "phone": "\\+[0-9][ ().0-9-]+[0-9]",
}
TERM = "term"

# Words on either side of an entity that count as standing beside it.
WINDOW = 8

# Information that a withheld word leaves unknown about its entity, and the entity about the word,
# at most; and the documents added to each count to discount small ones.
LEFT_BITS = 1.0
DOUBT = 0.5

# Terms, and documents with terms, up to which their list is sent to every task.
BROADCAST_ROWS = 100_000

WORD = "[\\p{L}\\p{N}]+"


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, "\\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(digits).between(13, 19) & F.coalesce(F.call_function("luhn_check", digits), F.lit(False))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _placed(kind: str, matches: Column, gaps: Column) -> Column:
    """Each match with its place (code points, end exclusive) and the words around it."""
    def add(done: Column, i: Column) -> Column:
        start = done["at"] + F.length(F.get(gaps, i))
        end = start + F.length(F.get(matches, i))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), F.get(matches, i).alias("value"),
                        F.substring_index(F.get(gaps, i), " ", -WINDOW).alias("before"),
                        F.substring_index(F.get(gaps, i + 1), " ", WINDOW).alias("after"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.expr(
        "cast(array() as array<struct<kind:string,start:int,end:int,value:string,before:string,after:string>>)").alias("spans"))
    return F.aggregate(F.sequence(F.lit(0), F.size(matches) - 1), nothing, add, lambda done: done["spans"])


def add_entities(docs: DataFrame, text_col: str = "text", spans_col: str = "entities") -> DataFrame:
    """Add the spans of all protected entities in each whole text, by kind and then start.

    Null texts count as empty and have none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.withColumns({f"_{kind}": _matches(text, pattern) for kind, pattern in PATTERNS.items()})

    def spans(kind: str) -> Column:
        placed = _placed(kind, F.col(f"_{kind}"), F.split(text, PATTERNS[kind]))
        return F.when(F.size(f"_{kind}") > 0, F.filter(placed, lambda span: _valid(kind, span["value"]))).otherwise(F.array())

    return found.withColumn(spans_col, F.concat(*map(spans, PATTERNS))).drop(*[f"_{kind}" for kind in PATTERNS])


def revealing_terms(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", left_bits: float = LEFT_BITS) -> DataFrame:
    """``id_col`` and ``terms``: for every document that has some, the words that reveal an entity.

    Words beside entities, but for parts of other entities, are the candidates.  Documents are
    counted that hold the word, the entity, and the word beside the entity.
    """
    checkpoint_root(docs.sparkSession)
    other_entities = F.lit("|".join(PATTERNS.values()))
    around = F.regexp_replace(F.concat_ws(" ", "span.before", "span.after"), other_entities, F.lit(" "))
    beside = (add_entities(docs.select(text_col), text_col)
              .select(F.monotonically_increasing_id().alias("row"), F.explode("entities").alias("span"))
              .select("row", F.struct("span.kind", "span.value").alias("entity"),
                      F.array_distinct(_matches(F.lower(around), WORD)).alias("words")).checkpoint())
    entities = beside.select("row", "entity").distinct().groupBy("entity").agg(F.count("row").alias("n_entity"))
    pairs = (beside.select("row", "entity", F.explode("words").alias("word")).distinct()
             .groupBy("entity", "word").agg(F.count("row").alias("n_both")))

    in_docs = docs.select(id_col, F.explode(F.array_distinct(_matches(F.lower(F.coalesce(text_col, F.lit(""))), WORD))).alias("word"))
    counted = in_docs.groupBy("word").agg(F.count("word").alias("n_word"))

    def left(n: str) -> Column:
        return F.log2((F.col(n) + DOUBT) / F.col("n_both"))

    terms = (pairs.join(entities, "entity").where(left("n_entity") <= left_bits)
             .join(counted, "word").where(left("n_word") <= left_bits).select("word").distinct().checkpoint())
    return (in_docs.join(bounded_broadcast(terms, BROADCAST_ROWS), "word")
            .groupBy(id_col).agg(F.sort_array(F.collect_set("word")).alias("terms")))


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", left_bits: float = LEFT_BITS) -> DataFrame:
    """``docs`` with ``private``: kind, start and end (code points, end exclusive) of every span to
    protect, entities first by kind and start, then revealing terms.

    A column of that name is replaced.  Null and empty texts have no span.  Rows that share an
    identifier share their terms; rows without one are matched among themselves.
    """
    plain = docs.drop("private")
    terms = bounded_broadcast(revealing_terms(plain, id_col, text_col, left_bits).withColumnRenamed(id_col, "_id").checkpoint(),
                              BROADCAST_ROWS)
    joined = plain.join(terms.withColumnRenamed("terms", "_terms"), F.col(id_col).eqNullSafe(F.col("_id")), "left")
    text = F.coalesce(F.col(text_col), F.lit(""))
    pattern = F.concat(F.lit("(?iu)(?<![\\p{L}\\p{N}])(?:"), F.array_join("_terms", "|"), F.lit(")(?![\\p{L}\\p{N}])"))
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    spans = F.when(F.col("_terms").isNotNull() & (F.size(found) > 0), _placed(TERM, found, F.split(text, pattern))).otherwise(F.array())
    return (add_entities(joined, text_col, "_entities")
            .withColumn("private", F.transform(F.concat("_entities", spans), lambda s: F.struct(s["kind"], s["start"], s["end"])))
            .select(*plain.columns, "private"))


def withhold_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every protected span replaced by its kind in brackets, such as ``[email]``.

    Spans that overlap are replaced together, under the kind of the first.
    """
    found = find_private_data(docs.withColumn("_input", F.struct(*docs.columns)).select("_input", id_col, text_col), id_col, text_col)
    by_start = F.array_sort(F.transform("private", lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def add(done: Column, span: Column) -> Column:
        inside = span["start"] < done["at"]
        kept = F.substring(F.col(text_col), done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(inside, done["text"]).otherwise(F.concat(done["text"], kept, F.lit("["), span["kind"], F.lit("]"))).alias("text"))

    replaced = F.aggregate(by_start, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), add, lambda done: F.concat(
        done["text"], F.substring(F.col(text_col), done["at"] + 1, F.length(text_col))))
    text = F.when(F.size("private") > 0, replaced).otherwise(F.col(text_col))
    return found.select(*[(text if c == text_col else F.col("_input")[c]).alias(c) for c in docs.columns])


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
