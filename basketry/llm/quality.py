"""Document quality from a trained classifier and the record of the site a document comes from.

A logistic regression over properties of the whole text gives each document's own evidence.
Sites are nested groups (a host, then a path or section of it).  Each group's share of good
documents is shrunk toward the share of the group around it, and the outermost toward that of
the whole corpus; how strongly is estimated from how much the groups really differ (empirical
Bayes).  A group with few documents therefore says little, and a document never counts as
evidence for itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.joins import bounded_broadcast
from basketry.session import checkpoint_root

RESULT_COLUMNS = ("document_score", "site_score", "quality", "kept")

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SMALL_LETTERS = b"abcdefghijklmnopqrstuvwxyz"
SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"

# Words within which the variety of a text is measured, so that long texts don't look dull.
VARIETY_WORDS = 64

FEATURES = ("capital letters", "symbols", "exclamation marks", "digits", "repeated words", "variety", "word length",
            "lines", "repeated lines", "length")


def text_features(text: str) -> list[float]:
    """The numbers of ``FEATURES`` for a whole text: shares of its letters, words and lines."""
    raw = text.encode()

    def count(kinds: bytes) -> int:
        return len(raw) - len(raw.translate(None, kinds))

    words, lines = raw.split(), raw.split(b"\n")
    n, capitals = max(1, len(words)), count(CAPITALS)
    variety = sum(len(set(words[i:i + VARIETY_WORDS])) for i in range(0, len(words), VARIETY_WORDS))
    return [capitals / max(1, capitals + count(SMALL_LETTERS)), min(3.0, count(SYMBOLS) / n), min(3.0, raw.count(b"!") / n),
            min(3.0, count(b"0123456789") / n), sum(map(eq, words, words[1:])) / n, variety / n,
            min(20.0, len(raw) / n), len(lines) / n, 1 - len(set(lines)) / len(lines), np.log1p(len(words))]


def add_features(docs: DataFrame, text_col: str, features_col: str) -> DataFrame:
    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        rows = np.array([text_features(t.as_py() or "") for t in texts], dtype=np.float64).reshape(-1, len(FEATURES))
        ends = np.arange(0, rows.size + 1, len(FEATURES), dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))

    return docs.withColumn(features_col, features(F.col(text_col)))


def _logit(share: Column) -> Column:
    bounded = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), share))
    return F.log(bounded / (1 - bounded))


@dataclass(frozen=True)
class SiteLevel:
    """Groups of documents by ``columns``: ``_n`` documents whose scores add up to ``_total``.
    ``weight`` is how many documents the share of the enclosing group counts for."""

    columns: tuple[str, ...]
    groups: DataFrame
    weight: float


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier, the corpus-wide share of good documents, and the levels of sites."""

    weights: tuple[float, ...]
    bias: float
    overall: float
    levels: tuple[SiteLevel, ...] = ()

    def document_score(self, features_col: str) -> Column:
        """Probability of good quality from the text alone."""
        terms = [F.lit(w) * F.get(F.col(features_col), F.lit(i)) for i, w in enumerate(self.weights)]
        return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(self.bias))))

    def judge(self, docs: DataFrame, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
        """``docs`` with ``document_score`` (from the text), ``site_score`` (expected share of good
        documents at its place), ``quality`` (both together) and ``kept`` (quality of at least
        ``threshold``).

        Columns of ``docs`` with these names are replaced.  Null texts count as empty; null site
        columns form a group of their own; places that the model has not seen take the share of
        what encloses them.
        """
        plain = docs.drop(*RESULT_COLUMNS)
        out = (add_features(plain, text_col, "_features")
               .withColumn("document_score", self.document_score("_features")))
        site = F.lit(self.overall)
        for i, level in enumerate(self.levels):
            names = {c: f"_site{i}_{c}" for c in (*level.columns, "_n", "_total")}
            groups = bounded_broadcast(level.groups.select(*[F.col(c).alias(name) for c, name in names.items()]))
            out = out.join(groups, reduce(and_, [F.col(c).eqNullSafe(F.col(names[c])) for c in level.columns]), "left")
            others = F.coalesce(F.greatest(F.col(names["_n"]) - 1, F.lit(0)), F.lit(0))
            total = F.greatest(F.coalesce(F.col(names["_total"]) - F.col("document_score"), F.lit(0.0)), F.lit(0.0))
            site = (total + F.lit(level.weight) * site) / (others + F.lit(level.weight))
        odds = _logit(F.col("document_score")) - _logit(F.lit(self.overall)) + _logit(F.col("site_score"))
        return (out.withColumn("site_score", site).withColumn("quality", 1 / (1 + F.exp(-odds)))
                .withColumn("kept", F.col("quality") >= threshold)
                .select(*plain.columns, *RESULT_COLUMNS))


def _fit_classifier(labelled: DataFrame) -> tuple[tuple[float, ...], float]:
    """Weights and bias; without examples of both kinds every document scores one half."""
    low, high = labelled.agg(F.min("label"), F.max("label")).first()
    if low == high:
        return (0.0,) * len(FEATURES), 0.0
    model = LogisticRegression(regParam=1e-4, maxIter=60).fit(labelled.select(array_to_vector("_features").alias("features"), "label"))
    return tuple(model.coefficients.tolist()), float(model.intercept)


def fit_quality_model(docs: DataFrame, labels: DataFrame, site_cols: Sequence[str] = ("source", "lang"),
                      id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Train on all labelled documents (``label_col`` 1 good, 0 bad, null unknown) and gather the
    record of every site from all documents.

    ``site_cols`` go from the outermost group inward, such as host and path.
    """
    checkpoint_root(docs.sparkSession)
    rows = (add_features(docs.select(id_col, *site_cols, text_col), text_col, "_features").drop(text_col).checkpoint())
    known = labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("double").alias("label"))
    weights, bias = _fit_classifier(rows.join(known, id_col).select("_features", "label"))

    scored = rows.withColumn("_score", QualityModel(weights, bias, 0.5).document_score("_features"))
    n, total, squares = scored.agg(F.count("_score"), F.sum("_score"), F.sum(F.col("_score") ** 2)).first()
    if not n:
        return QualityModel(weights, bias, 0.5)
    levels, explained, groups_around = [], total**2 / n, 1
    for depth in range(1, len(site_cols) + 1):
        columns = tuple(site_cols[:depth])
        groups = scored.groupBy(*columns).agg(F.count("_score").alias("_n"), F.sum("_score").alias("_total")).checkpoint()
        count, own = groups.agg(F.count("_n"), F.sum(F.col("_total") ** 2 / F.col("_n"))).first()
        within = max(1e-9, (squares - own) / max(1, n - count))
        between = max(1e-9, (own - explained - (count - groups_around) * within) / n)
        levels.append(SiteLevel(columns, groups, min(1e6, max(1.0, within / between))))
        explained, groups_around = own, count
    return QualityModel(weights, bias, total / n, tuple(levels))


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose quality reaches ``threshold``, with their columns as they are."""
    judged = fit_quality_model(docs, labels).judge(docs.withColumn("_input", F.struct(*docs.columns)), threshold)
    return judged.where("kept").select("_input.*")
