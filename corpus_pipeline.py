"""From a table of documents to training sequences.

Each stage takes what the one before it kept and returns documents with the same columns, but for
the last, which returns the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.exact_copies import drop_exact_copies
from basketry.llm.jobs import word_tokenizer_path
from basketry.llm.packing import pack_documents
from basketry.llm.private_data import withhold_private_data
from basketry.llm.quality import drop_low_quality
from basketry.llm.simhash import drop_near_copies
from basketry.session import fresh_work_path
from basketry.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labels table, accepts."""
    return drop_low_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text that is the same but for white space."""
    return drop_exact_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    return drop_near_copies(docs)


def withhold_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced, and ``n_chars`` brought in line with the new text."""
    return withhold_private_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of token ids."""
    return pack_documents(docs, word_tokenizer_path())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact copies", keep_one_of_equal_texts),
    ("near copies", keep_one_of_near_copies),
    ("personal data", withhold_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sequences of ``documents`` in ``sf_dir``; each stage's result is stored for the next one."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        path = fresh_work_path(spark, "corpus", name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
