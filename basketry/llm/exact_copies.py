"""Exact duplicates by sorting content.

The normalised texts are range-partitioned by their leading characters and digest, with
splitters that Spark samples from those short keys, and sorted inside each range on the whole
text.  Equal texts then lie next to each other, and comparing neighbours in full finds each
group and its smallest identifier.

A text that fills more than a quarter of an average range is dealt over several ranges.  Its
first document is copied to each of them, so every comparison still meets the document that
stays.  At most four such texts per partition can exist, which bounds the broadcast table
that names them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.columns import shuffle_partitions, single_spaced

RESULT_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


def _frequent_texts(marked: DataFrame, id_col: str, ranges: int) -> DataFrame:
    """Texts with more than total / (4 * ranges) copies: fewer than 4 * ranges rows."""
    copies = marked.groupBy("_digest").agg(F.count(F.lit(1)).alias("_copies"),
                                           F.min(id_col).alias("_first_id"))
    share = marked.count() / (4 * ranges)
    return (copies.where(F.col("_copies") > F.lit(max(share, 1.0)))
            .withColumn("_parts", F.ceil(F.col("_copies") / F.lit(max(share, 1.0))).cast("int")))


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with the group of equal texts it belongs to.

    Texts are equal when identical after each run of white space becomes one space; null counts
    as the empty text.  Adds ``keep_id`` (smallest identifier of the group), ``group_size``,
    ``kept`` (true for exactly one row of each group) and ``text_sha256`` (of the normalised
    text); columns of ``docs`` with these names are replaced.  Null identifiers sort last, so
    they stay only in groups without any other; of rows that repeat the smallest identifier,
    one stays.  An empty table gives an empty result.
    """
    ranges = shuffle_partitions(docs)
    rows = docs.drop(*RESULT_COLUMNS)
    normal = single_spaced(text_col)
    marked = (rows.withColumn("_normal", normal)
              .withColumn("_digest", F.sha2("_normal", 256))
              .withColumn("_head", F.substring("_normal", 1, 64))
              .drop("_normal"))
    frequent = F.broadcast(_frequent_texts(marked.select(id_col, "_digest"), id_col, ranges))

    own_part = F.coalesce(F.pmod(F.xxhash64(id_col), F.col("_parts")), F.lit(0)).cast("int")
    is_first = F.coalesce(F.col(id_col) == F.col("_first_id"), F.lit(False))
    dealt = (marked.join(frequent, "_digest", "left")
             .withColumn("_own_part", own_part)
             .withColumn("_part", F.explode(
                 F.when(is_first, F.sequence(F.lit(0), F.col("_parts") - 1))
                 .otherwise(F.array("_own_part")))))

    ranged = (dealt.repartitionByRange(ranges, "_head", "_digest", "_part")
              .withColumn("_normal", normal))
    equal_texts = Window.partitionBy("_head", "_digest", "_part", "_normal")
    in_order = equal_texts.orderBy(F.col(id_col).asc_nulls_last(), (F.col("_part") != F.col("_own_part")).desc())
    whole_group = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (ranged
            .withColumn("keep_id", F.first(id_col).over(whole_group))
            .withColumn("group_size", F.coalesce("_copies", F.count(F.lit(1)).over(whole_group)))
            .withColumn("kept", F.row_number().over(in_order) == 1)
            .withColumnRenamed("_digest", "text_sha256")
            .where(F.col("_part") == F.col("_own_part"))
            .select(*rows.columns, *RESULT_COLUMNS))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay: one for each distinct normalised text."""
    kept = mark_exact_copies(docs.withColumn("_input", F.struct(*docs.columns)).select("_input", id_col, text_col),
                             id_col, text_col)
    return kept.where("kept").select("_input.*")
