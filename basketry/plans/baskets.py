"""What customers buy together, and what they might buy next.

Both jobs learn from the whole order history.  A basket is what one customer ordered on one day.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.joins import bounded_broadcast, broadcast_checked
from basketry.operators.ordering import global_positions
from basketry.sources.tables import SalesTables

# Products of a basket are paired in blocks of about this many pairs.
_PAIR_BLOCK = 2_000_000

# Products scored together, and scores held at a time.
_PRODUCT_BLOCK = 20_000
_SCORE_BLOCK = 2_000_000


def baskets(t: SalesTables) -> DataFrame:
    """``products``: the distinct known products of each customer's order lines of one day."""
    known = broadcast_checked(t.product_dim.select("product_id").distinct(), t.row_count("product_dim"))
    items = t.order_line.join(known, "product_id", "left_semi").select("customer_id", "order_date", "product_id")
    return items.groupBy("customer_id", "order_date").agg(F.collect_set("product_id").alias("products"))


def _pair_keys(lists: pa.Array, products: np.ndarray) -> Iterator[np.ndarray]:
    """One number for each two of ``products`` in a list, ``smaller place * len(products) + larger place``."""
    items = lists.flatten().to_numpy(zero_copy_only=False)
    owners = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    places = np.minimum(np.searchsorted(products, items), len(products) - 1)
    found = products[places] == items
    owners, places = owners[found], places[found]
    order = np.lexsort((places, owners))
    owners, places = owners[order], places[order]
    # Pairs that stand ``apart`` places from each other in the sorted lists; long lists go on longest.
    firsts, apart = np.arange(len(places)), 1
    while len(firsts):
        firsts = firsts[firsts + apart < len(places)]
        firsts = firsts[owners[firsts] == owners[firsts + apart]]
        yield places[firsts] * len(products) + places[firsts + apart]
        apart += 1


def count_pairs(lists: DataFrame, products: list[int], column: str = "products") -> DataFrame:
    """``first``, ``second`` (the larger id) and ``n``: in how many lists both of two products occur.

    Lists are paired with arrays inside tasks, which pass on one row for each pair of products and not
    one for each pair in each list.
    """
    known = np.array(sorted(products), dtype=np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        waiting: list[np.ndarray] = []
        for batch in batches:
            for found in _pair_keys(batch[0], known):
                waiting.append(found)
                if sum(map(len, waiting)) > _PAIR_BLOCK:
                    keys, counts, waiting = *_added(keys, counts, waiting), []
            if len(keys) > 2 * _PAIR_BLOCK:
                yield _pairs(keys, counts, known)
                keys, counts = keys[:0], counts[:0]
        yield _pairs(*_added(keys, counts, waiting), known)

    counted = lists.select(column).mapInArrow(count, "first long, second long, n long") if products else (
        lists.sparkSession.createDataFrame([], "first long, second long, n long"))
    return counted.groupBy("first", "second").agg(F.sum("n").alias("n"))


def _added(keys: np.ndarray, counts: np.ndarray, found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    more, times = np.unique(np.concatenate(found or [keys[:0]]), return_counts=True)
    merged, places = np.unique(np.concatenate([keys, more]), return_inverse=True)
    total = np.zeros(len(merged), dtype=np.int64)
    np.add.at(total, places, np.concatenate([counts, times]))
    return merged, total


def _pairs(keys: np.ndarray, counts: np.ndarray, known: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(known[keys // len(known)]), pa.array(known[keys % len(known)]), pa.array(counts)],
                                      names=["first", "second", "n"])


def products_bought_together(t: SalesTables, min_support: float = 0.001) -> DataFrame:
    """Ordered pairs of products that share at least ``min_support`` of all baskets.

    Gives each pair's number of baskets, their share of all baskets (Support), the share of the
    product's baskets that hold the other one too (Confidence), and how much larger that is than the
    other's share of all baskets (Lift).  Only products that are frequent enough alone are paired.
    Their number is bounded by the mean basket size over ``min_support``.
    """
    held = baskets(t).checkpoint()
    total = held.count()
    least = ceil(Fraction(str(min_support)) * total)
    alone = held.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    frequent = {row["product_id"]: row["baskets"] for row in alone.where(F.col("baskets") >= max(1, least)).collect()}
    pairs = count_pairs(held, list(frequent)).where(F.col("n") >= least)
    both = pairs.unionByName(pairs.select(F.col("second").alias("first"), F.col("first").alias("second"), "n"))

    sizes = t.spark.createDataFrame(list(frequent.items()), "product_id long, baskets long")
    named = bounded_broadcast(sizes.join(t.product_dim.select("product_id", "product_name"), "product_id"))
    one = named.select(F.col("product_id").alias("first"), F.col("product_name").alias("ProductName"), F.col("baskets").alias("_one"))
    other = named.select(F.col("product_id").alias("second"), F.col("product_name").alias("OtherProductName"),
                         F.col("baskets").alias("_other"))
    n, everything = F.col("n").cast("double"), F.lit(float(total))
    return (both.join(one, "first").join(other, "second")
            .select(F.col("first").alias("ProductID"), "ProductName", F.col("second").alias("OtherProductID"), "OtherProductName",
                    F.col("n").alias("Baskets"), (n / everything).alias("Support"), (n / F.col("_one")).alias("Confidence"),
                    (n * everything / (F.col("_one").cast("double") * F.col("_other"))).alias("Lift")))


def recommend_products(t: SalesTables, n: int = 10, factors: int = 24, seed: int = 7) -> DataFrame:
    """The ``n`` best matching products for every known customer with orders, none of them bought before.

    Customers and products get vectors by implicit-feedback factorisation of how often each customer
    ordered each product; Score is the product of the two vectors.  Candidates are all known products
    that anybody ordered.  A customer who only ordered products that are no longer known is scored like
    the average customer.
    """
    bought = t.order_line.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("times")).checkpoint()
    catalogue = t.product_dim.groupBy("product_id").agg(F.min("product_name").alias("ProductName"))
    sold = (catalogue.join(bought.select("product_id").distinct(), "product_id")
            .transform(global_positions, [F.col("product_id")], "product"))
    sold = broadcast_checked(sold.select("product_id", "ProductName", F.col("product").cast("int").alias("product")),
                             t.row_count("product_dim"))
    buyers = global_positions(bought.select("customer_id").distinct(), [F.col("customer_id")], "customer")
    ratings = (bought.join(sold.drop("ProductName"), "product_id").join(buyers, "customer_id")
               .select(F.col("customer").cast("int").alias("customer"), "product",
                       F.log1p(F.col("times").cast("double")).cast("float").alias("rating")).checkpoint())
    output = "CustomerID long, product int, Score double"
    if ratings.isEmpty():
        return t.spark.createDataFrame([], "CustomerID long, Rank long, ProductID long, ProductName string, Score double")
    model = ALS(rank=factors, maxIter=8, regParam=0.05, alpha=10.0, implicitPrefs=True, seed=seed,
                userCol="customer", itemCol="product", ratingCol="rating").fit(ratings)

    average = np.array(model.userFactors.select(F.posexplode("features").alias("i", "x")).groupBy("i").agg(F.avg("x").alias("x"))
                       .orderBy("i").toPandas()["x"], dtype=np.float32)
    histories = ratings.groupBy("customer").agg(F.collect_set("product").alias("products"))
    known = t.customer_dim.select("customer_id").distinct()
    customers = (buyers.join(known, "customer_id", "left_semi").join(histories, "customer", "left")
                 .join(model.userFactors, F.col("customer") == F.col("id"), "left")
                 .select("customer_id", F.coalesce("products", F.array().cast("array<int>")).alias("products"),
                         F.coalesce("features", F.array(*map(F.lit, average.tolist())).cast("array<float>")).alias("features")))

    def best_of(block: np.ndarray, vectors: np.ndarray) -> DataFrame:
        """Each customer's ``n`` best products of ``block``, which is sorted."""

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, max(1, _SCORE_BLOCK // len(block))):
                    yield _best_products(batch.slice(at, max(1, _SCORE_BLOCK // len(block))), block, vectors, n)

        return customers.mapInArrow(score, output)

    best = None
    for block, vectors in _product_blocks(model.itemFactors):
        found = best_of(block, vectors)
        best = found if best is None else best.unionByName(found)
    by_score = Window.partitionBy("CustomerID").orderBy(F.col("Score").desc(), "product")
    return (best.withColumn("Rank", F.row_number().over(by_score).cast("long")).where(F.col("Rank") <= n)
            .join(sold, "product")
            .select("CustomerID", "Rank", F.col("product_id").alias("ProductID"), "ProductName", "Score"))


def _product_blocks(item_factors: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Products and their vectors, in blocks of bounded size."""
    rows: list[tuple[int, list[float]]] = []
    for row in item_factors.orderBy("id").toLocalIterator():
        rows.append((row["id"], row["features"]))
        if len(rows) == _PRODUCT_BLOCK:
            yield np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=np.float32)
            rows = []
    if rows:
        yield np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=np.float32)


def _best_products(customers: pa.RecordBatch, block: np.ndarray, vectors: np.ndarray, n: int) -> pa.RecordBatch:
    own = customers["features"].flatten().to_numpy(zero_copy_only=False).reshape(customers.num_rows, -1)
    scores = own.astype(np.float64) @ vectors.T.astype(np.float64)
    bought = customers["products"].flatten().to_numpy(zero_copy_only=False)
    owners = np.repeat(np.arange(customers.num_rows), customers["products"].value_lengths().to_numpy(zero_copy_only=False))
    places = np.minimum(np.searchsorted(block, bought), len(block) - 1)
    inside = block[places] == bought
    scores[owners[inside], places[inside]] = -np.inf
    # A stable sort puts equal scores in order of product.
    order = np.argsort(-scores, axis=1, kind="stable")[:, :n]
    best = np.take_along_axis(scores, order, axis=1)
    rows, columns = np.nonzero(best > -np.inf)
    names = customers["customer_id"].to_numpy(zero_copy_only=False)
    return pa.RecordBatch.from_arrays(
        [pa.array(names[rows]), pa.array(block[order[rows, columns]].astype(np.int32)), pa.array(best[rows, columns])],
        names=["CustomerID", "product", "Score"])
