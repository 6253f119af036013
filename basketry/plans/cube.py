"""One table of sums behind every dashboard dataset: sales by place, product and quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.calendar import quarter_index
from basketry.functions.money import line_cents
from basketry.plans.lines import categories, place_sums, products, task_parts, with_geography
from basketry.sources.tables import SalesTables

CUBE_KEYS = ("region_name", "country_name", "city", "category_name", "product_name", "Year", "Quarter")

# ``priced`` counts the lines that have a price; a sum without any is unknown and not 0.
CUBE_SUMS = ("lines", "units", "sales", "priced")


def merge_cubes(parts: DataFrame) -> DataFrame:
    """Add up rows with equal keys; rows whose lines were all taken back are left out."""
    dealt = parts.repartition(task_parts(parts), *CUBE_KEYS)
    return dealt.groupBy(*CUBE_KEYS).agg(*[F.sum(name).alias(name) for name in CUBE_SUMS]).where("lines > 0")


def sales_cube(t: SalesTables, lines: DataFrame) -> DataFrame:
    """Sums (``CUBE_SUMS``, sales in cents) of order lines for each combination of ``CUBE_KEYS``.

    ``lines`` are like the order lines, with a ``change`` of 1, or -1 for a line that is taken back.  Lines
    are counted by product, city and quarter; prices and names are attached to what is left.
    """
    counted = place_sums(t, lines, {"product_id": F.col("product_id"), "_quarter": quarter_index("order_date")}, {
        "lines": F.sum("change").cast("long"), "units": F.sum(F.col("change") * F.col("quantity")).cast("long")}, ("city",), many=True)
    named = with_geography(counted, t, "region").join(products(t), "product_id").join(categories(t), "category_id")
    return (named.withColumns({
        "Year": F.floor(F.col("_quarter") / 4), "Quarter": F.concat(F.lit("Q"), (F.col("_quarter") % 4 + 1).cast("string")),
        "sales": F.coalesce(line_cents("price_cents", "units"), F.lit(0)),
        "priced": F.when(F.col("price_cents").isNotNull(), F.col("lines")).otherwise(0)})
        .groupBy(*CUBE_KEYS).agg(*[F.sum(name).alias(name) for name in CUBE_SUMS]))


def dashboard_rows(cube: DataFrame) -> DataFrame:
    """The cube as rows that the dashboard datasets sum up."""
    return cube.select(*CUBE_KEYS, F.when(F.col("priced") > 0, F.col("sales")).alias("_sales"),
                       F.col("units").alias("_units"), F.col("lines").alias("_lines"))
