"""Normalization of the raw export into the six sales tables, with a quarantine of lines that
cannot be loaded.

Rules, in the export's own terms:

* Lists split on ';' exactly and items stay untrimmed; a null list has no items.  The
  product-name list drives a line's items (n = its length); surplus items of the other lists
  are ignored, a shorter list puts the line in quarantine.  Only prices, quantities and dates
  are trimmed before they are typed.
* Source order is line_id, then list position.  A country keeps the region of its first
  line, a category the description at its first occurrence, a product the price and category
  at its first occurrence: every order is valued at that first-seen price.
* IDs run 1..N without gaps in code-point order of the name (customers: full name, then line).
  OrderID numbers the kept items in source order.
* Customers are not merged: each valid line is a customer.  Name lookups resolve a full name
  to its highest CustomerID, and the raw name must equal the rejoined full name, so a
  one-word name (whose full name gains a trailing space) loses its items.
* Names are looked up on narrow rows of lines, without the packed lists, so a buyer who appears
  on many lines with very many items is no hot join key; item-level lookups join against the
  (small, counted) product table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.text import full_name, split_list, trim_ws
from basketry.operators.joins import bounded_broadcast, broadcast_checked
from basketry.operators.ordering import global_running_sum
from basketry.operators.wrangle import (assign_sorted_ids, dedupe_first_seen, split_customer_name,
                                        unnest_linked_lists)
from basketry.sources.export import FIELD_COUNT, LIST_FIELDS, RAW_FIELDS, split_fields
from basketry.sources.sinks import row_count, write_table

DATE_PATTERN = r"^[0-9]{8}$"
QUANTITY_PATTERN = r"^[+-]?[0-9]+$"
PRICE_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

_ARRAYS = {f: f"_{f}" for f in LIST_FIELDS}


def _arr(field: str) -> Column:
    return F.col(_ARRAYS[field])


def with_split_lists(export: DataFrame) -> DataFrame:
    """Add each packed list split into an array, and ``n``, the number of items."""
    arrays = [split_list(field).alias(name) for field, name in _ARRAYS.items()]
    return export.select("*", *arrays).withColumn("n", F.size(_arr("product_names")))


def trimmed(var: str) -> str:
    return f"regexp_replace({var}, '^\\\\s+|\\\\s+$', '')"


def _any_item(field: str, bad) -> str:
    """SQL: some item among the first n of a list fails ``bad``, a function from the SQL of
    the trimmed item to a condition."""
    return f"exists(slice({_ARRAYS[field]}, 1, n), x -> ({bad(trimmed('x'))}))"


def _bad_date(v: str) -> str:
    return f"NOT {v} RLIKE '{DATE_PATTERN}' OR try_to_date({v}, 'yyyyMMdd') IS NULL"


def bad_quantity(v: str) -> str:
    return f"NOT {v} RLIKE '{QUANTITY_PATTERN}' OR try_cast({v} AS INT) IS NULL"


def bad_price(v: str) -> str:
    return f"NOT {v} RLIKE '{PRICE_PATTERN}' OR try_cast({v} AS DECIMAL(18,2)) IS NULL"


# One SQL expression for the whole rule set: cheaper to build than chained column objects.
_REASON_SQL = f"""
CASE
  WHEN product_names IS NULL THEN NULL
  WHEN size(_product_categories) < n OR size(_unit_prices) < n OR size(_quantities) < n
       OR size(_order_dates) < n OR size(_category_descriptions) < size(_product_categories)
    THEN 'short_list'
  WHEN {_any_item("order_dates", _bad_date)} THEN 'bad_date'
  WHEN {_any_item("quantities", bad_quantity)} THEN 'bad_quantity'
  WHEN {_any_item("unit_prices", bad_price)} THEN 'bad_price'
END"""


def rejection_reason() -> Column:
    """Why a line cannot be loaded (null when it can); the first failing rule wins:
    short_list, bad_date, bad_quantity, bad_price.  Lines without product names are valid."""
    return F.expr(_REASON_SQL)


class ExportNormalizer:
    """Lazy steps from the raw export to the normalized tables.

    Each property is a DataFrame; nothing is written until :meth:`write_all`.
    """

    def __init__(self, export: DataFrame):
        self.export = export
        self._sizes: dict[str, int] = {}

    @cached_property
    def checked(self) -> DataFrame:
        """Every line with its split lists and rejection reason."""
        reason = rejection_reason()
        if FIELD_COUNT in self.export.columns:
            reason = F.when(F.col(FIELD_COUNT) != len(RAW_FIELDS), "field_count").otherwise(reason)
        return with_split_lists(self.export).withColumn("reason", reason)

    def _numbered(self, name: str, df: DataFrame, order: list, id_col: str) -> DataFrame:
        """Number ``df`` 1..N in ``order``, remembering N as the table's size check."""
        numbered = assign_sorted_ids(df, order, id_col)
        self._sizes[name] = numbered.count()
        return numbered

    def _known(self, name: str, rows: DataFrame) -> DataFrame:
        """All rows of a dimension in which names are looked up, given those of this export."""
        return rows

    def _small(self, name: str, lookup: DataFrame) -> DataFrame:
        """A lookup of a numbered table, broadcast when that table's row count allows."""
        size = self._sizes.get(name)
        return bounded_broadcast(lookup) if size is None else broadcast_checked(lookup, size)

    @cached_property
    def quarantine(self) -> DataFrame:
        return (self.checked.filter(F.col("reason").isNotNull())
                .select("line_id", "source_file", "line_no", "reason"))

    @cached_property
    def quarantine_summary(self) -> DataFrame:
        """Quarantined lines and the items they carry per source file and reason, with the
        first and last line affected: which files need a fresh export, and why.  Partial
        counts are combined map-side, so only one row per (file, reason, task) shuffles."""
        rejected = self.checked.filter(F.col("reason").isNotNull())
        return (rejected.groupBy("source_file", "reason")
                .agg(F.count(F.lit(1)).alias("lines"), F.sum("n").cast("bigint").alias("items"),
                     F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no"))
                .orderBy("source_file", "reason"))

    @cached_property
    def valid(self) -> DataFrame:
        return self.checked.filter(F.col("reason").isNull()).drop("reason")

    # -- items -------------------------------------------------------------------------------
    def _items(self, lines: DataFrame, keep: list[str]) -> DataFrame:
        return unnest_linked_lists(
            lines, _ARRAYS["product_names"],
            [_ARRAYS[f] for f in LIST_FIELDS[1:]], keep=keep, split=False)

    @cached_property
    def items(self) -> DataFrame:
        """One typed row per ordered item (positions 1..n) of every valid line."""
        raw = self._items(self.valid, ["line_id"])
        return raw.select(
            "line_id", "position",
            F.col(_ARRAYS["product_names"]).alias("product_name"),
            F.col(_ARRAYS["product_categories"]).alias("product_category"),
            F.col(_ARRAYS["category_descriptions"]).alias("category_description"),
            trim_ws(F.col(_ARRAYS["unit_prices"])).cast("decimal(18,2)").alias("unit_price"),
            trim_ws(F.col(_ARRAYS["quantities"])).cast("int").alias("quantity"),
            F.to_date(trim_ws(F.col(_ARRAYS["order_dates"])), "yyyyMMdd").alias("order_date"))

    # -- dimensions ---------------------------------------------------------------------------
    @cached_property
    def regions(self) -> DataFrame:
        names = self.valid.select(F.coalesce("region", F.lit("")).alias("Region")).distinct()
        return self._numbered("regions", names, [F.col("Region")], "RegionID").select("RegionID", "Region")

    @cached_property
    def region_lookup(self) -> DataFrame:
        return self._known("regions", self.regions).groupBy("Region").agg(F.max("RegionID").alias("RegionID"))

    @cached_property
    def countries(self) -> DataFrame:
        lines = self.valid.select("line_id", F.coalesce("country", F.lit("")).alias("Country"),
                                  F.coalesce("region", F.lit("")).alias("Region"))
        first = dedupe_first_seen(lines, ["Country"], ["Region"], ["line_id"])
        with_region = first.join(self._small("regions", self.region_lookup), "Region")
        return self._numbered("countries", with_region, [F.col("Country")], "CountryID").select(
            "CountryID", "Country", "RegionID")

    @cached_property
    def country_lookup(self) -> DataFrame:
        return self._known("countries", self.countries).groupBy("Country").agg(F.max("CountryID").alias("CountryID"))

    @cached_property
    def _customers_by_line(self) -> DataFrame:
        first, last = split_customer_name(F.col("name"))
        lines = self.valid.select(
            "line_id", first.alias("FirstName"), last.alias("LastName"),
            F.coalesce("address", F.lit("")).alias("Address"),
            F.coalesce("city", F.lit("")).alias("City"),
            F.coalesce("country", F.lit("")).alias("Country"))
        with_country = lines.join(self._small("countries", self.country_lookup), "Country")
        return self._numbered("customers", with_country,
                              [full_name("FirstName", "LastName"), F.col("line_id")], "CustomerID")

    @cached_property
    def customers(self) -> DataFrame:
        return self._customers_by_line.select("CustomerID", "FirstName", "LastName", "Address",
                                              "City", "CountryID")

    @cached_property
    def customer_lookup(self) -> DataFrame:
        return (self.customers.groupBy(full_name("FirstName", "LastName").alias("FullName"))
                .agg(F.max("CustomerID").alias("CustomerID")))

    @cached_property
    def categories(self) -> DataFrame:
        occurrences = unnest_linked_lists(self.valid, _ARRAYS["product_categories"],
                                          [_ARRAYS["category_descriptions"]], keep=["line_id"],
                                          split=False)
        occurrences = occurrences.select(
            "line_id", "position", F.col(_ARRAYS["product_categories"]).alias("ProductCategory"),
            F.col(_ARRAYS["category_descriptions"]).alias("ProductCategoryDescription"))
        first = dedupe_first_seen(occurrences, ["ProductCategory"], ["ProductCategoryDescription"],
                                  ["line_id", "position"])
        return self._numbered("categories", first, [F.col("ProductCategory")], "ProductCategoryID").select(
            "ProductCategoryID", "ProductCategory", "ProductCategoryDescription")

    @cached_property
    def category_lookup(self) -> DataFrame:
        return (self._known("categories", self.categories).groupBy("ProductCategory")
                .agg(F.max("ProductCategoryID").alias("ProductCategoryID")))

    @cached_property
    def products(self) -> DataFrame:
        occurrences = self.items.select("line_id", "position",
                                        F.col("product_name").alias("ProductName"),
                                        F.col("unit_price").alias("ProductUnitPrice"),
                                        F.col("product_category").alias("ProductCategory"))
        first = dedupe_first_seen(occurrences, ["ProductName"], ["ProductUnitPrice", "ProductCategory"],
                                  ["line_id", "position"])
        with_category = first.join(self._small("categories", self.category_lookup), "ProductCategory")
        return self._numbered("products", with_category, [F.col("ProductName")], "ProductID").select(
            "ProductID", "ProductName", "ProductUnitPrice", "ProductCategoryID")

    @cached_property
    def product_lookup(self) -> DataFrame:
        return self._known("products", self.products).groupBy("ProductName").agg(F.max("ProductID").alias("ProductID"))

    # -- facts --------------------------------------------------------------------------------
    @cached_property
    def order_items(self) -> DataFrame:
        """The rows of :attr:`order_detail` with the line that each comes from.

        All items of a line whose name is known are kept, so an item's OrderID is the number of
        items on earlier kept lines plus its position; only lines are put in order."""
        lookup = self.customer_lookup
        names = self.valid.select("line_id", "name", F.greatest(F.coalesce("n", F.lit(0)), F.lit(0)).alias("n"))
        kept = names.join(lookup, names["name"] == lookup["FullName"]).select("line_id", "CustomerID", "n")
        before = global_running_sum(kept, [F.col("line_id")], "n", "_place", "_until").select(
            "line_id", "CustomerID", (F.col("_until") - F.col("n")).alias("_before"))
        items = self._items(self.valid.join(before, "line_id"), ["line_id", "CustomerID", "_before"]).select(
            "line_id", (F.col("_before") + F.col("position")).cast("bigint").alias("OrderID"), "CustomerID",
            F.col(_ARRAYS["product_names"]).alias("ProductName"),
            trim_ws(F.col(_ARRAYS["quantities"])).cast("int").alias("QuantityOrdered"),
            F.to_date(trim_ws(F.col(_ARRAYS["order_dates"])), "yyyyMMdd").alias("OrderDate"))
        return items.join(self._small("products", self.product_lookup), "ProductName").drop("ProductName")

    @cached_property
    def order_detail(self) -> DataFrame:
        return self.order_items.select("OrderID", "CustomerID", "ProductID", "OrderDate", "QuantityOrdered")

    # -- reports on the export itself ---------------------------------------------------------
    @cached_property
    def lost_lines(self) -> DataFrame:
        lookup = self.customer_lookup
        named = self.valid.select("line_id", F.coalesce("name", F.lit("")).alias("name"), "n")
        return (named.join(lookup, named["name"] == lookup["FullName"], "left_anti")
                .filter(F.col("n") > 0)
                .select("line_id", "name", F.col("n").cast("bigint").alias("lost_items")))

    @cached_property
    def repeated_names(self) -> DataFrame:
        return (self.valid.groupBy(F.coalesce("name", F.lit("")).alias("Name"))
                .agg(F.count(F.lit(1)).alias("lines"), F.sum("n").cast("bigint").alias("items"),
                     F.max("line_id").alias("last_line_id"))
                .filter(F.col("lines") > 1))

    @cached_property
    def first_seen_conflicts(self) -> DataFrame:
        items = self.items
        price = (items.groupBy(F.col("product_name").alias("entity")).agg(
            F.count_distinct("unit_price").alias("variants"),
            F.min_by(F.col("unit_price").cast("string"), F.struct("line_id", "position")).alias("winner"))
            .withColumn("kind", F.lit("product_price")))
        category = (items.groupBy(F.col("product_name").alias("entity")).agg(
            F.count_distinct("product_category").alias("variants"),
            F.min_by("product_category", F.struct("line_id", "position")).alias("winner"))
            .withColumn("kind", F.lit("product_category")))
        lines = self.valid.select("line_id", F.coalesce("country", F.lit("")).alias("entity"),
                                  F.coalesce("region", F.lit("")).alias("region"))
        region = (lines.groupBy("entity").agg(
            F.count_distinct("region").alias("variants"),
            F.min_by("region", F.col("line_id")).alias("winner"))
            .withColumn("kind", F.lit("country_region")))
        cols = ["kind", "entity", F.col("variants").cast("bigint").alias("variants"), "winner"]
        return (price.select(*cols).unionByName(category.select(*cols)).unionByName(region.select(*cols))
                .filter(F.col("variants") > 1))

    @cached_property
    def region_totals(self) -> DataFrame:
        """Total spending per region straight from the export, valued at first-seen prices."""
        orders = self.order_detail
        prices = self._small("products", self.products.select("ProductID", "ProductUnitPrice"))
        cust = self.customers.select("CustomerID", "CountryID")
        geo = self._small("countries", self.countries.join(self.regions, "RegionID")
                          .select("CountryID", "Region"))
        per_customer = (orders.join(prices, "ProductID")
                        .groupBy("CustomerID")
                        .agg(F.sum(F.col("ProductUnitPrice") * F.col("QuantityOrdered")).alias("s")))
        return (per_customer.join(cust, "CustomerID").join(geo, "CountryID")
                .groupBy("Region").agg(F.round(F.sum("s"), 2).cast("double").alias("Total"))
                .orderBy(F.col("Total").desc_nulls_last(), "Region"))

    # -- writing ------------------------------------------------------------------------------
    def write_all(self, out_dir: str, part: str = "") -> DataFrame:
        """Write the six tables and the quarantine below ``out_dir``, replacing earlier ones, or
        only the folder ``part`` of each table.

        Each dimension is written and read back before the steps that look names up in it,
        so every table is computed once from the validated lines, which are released at the
        end.  Returns one row per table with its row count.
        """
        spark = self.export.sparkSession
        base = out_dir.rstrip("/")
        written = {}

        def store(name: str, df: DataFrame) -> DataFrame:
            path = f"{base}/{name}/{part}".rstrip("/")
            write_table(df, path)
            written[name] = path
            return spark.read.parquet(path)

        self.checked = self.checked.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            store("Quarantine", self.quarantine)
            self.regions = store("Region", self.regions)
            self.__dict__.pop("region_lookup", None)
            self.countries = store("Country", self.countries)
            self.__dict__.pop("country_lookup", None)
            self.customers = store("Customer", self.customers)
            self.__dict__.pop("customer_lookup", None)
            self.categories = store("ProductCategory", self.categories)
            self.__dict__.pop("category_lookup", None)
            self.products = store("Product", self.products)
            self.__dict__.pop("product_lookup", None)
            store("OrderDetail", self.order_detail)
        finally:
            self.checked.unpersist()
            del self.checked
        order = ["Region", "Country", "Customer", "ProductCategory", "Product", "OrderDetail", "Quarantine"]
        # The dimensions were counted when they were numbered; only the others are re-read.
        known = {"Region": "regions", "Country": "countries", "Customer": "customers",
                 "ProductCategory": "categories", "Product": "products"}
        counts = [(name, self._sizes[known[name]] if known.get(name) in self._sizes
                   else row_count(spark, written[name])) for name in order]
        return spark.createDataFrame(counts, "table_name string, row_count bigint")


def load_raw_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Load unsplit export lines (``line_id``, ``source_file``, ``line_no``, ``line``; line 1 of a
    file is its header) into the tables below ``out_dir``.

    Returns one row per file: its lines, how many are malformed or rejected, and the order lines
    loaded from it with their total value.
    """
    spark, base = lines.sparkSession, out_dir.rstrip("/")
    normalizer = ExportNormalizer(split_fields(lines.where("line_no > 1")))
    normalizer.write_all(base)
    sold = (normalizer.order_items.join(spark.read.parquet(f"{base}/Product").select("ProductID", "ProductUnitPrice"), "ProductID")
            .groupBy("line_id").agg(F.count("OrderID").alias("OrderLines"),
                                    F.sum(F.col("ProductUnitPrice") * F.col("QuantityOrdered")).alias("Total")))
    rejected = spark.read.parquet(f"{base}/Quarantine").select("line_id", "reason")
    malformed = F.col("reason") == "field_count"
    return (lines.select("line_id", "source_file", "line_no").join(rejected, "line_id", "left").join(sold, "line_id", "left")
            .groupBy("source_file").agg(
                F.count_if(F.col("line_no") > 1).alias("Lines"), F.count_if(malformed).alias("Malformed"),
                F.count_if(~malformed).alias("Rejected"),
                F.coalesce(F.sum("OrderLines"), F.lit(0)).alias("OrderLines"),
                F.round(F.coalesce(F.sum("Total"), F.lit(0)), 2).cast("double").alias("Total")))
