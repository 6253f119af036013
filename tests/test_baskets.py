"""Pairs of products sold together, and recommendations learned from order histories."""

import datetime as dt
import random
from collections import Counter
from itertools import permutations

from basketry.plans import baskets
from basketry.sources.tables import SCHEMAS, SalesTables, load_tables

DAY = dt.date(2016, 1, 1)


def made_up_tables(spark, folder, lines, customers=(), products=range(1, 41)):
    """Tables with ``lines`` of (customer, product, day) and products named by their number."""
    rows = {
        "order_line": [(i, c, p, DAY + dt.timedelta(d), 1) for i, (c, p, d) in enumerate(lines)],
        "product_dim": [(p, f"product {p}", None, 1) for p in products],
        "customer_dim": [(c, "A", "B", "", "", 1) for c in customers],
        "country_dim": [], "region_dim": [], "category_dim": [],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return SalesTables(spark, str(folder))


def test_pairs_equal_a_plain_count_with_one_very_large_basket(spark, tmp_path):
    rng = random.Random(4)
    lines = [(rng.randint(2, 40), min(40, int(rng.paretovariate(0.7))), rng.randint(0, 6)) for _ in range(1500)]
    lines += [(1, p, 0) for p in range(1, 41)] * 3 + [(1, 999, 1)]
    got = baskets.products_bought_together(made_up_tables(spark, tmp_path, lines), min_support=0.05).collect()
    held = {}
    for customer, product, day in lines:
        if product <= 40:
            held.setdefault((customer, day), set()).add(product)
    alone = Counter(p for items in held.values() for p in items)
    pairs = Counter(pair for items in held.values() for pair in permutations(items, 2))
    want = {pair: n for pair, n in pairs.items() if 20 * n >= len(held)}
    assert {(r["ProductID"], r["OtherProductID"]): r["Baskets"] for r in got} == want and len(want) > 10
    for r in got:
        one, other = alone[r["ProductID"]], alone[r["OtherProductID"]]
        assert abs(r["Confidence"] - r["Baskets"] / one) < 1e-12
        assert abs(r["Lift"] - r["Baskets"] * len(held) / one / other) < 1e-9


def test_every_customer_gets_products_not_bought_before(spark, small_dir):
    t = load_tables(spark, small_dir)
    found = {}
    for r in baskets.recommend_products(t, n=7).collect():
        found.setdefault(r["CustomerID"], []).append(r)
    known = {r[0] for r in t.product_dim.select("product_id").collect()}
    lines = [tuple(r) for r in t.order_line.select("customer_id", "product_id").collect()]
    bought = {}
    for customer, product in lines:
        bought.setdefault(customer, set()).add(product)
    sold = {p for _, p in lines} & known
    assert set(found) == {r[0] for r in t.customer_dim.select("customer_id").collect()} & set(bought)
    for customer, rows in found.items():
        rows.sort(key=lambda r: r["Rank"])
        products = [r["ProductID"] for r in rows]
        assert [r["Rank"] for r in rows] == list(range(1, min(7, len(sold - bought[customer])) + 1))
        assert len(set(products)) == len(products) and set(products) <= sold - bought[customer]
        assert [(-r["Score"], r["ProductID"]) for r in rows] == sorted((-r["Score"], r["ProductID"]) for r in rows)
    assert len({tuple(r["ProductID"] for r in rows) for rows in found.values()}) > 1


def test_customers_are_recommended_what_similar_customers_buy(spark, tmp_path):
    rng = random.Random(5)
    # Odd customers buy products 1-20, even ones 21-40, and everybody leaves some of them out.
    lines = [(c, p, rng.randint(0, 30)) for c in range(1, 61) for p in range(1, 41)
             if (p <= 20) == (c % 2 == 1) and rng.random() < 0.7]
    # Customer 100 ordered only a product that is no longer known.
    t = made_up_tables(spark, tmp_path, [*lines, (100, 999, 0)], [*range(1, 61), 100, 101])
    got = baskets.recommend_products(t, n=3, factors=4).collect()
    right = sum((r["ProductID"] <= 20) == (r["CustomerID"] % 2 == 1) for r in got if r["CustomerID"] <= 60)
    assert right >= 0.95 * 180
    assert sum(r["CustomerID"] == 100 for r in got) == 3 and not any(r["CustomerID"] == 101 for r in got)
