"""Export files that arrive one after another; all lines are made up for the test."""

import datetime as dt
from decimal import Decimal

from basketry.streaming.ingest import TABLES, ingest_export_folder, ingested_table

HEADER = "\t".join(["Name", "Address", "City", "Country", "Region", "Products", "Categories", "Descriptions", "Prices", "Quantities", "Dates"])
FIRST = ["Zoe Park\t1 Elm St\tLeeds\tUK\tIsles\tTea;Jam\tDrinks;Spreads\tHot;Sweet\t2.50;1.25\t1;2\t20200110;20200120",
         "Bo Li\t2 Oak St\tReno\tUSA\tNorth\tTea\tDrinks\tOther\t9.99\t3\t20200401"]
SECOND = ["Bo Li\t3 Ash St\tYork\tUK\tWest\tAle;Tea\tDrinks;Drinks\tCold;Cold\t4.00;8.00\t5;6\t20210105;20210106",
          "broken line", "Al Ko\t4 Fir St\tLugo\tSpain\tEast\tBun\tBakes\tSoft\t0.50\t7\t20210107"]


def test_later_files_add_to_the_tables_and_change_nothing_else(spark, tmp_path):
    watched, out = tmp_path / "watched", str(tmp_path / "out")
    watched.mkdir()

    def arrive(name, lines):
        (watched / name).write_text("\n".join([HEADER, *lines]) + "\n")
        return dict(map(tuple, ingest_export_folder(spark, str(watched), out).collect()))

    def table(name):
        return sorted(map(tuple, ingested_table(spark, out, name).collect()))

    assert arrive("b.tsv", FIRST) == {"Region": 2, "Country": 2, "Customer": 2, "ProductCategory": 2, "Product": 2,
                                      "OrderDetail": 3, "Quarantine": 0}
    before = {name: table(name) for name in TABLES}
    (watched / "b.tsv").write_text("")  # files taken in are not read again
    assert arrive("a.tsv", SECOND)["Quarantine"] == 1
    added = {name: [r for r in table(name) if r not in before[name]] for name in TABLES}
    assert all(set(before[name]) <= set(table(name)) for name in TABLES)
    assert before["Product"] == [(1, "Jam", Decimal("1.25"), 2), (2, "Tea", Decimal("2.50"), 1)]
    assert added["Region"] == [(3, "East"), (4, "West")]
    assert added["Country"] == [(3, "Spain", 3)]
    assert added["Customer"] == [(3, "Al", "Ko", "4 Fir St", "Lugo", 3), (4, "Bo", "Li", "3 Ash St", "York", 1)]
    assert added["ProductCategory"] == [(3, "Bakes", "Soft")]
    assert added["Product"] == [(3, "Ale", Decimal("4.00"), 1), (4, "Bun", Decimal("0.50"), 3)]
    assert added["OrderDetail"] == [(4, 4, 3, dt.date(2021, 1, 5), 5), (5, 4, 2, dt.date(2021, 1, 6), 6), (6, 3, 4, dt.date(2021, 1, 7), 7)]
    counts = {name: len(table(name)) for name in TABLES}
    assert dict(map(tuple, ingest_export_folder(spark, str(watched), out).collect())) == counts
