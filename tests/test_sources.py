"""Raw export files are read literally and numbered in file order; published CSV files
round-trip."""

import datetime as dt

from basketry.sources.export import read_sales_tsv
from basketry.sources.sinks import export_csv, read_csv_result

HEADER = "Name\tAddress\tCity\tCountry\tRegion\tP\tC\tD\tU\tQ\tO"


def test_tsv_lines_are_numbered_across_files(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    # Made-up export lines; the second file uses CRLF line ends and has a blank line.
    (folder / "a.tsv").write_text(
        HEADER + "\n" + "Ann Lee\t1 St\tX\tL\tR\tTea\tDrinks\tHot\t1.00\t1\t20200101\n"
        + "Bo\t\"2 St\tY\tL\tR\tJam\tSpreads\tSweet\t2.00\t2\t20200102\n")
    (folder / "b.tsv").write_text(
        HEADER + "\r\n" + "O'Neil Ray\t3 St\tZ\tL\tR\t\t\t\t\t\t\r\n\r\n")
    df = read_sales_tsv(spark, str(folder)).orderBy("line_id").collect()
    assert [(r["line_id"], r["source_file"].rsplit("/", 1)[-1], r["line_no"]) for r in df] == [
        (1, "a.tsv", 2), (2, "a.tsv", 3), (3, "b.tsv", 2), (4, "b.tsv", 3)]
    assert [r["n_fields"] for r in df] == [11, 11, 11, 1]
    assert df[1]["address"] == '"2 St'
    assert df[2]["name"] == "O'Neil Ray" and df[2]["product_names"] is None


def test_csv_round_trip_keeps_commas_quotes_and_spaces(spark, tmp_path):
    rows = [("a, b", ' say "hi" ', dt.date(2020, 1, 2), 1.5), ("line\nbreak", "", dt.date(2020, 1, 3), None)]
    df = spark.createDataFrame(rows, "x string, y string, d date, v double")
    path = str(tmp_path / "out")
    export_csv(df, path)
    export_csv(df, path)
    back = read_csv_result(spark, path, df.schema).collect()
    # Spark's CSV reader cannot tell an empty string from a null, so compare with '' as null.
    want = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(tuple(r) for r in back) == sorted(want, key=lambda r: r[0])
    text = "".join(p.read_text() for p in (tmp_path / "out").glob("*.csv"))
    assert text.startswith("x,y,d,v")
    assert '"line\nbreak","",2020-01-03,' in text and '" say ""hi"" "' in text
