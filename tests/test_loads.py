"""Validated loads, the quarantine and the CSV landing scan."""

from __future__ import annotations

import pytest

from greenmarket.sources import raw, schemas
from greenmarket.sources.landing import scan_sales_csv

# Made-up sales lines, one per check and some that must pass.
LINES = [
    ("2021-01-02", "09:15:07.250", 1, 1.0, 2.0, "sale", "No"),        # passes
    ("NULL", "N/A", 2, -1.0, 0.0, "exchange", ""),                    # passes: tokens become NULL
    ("2021-02-30", "09:00:00", 3, 1.0, 2.0, "sale", "No"),            # impossible date
    ("2021/11/05", "09:00:00", 3, 1.0, 2.0, "sale", "No"),            # other format
    ("20220315", "09:00:00", 3, 1.0, 2.0, "sale", "No"),              # other format
    ("2021-03-01", "24:10:00", 4, 1.0, 2.0, "sale", "No"),            # hour 24
    ("2021-03-01", "9:10:00", 4, 1.0, 2.0, "sale", "No"),             # one-digit hour
    ("2021-03-01", "09:10:00", 5, float("nan"), 2.0, "sale", "No"),   # NaN quantity
    ("2021-03-01", "09:10:00", 6, 1.0, 2.0, "sale", "Yes please"),    # flag too long
    ("2021-02-30", "25:00:00", 7, float("nan"), 2.0, "sale", "No"),   # first failing check wins
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, schemas.RAW_SALES)


def test_sales_load_maps_tokens_and_keeps_passing_rows(lines):
    got = [tuple(r) for r in raw.load_sales(lines).orderBy("item_code").collect()]
    assert got == [("2021-01-02", "09:15:07.250", 1, 1.0, 2.0, "sale", "No"),
                   (None, None, 2, -1.0, 0.0, "exchange", None)]


def test_sales_quarantine_reasons(lines):
    got = sorted((r.item_code, r.sale_date, r.reason) for r in raw.sales_quarantine(lines).collect())
    assert got == [(3, "2021-02-30", "bad_date"), (3, "2021/11/05", "bad_date"), (3, "20220315", "bad_date"),
                   (4, "2021-03-01", "bad_time"), (4, "2021-03-01", "bad_time"), (5, "2021-03-01", "nan_measure"),
                   (6, "2021-03-01", "too_long"), (7, "2021-02-30", "bad_date")]


def test_load_and_quarantine_partition_the_input(spark, data_dir):
    for name, (load, quarantine) in raw.LOADERS.items():
        source = raw.read_raw(spark, f"{data_dir}/odd", name)
        assert load(source).count() + quarantine(source).count() == source.count(), name


def test_products_quarantine_long_names(spark):
    # Made-up catalog rows: one name over 200 characters, one category over 100.
    rows = [(1, "a" * 201, 1, "Cabbage"), (2, "ok", 1, "c" * 101), (3, "菜" * 200, 1, "Cabbage"), (4, "null", None, "")]
    df = spark.createDataFrame(rows, schemas.RAW_PRODUCTS)
    assert [tuple(r) for r in raw.load_products(df).orderBy("item_code").collect()] == [
        (3, "菜" * 200, 1, "Cabbage"), (4, None, None, None)]
    assert sorted(r.item_code for r in raw.products_quarantine(df).collect()) == [1, 2]


CSV_TEXT = '''Date,Time,Item Code,Quantity Sold (kilo),Unit Selling Price (RMB/kg),Sale or Return,Discount (Yes/No)
2021-01-02,09:15:07.250,694100001234567,0.273,5.1,sale,No
  2021-01-03 ,10:00:00,694100001234567,1.0,2.0," sale ",Yes
2021-01-04,,694100001234568,2.5,3.0,"a, ""quoted"" value",NULL
N/A,null,,,,"",
'''


def write_text(path, text):
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    return path


def test_csv_scan_binds_by_position(spark, scratch):
    path = write_text(f"{scratch}/sales.csv", CSV_TEXT)
    got = [tuple(r) for r in scan_sales_csv(spark, path).collect()]
    assert got == [
        ("2021-01-02", "09:15:07.250", 694100001234567, 0.273, 5.1, "sale", "No"),
        ("2021-01-03", "10:00:00", 694100001234567, 1.0, 2.0, " sale ", "Yes"),
        ("2021-01-04", None, 694100001234568, 2.5, 3.0, 'a, "quoted" value', None),
        (None, None, None, None, None, None, None),
    ]


@pytest.mark.parametrize("bad_line", [
    "2021-01-02,09:15:07,1,0.5,5.1,sale,No,extra",
    "2021-01-02,09:15:07,1,heavy,5.1,sale,No",
])
def test_csv_scan_fails_on_malformed_lines(spark, scratch, bad_line):
    header = CSV_TEXT.splitlines()[0]
    path = write_text(f"{scratch}/bad.csv", f"{header}\n{bad_line}\n")
    with pytest.raises(Exception):
        scan_sales_csv(spark, path).collect()


# Made-up date and time texts around every boundary of the accepted forms.
TEXTS = ["2021-01-02", "2021-02-30", "2021-1-05", "2021-01-5 ", " 2021-01-05", "20220315", "2021/11/05",
         "abcd-ef-gh", "2021-13-01", "2021-01-0a", "09:15:07.250", "09:15:07", "24:00:00", "23:59:59", "23:60:00",
         "9:15:07", "09:15:07.25", "09:15:07,250", "09:15:60", "19:59:59.999", "0a:15:07", "09:15:07.2500", ""]
VALID_DATES = {"2021-01-02"}
VALID_TIMES = {"09:15:07.250", "09:15:07", "23:59:59", "19:59:59.999"}


def test_date_and_time_checks_at_their_boundaries(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(t,) for t in TEXTS], "s string")
    rows = df.select("s", raw.valid_date_text(F.col("s")).alias("d"), raw.valid_time_text(F.col("s")).alias("t"))
    for r in rows.collect():
        assert (r.d, r.t) == (r.s in VALID_DATES, r.s in VALID_TIMES), r.s


def test_a_large_landing_file_is_split_and_broken_records_stay_whole(spark, scratch):
    header = CSV_TEXT.splitlines()[0]
    # Made-up lines; the last file has a line break inside a quoted field and a quote inside an unquoted one.
    lines = "".join(f'2021-01-02,09:15:07,{i},1.5,2.0,"a, ""b""",No\n' for i in range(2000))
    write_text(f"{scratch}/one.csv", f"{header}\n{lines}")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = scan_sales_csv(spark, f"{scratch}/one.csv")
        assert got.rdd.getNumPartitions() > 3
        assert sorted(r.item_code for r in got.collect()) == list(range(2000))
        write_text(f"{scratch}/two.csv", f'{header}\n2021-01-02,09:15:07,5000,1.5,2.0,"a\nb",5" w\n')
        both = scan_sales_csv(spark, scratch)
        assert both.count() == 2001
        assert tuple(both.where("item_code = 5000").first())[5:] == ("a\nb", '5" w')
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
