import datetime as dt
from decimal import Decimal

from ledgerline.sources.sinks import read_csv, write_csv
from ledgerline.sources.tables import read_raw, read_sales_csv

HEADER = (
    "Transaction ID,Date,Product Category,Product Name,Units Sold,Unit Price,"
    "Total Revenue,Region,Payment Method"
)


def test_read_sales_csv_types_and_quoting(spark, tmp_path):
    # rows made up for this test: a comma, doubled quotes, a line break, missing decimals,
    # an empty field and quoted empty text
    rows = [
        '7,2023-11-30,Garden,"Hose, green",3,8.5,25.5,Süd,Voucher',
        '8,2023-12-01,Garden,"The ""big""\nrake",1,90,90,,Cash',
        '9,,Garden,"",0,1.25,,Süd,Cash',
    ]
    path = tmp_path / "extract.csv"
    path.write_text("\n".join([HEADER, *rows]) + "\n", encoding="utf-8")
    a, b, c = read_sales_csv(spark, str(path)).orderBy("transaction_id").collect()
    assert (a.product_name, a.region, a.total_revenue) == ("Hose, green", "Süd", Decimal("25.50"))
    assert (b.product_name, b.region, b.unit_price) == ('The "big"\nrake', None, Decimal("90.00"))
    assert (c.date, c.product_name, c.total_revenue) == (None, "", None)
    assert a.date == dt.date(2023, 11, 30) and c.units_sold == 0


def test_csv_round_trip_keeps_text(spark, tmp_path):
    texts = [" lead", "trail ", "\ttab", "", None, "a,b", 'say "hi"', "back\\slash", "two\nlines"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    write_csv(df, str(tmp_path / "out"))
    back = read_csv(spark, str(tmp_path / "out"), df.schema).orderBy("id").collect()
    assert [r.text for r in back] == texts


def test_read_raw_keeps_text_and_lowercases_headers(spark, tmp_path):
    path = tmp_path / "raw.csv"
    path.write_text("Claim_ID,Billed_Amount\n C1 ,\"$1,234.50\"\n", encoding="utf-8")
    df = read_raw(spark, str(path), fmt="csv")
    assert df.columns == ["claim_id", "billed_amount"]
    assert [tuple(r) for r in df.collect()] == [(" C1 ", "$1,234.50")]
    assert all(t == "string" for _, t in df.dtypes)
