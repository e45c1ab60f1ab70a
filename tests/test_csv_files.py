"""Reading CSV files from storage with declared or inferred schemas."""

import os

import pytest

from comptoir.sources.csv_files import (CSV_SCHEMAS, read_csv, read_csv_inferred, read_sales_csv,
                                        read_sales_csv_inferred)

HEADER = "sale_id,sale_date,month,shopper_id,product_id,region,quantity,amount,status"
# invented sales lines; the last three are malformed on purpose
GOOD = ["V1,2024-01-02,2024-01,C1,P1,Nord,2,100,livree",
        'V2,2024-01-03,2024-01,C2,P2,"Nord, Sud",1,,annulee']
BAD = ["V3,2024-01-04,2024-01,C3,P3,Nord,x,5,livree",
       "V4,2024-01-05",
       "V5,2024-01-06,2024-01,C5,P5,Nord,1,1O00,livree"]


def _write(folder, name, lines, bom=False):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
        handle.write(("\ufeff" if bom else "") + "\n".join([HEADER, *lines]) + "\n")


@pytest.fixture()
def sales_files(scratch):
    folder = os.path.join(scratch, "sales")
    _write(os.path.join(folder, "a"), "sales_1.csv", GOOD + BAD[:1], bom=True)
    _write(os.path.join(folder, "b"), "sales_2.csv", BAD[1:])
    return folder


def test_permissive_keeps_every_line_with_bad_fields_null(spark, sales_files):
    df = read_sales_csv(spark, sales_files, corrupt_column="corrupt_record")
    rows = {r.sale_id: r for r in df.collect()}
    assert set(rows) == {"V1", "V2", "V3", "V4", "V5"}
    assert rows["V2"].region == "Nord, Sud" and rows["V2"].amount is None
    assert rows["V1"].corrupt_record is None and rows["V2"].corrupt_record is None
    for bad in ("V3", "V4", "V5"):
        assert rows[bad].corrupt_record is not None
    assert rows["V3"].quantity is None and rows["V3"].amount == 5


def test_drop_malformed_discards_bad_lines(spark, sales_files):
    df = read_sales_csv(spark, sales_files, mode="DROPMALFORMED")
    assert sorted(r.sale_id for r in df.collect()) == ["V1", "V2"]


def test_fail_fast_raises(spark, sales_files):
    with pytest.raises(Exception):
        read_sales_csv(spark, sales_files, mode="FAILFAST").collect()


def test_inferred_types_and_bom_free_names(spark, sales_files):
    df = read_sales_csv_inferred(spark, sales_files)
    assert df.columns == HEADER.split(",")
    assert df.count() == 5
    clean = os.path.join(sales_files, "..", "clean")
    _write(clean, "sales.csv", GOOD, bom=True)
    types = dict(read_csv_inferred(spark, clean).dtypes)
    assert types["quantity"] == "int" and types["sale_date"] == "date"


def test_declared_schemas_cover_every_table(spark, scratch):
    folder = os.path.join(scratch, "refunds")
    os.makedirs(folder)
    with open(os.path.join(folder, "r.csv"), "w", encoding="utf-8") as handle:
        handle.write("refund_id,refund_date,shopper_id,sale_id,product_id,refund_amount,reason\n"
                     "R1,2024-02-01,C1,V1,P1,50,Produit défectueux\n")
    row = read_csv(spark, folder, CSV_SCHEMAS["refunds"]).first()
    assert row.refund_amount == 50 and row.reason == "Produit défectueux"
    assert set(CSV_SCHEMAS) == {"sales", "shoppers", "products", "refunds"}
