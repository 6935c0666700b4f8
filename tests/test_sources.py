"""Reading order exports from headed CSV files and previewing results."""

from __future__ import annotations

import os

import pytest

from ordergate.operators.reports import preview
from ordergate.sources.orders import EmptyInputError, read_export_csv, read_typed_export_csv, text_orders


def write_csv(folder: str, text: str) -> str:
    path = os.path.join(folder, "orders.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


# A made-up export with CRLF line endings, padded cells, empty cells and an extra column.
EXPORT = (
    "order_id,customer_id,province,amount,status,order_date,updated_at,extra\r\n"
    "1,C001,Hanoi,238000,paid,2024-01-05,2024-01-05 10:00:00,x\r\n"
    "2,C002, Bắc Lạc ,abc,PAID ,2024-13-40,,y\r\n"
    "x3,C003,,1.2e5,Pending,2024-01-01,2024-01-01 00:00:00,z\r\n"
)


def test_typed_csv_scan_keeps_rows_and_nulls_bad_cells(spark, scratch):
    path = write_csv(scratch, EXPORT)
    rows = {r.customer_id: r for r in read_typed_export_csv(spark, path).collect()}
    assert len(rows) == 3
    assert rows["C001"].order_id == 1 and rows["C001"].amount == 238000.0
    assert rows["C002"].amount is None and rows["C002"].province == " Bắc Lạc " and rows["C002"].status == "PAID "
    assert rows["C002"].updated_at is None
    assert rows["C003"].order_id is None and rows["C003"].amount == 120000.0 and rows["C003"].province is None


def test_text_csv_scan_turns_nulls_into_empty_text(spark, scratch):
    path = write_csv(scratch, EXPORT)
    rows = text_orders(read_export_csv(spark, path)).collect()
    assert all(v is not None for r in rows for v in r)
    assert {r.province for r in rows} == {"Hanoi", " Bắc Lạc ", ""}


def test_text_scan_of_empty_csv_fails(spark, scratch):
    path = write_csv(scratch, "order_id,customer_id,province,amount,status,order_date,updated_at\r\n")
    with pytest.raises(EmptyInputError):
        text_orders(read_export_csv(spark, path))


def test_preview_sorted_is_deterministic(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(100)], "k int, v int")
    first = [tuple(r) for r in preview(df, 5, ["k", "v"]).collect()]
    assert first == [(0, 0), (0, 7), (0, 14), (0, 21), (0, 28)]
    assert preview(df, 10).count() == 10


def test_strict_header_refuses_an_export_with_other_columns(spark, scratch):
    path = write_csv(scratch, EXPORT)
    assert read_typed_export_csv(spark, path).count() == 3
    with pytest.raises(Exception, match="(?i)header|column"):
        read_typed_export_csv(spark, path, strict_header=True).collect()
    good = os.path.join(scratch, "good")
    os.makedirs(good)
    clean = "\r\n".join(",".join(line.split(",")[:7]) for line in EXPORT.split("\r\n") if line) + "\r\n"
    assert read_typed_export_csv(spark, write_csv(good, clean), strict_header=True).count() == 3
