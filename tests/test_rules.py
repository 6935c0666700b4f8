"""Edge cases of typing, normalisation, rules and tiers on small hand-built rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ordergate import schemas
from ordergate.functions.parse import (
    is_calendar_date,
    normalize_status,
    to_amount,
    to_calendar_date,
    to_order_id,
    to_wall_clock,
)
from ordergate.functions.rules import amount_ok, province_ok
from ordergate.functions.tiers import order_level
from ordergate.operators.validation import tag_first_set
from ordergate.sources.orders import typed_orders


def one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_order_id_accepts_only_signed_ascii_digits(spark):
    values = ["4000000001", "+12", "-0007", "007", " 4000000001", "4000000001 ", "x4000000001",
              "4000000001.5", "", None, "9223372036854775807", "9223372036854775808", "１２", "1\n"]
    got = dict(one_column(spark, values).select("v", to_order_id("v").alias("id")).collect())
    assert got["4000000001"] == 4000000001
    assert got["+12"] == 12 and got["-0007"] == -7 and got["007"] == 7
    assert got["9223372036854775807"] == 9223372036854775807
    for bad in [" 4000000001", "4000000001 ", "x4000000001", "4000000001.5", "", "9223372036854775808", "１２", "1\n"]:
        assert got[bad] is None, bad


def test_amount_grammar(spark):
    values = ["238000", "238000.0", " 300000 ", "1.2e5", "-0", "0.0", "250000.5", "abc", "", "12O000",
              "1,200,000", "1d", "0x1p3", "NaN", "-Infinity", "Inf", "+Infinity", "\t5", None, ".5", "5."]
    got = dict(one_column(spark, values).select("v", to_amount("v").alias("a")).collect())
    assert got["238000"] == 238000.0 and got["238000.0"] == 238000.0
    assert got[" 300000 "] == 300000.0
    assert got["1.2e5"] == 120000.0
    assert got["-0"] == 0.0 and math.copysign(1.0, got["-0"]) == -1.0
    assert got["250000.5"] == 250000.5
    assert got[".5"] == 0.5 and got["5."] == 5.0
    assert math.isnan(got["NaN"])
    assert got["-Infinity"] == -math.inf and got["Inf"] == math.inf and got["+Infinity"] == math.inf
    for bad in ["abc", "", "12O000", "1,200,000", "1d", "0x1p3", "\t5", None]:
        assert got[bad] is None, bad


def test_amount_rule(spark):
    rows = [(None,), (0.0,), (-0.0,), (-1.0,), (1.0,), (float("nan"),), (float("inf"),), (float("-inf"),)]
    df = spark.createDataFrame(rows, "amount double")
    got = [r.ok for r in df.select(amount_ok("amount").alias("ok")).collect()]
    assert got == [False, False, False, False, True, True, True, False]


def test_date_rule(spark):
    good = ["2024-02-29", "2024-12-31", "0001-01-01", "9999-12-31", "2000-02-29"]
    bad = [None, "", "2023-02-29", "2024-06-31", "2024-1-9", "2024-01- 5", "0000-01-01", "+12024-01-01",
           "2024-03-01 ", " 2024-03-01", "05/01/2024", "2024-13-40", "２０２４-01-05", "1900-02-29", "2024/01/05"]
    df = one_column(spark, good + bad)
    got = dict(df.select("v", is_calendar_date("v").alias("ok")).collect())
    assert all(got[v] for v in good)
    assert not any(got[v] for v in bad)
    dates = dict(df.select("v", to_calendar_date("v").alias("d")).collect())
    assert str(dates["2024-02-29"]) == "2024-02-29" and dates["2023-02-29"] is None


def test_wall_clock(spark):
    values = ["2024-03-01 10:00:00", "2024-03-01T10:00:00", "2024-03-01", "2024-02-30 10:00:00",
              "2024-03-01 24:00:00", "2024-03-01 23:59:60", "", None, "2024-03-01 10:00:00 "]
    got = dict(one_column(spark, values).select("v", to_wall_clock("v").cast("string").alias("t")).collect())
    assert got["2024-03-01 10:00:00"] == "2024-03-01 10:00:00"
    assert all(got[v] is None for v in values[1:])


def test_status_normalisation_is_idempotent_and_keeps_other_white_space(spark):
    values = [" Paid ", "paid", "\tpaid", "PAID ", "refunded", "", None, "paíd", "ĐÃ HỦY"]
    df = one_column(spark, values).select("v", normalize_status("v").alias("s"))
    got = dict(df.collect())
    assert got[" Paid "] == "PAID" and got["paid"] == "PAID"
    assert got["\tpaid"] == "\tPAID" and got["PAID "] == "PAID "
    assert got["refunded"] == "REFUNDED" and got[""] == "" and got[None] is None
    assert got["paíd"] == "PAÍD" and got["ĐÃ HỦY"] == "ĐÃ HỦY"
    twice = df.select(normalize_status("s").alias("t"), "s").collect()
    assert all(r.t == r.s for r in twice)


def test_province_rule(spark):
    values = [None, "", "  ", "\t", "Bắc Lạc ", "hlx"]
    got = dict(one_column(spark, values).select("v", province_ok("v").alias("ok")).collect())
    assert got == {None: False, "": False, "  ": False, "\t": True, "Bắc Lạc ": True, "hlx": True}


def test_tiers(spark):
    df = spark.createDataFrame([(199999.0,), (200000.0,), (499999.0,), (500000.0,), (None,), (-5.0,),
                                (float("nan"),)], "amount double")
    got = [r.l for r in df.select(order_level("amount").alias("l")).collect()]
    assert got == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "LOW", "LOW", "HIGH"]


def test_several_faults_join_in_rule_order(spark):
    rows = [("1", "C1", None, "abc", "paid", "2024-13-40", None),
            ("2", "C1", "Bắc Lạc", "100", " paid ", "2024-01-05", None),
            ("3", "C1", "  ", "0", "paid", "2024-01-05", None)]
    tagged = tag_first_set(typed_orders(spark.createDataFrame(rows, schemas.ORDER_TEXT)))
    got = {r.order_id: (r.status, r.error_reason) for r in tagged.collect()}
    assert got[1] == ("PAID", "INVALID_AMOUNT,INVALID_DATE,MISSING_PROVINCE")
    assert got[2] == ("PAID", "")
    assert got[3] == ("PAID", "INVALID_AMOUNT,MISSING_PROVINCE")


def test_rules_stay_native(spark):
    rows = [("1", "C1", "P", "5", "paid", "2024-01-05", "2024-01-05 10:00:00")]
    tagged = tag_first_set(typed_orders(spark.createDataFrame(rows, schemas.ORDER_TEXT)))
    plan = tagged._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert tagged.filter(F.col("error_reason") == "").count() == 1


def test_finite_only_amount_rule(spark):
    rows = [(1.0,), (float("nan"),), (float("inf"),), (None,), (0.0,)]
    df = spark.createDataFrame(rows, "amount double")
    got = [r.ok for r in df.select(amount_ok("amount", finite_only=True).alias("ok")).collect()]
    assert got == [True, False, False, False, False]
