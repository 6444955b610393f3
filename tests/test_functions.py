"""Parsing rules and surrogate-key laws."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pricelake.functions import parse_date, parse_decimal, parse_integer_part, surrogate_id


def test_number_rules(spark):
    cases = [
        ("4.015", Decimal("4.02"), 4), ("-1.005", Decimal("-1.01"), -1), ("12.7", Decimal("12.70"), 12),
        ("4,015", None, None), ("-", None, None), ("", None, None), (None, None, None), ("1e3", None, None),
        (" 4", None, None), ("4.", None, None), ("+4", None, None), ("123456789.5", None, 123456789),
        ("99999999999999999999", None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = df.select(parse_decimal("t").alias("d"), parse_integer_part("t").alias("i")).collect()
    assert [(r.d, r.i) for r in got] == [(c[1], c[2]) for c in cases]


def test_date_rules(spark):
    cases = [
        ("2004-5-9", dt.date(2004, 5, 9)), ("2004-05-09 00:00:00", dt.date(2004, 5, 9)),
        ("09/05/2004", None), ("2019-02-30", None), (None, None), ("", None), ("2021-01-03", dt.date(2021, 1, 3)),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    assert [r.d for r in df.select(parse_date("t").alias("d")).collect()] == [c[1] for c in cases]


def test_surrogate_ids_distinguish_null_and_position(spark):
    pairs = [("A", None), (None, "A"), ("", None), (None, ""), ("A", "B"), ("AB", ""), ("~", None), (None, None)]
    df = spark.createDataFrame(pairs, "a string, b string")
    ids = [r.id for r in df.select(surrogate_id("a", "b").alias("id")).collect()]
    assert len(set(ids)) == len(pairs)
    assert all(i is not None and i >= 0 for i in ids)


def test_surrogate_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(2000).select(F.concat(F.lit("state-"), (F.col("id") % 97).cast("string")).alias("s"))
    one = {r.s: r.id for r in df.coalesce(1).select("s", surrogate_id("s").alias("id")).distinct().collect()}
    many = {r.s: r.id for r in df.repartition(13).select("s", surrogate_id("s").alias("id")).distinct().collect()}
    assert one == many and len(set(one.values())) == 97
