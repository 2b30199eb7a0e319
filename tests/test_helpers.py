"""Small helpers: month names, bands, time slices, unions and projections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from anomspark.functions import scalars


def test_month_name_and_bands(spark):
    df = spark.createDataFrame([(dt.date(2017, 2, 11), 1900), (dt.date(2017, 11, 21), 1978), (None, 2016)],
                               "d date, y int")
    rows = df.select(scalars.month_name(F.col("d")).alias("m"),
                     scalars.right_closed_band(F.col("y"), [F.lit(1900), F.lit(1978), F.lit(2000), F.lit(2016)]).alias("b"),
                     scalars.banded(F.col("y"), [F.lit(1900), F.lit(1978), F.lit(2016)], include_lowest=True).alias("c")
                     ).collect()
    assert [r.m for r in rows] == ["February", "November", None]
    assert [r.b for r in rows] == [None, 1, 3]
    assert [r.c for r in rows] == [1, 1, 2]


def test_rounding_is_half_even_on_the_scaled_value(spark):
    df = spark.createDataFrame([(0.575,), (1.015,), (0.125,)], "x double")
    assert [r.r for r in df.select(scalars.round_half_even(F.col("x")).alias("r")).collect()] == [0.57, 1.01, 0.12]
