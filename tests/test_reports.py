"""Reports, scores of new sales and noise thresholds against their SQL statements, plain versions and laws."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from anomspark.functions import scalars
from anomspark.operators import neighbours
from anomspark.operators import timeseries as ts
from anomspark.plans import activity as A
from anomspark.plans import sales as S


@pytest.mark.parametrize("box_rows", [10000, 40])
def test_noise_thresholds_match_all_pairs(spark, box_rows):
    rng = np.random.default_rng(5)
    # A dense clump, a loose cloud, far points, many copies and values that tie.
    x = np.concatenate([rng.normal(0.5, 0.001, (150, 3)), rng.uniform(0, 1, (200, 3)), rng.uniform(3, 9, (6, 3)),
                        np.full((30, 3), 0.25), rng.integers(0, 4, (60, 3)) / 4])
    df = spark.createDataFrame([(i % 50, *map(float, row)) for i, row in enumerate(x)], "id int, a double, b double, c double")
    got = neighbours.noise_thresholds(df, ["a", "b", "c"], 12, box_rows).toPandas()
    away = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    core = np.sort(away, axis=1)[:, 11]
    below = np.maximum(away, core[None]).min(axis=1)
    want = pd.DataFrame({"id": np.arange(len(x)) % 50, "a": x[:, 0], "core": core, "below": below})
    got, want = (f.sort_values(["id", "a", f.columns[-1]]).reset_index(drop=True) for f in (got, want))
    np.testing.assert_allclose(got["core_distance"], want["core"], atol=1e-12)
    np.testing.assert_allclose(got["noise_below"], want["below"], atol=1e-12)


def test_few_rows_have_no_threshold(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (2.0,)], "x double")
    assert all(r.core_distance is None and r.noise_below is None for r in neighbours.noise_thresholds(df, ["x"], 4).collect())
    assert [r.noise_below for r in neighbours.noise_thresholds(df, ["x"], 3).orderBy("x").collect()] == [1.0, 1.0, 1.0]
    assert neighbours.noise_thresholds(df.where("false"), ["x"], 2).count() == 0


def test_hourly_bands_follow_the_plain_recursion(spark, sf_small):
    rows = A.user_hourly_band_table(spark, sf_small).where("user_id % 7 = 1").toPandas()
    bursts = A.user_hourly_bursts(spark, sf_small).where("user_id % 7 = 1").count()
    assert (rows.pct_b > 1).sum() == bursts and len(rows) > 1000
    for _, one in rows.groupby("user_id"):
        one = one.sort_values("hour")
        assert (one.hour.diff().dropna() == pd.Timedelta(hours=1)).all()
        want = one.pages.astype(float).ewm(span=30)
        np.testing.assert_allclose(one.midband, want.mean(), atol=1e-9)
        constant = (one.pages.cummin() == one.pages.cummax())
        assert (one.pct_b.isna() == constant).all()
        np.testing.assert_allclose((one.ub - one.midband)[1:], 3.5 * want.std()[1:], atol=1e-6)


def test_percent_b_tends_to_a_half_in_very_long_silence(spark):
    series = spark.range(14000).selectExpr("1 as user", "id as hour", "if(id = 5, 3, 0) as n")
    last = ts.bollinger(series, ["user"], "hour", "n", 30, 3.5).where("hour in (4, 5, 900, 13999)").orderBy("hour").collect()
    assert last[0].pct_b is None and last[1].pct_b > 0.5
    assert last[2].pct_b == pytest.approx(0.5, abs=1e-6) and last[3].pct_b == 0.5


def test_burst_report_counts_first_views(spark):
    # Made-up views: on the second day the user opens b again and c for the first time.
    day = [dt.datetime(2024, 1, d, 9, m) for d, m in ((1, 0), (1, 0), (2, 0), (2, 0), (2, 1), (2, 1))]
    pages = ["a", "b", "b", "c", "c", None]
    views = spark.createDataFrame([(1, t.date(), t, p, f"10.0.0.{i % 2}") for i, (t, p) in enumerate(zip(day, pages, strict=True))],
                                  "user_id long, date date, ts timestamp_ntz, endpoint string, source_ip string")
    flagged = spark.createDataFrame([(1, dt.date(2024, 1, 2))], "user_id long, date date")
    row = A.burst_report(views, flagged).collect()
    assert [tuple(r)[2:] for r in row] == [(3, 2, 1, 2 / 3, 2, 2, day[2], day[4])]


def test_sales_copy_follows_its_input(spark, sf_small, tmp_path):
    sales = spark.read.parquet(f"{sf_small}/daily_sales.parquet")
    sales.write.parquet(f"{tmp_path}/daily_sales.parquet")
    before = S.sales_cached_acquire(spark, str(tmp_path)).count()
    sales.write.mode("append").parquet(f"{tmp_path}/daily_sales.parquet")
    assert S.sales_cached_acquire(spark, str(tmp_path)).count() == 2 * before > 0


def test_bands_need_rising_edges(spark):
    df = spark.createDataFrame([(1990,)], "y int")
    with pytest.raises(Exception, match="must increase"):
        df.select(scalars.right_closed_band(F.col("y"), [F.lit(1985), F.lit(1978), F.lit(2000)])).collect()


def test_boxplots_split_values_at_the_fences(spark):
    rows = [("a", float(v)) for v in (1, 2, 3, 4, 5, 11, -9)] + [("b", 7.0), ("b", None)]
    got = {r.kind: r for r in S.boxplots(spark.createDataFrame(rows, "kind string, value double"), ["kind"]).collect()}
    a = got["a"]
    assert (a.q25, a.q50, a.q75, a.whisker_low, a.whisker_high, a.low_outliers, a.high_outliers) == (1.5, 3, 4.5, 1, 5, 1, 1)
    assert (got["b"]["count"], got["b"].whisker_low, got["b"].low_outliers) == (1, 7.0, 0)


def test_filled_bands_equal_those_of_a_filled_series(spark):
    # Made-up counts: a long silence, a series that starts with zeros, one that never changes, and rows without a user.
    rows = [(1, 5, 2), (1, 6, 9), (1, 900, 4), (1, 903, 4), (2, -3, 0), (2, 4, 0), (2, 6, 7), (3, 1, 3), (3, 2, 3), (None, 1, 1), (None, 4, 2)]
    counts = spark.createDataFrame(rows, "user long, hour long, n long")
    got = ts.bollinger(counts, ["user"], "hour", "n", 30, 3.5, fill=True).toPandas().sort_values(["user", "hour"])
    want = ts.bollinger(ts.fill_gaps(counts, ["user"], "hour", "n"), ["user"], "hour", "n", 30, 3.5).toPandas()
    pd.testing.assert_frame_equal(got.reset_index(drop=True), want.sort_values(["user", "hour"]).reset_index(drop=True), atol=1e-9)


def test_bands_of_every_hour_sort_observed_hours_only(spark, sf_small):
    plan = A.user_hourly_band_table(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    above = plan[:plan.index("Generate explode")]
    assert "Window" not in above and "Sort" not in above and plan.count("Sort [") == 1
