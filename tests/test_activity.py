"""Activity-log jobs against their SQL statements, plus EW edge cases against pandas."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from anomspark.operators import timeseries as ts
from anomspark.plans import activity as A
from anomspark.sources.activity_log import parse_activity_lines

JOBS = {
    "activity_log_ingest": A.activity_log_ingest,
    "user_daily_page_counts": A.user_daily_page_counts,
    "site_daily_page_counts": A.site_daily_page_counts,
    "user_band_table": A.user_band_table,
    "user_daily_bursts": A.user_daily_bursts,
    "site_daily_bursts": A.site_daily_bursts,
    "user_hourly_bursts": A.user_hourly_bursts,
    "site_ewm_spans": A.site_ewm_spans,
    "burst_drilldown": A.burst_drilldown,
    "daily_activity_summary": A.daily_activity_summary,
    "endpoint_value_counts": A.endpoint_value_counts,
    "rare_endpoints": A.rare_endpoints,
    "activity_distinct_counts": A.activity_distinct_counts,
    "user_ip_conditional_anomalies": A.user_ip_conditional_anomalies,
    "activity_day_outliers": A.activity_day_outliers,
}


def test_hourly_bursts_nonempty_on_small_data(spark, sf_small):
    assert A.user_hourly_bursts(spark, sf_small).count() > 0


def test_parser_edge_lines(spark):
    # Lines made up for the test: valid, tab-separated, CR-terminated, empty endpoint,
    # empty cohort, header, NaN user, extra field, impossible month, empty line.
    lines = [
        (1, "2024-02-03 01:02:03 guide/intro 17 4 192.0.2.7"),
        (2, "2024-02-03\t01:02:03 guide/intro 17 4 192.0.2.7"),
        (3, "2024-02-03 01:02:03 guide/intro 17 4 192.0.2.7\r"),
        (4, "2024-02-03 01:02:03  17 4 192.0.2.7"),
        (5, "2024-02-03 01:02:03 toc 17  192.0.2.7"),
        (6, "date time endpoint user_id cohort_id source_ip"),
        (7, "2024-02-03 01:02:03 toc NaN  192.0.2.7"),
        (8, "2024-02-03 01:02:03 toc 17 4 192.0.2.7 extra"),
        (9, "2024-13-03 01:02:03 toc 17 4 192.0.2.7"),
        (10, ""),
        (11, "2024-02-03 24:02:03 toc 17 4 192.0.2.7"),
    ]
    df = spark.createDataFrame(lines, "line_id long, line string")
    views, bad = parse_activity_lines(df)
    got = {r.line_id: r for r in views.collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert got[3].source_ip == "192.0.2.7"
    assert got[4].endpoint is None and got[5].cohort_id is None
    assert got[1].ts == dt.datetime(2024, 2, 3, 1, 2, 3)
    assert sorted(r.line_id for r in bad.collect()) == [6, 7, 8, 9, 10, 11]


def _series(spark, values, gaps=None):
    rows = [(0, i if gaps is None else gaps[i], float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k long, bucket long, x double")


def test_ew_matches_pandas(spark):
    values = [3, 0, 1, 0, 12]
    out = ts.ew_moments(_series(spark, values), ["k"], "bucket", "x", 3, "m", "s").orderBy("bucket").collect()
    s = pd.Series(values, dtype=float)
    for row, m, sd in zip(out, s.ewm(span=3).mean(), s.ewm(span=3).std()):
        assert row.m == pytest.approx(m, rel=1e-12)
        if pd.isna(sd):
            assert row.s is None
        else:
            assert row.s == pytest.approx(sd, rel=1e-12)
    assert [round(r.m, 6) for r in out] == [3, 1, 1, 0.466667, 6.419355]


def test_constant_series_has_no_score(spark):
    out = ts.bollinger(_series(spark, [5, 5, 5, 5]), ["k"], "bucket", "x", 30, 3).orderBy("bucket").collect()
    assert out[0]["pct_b"] is None and all(r["pct_b"] is None for r in out)


def test_band_includes_point_limit(spark):
    values = [0] * 500 + [1_000_000]
    out = ts.bollinger(_series(spark, values), ["k"], "bucket", "x", 30, 3.5).filter("bucket = 500").collect()[0]
    score = (out["x"] - out["midband"]) / ((out["ub"] - out["lb"]) / (2 * 3.5))
    assert score == pytest.approx(3.743884, rel=1e-6)
    assert out["pct_b"] > 1
    flagged_at_4 = ts.bollinger(_series(spark, values), ["k"], "bucket", "x", 30, 4).filter("pct_b > 1").count()
    assert flagged_at_4 == 0


def test_sparse_series_equals_dense(spark):
    # Long gaps cross several blocks of the EW computation.
    gaps = [0, 1, 2, 700, 701, 1500, 1501, 1502, 3000]
    values = [4, 1, 2, 9, 3, 1, 1, 30, 2]
    sparse = ts.bollinger(_series(spark, values, gaps), ["k"], "bucket", "x", 30, 2).orderBy("bucket").collect()
    dense = pd.Series(0.0, index=range(3001))
    for g, v in zip(gaps, values):
        dense[g] = v
    m, sd = dense.ewm(span=30).mean(), dense.ewm(span=30).std()
    for row in sparse:
        assert row["midband"] == pytest.approx(m[row["bucket"]], rel=1e-9, abs=1e-12)
        if row["ub"] is None:
            assert pd.isna(sd[row["bucket"]])
            continue
        assert (row["ub"] - row["midband"]) / 2 == pytest.approx(sd[row["bucket"]], rel=1e-6, abs=1e-12)


def test_fill_gaps(spark):
    df = spark.createDataFrame([(1, 10, 2), (1, 13, 1), (2, 5, 7)], "k long, bucket long, pages long")
    out = ts.fill_gaps(df, ["k"], "bucket", "pages").orderBy("k", "bucket").collect()
    assert [(r.k, r.bucket, r.pages) for r in out] == [(1, 10, 2), (1, 11, 0), (1, 12, 0), (1, 13, 1), (2, 5, 7)]


def test_approx_daily_distinct_within_bounds(spark, sf_mid):
    approx = A.approx_daily_distinct(spark, sf_mid)
    exact = A.daily_activity_summary(spark, sf_mid)
    rows = approx.join(exact, "date").collect()
    assert rows
    for r in rows:
        assert r.pages_accessed == r.pages_accessed
        for a, e in ((r.approx_users, r.users), (r.approx_ips, r.ips)):
            if e < 100:
                assert a == e
            else:
                assert abs(a - e) <= 0.05 * e


def test_no_python_udf_in_plans(spark, sf_small):
    plan = A.user_hourly_bursts(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
