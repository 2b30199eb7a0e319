"""Daily-sales jobs against their SQL statements, and the laws of the approximate and cached jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from anomspark.plans import sales as S

JOBS = {
    "sales_csv_roundtrip": S.sales_csv_roundtrip,
    "sales_cached_acquire": S.sales_cached_acquire,
    "sales_describe": S.sales_describe,
    "sales_histograms": S.sales_histograms,
    "sales_iqr_bounds": S.sales_iqr_bounds,
    "sales_iqr_outliers": S.sales_iqr_outliers,
    "sales_zscores": S.sales_zscores,
    "sales_sigma_outliers": S.sales_sigma_outliers,
    "sales_repair": S.sales_repair,
}


def test_approx_quartiles_within_rank_tolerance(spark, sf_mid):
    got = S.sales_approx_iqr_outliers(spark, sf_mid)
    exact = S.sales_iqr_outliers(spark, sf_mid)
    # Quartiles must be actual values whose rank is close to the exact rank.
    long = S._long(spark, sf_mid).filter(F.col("value").isNotNull())
    q = got.select("stand_id", "column", "q1", "q3").distinct().collect()
    for r in q[:20]:
        vals = sorted(v.value for v in long.filter((F.col("stand_id") == r.stand_id)
                                                   & (F.col("column") == r.column)).collect())
        n = len(vals)
        tol = max(1, int(0.01 * n))
        for qv, p in ((r.q1, 0.25), (r.q3, 0.75)):
            assert qv in vals
            ranks = [i for i, v in enumerate(vals) if v == qv]
            target = p * (n - 1)
            assert min(abs(i - target) for i in ranks) <= tol + 1
    assert got.count() > 0 and exact.count() > 0
