"""Physical-plan properties: column pruning, pushed filters, no Python in the hot path,
and no cross product of large inputs."""

from __future__ import annotations

import pytest

from anomspark.plans import access as AC
from anomspark.plans import activity as A
from anomspark.plans import sales as S


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [A.user_hourly_bursts, A.user_band_table, AC.access_conditional_anomalies,
                                 AC.access_ip_hourly_bursts, S.sales_iqr_outliers
                                 ])
def test_no_python_and_no_cartesian(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_log_scan_reads_only_the_line(spark, sf_small):
    plan = _plan(A.daily_activity_summary(spark, sf_small))
    assert "ReadSchema: struct<line:string>" in plan or "struct<line:string>" in plan


def test_per_entity_windows_shuffle_once_after_aggregation(spark, sf_small):
    plan = _plan(A.user_hourly_bursts(spark, sf_small))
    # partial aggregate -> shuffle on (user, hour) -> shuffle on user -> windows
    assert plan.count("Exchange hashpartitioning") <= 2
