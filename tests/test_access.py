"""Access-log jobs against their SQL statements, and parser edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from anomspark.plans import access as AC
from anomspark.plans.sql import query_sql
from anomspark.sources.access_log import parse_access_lines

from .oracle import assert_same_rows, duck_tables

JOBS = {
    "access_log_ingest": AC.access_log_ingest,
    "access_baseline_coverage": AC.access_baseline_coverage,
    "access_rare_ips": AC.access_rare_ips,
    "access_ip_baseline_scores": AC.access_ip_baseline_scores,
    "access_status_given_ip": AC.access_status_given_ip,
    "access_conditional_anomalies": AC.access_conditional_anomalies,
    "access_request_probability": AC.access_request_probability,
    "access_rarest_requests": AC.access_rarest_requests,
    "access_ip_hourly_bursts": AC.access_ip_hourly_bursts,
    "access_ip_status_counts": AC.access_ip_status_counts,
    "access_size_outliers": AC.access_size_outliers,
    "access_new_ip_events": AC.access_new_ip_events,
    "access_new_status_for_known_ip": AC.access_new_status_for_known_ip,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, sf_mid, name):
    assert_same_rows(JOBS[name](spark, sf_mid), duck_tables(sf_mid), query_sql(name))


def test_parser_edge_lines(spark):
    # Lines made up for the test.
    ok = '192.0.2.7 - - [03/Feb/2024:01:02:03 +0000] "GET /v2/things?page=4 HTTP/1.1" 200 5120 "-" "probe/1.0 (test)"'
    lines = [
        (1, ok),
        (2, ok.replace(" +0000]", "-0500]")),
        (3, ok.replace("5120", "-")),
        (4, ok.replace(' "probe/1.0 (test)"', ' "agent \\"quoted\\" x"')),
        (5, ok.replace("200", "abc")),
        (6, '192.0.2.7 - - [03/Feb/2024:01:02:03 +0000] "GET /x HTTP/1.1'),
        (7, ok.replace("03/Feb", "31/Feb")),
        (8, ""),
        (9, ok.replace('"-"', '"https://example.com/"')),
    ]
    events, bad = parse_access_lines(spark.createDataFrame(lines, "line_id long, line string"))
    got = {r.line_id: r for r in events.collect()}
    assert sorted(got) == [1, 2, 3, 4, 9]
    assert got[1].ts == dt.datetime(2024, 2, 3, 1, 2, 3)
    assert got[2].ts == dt.datetime(2024, 2, 3, 6, 2, 3)
    assert got[1].request == "GET /v2/things HTTP/1.1"
    assert got[1].destination is None and got[9].destination == "https://example.com/"
    assert got[3].size_mb is None and got[1].size_mb == pytest.approx(5120 / 1024 / 1024)
    assert got[4].request_agent == "agent \\quoted\\ x"
    assert sorted(r.line_id for r in bad.collect()) == [5, 6, 7, 8]
