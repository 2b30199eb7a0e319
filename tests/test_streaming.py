"""Streams equal their batch results, across stops, restarts and a replayed micro-batch."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from anomspark.plans import access as AC
from anomspark.plans import activity as A
from anomspark.session import run_dir
from anomspark.streaming import activity as SA
from anomspark.streaming import jobs
from anomspark.streaming.ingest import ingest_access_stream, ingest_activity_stream, read_quarantine
from anomspark.streaming.scoring import fit_and_save_baseline, score_access_stream
from anomspark.tables import read_table


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _stage_chunks(spark, data_dir, table, chunks):
    """Split a raw table into files in received_at order, returned as folders to release one by one."""
    staging = tempfile.mkdtemp(prefix="anomspark-stage-")
    lines = read_table(spark, data_dir, table).withColumn(
        "_chunk", F.ntile(chunks).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("received_at")))
    lines.write.partitionBy("_chunk").parquet(os.path.join(staging, "all"))
    return [os.path.join(staging, "all", f"_chunk={i}") for i in range(1, chunks + 1)]


def _release(chunk_dirs, upto, source):
    os.makedirs(source, exist_ok=True)
    for i, d in enumerate(chunk_dirs[:upto]):
        for name in sorted(os.listdir(d)):
            if name.endswith(".parquet"):
                target = os.path.join(source, f"chunk-{i:03d}-{name}")
                if not os.path.exists(target):
                    shutil.copyfile(os.path.join(d, name), target)


def test_activity_ingest_survives_restarts_and_replay(spark, sf_small):
    chunks = _stage_chunks(spark, sf_small, "activity_log_lines", 5)
    source = tempfile.mkdtemp(prefix="anomspark-src-")
    out = run_dir(spark, "test-activity-ingest")
    for upto in (2, 2, 4, 5):
        _release(chunks, upto, source)
        got = ingest_activity_stream(spark, source, out, max_files_per_trigger=1)
    # Forget the last commit so the last micro-batch is replayed on the next start.
    commits = os.path.join(out.replace("file:", ""), "_checkpoint", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    got = ingest_activity_stream(spark, source, out, max_files_per_trigger=1)
    want = A.valid_views(spark, sf_small)
    cols = ["line_id", "date", "ts", "endpoint", "user_id", "cohort_id", "source_ip"]
    assert got.count() == got.select("line_id").distinct().count()
    assert _rows(got, cols) == _rows(want, cols)
    bad = read_quarantine(spark, out).count()
    assert bad + got.count() == read_table(spark, sf_small, "activity_log_lines").count()


def test_access_ingest_and_scoring_in_chunks(spark, sf_small):
    chunks = _stage_chunks(spark, sf_small, "access_log_lines", 4)
    source = tempfile.mkdtemp(prefix="anomspark-src-")
    out_i, out_s = run_dir(spark, "test-access-ingest"), run_dir(spark, "test-access-score")
    fit_and_save_baseline(AC.valid_events(spark, sf_small), out_s)
    for upto in (1, 3, 4):
        _release(chunks, upto, source)
        events = ingest_access_stream(spark, source, out_i, max_files_per_trigger=1)
        scored = score_access_stream(spark, source, out_s, max_files_per_trigger=1)
    cols = ["line_id", "ip", "ts", "request", "status", "size_mb", "destination", "request_agent"]
    assert _rows(events, cols) == _rows(AC.valid_events(spark, sf_small), cols)
    assert scored.count() == events.count()
    flagged = {r.line_id for r in scored.filter("is_anomaly").collect()}
    assert flagged == {r.line_id for r in AC.access_conditional_anomalies(spark, sf_small).collect()}


def test_old_days_leave_the_state_of_the_daily_table(spark, sf_small):
    chunks = _stage_chunks(spark, sf_small, "activity_log_lines", 6)
    source, out = tempfile.mkdtemp(prefix="anomspark-src-"), run_dir(spark, "test-expiry")
    oldest = []
    for upto in (2, 4, 6):
        _release(chunks, upto, source)
        SA.maintain_daily_activity(spark, source, out, max_files_per_trigger=1)
        kept = spark.read.format("statestore").load(f"{out}/_checkpoint").select("key.date")
        received = spark.read.parquet(source).agg(F.max("received_at")).first()[0].date()
        oldest.append(kept.agg(F.min("date")).first()[0])
        # A day is kept while lines may count for it, and as long again for lines out of order.
        assert (received - oldest[-1]).days <= 2 * 31 + 1
    assert oldest == sorted(set(oldest))


def test_late_lines_correct_all_later_days_of_their_user_only(spark, tmp_path):
    # Made-up views: user 1 reads 2 pages a day and 40 on day 50, user 2 as many; later, lines for day 40 arrive.
    def lines(user, day, n, received):
        return [(None, dt.datetime(2024, 1, 1) + dt.timedelta(days=received),
                 f"{dt.date(2024, 1, 1) + dt.timedelta(days=day)} 10:00:00 p{i} {user} 1 10.0.0.1") for i in range(n)]

    schema = "line_id long, received_at timestamp_ntz, line string"
    first = [row for user in (1, 2) for day in range(60) for row in lines(user, day, 40 if day == 50 else 2 + day % 2, day)]
    source, out = f"{tmp_path}/in", run_dir(spark, "test-late-lines")
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(source)
    before = SA.maintain_user_daily_bursts(spark, source, out).collect()
    assert sorted((r.user_id, r.pages) for r in before) == [(1, 40), (2, 40)]
    late = lines(1, 40, 70, 61) + lines(1, 60, 2, 61)
    spark.createDataFrame(late, schema).coalesce(1).write.mode("append").parquet(source)
    after = SA.maintain_user_daily_bursts(spark, source, out).collect()
    assert sorted((r.user_id, r.pages) for r in after) == [(1, 72), (2, 40)]
    assert {tuple(r) for r in after if r.user_id == 2} == {tuple(r) for r in before if r.user_id == 2}
    changed = spark.read.parquet(f"{out}/changes").where("_batch > 0").select("user_id").distinct().collect()
    assert [r.user_id for r in changed] == [1]


def test_scoring_goes_on_with_its_baseline_after_late_baseline_lines(spark, sf_small, tmp_path):
    lines = read_table(spark, sf_small, "access_log_lines").repartition(1)
    lines.write.parquet(f"{tmp_path}/access_log_lines.parquet")
    out = run_dir(spark, "test-late-baseline")
    before = jobs.access_stream_scoring(spark, str(tmp_path), out)
    known = {(r.ip, r.ip_proba) for r in before.collect()}
    some = before.where("ip_proba > 0").first().ip
    # Made-up late lines inside the baseline period: one address never seen before, and many of a known one.
    text = '{} - - [05/Mar/2024:01:02:03 +0000] "GET /late HTTP/1.1" 200 10 "-" "probe"'
    late = [(10 ** 9 + i, dt.datetime(2024, 3, 20), text.format("203.0.113.99" if i == 0 else some)) for i in range(50)]
    spark.createDataFrame(late, lines.schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/access_log_lines.parquet")
    after = jobs.access_stream_scoring(spark, str(tmp_path), out)
    assert {(r.ip, r.ip_proba) for r in after.collect()} == known | {("203.0.113.99", 0.0)}
