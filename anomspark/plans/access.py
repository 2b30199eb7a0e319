"""Jobs over the web access log: ingest, address and status probabilities, rare requests,
size outliers and per-address bursts.

The baseline period is 2024-03-04 00:00:00 to 2024-03-13 23:59:59 (UTC), both
ends included.  Every job parses the raw ``access_log_lines`` table (see
:mod:`anomspark.sources.access_log`) and keeps only valid events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import outliers as out
from ..operators import probability as prob
from ..operators import timeseries as ts
from ..session import ensure_checkpoint_dir, run_dir
from ..sources.access_log import ACCESS_EVENT_SCHEMA, normalize_request, parse_access_lines
from ..tables import read_table, spread

BASELINE_START = "2024-03-04 00:00:00"
BASELINE_END = "2024-03-13 23:59:59"


def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "access_log_lines"))


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_access_lines(access_lines(spark, data_dir))[0]


def in_baseline(start: str = BASELINE_START, end: str = BASELINE_END):
    return F.col("ts").between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"))


def access_log_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse raw lines; write typed events and quarantined lines; return the typed table."""
    target = out_dir or run_dir(spark, "access_log_ingest")
    events, quarantine = parse_access_lines(access_lines(spark, data_dir))
    events.write.mode("errorifexists").parquet(f"{target}/events")
    quarantine.write.mode("errorifexists").parquet(f"{target}/quarantine")
    return spark.read.schema(ACCESS_EVENT_SCHEMA).parquet(f"{target}/events")


def access_baseline_coverage(spark: SparkSession, data_dir: str, start: str = BASELINE_START,
                             end: str = BASELINE_END) -> DataFrame:
    """Share of valid events inside the baseline period."""
    events = valid_events(spark, data_dir)
    return events.agg(F.count_if(in_baseline(start, end)).alias("baseline_rows"),
                      F.count(F.lit(1)).alias("total_rows")).withColumn(
        "share", F.col("baseline_rows") / F.col("total_rows"))


def access_rare_ips(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Client addresses with empirical probability below ``threshold`` over the whole log."""
    p = prob.category_probability(valid_events(spark, data_dir), "ip", "ip_count", "ip_proba", "rows")
    return prob.rare_values(p, "ip_proba", threshold)


def fit_baseline(events: DataFrame, start: str = BASELINE_START, end: str = BASELINE_END):
    """(address table with ``ip_proba``, pair table with ``proba_status_given_ip`` and ``ip_status_count``)."""
    baseline = events.filter(in_baseline(start, end))
    return prob.marginal_and_conditional(baseline, "ip", "status", "ip_proba", "proba_status_given_ip",
                                         pair_count="ip_status_count", count_present="request")


def access_ip_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with the baseline probability of its address (0 when unseen)."""
    events = valid_events(spark, data_dir)
    ips, _ = fit_baseline(events)
    scored = prob.score_with_default(events, ips, ["ip"], ["ip_proba"])
    return scored.select("line_id", "ip", "ts", "status", "ip_proba")


def access_status_given_ip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """P(status | address) on the baseline; the fitted table is written for later scoring."""
    _, pairs = fit_baseline(valid_events(spark, data_dir))
    target = out_dir or run_dir(spark, "access_status_given_ip")
    pairs.select("ip", "status", "proba_status_given_ip", "ip_status_count").write.parquet(target)
    return spark.read.parquet(target)


def score_events(events: DataFrame, ips: DataFrame, pairs: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Attach both baseline scores (0 when unseen) and ``is_anomaly`` (both strictly below threshold)."""
    scored = prob.score_with_default(events, ips, ["ip"], ["ip_proba"])
    scored = prob.score_with_default(scored, pairs, ["ip", "status"], ["proba_status_given_ip"])
    return scored.withColumn("is_anomaly", (F.col("ip_proba") < threshold)
                             & (F.col("proba_status_given_ip") < threshold))


def access_conditional_anomalies(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    """Events whose address is rare and whose status is rare for that address."""
    events = valid_events(spark, data_dir)
    ips, pairs = fit_baseline(events)
    scored = score_events(events, ips, pairs, threshold)
    return scored.filter("is_anomaly").select("line_id", "ip", "ts", "status", "ip_proba", "proba_status_given_ip")


def normalized_requests(events: DataFrame) -> DataFrame:
    return events.withColumn("request", normalize_request(F.col("request")))


def access_request_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and probability of each normalised request."""
    events = normalized_requests(valid_events(spark, data_dir))
    return prob.category_probability(events, "request", "request_count", "request_proba", "rows")


def access_rarest_requests(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` least frequent normalised requests, ties broken by binary text order."""
    events = normalized_requests(valid_events(spark, data_dir))
    counts = prob.value_counts(events, "request", "request_count")
    top = counts.orderBy(F.col("request_count").asc(), F.col("request").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("request_count").asc(), F.col("request").asc()))
    return top.select(rank.cast("int").alias("rank"), "request", "request_count")


def ip_hourly_bursts(events: DataFrame, span: float = 30, weight: float = 3.5) -> DataFrame:
    """Addresses and hours whose number of events breaks the address's own upper EW band."""
    counts = events.groupBy("ip", ts.hour_bucket(F.col("ts")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("requests"))
    return ts.burst_rows(counts, ["ip"], "bucket", "requests", span, weight)


def access_ip_hourly_bursts(spark: SparkSession, data_dir: str, span: float = 30,
                            weight: float = 3.5) -> DataFrame:
    """Hours in which an address made far more requests than its own EW band allows."""
    flagged = ip_hourly_bursts(valid_events(spark, data_dir), span, weight)
    return flagged.select("ip", ts.bucket_to_hour(F.col("bucket")).alias("hour"), "requests",
                          "midband", "ub", "lb", "pct_b")


def access_ip_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and referrer-bearing events per address and status."""
    return valid_events(spark, data_dir).groupBy("ip", "status").agg(
        F.count(F.lit(1)).alias("events"), F.count("destination").alias("with_referrer"))


def access_size_outliers(spark: SparkSession, data_dir: str, multipliers=(1.5, 3.0)) -> DataFrame:
    """Events whose response size lies strictly outside the Tukey fences, per multiplier."""
    events = valid_events(spark, data_dir).select("line_id", F.col("size_mb").alias("value"))
    flagged = out.tukey_outliers(events, [], multipliers)
    return flagged.select("multiplier", "line_id", F.col("value").alias("size_mb"), "lower", "upper", "side")


def address_report(events: DataFrame, threshold: float = 0.2, multiplier: float = 3.0) -> DataFrame:
    """Per address, how often each detector of this module fires; every address keeps its row.

    Each detector's findings are counted per address before they are joined, so
    a busy crawler is one row on every side.
    """
    ips, pairs = fit_baseline(events)
    seen = events.groupBy("ip").agg(
        F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        (F.count_if(in_baseline()) == 0).alias("is_new"))
    sizes = events.select("ip", F.col("size_mb").alias("value"))
    findings = {"unusual_events": score_events(events, ips, pairs, threshold).filter("is_anomaly"),
                "burst_hours": ip_hourly_bursts(events),
                "size_outliers": out.tukey_outliers(sizes, [], [multiplier])}
    for name, rows in findings.items():
        seen = seen.join(rows.groupBy("ip").agg(F.count(F.lit(1)).alias(name)), "ip", "left")
    seen = seen.fillna(0, list(findings))
    fired = sum(((F.col(name) > 0).cast("int") for name in findings), F.col("is_new").cast("int"))
    return seen.withColumn("detectors", fired)


def access_address_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which detectors fire for each client address; the log is parsed once and saved for all of them."""
    ensure_checkpoint_dir(spark)
    return address_report(valid_events(spark, data_dir).select("ip", "ts", "status", "request", "size_mb").checkpoint())


def _after_baseline(end: str = BASELINE_END):
    return F.col("ts") > F.lit(end).cast("timestamp_ntz")


def access_new_ip_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events after the baseline period from addresses never seen during it.

    New clients are the plainest discrete anomaly: their baseline probability
    is zero.  The baseline addresses are anti-joined, so the address table is
    never collected.
    """
    events = valid_events(spark, data_dir)
    known = events.filter(in_baseline()).select("ip").distinct()
    fresh = events.filter(_after_baseline()).join(known, "ip", "left_anti")
    return fresh.select("line_id", "ip", "ts", "status", "request")


def access_new_status_for_known_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events after the baseline period from known addresses with a status they never had in it.

    Catches clients that start failing (new 403, 500 or 502 responses) even
    when the address itself is common.
    """
    events = valid_events(spark, data_dir)
    base = events.filter(in_baseline())
    known_ips = base.select("ip").distinct()
    known_pairs = base.select("ip", "status").distinct()
    later = events.filter(_after_baseline()).join(known_ips, "ip", "left_semi")
    fresh = later.join(known_pairs, ["ip", "status"], "left_anti")
    return fresh.select("line_id", "ip", "ts", "status", "request")
