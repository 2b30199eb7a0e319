"""Jobs over the page-view log of a learning site: page-view counts, bursts, rare endpoints and summaries.

Every job parses the raw ``activity_log_lines`` table (see
:mod:`anomspark.sources.activity_log`) and keeps only valid rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import density
from ..operators import probability as prob
from ..operators import timeseries as ts
from ..session import ensure_checkpoint_dir, run_dir
from ..sources.activity_log import PAGE_VIEW_SCHEMA, parse_activity_lines
from ..tables import read_table, spread

BASELINE_START = "2023-01-01"
BASELINE_END = "2023-12-31"


def activity_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "activity_log_lines"))


def valid_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_activity_lines(activity_lines(spark, data_dir))[0]


def activity_log_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the raw lines, write typed rows and quarantined lines, and return the typed table."""
    out = out_dir or run_dir(spark, "activity_log_ingest")
    views, quarantine = parse_activity_lines(activity_lines(spark, data_dir))
    views.write.mode("errorifexists").parquet(f"{out}/page_views")
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.schema(PAGE_VIEW_SCHEMA).parquet(f"{out}/page_views")


def _daily_counts(views: DataFrame, keys: list[str]) -> DataFrame:
    """Pages (non-null endpoints) per key and day, for every day with any valid row."""
    return (views.groupBy(*keys, ts.day_bucket(F.col("date")).alias("bucket"))
            .agg(F.count("endpoint").alias("pages")))


def _hourly_counts(views: DataFrame, keys: list[str]) -> DataFrame:
    return (views.groupBy(*keys, ts.hour_bucket(F.col("ts")).alias("bucket"))
            .agg(F.count("endpoint").alias("pages")))


def user_daily_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled daily page views per user, from each user's first to last active day."""
    filled = ts.fill_gaps(_daily_counts(valid_views(spark, data_dir), ["user_id"]), ["user_id"], "bucket", "pages")
    return filled.select("user_id", ts.bucket_to_date(F.col("bucket")).alias("date"), "pages")


def site_daily_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled daily page views for the whole site."""
    filled = ts.fill_gaps(_daily_counts(valid_views(spark, data_dir), []), [], "bucket", "pages")
    return filled.select(ts.bucket_to_date(F.col("bucket")).alias("date"), "pages")


def _band_columns(df: DataFrame, keys: list[str], time_col: str, time_expr) -> DataFrame:
    return df.select(*keys, time_expr(F.col("bucket")).alias(time_col), F.col("pages").cast("long"),
                     "midband", "ub", "lb", "pct_b")


def user_band_table(spark: SparkSession, data_dir: str, span: float = 30, weight: float = 3.5) -> DataFrame:
    """Per user and gap-filled day: pages, EW midband, bands and percent-b."""
    counts = _daily_counts(valid_views(spark, data_dir), ["user_id"])
    bands = ts.bollinger(counts, ["user_id"], "bucket", "pages", span, weight, fill=True)
    return _band_columns(bands, ["user_id"], "date", ts.bucket_to_date)


def user_daily_bursts(spark: SparkSession, data_dir: str, span: float = 30, weight: float = 3.5) -> DataFrame:
    """Days on which a user broke the upper EW band of their own daily page views."""
    counts = _daily_counts(valid_views(spark, data_dir), ["user_id"])
    flagged = ts.burst_rows(counts, ["user_id"], "bucket", "pages", span, weight)
    return _band_columns(flagged, ["user_id"], "date", ts.bucket_to_date)


def user_hourly_band_table(spark: SparkSession, data_dir: str, span: float = 30, weight: float = 3.5) -> DataFrame:
    """Per user and gap-filled hour: pages, EW midband, bands and percent-b, to chart a user's day."""
    counts = _hourly_counts(valid_views(spark, data_dir), ["user_id"])
    bands = ts.bollinger(counts, ["user_id"], "bucket", "pages", span, weight, fill=True)
    return _band_columns(bands, ["user_id"], "hour", ts.bucket_to_hour)


def activity_cohort_daily_counts(spark: SparkSession, data_dir: str, span: float = 30, weight: float = 3.5) -> DataFrame:
    """Per cohort and gap-filled day: pages, EW midband, bands and percent-b; views without a cohort are one group."""
    counts = _daily_counts(valid_views(spark, data_dir), ["cohort_id"])
    bands = ts.bollinger(counts, ["cohort_id"], "bucket", "pages", span, weight, fill=True)
    return _band_columns(bands, ["cohort_id"], "date", ts.bucket_to_date)


def site_daily_bursts(spark: SparkSession, data_dir: str, span: float = 30, weight: float = 3.0) -> DataFrame:
    """Days on which site-wide page views broke the upper EW band."""
    counts = _daily_counts(valid_views(spark, data_dir), [])
    flagged = ts.burst_rows(counts, [], "bucket", "pages", span, weight)
    return _band_columns(flagged, [], "date", ts.bucket_to_date)


def user_hourly_bursts(spark: SparkSession, data_dir: str, span: float = 30, weight: float = 3.5) -> DataFrame:
    """Hours in which a user broke the upper EW band of their own hourly page views."""
    counts = _hourly_counts(valid_views(spark, data_dir), ["user_id"])
    flagged = ts.burst_rows(counts, ["user_id"], "bucket", "pages", span, weight)
    return _band_columns(flagged, ["user_id"], "hour", ts.bucket_to_hour)


def site_ewm_spans(spark: SparkSession, data_dir: str, spans: tuple[int, ...] = (7, 14, 30, 90)) -> DataFrame:
    """Site-wide daily page views with EW mean and deviation for several spans."""
    filled = ts.fill_gaps(_daily_counts(valid_views(spark, data_dir), []), [], "bucket", "pages")
    parts = []
    for span in spans:
        m = ts.ew_moments(filled, [], "bucket", "pages", span, "ewm_mean", "ewm_std")
        parts.append(m.select(F.lit(span).alias("span"), ts.bucket_to_date(F.col("bucket")).alias("date"),
                              F.col("pages").cast("long"), "ewm_mean", "ewm_std"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def burst_drilldown(spark: SparkSession, data_dir: str, span: float = 30, weight: float = 3.5) -> DataFrame:
    """The raw page views (null endpoints and repeats included) behind each flagged user-day."""
    views = valid_views(spark, data_dir)
    counts = _daily_counts(views, ["user_id"])
    flagged = ts.burst_rows(counts, ["user_id"], "bucket", "pages", span, weight).select("user_id", "bucket")
    keyed = views.withColumn("bucket", ts.day_bucket(F.col("date")))
    rows = keyed.join(flagged, ["user_id", "bucket"], "left_semi")
    return rows.select("line_id", "user_id", "date", "ts", "endpoint", "cohort_id", "source_ip")


def burst_report(views: DataFrame, flagged: DataFrame) -> DataFrame:
    """What users did on their flagged days (``user_id``, ``date``), to tell copying a site from reading much.

    An endpoint is new on the first day its user views it.  First days come
    from one row per user, endpoint and day, never from a join of the log with itself.
    """
    seen = views.filter(F.col("endpoint").isNotNull())
    days = seen.groupBy("user_id", "endpoint", "date").agg(F.count(F.lit(1)).alias("views"))
    first = F.min("date").over(Window.partitionBy("user_id", "endpoint"))
    read = days.withColumn("is_new", F.col("date") == first).join(flagged, ["user_id", "date"], "left_semi").groupBy(
        "user_id", "date").agg(F.sum("views").alias("pages"), F.count(F.lit(1)).alias("endpoints"),
                               F.count_if("is_new").alias("new_endpoints"))
    # Rows of a minute first, so that a shared account's day is added up from few rows.
    minutes = seen.join(flagged, ["user_id", "date"], "left_semi").groupBy(
        "user_id", "date", F.date_trunc("minute", "ts").alias("minute"), "source_ip").agg(
        F.count(F.lit(1)).alias("views"), F.min("ts").alias("first_view"), F.max("ts").alias("last_view"))
    busiest = minutes.groupBy("user_id", "date", "minute").agg(F.sum("views").alias("views")).groupBy(
        "user_id", "date").agg(F.max("views").alias("busiest_minute"))
    times = minutes.groupBy("user_id", "date").agg(F.count_distinct("source_ip").alias("ips"), F.min("first_view").alias("first_view"),
                                                   F.max("last_view").alias("last_view"))
    site = days.select("endpoint").distinct().agg(F.count(F.lit(1)).alias("n")).scalar()
    return read.join(busiest, ["user_id", "date"]).join(times, ["user_id", "date"]).select(
        "user_id", "date", "pages", "endpoints", "new_endpoints", (F.col("endpoints") / site).alias("site_share"), "ips",
        "busiest_minute", "first_view", "last_view")


def user_burst_report(spark: SparkSession, data_dir: str, span: float = 30, weight: float = 3.5) -> DataFrame:
    """A profile of each day on which a user broke their own band; the log is parsed once and saved."""
    ensure_checkpoint_dir(spark)
    views = valid_views(spark, data_dir).select("user_id", "date", "ts", "endpoint", "source_ip").checkpoint()
    flagged = ts.burst_rows(_daily_counts(views, ["user_id"]), ["user_id"], "bucket", "pages", span, weight)
    return burst_report(views, flagged.select("user_id", ts.bucket_to_date(F.col("bucket")).alias("date")))


def daily_activity(views: DataFrame) -> DataFrame:
    """Per observed day: page views, distinct users and distinct source addresses."""
    return views.groupBy("date").agg(
        F.count("endpoint").alias("pages_accessed"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("source_ip").alias("ips"),
    )


def daily_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_activity(valid_views(spark, data_dir))


def approx_daily_distinct(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Daily page views with sketch-estimated distinct users and addresses.

    HLL sketches (about 0.8% standard error at ``lg_config_k=14``) keep a fixed
    few kilobytes per day however many rows arrive, and stay exact for small
    cardinalities, where the sketch still lists its items.
    """
    views = valid_views(spark, data_dir)
    return views.groupBy("date").agg(
        F.count("endpoint").alias("pages_accessed"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("approx_users"),
        F.hll_sketch_estimate(F.hll_sketch_agg("source_ip", lg_config_k)).alias("approx_ips"),
    )


def endpoint_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per exact endpoint text, with a bucket for missing endpoints."""
    return prob.value_counts(valid_views(spark, data_dir), "endpoint", "views")


def rare_endpoints(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Endpoints viewed with empirical probability below ``threshold`` (null bucket included)."""
    p = prob.category_probability(valid_views(spark, data_dir), "endpoint", "views", "proba", "present")
    return prob.rare_values(p, "proba", threshold)


def activity_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort (null cohort as one group): rows, distinct users, addresses and endpoints."""
    return valid_views(spark, data_dir).groupBy("cohort_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("source_ip").alias("ips"),
        F.count_distinct("endpoint").alias("endpoints"),
    )


def user_ip_conditional_anomalies(spark: SparkSession, data_dir: str, start: str = BASELINE_START,
                                  end: str = BASELINE_END, threshold: float = 0.2) -> DataFrame:
    """Page views whose user is rare and whose address is rare for that user, fitted on a baseline."""
    views = valid_views(spark, data_dir)
    baseline = views.filter(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    users, pairs = prob.marginal_and_conditional(baseline, "user_id", "source_ip", "user_proba",
                                                 "proba_ip_given_user")
    scored = prob.score_with_default(views, users, ["user_id"], ["user_proba"])
    scored = prob.score_with_default(scored, pairs, ["user_id", "source_ip"], ["proba_ip_given_user"])
    flagged = scored.filter((F.col("user_proba") < threshold) & (F.col("proba_ip_given_user") < threshold))
    return flagged.select("line_id", "user_id", "date", "source_ip", "user_proba", "proba_ip_given_user")


def activity_day_outliers(spark: SparkSession, data_dir: str, eps: float = 0.1, min_samples: int = 20) -> DataFrame:
    """Unusual days: DBSCAN on min-max scaled daily views, users and addresses.

    Days are keyed by their day number, so clusters are numbered in order of
    their earliest core day.
    """
    days = daily_activity(valid_views(spark, data_dir))
    feats = ["pages_accessed", "users", "ips"]
    scaled = density.min_max_scale(days, feats)
    names = [f"scaled_{c}" for c in feats]
    keyed = scaled.withColumn("_day", F.unix_date("date").cast("long"))
    labels = density.dbscan(keyed.select("_day", *names), "_day", names, eps, min_samples, with_counts=False)
    return keyed.join(labels.select("_day", "label"), "_day").select("date", *feats, *names, "label")
