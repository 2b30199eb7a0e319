"""Tables maintained continuously from the activity-log stream.

What a stream has to remember lies in Spark's state store, keyed by day or by
user, and is saved with the stream's checkpoint.  Micro-batches add what
changed to the written tables, each under its own batch number, so a batch
that is replayed after a failure replaces its own rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from ..operators import timeseries as ts
from ..sources.activity_log import parse_activity_lines
from .common import line_stream, path_exists, read_batches, run_until_drained, write_batch_output, write_partitions

DAILY_SCHEMA = StructType([
    StructField("date", DateType(), True),
    StructField("pages_accessed", LongType(), True),
    StructField("users", LongType(), True),
    StructField("ips", LongType(), True),
    StructField("_month", StringType(), True),
])

BURST_COLUMNS = ["user_id", "date", "pages", "midband", "ub", "lb", "pct_b"]
# Bursts of a user as one batch left them, from day number `since` on.
CHANGE_SCHEMA = StructType([
    StructField("user_id", LongType(), True),
    StructField("since", LongType(), True),
    StructField("day", LongType(), True),
    StructField("pages", LongType(), True),
    *[StructField(name, DoubleType(), True) for name in ("midband", "ub", "lb", "pct_b")],
])

# Per observed day of a user: its number and pages, the weighted sums of pages and of their squares up to it,
# whether any step up to it differs from the first, and whether it is a burst.
USER_STATE = ("days array<bigint>, pages array<bigint>, sums array<double>, squares array<double>, "
              "varied array<boolean>, bursts array<boolean>")


def counted_lines(views: DataFrame, lateness_days: int) -> DataFrame:
    """Lines received no more than ``lateness_days`` after the end of their date."""
    limit = F.timestamp_add("DAY", F.lit(lateness_days + 1), F.col("date").cast("timestamp_ntz"))
    return views.filter(F.col("received_at") <= limit)


def first_visits(views: DataFrame, lateness_days: int) -> DataFrame:
    """The first line of every user and of every address on each date, as ``(date, kind)``.

    Whom a date has seen is stream state.  It expires once the stream's
    received times have passed the last moment at which a line may still count
    for that date, so the state does not grow with the age of the stream.
    """
    visitors = F.explode(F.array(F.struct(F.lit("user").alias("kind"), F.col("user_id").cast("string").alias("who")),
                                 F.struct(F.lit("ip").alias("kind"), F.col("source_ip").alias("who"))))
    seen = views.select("date", F.col("received_at").cast("timestamp").alias("received"), visitors.alias("v"))
    return (seen.select("date", "received", "v.*").filter(F.col("who").isNotNull())
            .withWatermark("received", f"{lateness_days + 1} days")
            .dropDuplicatesWithinWatermark(["date", "kind", "who"]).select("date", "kind"))


def maintain_daily_activity(spark: SparkSession, source: str, out_dir: str, lateness_days: int = 30,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily views, distinct users and distinct addresses, updated as lines arrive.

    Lines later than ``lateness_days`` after the end of their date are dropped.
    Files should arrive in the order in which their lines were received; they
    may be out of order by as many days.  Each batch writes what it adds to its
    dates and then replaces the months it touched in the daily table.
    """
    added_path, daily_path = f"{out_dir}/added", f"{out_dir}/daily"

    def handle(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy(F.date_format("date", "yyyy-MM").alias("_month"), "date").agg(
            *[F.count_if(F.col("kind") == kind).alias(name) for kind, name in
              (("page", "pages_accessed"), ("user", "users"), ("ip", "ips"))]).persist()
        try:
            months = [r._month for r in added.select("_month").distinct().collect()]
            if not months:
                return
            write_partitions(added.withColumn("_batch", F.lit(batch_id).cast("long")).coalesce(1), added_path, ["_month", "_batch"])
            daily = spark.read.parquet(added_path).filter(F.col("_month").isin(months)).groupBy("_month", "date").agg(
                *[F.sum(c).cast("long").alias(c) for c in ("pages_accessed", "users", "ips")])
            write_partitions(daily.select(*DAILY_SCHEMA.names).hint("rebalance", "_month"), daily_path, ["_month"])
        finally:
            added.unpersist()

    lines = line_stream(spark, source, max_files_per_trigger)
    views = counted_lines(parse_activity_lines(lines, keep=("received_at",))[0], lateness_days)
    pages = views.filter(F.col("endpoint").isNotNull()).select("date", F.lit("page").alias("kind"))
    run_until_drained(pages.unionByName(first_visits(views, lateness_days)), handle, f"{out_dir}/_checkpoint")
    return read_daily_activity(spark, out_dir)


def read_daily_activity(spark: SparkSession, out_dir: str) -> DataFrame:
    if not path_exists(spark, f"{out_dir}/daily"):
        return spark.createDataFrame([], DAILY_SCHEMA).select("date", "pages_accessed", "users", "ips")
    return spark.read.schema(DAILY_SCHEMA).parquet(f"{out_dir}/daily").select(
        "date", "pages_accessed", "users", "ips")


def _partial_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pages per user and day within each piece of the input, so that a shared account sends few rows on."""
    for views in batches:
        yield views.groupby(["user_id", "day"], as_index=False)["pages"].sum()


def _update_user(span: float, weight: float):
    """Add a user's new pages to their state, and give their bursts from the first changed day on, if any changed."""
    r = ts.ew_ratio(span)

    def run(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        days, pages, sums, squares, varied, bursts = map(list, state.get) if state.exists else ([] for _ in range(6))
        new = pd.concat(list(batches)).groupby("day")["pages"].sum()
        since = int(new.index.min())
        at = sum(day < since for day in days)
        had_bursts = any(bursts[at:])
        counts = dict(zip(days[at:], pages[at:], strict=True))
        for day, n in new.items():
            counts[int(day)] = counts.get(int(day), 0) + int(n)
        del days[at:], pages[at:], sums[at:], squares[at:], varied[at:], bursts[at:]
        found = []
        for day, n in sorted(counts.items()):
            gap = day - days[-1] if days else 1
            faded = r ** gap
            s1, s2 = (faded * sums[-1] + n, faded * squares[-1] + n * n) if days else (float(n), float(n * n))
            differs = bool(days) and (varied[-1] or n != pages[0] or (gap > 1 and pages[0] != 0))
            steps = day - (days[0] if days else day) + 1
            sw, sww = (1 - r ** steps) / (1 - r), (1 - r ** (2 * steps)) / (1 - r * r)
            mid = s1 / sw
            band = weight * math.sqrt(max(0.0, s2 / sw - mid * mid) * sw * sw / (sw * sw - sww)) if differs else 0.0
            score = (n - mid + band) / (2 * band) if band else 0.5
            for column, value in zip((days, pages, sums, squares, varied, bursts), (day, n, s1, s2, differs, score > 1), strict=True):
                column.append(value)
            if score > 1:
                found.append((key[0], since, day, n, mid, mid + band, mid - band, score))
        state.update((days, pages, sums, squares, varied, bursts))
        if had_bursts and not found:
            found.append((key[0], since, *[None] * 6))
        if found:
            rows = pd.DataFrame(found, columns=CHANGE_SCHEMA.names)
            yield rows.astype({"day": "Int64", "pages": "Int64", **dict.fromkeys(CHANGE_SCHEMA.names[4:], "float64")})

    return run


def maintain_user_daily_bursts(spark: SparkSession, source: str, out_dir: str, span: float = 30,
                               weight: float = 3.5, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-user burst days, kept current as lines arrive (late lines included).

    Each user's days and band sums are stream state.  A batch reads the state
    of its own users only and goes on from the first day that changed; a late
    line thereby corrects all later days of its user.
    """
    views = parse_activity_lines(line_stream(spark, source, max_files_per_trigger))[0]
    counts = views.select("user_id", ts.day_bucket(F.col("date")).alias("day"), F.col("endpoint").isNotNull().cast("long").alias("pages"))
    changes = counts.mapInPandas(_partial_counts, "user_id long, day long, pages long").groupBy("user_id").applyInPandasWithState(
        _update_user(span, weight), CHANGE_SCHEMA, USER_STATE, "append", "NoTimeout")
    run_until_drained(changes, lambda batch, batch_id: write_batch_output(batch, f"{out_dir}/changes", batch_id),
                      f"{out_dir}/_checkpoint")
    return read_user_daily_bursts(spark, out_dir)


def read_user_daily_bursts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The bursts as they stand: those of a batch count until a later one changes an earlier or the same day."""
    changes = read_batches(spark, f"{out_dir}/changes", CHANGE_SCHEMA, keep_batch=True)
    later = Window.partitionBy("user_id").orderBy(F.desc("_batch")).rangeBetween(Window.unboundedPreceding, -1)
    current = changes.withColumn("_changed", F.min("since").over(later)).filter(
        F.col("day").isNotNull() & (F.col("_changed").isNull() | (F.col("day") < F.col("_changed"))))
    return current.withColumn("date", ts.bucket_to_date(F.col("day"))).select(*BURST_COLUMNS)
