"""Jobs over daily stand sales: file round trips, summaries, histograms, per-stand fences,
z-scores, repair and approximate fences for very large inputs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalars import month_name
from ..operators import outliers as out
from ..operators import profile
from ..session import run_dir, shared_dir
from ..sources import files
from ..tables import read_table, table_path

MEASURES = ["temperature", "rainfall", "flyers", "price", "sales"]
Z_MEASURES = ["temperature", "rainfall", "flyers", "sales"]
NUMERIC = ["stand_id", "temperature", "rainfall", "flyers", "price", "sales"]


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_sales")


def sales_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the sales as CSV with a header and read them back under the original schema."""
    sales = daily_sales(spark, data_dir)
    target = out_dir or run_dir(spark, "sales_csv")
    files.write_csv(sales, target)
    return files.read_csv(spark, target, sales.schema)


def sales_cached_acquire(spark: SparkSession, data_dir: str, location: str | None = None,
                         refresh: bool = False) -> DataFrame:
    """The sales from a saved copy when one is complete, else fetched, saved and returned.

    The default copy belongs to the input files as they are now; once they
    change, another one is made.
    """
    if location is None:
        state = files.file_state(spark, table_path(data_dir, "daily_sales"))
        digest = hashlib.sha1(repr((data_dir, state)).encode()).hexdigest()[:12]
        location = f"{shared_dir(spark)}/anomspark/cache/daily_sales-{digest}"
    return files.cached_table(spark, location, lambda: daily_sales(spark, data_dir), refresh)


def sales_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_numeric(daily_sales(spark, data_dir), NUMERIC)


def sales_histograms(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    return profile.histogram(daily_sales(spark, data_dir), MEASURES, bins)


def _long(spark: SparkSession, data_dir: str, cols=MEASURES) -> DataFrame:
    return out.melt(daily_sales(spark, data_dir), ["stand_id", "sale_date"], cols)


def sales_iqr_bounds(spark: SparkSession, data_dir: str, multiplier: float = 1.5) -> DataFrame:
    """Per stand and measure: Tukey fences over that stand's non-null values."""
    return out.tukey_bounds(_long(spark, data_dir), ["stand_id", "column"], multiplier)


def sales_iqr_outliers(spark: SparkSession, data_dir: str, multipliers=(1.5, 3.0)) -> DataFrame:
    """Values strictly outside their stand's fences, per measure and multiplier."""
    flagged = out.tukey_outliers(_long(spark, data_dir), ["stand_id", "column"], multipliers)
    return flagged.select("multiplier", "column", "stand_id", "sale_date", "value", "lower", "upper", "side")


def sales_approx_iqr_outliers(spark: SparkSession, data_dir: str, multipliers=(1.5, 3.0)) -> DataFrame:
    """As :func:`sales_iqr_outliers`, from approximate quartiles with fixed memory per group."""
    flagged = out.tukey_outliers(_long(spark, data_dir), ["stand_id", "column"], multipliers, approx=True,
                                 keep_quartiles=True)
    return flagged.select("multiplier", "column", "stand_id", "sale_date", "value", "q1", "q3", "lower", "upper")


def sales_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard score of each measure within its stand."""
    z = out.zscores(daily_sales(spark, data_dir), Z_MEASURES, ["stand_id"])
    return z.select("stand_id", "sale_date", *[f"z_score_{c}" for c in Z_MEASURES])


def sales_sigma_outliers(spark: SparkSession, data_dir: str, ks=(2, 3)) -> DataFrame:
    """Values more than k sample deviations from their stand's mean."""
    z = out.zscores(daily_sales(spark, data_dir), Z_MEASURES, ["stand_id"])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"),
                                         F.col(f"z_score_{c}").alias("z")) for c in Z_MEASURES]))
    long = z.select("stand_id", "sale_date", pairs.alias("p")).select("stand_id", "sale_date", "p.*")
    long = long.withColumn("k", F.explode(F.array(*[F.lit(int(k)) for k in ks])))
    flagged = long.filter(F.abs(F.col("z")) > F.col("k"))
    return flagged.select("k", "column", "stand_id", "sale_date", "value", "z")


def sales_normal_columns(spark: SparkSession, data_dir: str, critical: float = 5.991) -> DataFrame:
    """Per stand and measure, whether a Jarque-Bera test lets its values pass as normally distributed.

    Only then do rules of two or three deviations mean what they seem to.  The
    default ``critical`` value is that of the 5% level.
    """
    long = _long(spark, data_dir).filter(F.col("value").isNotNull())
    varies = F.min("value") < F.max("value")
    shape = long.groupBy("stand_id", "column").agg(
        F.count("value").alias("n"), F.when(varies, F.skewness("value")).alias("skewness"),
        F.when(varies, F.kurtosis("value")).alias("excess_kurtosis"))
    statistic = F.col("n") / 6 * (F.col("skewness") ** 2 + F.col("excess_kurtosis") ** 2 / 4)
    return shape.withColumn("jarque_bera", statistic).withColumn(
        "is_normal", F.coalesce(F.col("jarque_bera") < critical, F.lit(False)))


def boxplots(long: DataFrame, by: list[str], multiplier: float = 1.5) -> DataFrame:
    """The numbers of a box plot of ``value`` per group: quartiles, whiskers, and how many values lie beyond them.

    For a few groups of any size.  A value within 1e-9 of a fence is inside.
    """
    present = long.filter(F.col("value").isNotNull())
    boxes = out.exact_quantiles(present, by, [0.25, 0.5, 0.75]).select(
        *by, *[F.col("_q")[i].alias(name) for i, name in enumerate(("q25", "q50", "q75"))])
    reach = F.lit(multiplier) * (F.col("q75") - F.col("q25")) + 1e-9
    low, high = F.col("value") < F.col("q25") - reach, F.col("value") > F.col("q75") + reach
    inside = F.when(~low & ~high, F.col("value"))
    return present.join(F.broadcast(boxes), by).groupBy(*by, "q25", "q50", "q75").agg(
        F.count(F.lit(1)).alias("count"), F.min(inside).alias("whisker_low"), F.max(inside).alias("whisker_high"),
        F.count_if(low).alias("low_outliers"), F.count_if(high).alias("high_outliers"))


def sales_month_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The box plot of each measure in each month of the year, all stands together."""
    months = daily_sales(spark, data_dir).select(
        F.month("sale_date").alias("month_number"), month_name(F.col("sale_date")).alias("month"), *MEASURES)
    plots = boxplots(out.melt(months, ["month_number", "month"], MEASURES), ["month_number", "month", "column"])
    return plots.select("month_number", "month", "column", "count", "q25", "q50", "q75", "whisker_low", "whisker_high",
                        "low_outliers", "high_outliers")


def repair_sales(sales: DataFrame, multiplier: float = 3.0) -> DataFrame:
    """Absolute flyers; temperatures outside the stand's fences replaced by the previous good day."""
    temps = out.melt(sales, ["stand_id"], ["temperature"])
    bounds = out.tukey_bounds(temps, ["stand_id"], multiplier)
    marked = sales.join(bounds, "stand_id", "left")
    t = F.col("temperature")
    bad = F.coalesce(t.isNotNull() & ((t < F.col("lower")) | (t > F.col("upper"))), F.lit(False))
    repaired = out.fill_from_previous(marked, ["stand_id"], "sale_date", "temperature", bad)
    return repaired.withColumn("flyers", F.abs(F.col("flyers"))).select(*sales.columns)


def sales_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair sign errors and impossible temperatures, write the repaired table and return it."""
    sales = daily_sales(spark, data_dir)
    target = out_dir or run_dir(spark, "sales_repair")
    repair_sales(sales).write.mode("errorifexists").parquet(target)
    return spark.read.schema(sales.schema).parquet(target)
