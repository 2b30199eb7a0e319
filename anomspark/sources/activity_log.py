"""Course-site activity log lines to typed page-view rows.

A line is ``DATE TIME ENDPOINT USER_ID COHORT_ID SOURCE_IP``, split at every
single space or tab, so two separators in a row give an empty field.  Only
lines with exactly six well-typed fields are kept; the rest are quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

PAGE_VIEW_SCHEMA = StructType([
    StructField("line_id", LongType(), False),
    StructField("date", DateType(), True),
    StructField("ts", TimestampNTZType(), True),
    StructField("endpoint", StringType(), True),
    StructField("user_id", LongType(), True),
    StructField("cohort_id", LongType(), True),
    StructField("source_ip", StringType(), True),
])

_INTEGER = r"^-?[0-9]+$"


def _without_trailing_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def _parsed(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    # Stage the work so each expensive expression is computed once per line:
    # split once, then pick fields, then type them, then validate.  The
    # partition id is a nondeterministic marker that the validity filter
    # references, so the optimizer cannot push that filter (and the inlined
    # split it would drag along) below this projection or below a preceding
    # redistribution of the raw lines.
    split = lines.select("line_id", "line", *keep,
                         F.split(_without_trailing_cr(F.col("line")), "[ \t]", -1).alias("_f"),
                         F.spark_partition_id().alias("_pid"))
    fields = split.select("*", F.size("_f").alias("_n"),
                          *[F.try_element_at(F.col("_f"), F.lit(i + 1)).alias(f"_{i}") for i in range(6)])
    d, t, endpoint, user, cohort, ip = (F.col(f"_{i}") for i in range(6))
    typed = fields.select(
        "line_id", "line", *keep, "_pid", "_n", "_1", "_2", "_4", "_5",
        F.when(d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(d, "yyyy-MM-dd")).alias("_date"),
        t.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$").alias("_time_ok"),
        F.when(user.rlike(_INTEGER), user.try_cast("bigint")).alias("_user"),
        F.when(cohort.rlike(_INTEGER), cohort.try_cast("bigint")).alias("_cohort"),
    )
    date, t = F.col("_date"), F.col("_1")
    valid = ((F.col("_n") == 6) & date.isNotNull() & F.col("_time_ok") & F.col("_user").isNotNull()
             & ((F.col("_4") == "") | F.col("_cohort").isNotNull()) & (F.col("_5") != ""))
    ts = F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date),
                              F.substring(t, 1, 2).cast("int"), F.substring(t, 4, 2).cast("int"),
                              F.substring(t, 7, 2).cast("int"))
    return typed.select(
        "line_id", "line", *keep,
        (F.coalesce(valid, F.lit(False)) & (F.col("_pid") >= 0)).alias("_valid"),
        date.alias("date"),
        F.when(F.col("_time_ok"), ts).alias("ts"),
        F.when(F.col("_2") != "", F.col("_2")).alias("endpoint"),
        F.col("_user").alias("user_id"),
        F.col("_cohort").alias("cohort_id"),
        F.col("_5").alias("source_ip"),
    )


def parse_activity_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Split raw lines ``(line_id, line, ...)`` into (typed page views, quarantined lines).

    Columns named in ``keep`` (for example ``received_at``) are carried onto the page views.
    """
    parsed = _parsed(lines, keep)
    views = parsed.filter("_valid").select(*[F.col(x.name).cast(x.dataType) for x in PAGE_VIEW_SCHEMA], *keep)
    quarantine = parsed.filter(~F.col("_valid")).select("line_id", "line")
    return views, quarantine


def page_views(lines: DataFrame) -> DataFrame:
    """Only the valid rows of :func:`parse_activity_lines`."""
    return parse_activity_lines(lines)[0]
