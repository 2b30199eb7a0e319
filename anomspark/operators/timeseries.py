"""Bucketed counts, gap filling and exponentially weighted (EW) Bollinger bands.

Series are long tables ``(keys..., bucket, value)`` processed for every key at
once: one shuffle on the keys, then window functions.  A bucket is an integer
step count (days since the epoch, hours since the epoch), so gaps are plain
integer arithmetic and no time zone is involved.

EW moments follow the adjusted (normalised-weight) definition with weight
``r**i`` for the observation ``i`` steps back, ``r = 1 - 2 / (span + 1)``::

    mean = sum(w x) / sw
    std  = sqrt(sum(w (x - mean)^2) / sw * sw^2 / (sw^2 - sww))     (null at i = 0)

with ``sw = sum(w)`` and ``sww = sum(w^2)``.  Steps without an observation
count as zeros.  Spark has no EW aggregate, so the weighted sums are built from
ordinary window sums: each series is cut into blocks of ``K`` steps (``r**K``
below 1e-18), sums inside a block use the bounded scale ``r**-j``, and the
previous block enters through its end total.  Older blocks weigh less than
1e-18 and are left out.  ``sw`` and ``sww`` have closed forms in ``i``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def ew_ratio(span: float) -> float:
    if span < 1:
        raise ValueError("span must be at least 1")
    return 1.0 - 2.0 / (span + 1.0)


def block_length(span: float) -> int:
    """Steps per block, so that one block back weighs below 1e-18."""
    r = ew_ratio(span)
    if r <= 0.0:
        return 1
    return max(1, int(math.ceil(18.0 * math.log(10.0) / -math.log(r))))


def day_bucket(date_col: Column) -> Column:
    """Days since 1970-01-01."""
    return F.unix_date(date_col).cast("long")


def hour_bucket(ts_col: Column) -> Column:
    """Hours since 1970-01-01 00:00 of a zone-less timestamp."""
    return F.unix_date(F.to_date(ts_col)).cast("long") * 24 + F.hour(ts_col)


def bucket_to_date(bucket: Column) -> Column:
    return F.date_from_unix_date(bucket.cast("int"))


def bucket_to_hour(bucket: Column) -> Column:
    return F.timestamp_add("HOUR", bucket, F.expr(EPOCH_NTZ))


def fill_gaps(counts: DataFrame, keys: Sequence[str], bucket: str, value: str) -> DataFrame:
    """Add a zero row for every missing bucket between a series' first and last bucket.

    Each observed row is exploded up to the next observed bucket, so no array
    spans a whole series; rows of one key meet in one task only after they have
    been aggregated to one row per bucket.
    """
    w = Window.partitionBy(*keys).orderBy(bucket)
    nxt = F.lead(bucket).over(w)
    staged = counts.select(*keys, bucket, value, nxt.alias("_next"))
    upto = F.coalesce(F.col("_next") - 1, F.col(bucket))
    exploded = staged.select(*keys, F.col(value).alias("_v"),
                             F.posexplode(F.sequence(F.col(bucket), upto)).alias("_pos", "_b"))
    return exploded.select(*keys, F.col("_b").alias(bucket),
                           F.when(F.col("_pos") == 0, F.col("_v")).otherwise(F.lit(0)).cast("long").alias(value))


def ew_moments(series: DataFrame, keys: Sequence[str], bucket: str, value: str, span: float,
               mean_col: str = "midband", std_col: str = "std", constant_col: str | None = None,
               fill: bool = False) -> DataFrame:
    """Add EW mean and bias-corrected EW deviation at every row of ``series``.

    ``series`` holds one row per observed ``(keys, bucket)``; buckets not present
    between a series' first bucket and a row count as zero.  The result has a
    row for each input row, and with ``fill`` also a zero row for every missing
    bucket between a series' first and last.  Those rows follow from the
    observed row before them, so only observed rows are sorted and held.
    ``constant_col`` names a column telling whether all steps so far are equal.
    """
    r = ew_ratio(span)
    k = block_length(span)
    keys = list(keys)
    part = keys if keys else []
    staged = series.withColumn("_blk", F.floor(F.col(bucket) / F.lit(k))).withColumn(
        "_j", F.col(bucket) - F.col("_blk") * F.lit(k))
    x = F.col(value).cast("double")
    j = F.col("_j").cast("double")
    rr = F.lit(r)

    # The first window has the finest order; the others are content with it, so rows are sorted once.
    ordered = Window.partitionBy(*part).orderBy("_blk", bucket)
    history = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = staged.withColumn("_i", (F.col(bucket) - F.first(bucket).over(history)).cast("long"))
    in_block = (Window.partitionBy(*part, "_blk").orderBy(bucket)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole_block = Window.partitionBy(*part, "_blk")
    blocks_before = Window.partitionBy(*part).orderBy("_blk").rangeBetween(Window.unboundedPreceding, -1)

    scaled = F.pow(rr, -j)
    to_block_end = F.pow(rr, F.lit(k - 1) - j)
    # The latest earlier block with a value other than 0 outweighs all before it.
    staged = staged.withColumn("_sums", F.when(F.max(F.abs(x)).over(whole_block) > 0, F.struct(
        "_blk", F.sum(x * to_block_end).over(whole_block).alias("s1"),
        F.sum(x * x * to_block_end).over(whole_block).alias("s2"))))
    cols = {
        "_a1": F.sum(x * scaled).over(in_block),
        "_a2": F.sum(x * x * scaled).over(in_block),
        "_p": F.last("_sums", ignorenulls=True).over(blocks_before),
        "_mn": F.min(x).over(history),
        "_mx": F.max(x).over(history),
        "_n": F.count(F.lit(1)).over(history),
        "_next": F.lead(bucket).over(ordered) if fill else F.lit(None),
    }
    staged = staged.withColumns(cols)
    back = F.pow(rr, j + 1 + F.coalesce(k * (F.col("_blk") - F.col("_p._blk") - 1), F.lit(0)))
    staged = staged.withColumns({
        "_swx": F.col("_a1") * F.pow(rr, j) + back * F.coalesce(F.col("_p.s1"), F.lit(0.0)),
        "_swxx": F.col("_a2") * F.pow(rr, j) + back * F.coalesce(F.col("_p.s2"), F.lit(0.0)),
        "_same": (F.col("_mn") == F.col("_mx")) & ((F.col("_n") == F.col("_i") + 1) | (F.col("_mx") == 0)),
    })
    if fill:
        staged = _with_gaps(staged, bucket, value, r)
    i = F.col("_i").cast("double")
    sw = (F.lit(1.0) - F.pow(rr, i + 1)) / F.lit(1.0 - r) if r > 0 else F.lit(1.0)
    sww = (F.lit(1.0) - F.pow(rr, 2 * (i + 1))) / F.lit(1.0 - r * r) if r > 0 else F.lit(1.0)
    mean = F.col("_swx") / sw
    var_biased = F.greatest(F.col("_swxx") / sw - mean * mean, F.lit(0.0))
    std = (F.when(F.col("_i") == 0, F.lit(None).cast("double"))
           .when(F.col("_same"), F.lit(0.0))
           .otherwise(F.sqrt(var_biased * sw * sw / (sw * sw - sww))))
    out = staged.withColumn(mean_col, mean).withColumn(std_col, std)
    if constant_col:
        out = out.withColumn(constant_col, (F.col("_i") == 0) | F.col("_same"))
    return out.drop("_i", "_blk", "_j", "_a1", "_a2", "_p", "_sums", "_mn", "_mx", "_n", "_next", "_swx", "_swxx", "_same")


def _with_gaps(staged: DataFrame, bucket: str, value: str, r: float) -> DataFrame:
    """Repeat each observed row of :func:`ew_moments` up to the next one; zeros only let the weighted sums decay."""
    steps = F.sequence(F.lit(0).cast("long"), F.coalesce(F.col("_next") - F.col(bucket) - 1, F.lit(0)).cast("long"))
    rows = staged.select("*", F.explode(steps).alias("_gap"))
    observed, decay = F.col("_gap") == 0, F.pow(F.lit(r), F.col("_gap").cast("double"))
    return rows.withColumns({
        bucket: F.col(bucket) + F.col("_gap"),
        value: F.when(observed, F.col(value)).otherwise(F.lit(0)),
        "_i": F.col("_i") + F.col("_gap"),
        "_swx": F.col("_swx") * decay,
        "_swxx": F.col("_swxx") * decay,
        "_same": F.when(observed, F.col("_same")).otherwise((F.col("_mn") == 0) & (F.col("_mx") == 0)),
    }).drop("_gap")


def bollinger(series: DataFrame, keys: Sequence[str], bucket: str, value: str,
              span: float = 30, weight: float = 3.0, fill: bool = False) -> DataFrame:
    """EW Bollinger bands: ``midband``, ``ub``, ``lb`` and ``pct_b`` per row, with ``fill`` also per missing bucket.

    ``pct_b = (x - lb) / (ub - lb)`` is null while all steps so far are equal.
    In a long run of zeros it tends to 0.5, also once the deviation is too
    small for a double.
    The band includes the point being scored, as in the usual definition.
    """
    m = ew_moments(series, keys, bucket, value, span, "midband", "_std", "_constant", fill)
    std = F.col("_std")
    ub = F.col("midband") + F.lit(weight) * std
    lb = F.col("midband") - F.lit(weight) * std
    pct_b = F.when(ub > lb, (F.col(value) - lb) / (ub - lb)).when(~F.col("_constant"), F.lit(0.5))
    return m.withColumns({"ub": ub, "lb": lb, "pct_b": pct_b}).drop("_std", "_constant")


def flag_upper(bands: DataFrame) -> DataFrame:
    """Rows above the upper band; quiet rows are never flagged and a null score never qualifies."""
    return bands.filter(F.col("pct_b") > 1)


def burst_rows(counts: DataFrame, keys: Sequence[str], bucket: str, value: str,
               span: float, weight: float) -> DataFrame:
    """Rows of a non-negative count series that break the upper EW band.

    A zero step always scores at most 0.5 for non-negative data, so the band is
    only evaluated at observed rows and no gap filling is needed.
    """
    return flag_upper(bollinger(counts, keys, bucket, value, span, weight))
