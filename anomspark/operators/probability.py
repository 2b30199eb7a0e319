"""Empirical and conditional probabilities of categories, and scoring events against them.

Totals are scalar subqueries (one small aggregate that Spark runs first and
inlines), so no table is cross-joined and nothing is collected by hand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, cols: str | Sequence[str], count_col: str = "count") -> DataFrame:
    """Rows per distinct value (or value combination); a null value forms its own bucket."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))


def category_probability(df: DataFrame, col: str, count_col: str = "count", proba_col: str = "proba",
                         denominator: str = "present") -> DataFrame:
    """Count and empirical probability of every value of ``col``.

    With ``denominator="present"`` the total counts only non-null values, so the
    null bucket sits in the numerator but not the denominator and probabilities
    can sum above one.  ``denominator="rows"`` divides by all rows instead.
    """
    counts = value_counts(df, col, count_col)
    # The total is summed from the counts, so the rows are read once.
    counted = F.when(F.col(col).isNotNull(), F.col(count_col)) if denominator == "present" else F.col(count_col)
    return counts.withColumn(proba_col, F.col(count_col) / counts.select(F.sum(counted)).scalar())


def rare_values(probabilities: DataFrame, proba_col: str = "proba", threshold: float = 0.01) -> DataFrame:
    """Values whose probability is strictly below ``threshold``."""
    return probabilities.filter(F.col(proba_col) < threshold)


def marginal_and_conditional(df: DataFrame, given: str, target: str, given_proba: str,
                             cond_proba: str, pair_count: str | None = None,
                             count_present: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Fit P(given) and P(target | given) = n(given, target) / n(given).

    Returns ``(given table, pair table)``.  n(given) counts every row of the
    value, whatever its target.  The pair table holds one row per pair present;
    ``pair_count`` (optional) counts the pair's rows whose ``count_present``
    column is not null.
    """
    aggs = [F.count(F.lit(1)).alias("_n_pair")]
    if pair_count:
        aggs.append(F.count(F.col(count_present) if count_present else F.lit(1)).alias(pair_count))
    # One pass over the rows: the pair counts.  Everything else derives from
    # them, so the input is scanned once and the pair aggregate is reused.
    counted = df.groupBy(given, target).agg(*aggs)
    n_given = F.sum("_n_pair").over(Window.partitionBy(given))
    pairs = counted.withColumn(cond_proba, F.col("_n_pair") / n_given).drop("_n_pair")
    total = counted.select(F.sum("_n_pair")).scalar()
    givens = counted.groupBy(given).agg((F.sum("_n_pair") / total).alias(given_proba))
    return givens, pairs


def score_with_default(events: DataFrame, table: DataFrame, on: Sequence[str], score_cols: Sequence[str],
                       default: float = 0.0) -> DataFrame:
    """Left-join scores onto events; events unseen by ``table`` score ``default``.

    Only the score columns are filled; other columns keep their nulls.
    """
    joined = events.join(table.select(*on, *score_cols), on=list(on), how="left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(default)) for c in score_cols})
