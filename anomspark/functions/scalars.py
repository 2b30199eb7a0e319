"""Scalar expressions used by the preparation jobs; all are built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# County names of the three usual FIPS codes; other codes pass through as text.
COUNTY_NAMES = {6037: "LA", 6059: "Orange", 6111: "Ventura"}


def round_half_even(x: Column, decimals: int = 2) -> Column:
    """Scale, round half to even, unscale: 0.575 gives 0.57 because 57.49999... rounds down."""
    scale = float(10 ** decimals)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def safe_ratio(numerator: Column, denominator: Column, scale: float = 1.0, decimals: int = 2) -> Column:
    """``numerator / denominator * scale`` rounded; null on a null or zero denominator."""
    ratio = F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))
    return round_half_even(ratio * F.lit(scale), decimals)


def shifted_ratio(x: Column, offset: Column, spread: Column) -> Column:
    """``(x - offset) / spread``; 0 where the spread is 0, null for a null value."""
    return F.when(x.isNull(), F.lit(None).cast("double")).when(spread == 0, F.lit(0.0)).otherwise((x - offset) / spread)


def map_codes(code: Column, names: Mapping[int, str]) -> Column:
    """Known codes to names; any other code passes through as its text."""
    mapping = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, code), code.cast("string"))


def age_from_year(year: Column, as_of: int = 2017) -> Column:
    return F.lit(as_of) - year


def right_closed_band(x: Column, edges: Sequence[Column]) -> Column:
    """1-based band of ``x`` among right-closed intervals ``(e0, e1], (e1, e2], ...``.

    The lowest edge itself and nulls get no band.  Edges that do not increase
    raise an error once a row is computed; missing edges give no band.
    """
    expr = None
    rising = reduce(lambda a, b: a & b, [low < high for low, high in zip(edges, edges[1:], strict=False)])
    first = F.when(~rising, F.raise_error(F.lit("the edges of bands must increase")).cast("int"))
    for i in range(1, len(edges)):
        cond = (x > edges[i - 1]) & (x <= edges[i])
        expr = (first if expr is None else expr).when(cond, F.lit(i))
    return expr


def month_name(date: Column) -> Column:
    """Full English month name ("January"); ``monthname`` would give the abbreviation."""
    return F.date_format(date, "MMMM")


def banded(x: Column, edges: Sequence[Column], include_lowest: bool = False) -> Column:
    """:func:`right_closed_band`, optionally putting the lowest edge itself in the first band."""
    band = right_closed_band(x, edges)
    if include_lowest:
        band = F.when(x == edges[0], F.lit(1)).otherwise(band)
    return band
