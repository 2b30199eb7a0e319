"""Combined-format web access log lines to typed events.

A line looks like::

    IP IDENT USER [DD/Mon/YYYY:HH:MM:SS +ZZZZ] "REQUEST" STATUS SIZE "REFERRER" "AGENT"

Fields are separated by single spaces that lie outside double quotes and square
brackets.  The whole line is matched once by an anchored regular expression
whose groups are rewritten into a separator-joined string and split, so each
line costs one regex evaluation and parsing stays inside whole-stage code
generation.  Lines that do not match, or whose date, status or size cannot be
typed, go to a quarantine table instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

# One field: runs of plain characters, "quoted runs" and [bracketed runs]; no unquoted
# space.  Possessive quantifiers: a field never needs to give characters back.
_FIELD = r'(?:[^ "\[]++|"[^"]*+"|\[[^\]]*+\])*+'
# The last field may also end in a quote or bracket that never closes.
_LAST_FIELD = _FIELD + r'(?:"[^"]*+|\[[^\]]*+)?'
_TIMESTAMP = r'\[([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ?([+-])([0-9]{2})([0-9]{2})\]'

# Groups: 1 ip, 2-10 timestamp parts, 11 request, 12 status, 13 size, 14 referrer, 15 agent.
ACCESS_LINE_PATTERN = (
    "^(" + _FIELD + ") " + _FIELD + " " + _FIELD + " " + _TIMESTAMP + " (" + _FIELD + ") ("
    + _FIELD + ") (" + _FIELD + ") (" + _FIELD + ") (" + _LAST_FIELD + r")\z"
)
_GROUPS = 15
# Joins the captured groups.  Where the text itself holds it, it is written as two other characters meanwhile.
_SEP, _ESCAPE = "\u0001", "\u0002"

# English month abbreviations, as written in access-log timestamps.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

ACCESS_EVENT_SCHEMA = StructType([
    StructField("line_id", LongType(), False),
    StructField("ip", StringType(), True),
    StructField("ts", TimestampNTZType(), True),
    StructField("request", StringType(), True),
    StructField("status", IntegerType(), True),
    StructField("size_mb", DoubleType(), True),
    StructField("destination", StringType(), True),
    StructField("request_agent", StringType(), True),
])

QUARANTINE_SCHEMA = StructType([
    StructField("line_id", LongType(), False),
    StructField("line", StringType(), True),
])


def strip_quotes(col: Column) -> Column:
    """Remove every double quote."""
    return F.translate(col, '"', "")


def drop_page_parameter(col: Column) -> Column:
    """Remove every '?page=' followed by digits (pagination is not part of the resource)."""
    return F.regexp_replace(col, r"\?page=[0-9]+", "")


def normalize_request(col: Column) -> Column:
    """Remove the literal protocol text 'HTTP/1.1'; the result is deliberately not trimmed."""
    return F.replace(col, F.lit("HTTP/1.1"), F.lit(""))


def bytes_to_mb(col: Column) -> Column:
    return col / 1024.0 / 1024.0


def _escaped(text: Column) -> Column:
    text = F.replace(text, F.lit(_ESCAPE), F.lit(_ESCAPE + "b"))
    return F.replace(text, F.lit(_SEP), F.lit(_ESCAPE + "a"))


def _unescaped(text: Column) -> Column:
    text = F.replace(text, F.lit(_ESCAPE + "a"), F.lit(_SEP))
    return F.replace(text, F.lit(_ESCAPE + "b"), F.lit(_ESCAPE))


def _month_number(abbrev: Column) -> Column:
    mapping = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    return F.try_element_at(mapping, F.lower(abbrev))


def _parsed(lines: DataFrame) -> DataFrame:
    # One regex evaluation per line: the groups are rewritten into a
    # separator-joined string and split; later stages only pick and type fields.
    line = F.col("line")
    joined = F.regexp_replace(_escaped(line), ACCESS_LINE_PATTERN, _SEP.join(f"${i}" for i in range(1, _GROUPS + 1)))
    # The partition id is a nondeterministic marker referenced by the validity
    # filter, which keeps the optimizer from pushing that filter (with the regex
    # inlined into it) below this projection or a preceding redistribution.
    split = lines.select("line_id", "line", F.split(joined, _SEP, -1).alias("_p"),
                         F.spark_partition_id().alias("_pid"))
    parts = split.select(
        "line_id", "line", "_pid",
        F.coalesce(F.size("_p") == _GROUPS, F.lit(False)).alias("_m"),
        *[F.coalesce(F.try_element_at(F.col("_p"), F.lit(i)), F.lit("")).alias(f"_g{i}")
          for i in range(1, _GROUPS + 1)])

    def g(i: int) -> Column:
        return F.col(f"_g{i}")

    month = _month_number(g(3))
    status_text, size_text = g(12), g(13)
    typed = parts.select(
        "line_id", "line", "_pid", "_m", "_g1", "_g5", "_g6", "_g7", "_g8", "_g9", "_g10", "_g11", "_g13", "_g14", "_g15",
        F.when(F.col("_m"), F.try_to_date(F.concat_ws("-", g(4), F.lpad(month.cast("string"), 2, "0"), g(2)),
                                          "yyyy-MM-dd")).alias("_date"),
        F.when(status_text.rlike(r"^-?[0-9]+$"), status_text.try_cast("int")).alias("_status"),
        F.when(size_text.rlike(r"^-?[0-9]+$"), size_text.try_cast("bigint")).alias("_size"),
    )
    date = F.col("_date")
    hh, mi, ss = g(5).cast("int"), g(6).cast("int"), g(7).cast("int")
    time_ok = (hh <= 23) & (mi <= 59) & (ss <= 59)
    local = F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date), hh, mi, ss)
    offset_minutes = (g(9).cast("int") * 60 + g(10).cast("int")) * F.when(g(8) == "-", -1).otherwise(1)
    ts = F.timestamp_add("MINUTE", -offset_minutes, local)
    size_ok = (g(13) == "-") | F.col("_size").isNotNull()
    referrer = strip_quotes(_unescaped(g(14)))
    valid = (F.col("_m") & date.isNotNull() & time_ok & F.col("_status").isNotNull() & size_ok
             & (F.col("_pid") >= 0))
    return typed.select(
        "line_id", "line",
        F.coalesce(valid, F.lit(False)).alias("_valid"),
        _unescaped(g(1)).alias("ip"),
        F.when(F.col("_m") & date.isNotNull() & time_ok, ts).alias("ts"),
        drop_page_parameter(strip_quotes(_unescaped(g(11)))).alias("request"),
        F.col("_status").alias("status"),
        bytes_to_mb(F.col("_size").cast("double")).alias("size_mb"),
        F.when(referrer != "-", referrer).alias("destination"),
        strip_quotes(_unescaped(g(15))).alias("request_agent"),
    )


def parse_access_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines ``(line_id, line, ...)`` into (typed events, quarantined lines).

    Both outputs keep every input row's ``line_id``; re-delivered lines with a
    new ``line_id`` are kept as separate events.
    """
    parsed = _parsed(lines)
    events = parsed.filter("_valid").select(*[F.col(f.name).cast(f.dataType) for f in ACCESS_EVENT_SCHEMA])
    quarantine = parsed.filter(~F.col("_valid")).select("line_id", "line")
    return events, quarantine


def access_events(lines: DataFrame) -> DataFrame:
    """Only the valid typed events of :func:`parse_access_lines`."""
    return parse_access_lines(lines)[0]
