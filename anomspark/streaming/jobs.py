"""Streaming jobs over a data folder: each streams a raw log table to the end and returns its result.

The raw table is read as a file stream (new files appended under the table's
path are picked up by the next run), and every job keeps its checkpoint and
state under ``out_dir`` (by default a fresh folder in the shared folder), so
running it again resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.access import access_lines
from ..session import run_dir
from ..sources.access_log import parse_access_lines
from ..tables import table_path
from . import activity as activity_streams
from .ingest import ingest_access_stream, ingest_activity_stream
from .scoring import baseline_saved, fit_and_save_baseline, score_access_stream


def stream_source(data_dir: str, name: str) -> str:
    """A file-stream path for table ``name``: the table's file or folder, matched by a glob."""
    return table_path(data_dir, name) + "*"


def access_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "access_stream_ingest")
    return ingest_access_stream(spark, stream_source(data_dir, "access_log_lines"), out)


def activity_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "activity_stream_ingest")
    return ingest_activity_stream(spark, stream_source(data_dir, "activity_log_lines"), out)


def access_stream_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the baseline tables once from the access log, then score the log as a stream."""
    out = out_dir or run_dir(spark, "access_stream_scoring")
    if not baseline_saved(spark, out):
        fit_and_save_baseline(parse_access_lines(access_lines(spark, data_dir))[0], out)
    return score_access_stream(spark, stream_source(data_dir, "access_log_lines"), out)


def stream_daily_activity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "stream_daily_activity")
    return activity_streams.maintain_daily_activity(spark, stream_source(data_dir, "activity_log_lines"), out)


def stream_user_daily_bursts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "stream_user_daily_bursts")
    return activity_streams.maintain_user_daily_bursts(spark, stream_source(data_dir, "activity_log_lines"), out)
