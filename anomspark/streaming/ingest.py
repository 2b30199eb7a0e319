"""Streaming ingest of raw log lines into typed tables, with quarantine, surviving restarts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..sources.access_log import ACCESS_EVENT_SCHEMA, QUARANTINE_SCHEMA, parse_access_lines
from ..sources.activity_log import PAGE_VIEW_SCHEMA, parse_activity_lines
from .common import line_stream, read_batches, run_until_drained, write_batch_output


def ingest_stream(stream: DataFrame, parse: Callable[[DataFrame], tuple[DataFrame, DataFrame]], table: str,
                  quarantine: str, checkpoint: str) -> None:
    """Parse each micro-batch, writing valid rows to ``table`` and invalid lines to ``quarantine``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            valid, bad = parse(batch)
            write_batch_output(valid, table, batch_id)
            write_batch_output(bad, quarantine, batch_id)
        finally:
            batch.unpersist()

    run_until_drained(stream, handle, checkpoint)


def read_ingested(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    return read_batches(spark, table, schema)


def ingest_access_stream(spark: SparkSession, source: str, out_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest access-log lines arriving under ``source``; returns the typed events table so far."""
    ingest_stream(line_stream(spark, source, max_files_per_trigger), parse_access_lines, f"{out_dir}/events",
                  f"{out_dir}/quarantine", f"{out_dir}/_checkpoint")
    return read_ingested(spark, f"{out_dir}/events", ACCESS_EVENT_SCHEMA)


def ingest_activity_stream(spark: SparkSession, source: str, out_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest activity-log lines arriving under ``source``; returns the typed page views so far."""
    ingest_stream(line_stream(spark, source, max_files_per_trigger), parse_activity_lines, f"{out_dir}/page_views",
                  f"{out_dir}/quarantine", f"{out_dir}/_checkpoint")
    return read_ingested(spark, f"{out_dir}/page_views", PAGE_VIEW_SCHEMA)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA)
