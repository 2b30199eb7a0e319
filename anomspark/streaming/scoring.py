"""Score access events as they arrive against baseline tables fitted once before the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from ..plans.access import fit_baseline, score_events
from ..sources.access_log import ACCESS_EVENT_SCHEMA, parse_access_lines
from ..sources.files import committed
from .common import line_stream, read_batches, run_until_drained, write_batch_output

SCORED_SCHEMA = StructType([
    ACCESS_EVENT_SCHEMA["line_id"], ACCESS_EVENT_SCHEMA["ip"], ACCESS_EVENT_SCHEMA["ts"],
    ACCESS_EVENT_SCHEMA["status"],
    StructField("ip_proba", DoubleType(), True),
    StructField("proba_status_given_ip", DoubleType(), True),
    StructField("is_anomaly", BooleanType(), True),
])


def baseline_saved(spark: SparkSession, out_dir: str) -> bool:
    """Whether both baseline tables were written whole; a restarted job then goes on with them."""
    return all(committed(spark, f"{out_dir}/{name}") for name in ("baseline_ips", "baseline_pairs"))


def fit_and_save_baseline(events: DataFrame, out_dir: str) -> None:
    """Fit the address and status-given-address tables and write them under ``out_dir``."""
    ips, pairs = fit_baseline(events)
    ips.write.mode("overwrite").parquet(f"{out_dir}/baseline_ips")
    pairs.write.mode("overwrite").parquet(f"{out_dir}/baseline_pairs")


def score_access_stream(spark: SparkSession, source: str, out_dir: str, threshold: float = 0.2,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Score each arriving micro-batch against the saved baseline tables (stream-static joins)."""
    ips = spark.read.parquet(f"{out_dir}/baseline_ips")
    pairs = spark.read.parquet(f"{out_dir}/baseline_pairs")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            events, bad = parse_access_lines(batch)
            scored = score_events(events, ips, pairs, threshold).select(*SCORED_SCHEMA.names)
            write_batch_output(scored, f"{out_dir}/scored", batch_id)
            write_batch_output(bad, f"{out_dir}/quarantine", batch_id)
        finally:
            batch.unpersist()

    run_until_drained(line_stream(spark, source, max_files_per_trigger), handle, f"{out_dir}/_checkpoint")
    return read_batches(spark, f"{out_dir}/scored", SCORED_SCHEMA)
