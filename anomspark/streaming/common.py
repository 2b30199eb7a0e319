"""Shared pieces of the streaming jobs: raw-line sources, idempotent batch writes and runners."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

# Raw log tables: one line per delivery, numbered in arrival order.
RAW_LINE_SCHEMA = StructType([
    StructField("line_id", LongType(), True),
    StructField("received_at", TimestampNTZType(), True),
    StructField("line", StringType(), True),
])


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw lines arriving as Parquet files under ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(RAW_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def write_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Append-or-replace: only the partitions present in ``df`` are overwritten."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def write_batch_output(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``_batch=<batch_id>``, replacing an earlier attempt."""
    write_partitions(df.withColumn("_batch", F.lit(batch_id).cast("long")), path, ["_batch"])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_batches(spark: SparkSession, path: str, schema: StructType, keep_batch: bool = False) -> DataFrame:
    """All rows written by :func:`write_batch_output` (none before any); ``keep_batch`` adds their batch number."""
    full = StructType(list(schema.fields) + [StructField("_batch", LongType(), True)])
    rows = spark.read.schema(full).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], full)
    return rows if keep_batch else rows.drop("_batch")


def run_until_drained(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                      name: str | None = None) -> None:
    """Process everything available now through ``handler``, then stop.

    Progress lives in ``checkpoint``; calling this again later (a restart)
    resumes after the last committed micro-batch.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
