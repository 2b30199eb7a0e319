"""Loading the input tables: one Parquet file or folder per table below a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; Parquet gives the schema, so nothing is inferred."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a small scan over all cores before CPU-heavy per-row work.

    A file with one row group is read by one task; when the scan has fewer
    partitions than the cluster has cores, redistributing the raw rows costs
    far less than parsing them on one core.  Large inputs already arrive in
    many partitions and are left untouched (no extra shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
