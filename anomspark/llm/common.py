"""Helpers shared by the training-data operators: lineage cuts, Arrow maps and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anomspark.operators.graph import components
from anomspark.session import ensure_checkpoint_dir


def cut(df: DataFrame) -> DataFrame:
    """Save ``df`` in the shared checkpoint folder and go on from the saved rows.

    Spark deletes the files once the result is no longer referenced, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made below the shared folder and no longer reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def texts_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text, as ``doc_id`` and ``text``, so that no other column can clash."""
    text = F.col(text_col) if docs.schema[text_col].dataType == T.StringType() else F.col(text_col).cast("string")
    # A column that already has its name is taken as it is, so that Spark knows equal exchanges again.
    return docs.select(F.col(id_col) if id_col == "doc_id" else F.col(id_col).alias("doc_id"),
                       text if text_col == "text" else text.alias("text"))


def map_texts(texts: DataFrame, fields: list[tuple[str, T.DataType]],
              function: Callable[[Iterator[str]], Iterator[tuple]]) -> DataFrame:
    """One output row per row of ``texts``: its ``doc_id`` and the values ``function`` gives for its text.

    ``function`` takes an iterator of texts (null: empty) and yields one tuple
    of values for each, in order.  It runs once for every 1000 rows, so that
    few texts and values are in memory at a time.
    """
    schema = T.StructType([texts.schema["doc_id"], *(T.StructField(name, kind) for name, kind in fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        free_other_stages()
        out = to_arrow_schema(schema)
        for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, whole.num_rows, 1000)):
            rows = list(function(text.as_py() or "" for text in batch.column("text")))
            values = list(zip(*rows, strict=True)) if rows else [[] for _ in fields]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(out.field(0).type),
                 *(pa.array(v, type=out.field(i + 1).type) for i, v in enumerate(values))], schema=out)

    return texts.select("doc_id", "text").mapInArrow(run, schema)


_kept: dict = {}


def free_other_stages() -> None:
    """Let go of what a Python worker kept for the tasks of another stage, as it may never be asked for again."""
    stage = TaskContext.get().stageId()
    if _kept and _kept["stage"] != stage:
        _kept.clear()


def kept_in_worker(key, make: Callable[[], object]):
    """An object that a Python worker makes once and keeps for later tasks of the stage, until another one is asked for."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    _kept["stage"] = TaskContext.get().stageId()
    return _kept[key]


def drop_newest(cache: dict, most: int) -> None:
    """Halve a cache of over ``most`` words; frequent words were met first, so the newest go."""
    if len(cache) > most:
        for word in list(cache)[most // 2:]:
            del cache[word]


def star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by one link from every linked id to the smallest id it reaches through them."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = ends[:len(a)], ends[len(a):]
    label = np.arange(len(ids))
    while True:
        low = np.minimum(label[u], label[v])
        new = label.copy()
        np.minimum.at(new, u, low)
        np.minimum.at(new, v, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    linked = label != np.arange(len(ids))
    return ids[linked], ids[label[linked]]


def meeting_blocks(rows: DataFrame, block_rows: int = 1000, task_rows: int = 20000) -> DataFrame:
    """Deal the rows of each ``bucket`` into blocks so that any two of them meet in exactly one pair of blocks.

    ``rows`` has columns ``bucket`` and ``id``.  A bucket of any size becomes
    pairs of blocks of about ``block_rows`` rows each, so no task has to hold a
    whole bucket.  Added columns: ``left`` and ``right`` name the pair of
    blocks, ``own`` the row's block, and ``task`` groups some pairs of blocks
    for one call of a function.  Buckets with one row are left out.
    """
    sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select(
        "bucket", "size", F.ceil(F.col("size") / block_rows).cast("int").alias("blocks"))
    total = sizes.agg(F.sum(F.col("size") * F.col("blocks"))).first()[0] or 0
    tasks = int(total // task_rows) + 1
    return (rows.join(sizes.drop("size"), "bucket")
            .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("left", F.least("own", "other")).withColumn("right", F.greatest("own", "other"))
            .drop("other", "blocks")
            .withColumn("task", F.pmod(F.xxhash64("bucket", "left", "right"), F.lit(tasks))))


def groups_of(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Sort rows of ``meeting_blocks`` by pair of blocks; also give the group number and the start of each group."""
    keys = [table[name].to_numpy() for name in ("own", "right", "left", "bucket")]
    order = np.lexsort(keys)
    table = table.take(pa.array(order))
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys[1:]], axis=0)
    return table, np.cumsum(new) - 1, np.flatnonzero(new)
