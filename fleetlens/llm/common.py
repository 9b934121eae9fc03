"""What the text operators share: reading tables, storing results between steps, bounded broadcasts."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.workspace import run_dir

#: Words are runs of anything but ASCII white space; ``bytes.split()`` cuts at the same places.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

#: Bytes of a table, written as JSON, that may be broadcast.
BROADCAST_BYTES = 1 << 25

#: Bytes of a batch of rows on its way to Python. By default Spark sends 10,000 rows together, whatever their size.
BATCH_BYTES = 1 << 20
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read the files instead of computing ``df`` again, and do so
    whatever executors are lost meanwhile.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """What runs meanwhile hands rows to Python in batches of about `BATCH_BYTES`, so long texts take little memory there and in Spark."""
    before = spark.conf.get(BATCH_CONF, None)
    spark.conf.set(BATCH_CONF, str(BATCH_BYTES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(BATCH_CONF)
        else:
            spark.conf.set(BATCH_CONF, before)


def giving_back(work):
    """``work`` over the rows of a task, after which the memory that it freed goes back to the system.

    Spark keeps its Python processes for later tasks, beside which they would
    hold on to that memory.
    """

    def run(rows):
        yield from work(rows)
        pa.default_memory_pool().release_unused()
        # Only the C library of GNU has this; others give memory back by themselves.
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)

    return run


def is_small(df: DataFrame, most_bytes: int = BROADCAST_BYTES) -> bool:
    """Whether all rows of a stored table together are small enough to broadcast."""
    size = F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))
    return (df.agg(F.sum(size)).first()[0] or 0) <= most_bytes


def join_side(df: DataFrame) -> DataFrame:
    """``df``, a stored table, marked for broadcast if it is small.

    A larger one is left to a shuffled join, whose skewed keys Spark splits.
    """
    return F.broadcast(df) if is_small(df) else df


def text_key(text: str = "text") -> Column:
    """A 64-bit hash of a text, which tells rows apart that repeat a ``doc_id``."""
    return F.xxhash64(text)


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` but for those whose ``doc_id`` and `text_key` are in the stored table ``dropped``.

    Rows without an id stay, and so do other texts under the same id.
    """
    side = join_side(dropped.select(F.col("doc_id").alias("_dropped_id"), F.col("text_key").alias("_dropped_key")))
    same = (F.col("doc_id") == F.col("_dropped_id")) & (text_key() == F.col("_dropped_key"))
    return docs.join(side, same, "left_anti")


def text_or_empty(text) -> str:
    """A value of a text column as pandas hands it over; null counts as empty."""
    return text if isinstance(text, str) else ""


def sha256_of(joined: Column) -> Column:
    """Lowercase hex SHA-256 of a string column."""
    return F.sha2(joined, 256)
