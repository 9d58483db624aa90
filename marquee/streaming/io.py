"""Small helpers for streaming jobs: folders, idempotent batch outputs, runs."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Record time of the end-of-input punctuation: later than any real record,
# and within the range pandas timestamps can hold.
END_OF_INPUT = dt.datetime(2200, 1, 1, tzinfo=dt.timezone.utc)
# Batch id of the end-of-input punctuation, after that of any real batch.
FINISHED = 2**62


def _path(spark: SparkSession, path: str):
    jp = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jp.getFileSystem(spark._jsc.hadoopConfiguration()), jp


def exists(spark: SparkSession, path: str) -> bool:
    fs, jp = _path(spark, path)
    return bool(fs.exists(jp))


def list_batches(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids of the `batch=<id>` sub-folders of `folder` (none if it is absent)."""
    fs, jp = _path(spark, folder)
    if not fs.exists(jp):
        return []
    out = []
    for st in fs.listStatus(jp):
        name = st.getPath().getName()
        if name.startswith("batch=") and st.isDirectory():
            out.append(int(name[len("batch="):]))
    return out


def write_batch_once(df: DataFrame, folder: str, batch_id: int) -> bool:
    """Publishes one micro-batch's rows as `folder/batch=<id>`, exactly once.

    The rows are written to a staging folder of their own and renamed into
    place, so readers (file stream sources included) see a batch whole or
    not at all. A replayed batch whose folder is already in place is skipped;
    its content is the same, since batch inputs replay unchanged. Nothing is
    ever overwritten or removed.
    """
    spark = df.sparkSession
    target = f"{folder}/batch={batch_id}"
    if exists(spark, target):
        return False
    staging = f"{folder}/_staging/batch={batch_id}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    fs, src = _path(spark, staging)
    _, dst = _path(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst) and not fs.exists(dst):
        raise RuntimeError(f"could not publish {target}")
    return True


def move_files(spark: SparkSession, source: str, folder: str, prefix: str) -> None:
    """Moves the data files of one folder to another, each at once and with `prefix` before its name."""
    fs, src = _path(spark, source)
    for st in fs.listStatus(src):
        name = st.getPath().getName()
        if not name.startswith(("_", ".")):
            _, dst = _path(spark, f"{folder}/{prefix}{name}")
            if not fs.rename(st.getPath(), dst) and not fs.exists(dst):
                raise RuntimeError(f"could not publish {folder}/{prefix}{name}")


def make_folder(spark: SparkSession, path: str) -> str:
    """Creates a folder that a stream will read or write, unless it is there. Returns its path."""
    fs, jp = _path(spark, path)
    fs.mkdirs(jp)
    return path


def run(query: StreamingQuery) -> StreamingQuery:
    """Waits for a query started with an `availableNow` trigger and surfaces its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def trigger_options(available_now: bool, interval: str = "10 seconds") -> dict:
    return {"availableNow": True} if available_now else {"processingTime": interval}


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None):
    """Sets the shuffle partition count a streaming query starts with.

    Stateful streaming operators keep this count for the life of their
    checkpoint, and adaptive execution does not coalesce them, so it should
    follow the cluster's parallelism rather than a batch-oriented default.
    """
    n = partitions or spark.sparkContext.defaultParallelism
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


_together: ContextVar[list[StreamingQuery] | None] = ContextVar("queries started together", default=None)


@contextmanager
def started_together() -> Iterator[list[StreamingQuery]]:
    """Lists the queries that `launch` starts inside the block, upstream ones first.

    If one of them can't start, those started before it are stopped.
    """
    queries: list[StreamingQuery] = []
    token = _together.set(queries)
    try:
        yield queries
    except BaseException:
        for query in queries:
            query.stop()
        raise
    finally:
        _together.reset(token)


def launch(spark: SparkSession, writer: DataStreamWriter, partitions: int | None = None) -> StreamingQuery:
    """Starts a streaming query with state partitions sized to the cluster.

    A query resumed from a checkpoint keeps the count it started with.
    """
    with state_partitions(spark, partitions):
        query = writer.start()
    if (queries := _together.get()) is not None:
        queries.append(query)
    return query
