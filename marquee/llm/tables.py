"""Shared helpers: reading documents, storing intermediate tables, Arrow column functions."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.session import work_dir
from marquee.sources.archive import read_table

# A word is a run of characters other than these; ASCII white space only.
SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

# Rows handed to one call of a column function. Bounds the memory that very
# long texts take, whatever the size of the Arrow batch.
CHUNK_ROWS = 256


def documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The documents table, or only the columns named."""
    docs = read_table(spark, folder, "documents")
    return docs.select(*columns) if columns else docs


def shared_path(spark: SparkSession, name: str) -> str:
    """A new location under the session's checkpoint folder, which all executors share."""
    if not spark.sparkContext.getCheckpointDir():
        work_dir(spark, "checkpoints")
    return f"{spark.sparkContext.getCheckpointDir()}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes `df` to the shared folder and reads it back.

    Later steps re-read the files instead of repeating the work, also after an
    executor is lost.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Gives memory that Arrow no longer uses back to the machine. A worker outlives its task and would keep it idle."""
    pa.default_memory_pool().release_unused()


def with_arrow_columns(df: DataFrame, fields: list[T.StructField],
                       compute: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """Adds columns that `compute` derives from slices of Arrow batches.

    Columns of `df` that carry one of the new names are replaced.
    """
    names = [f.name for f in fields]
    df = df.drop(*names)
    schema = T.StructType(df.schema.fields + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(start, CHUNK_ROWS)
                yield pa.RecordBatch.from_arrays([*part.columns, *compute(part)], names=[*part.schema.names, *names])
        release_memory()

    return df.mapInArrow(run, schema)


def cut_by_text(batch: pa.RecordBatch, column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about `most_bytes` of text each. A text is never cut."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // most_bytes)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        if start < end:
            yield batch.slice(start, end - start)


def texts_as_bytes(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The texts of a batch in UTF-8; null counts as empty."""
    return [b or b"" for b in batch.column(column).cast(pa.binary()).to_pylist()]


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a batch; null counts as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]
