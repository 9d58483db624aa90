"""Readers for the decoded topic archives.

Each archive table holds one row per message received, with the record time
`ts` and the arrival position `seq`. A redelivered message repeats its row,
`seq` included, so "one row per distinct seq" is the message view.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "title_ratings",
    "title_basics",
    "title_principals",
    "name_basics",
    "title_crew",
    "title_episodes",
    "title_akas",
)


def table_path(src_dir: str, table: str) -> str:
    return os.path.join(src_dir, f"{table}.parquet")


def resolve_table(spark: SparkSession, src_dir: str, table: str) -> str:
    """Location of a table: `<table>.parquet`, or else a folder named `<table>`."""
    path = table_path(src_dir, table)
    jp = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jp.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jp):
        return path
    folder = os.path.join(src_dir, table)
    return folder if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(folder)) else path


def stream_path(spark: SparkSession, src_dir: str, table: str) -> str:
    """What a file stream of a table reads: its folder of files, or its single file as a glob."""
    path = resolve_table(spark, src_dir, table)
    jp = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jp.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jp) and not fs.getFileStatus(jp).isDirectory():
        return os.path.join(src_dir, "{" + os.path.basename(path) + "}")
    return path


def read_table(spark: SparkSession, src_dir: str, table: str) -> DataFrame:
    """Batch read of one archive table; column pruning and filters reach the scan."""
    return spark.read.parquet(resolve_table(spark, src_dir, table))


def messages(df: DataFrame) -> DataFrame:
    """One row per distinct `seq` (redeliveries are exact copies)."""
    return df.dropDuplicates(["seq"])
