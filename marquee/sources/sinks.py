"""Table sinks for the published outputs.

Snapshots are written to a new location (an existing one is an error, so a
job never replaces data it did not write); changelogs are appended. Both are
Parquet folders clustered by their key so that readers filtering on the key
prune row groups. Writes go through Spark's committer, so a retried task or a lost
executor never leaves partial files visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_snapshot(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Writes `df` as a new table at `path`, clustered by key."""
    df.sortWithinPartitions(*keys).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_changelog(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Appends changelog rows to the folder at `path`."""
    df.sortWithinPartitions(*keys).write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)


def published(df: DataFrame, out: str | None, keys: list[str], append: bool = False) -> DataFrame:
    """Writes `df` to `out` when given and returns what readers of it see."""
    if out is None:
        return df
    return append_changelog(df, out, keys) if append else write_snapshot(df, out, keys)
