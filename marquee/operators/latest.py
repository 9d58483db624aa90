"""Newest record per key, and upserts into keyed tables.

`latest_by_key` is a single aggregation: `max_by` over `(ts, seq)` runs a
partial aggregate before the shuffle, so a hot key costs one row per map
task, not one row per record.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: list[str], order: tuple[str, ...] = ("ts", "seq")) -> DataFrame:
    """One row per key: the row with the greatest `order` tuple, all columns kept."""
    cols = df.columns
    rest = [c for c in cols if c not in keys]
    # Keys come from the grouping columns (not from the struct), so the result
    # stays known to be partitioned by them and a following join on the keys
    # needs no new exchange.
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order])).alias("_r"))
        .select(*[F.col(c) if c in keys else F.col(f"_r.{c}").alias(c) for c in cols])
    )


def merge_latest(current: DataFrame | None, batch: DataFrame, keys: list[str],
                 order: tuple[str, ...] = ("ts", "seq")) -> DataFrame:
    """Upserts `batch` into `current`: a row wins only with a greater `order`.

    Equal or smaller `order` changes nothing, so late rows never overwrite
    newer ones and replaying a batch is harmless.
    """
    rows = batch if current is None else current.unionByName(batch.select(*current.columns))
    return latest_by_key(rows, keys, order)


def apply_changelog(current: DataFrame | None, changes: DataFrame, keys: list[str],
                    version: str = "version", deleted: str | None = None) -> DataFrame:
    """Applies changelog rows to a keyed table.

    Only the highest version per key counts; a version at or below the
    table's is ignored. With `deleted`, the target keeps the deletion row as
    a tombstone so that later, lower versions cannot resurrect the key; use
    `live_rows` to read it.
    """
    rows = changes if current is None else current.unionByName(changes.select(*current.columns))
    return latest_by_key(rows, keys, (version,))


def last_of_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Keeps the last row of each run of rows that have the same `key`, also where a run goes on in the next batch."""
    held = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column(key)
        if held is not None and held.column(key)[0] != keys[0]:
            yield held
        yield batch[:-1].filter(pc.not_equal(keys[:-1], keys[1:]).fill_null(True))
        held = batch[-1:]
    if held is not None:
        yield held


def live_rows(table: DataFrame, deleted: str = "is_deleted") -> DataFrame:
    """Rows of a changelog-applied table that are not tombstones."""
    return table.where(~F.coalesce(F.col(deleted), F.lit(False))).drop(deleted)
