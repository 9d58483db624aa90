"""Running aggregates over one global order, without a single-partition window.

`max(ts) OVER (ORDER BY seq ROWS ... PRECEDING)` with no PARTITION BY puts
the whole table into one task. Positions are whole numbers, so the running
maximum cuts them into spans of equal length: a window within each span, on
top of the greatest value of the spans before it (one row per span).

The running mean goes by any columns. There the table is range-partitioned on
the order, each partition is sorted locally, and the scan runs in two passes:

1. a per-partition summary (max, or sum and count), one row per partition;
2. a narrow, vectorized pass over each partition, seeded with the combined
   summaries of all partitions before it.

The summaries are one row per partition, so what reaches the driver is
bounded by the partition count, never by the data. The partitioned table is
checkpointed to the session's checkpoint directory between the passes: the
partition each row lands in is then fixed, and a lost executor re-reads the
checkpoint instead of re-running the range shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.session import work_dir

PART = "_scan_part"
SPAN = "_span"
# Positions whose running maximum is found in one sorted run.
SPAN_LENGTH = 2**14


def ranged(df: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """Range-partitions and sorts `df` by `order`, tags partitions, checkpoints."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        work_dir(spark, "checkpoints")
    # Without an explicit count, adaptive execution sizes the range
    # partitions from the data; coalesced partitions stay contiguous ranges.
    cols = [F.col(c).asc() for c in order]
    ranged_df = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    r = (
        ranged_df
        .sortWithinPartitions(*order)
        .withColumn(PART, F.spark_partition_id())
    )
    return r.checkpoint(eager=True)


def _seeds(summary: list, combine, empty):
    """Exclusive prefix of per-partition summaries, keyed by partition id."""
    seeds, acc = {}, empty
    for row in sorted(summary, key=lambda r: r[0]):
        seeds[row[0]] = acc
        acc = combine(acc, tuple(row[1:]))
    return seeds


def in_spans(df: DataFrame, position: str, length: int = SPAN_LENGTH) -> DataFrame:
    """Adds the span of `length` positions that each row is in, unless `df` has it."""
    return df if SPAN in df.columns else df.withColumn(SPAN, F.expr(f"`{position}` div {int(length)}L"))


def highest_before_spans(df: DataFrame, position: str, value: str, group: str | None = None,
                         length: int = SPAN_LENGTH) -> DataFrame:
    """Per span, the greatest `value` of the spans before it (`_earlier`)."""
    groups = [group] if group else []
    tops = in_spans(df, position, length).groupBy(*groups, SPAN).agg(F.max(value).alias("_top"))
    before = Window.partitionBy(*groups).orderBy(SPAN).rowsBetween(Window.unboundedPreceding, -1)
    return tops.select(*groups, SPAN, F.max("_top").over(before).alias("_earlier"))


def running_max_before(df: DataFrame, order: list[str], value: str, out: str,
                       partitions: int | None = None, seed_micros: int | None = None,
                       group: str | None = None, earlier: DataFrame | None = None,
                       length: int = SPAN_LENGTH) -> DataFrame:
    """Adds `out`: the greatest `value` (a timestamp) among rows earlier in `order`.

    The first column of `order` is a whole number. With `group`, each group
    value (for example a table name) is its own sequence. `seed_micros` is the
    greatest value before the first row (for example, from earlier
    micro-batches; ungrouped only); otherwise the first row gets null.
    `value` must be non-null. `earlier` has the `highest_before_spans`, if
    they can be had more cheaply than from `df`.
    """
    groups = [group] if group else []
    rows = in_spans(df, order[0], length)
    if earlier is None:
        earlier = highest_before_spans(rows, order[0], value, group, length)
    if partitions:
        rows = rows.repartition(partitions, *groups, SPAN)
    within = Window.partitionBy(*groups, SPAN).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    seed = F.timestamp_micros(F.lit(seed_micros).cast("long"))
    return (rows.withColumn("_within", F.max(value).over(within)).join(earlier, [*groups, SPAN], "left")
            .select(*df.columns, F.greatest("_within", "_earlier", seed).alias(out)))


def running_mean(df: DataFrame, order: list[str], value: str, out: str,
                 partitions: int | None = None) -> DataFrame:
    """Adds `out`: the real mean of `value` over this row and every earlier row.

    `value` must be non-null and integral.
    """
    r = ranged(df, order, partitions)
    summary = r.groupBy(PART).agg(F.sum(F.col(value).cast("long")), F.count("*")).collect()
    seeds = _seeds(summary, lambda a, b: (a[0] + int(b[0] or 0), a[1] + int(b[1])), (0, 0))

    def scan(batches):
        carry = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if carry is None:
                carry = seeds.get(batch.column(PART)[0].as_py(), (0, 0))
            v = batch.column(value).to_numpy(zero_copy_only=False).astype(np.int64)
            sums = np.cumsum(v) + carry[0]
            counts = np.arange(1, len(v) + 1, dtype=np.int64) + carry[1]
            carry = (int(sums[-1]), int(counts[-1]))
            yield batch.append_column("_mean", pa.array(sums / counts, type=pa.float64()))

    return r.mapInArrow(scan, T.StructType(r.schema.fields + [T.StructField("_mean", T.DoubleType())])).withColumnRenamed("_mean", out).drop(PART)
