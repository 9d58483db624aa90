"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ranges of values for each doubling. Values in the middle range of a group are ordered in one task.
RANGES = 1000


def exact_medians(df: DataFrame, group: str, value: str, out: str = "median") -> DataFrame:
    """The median of `value`, which must not be negative, for each `group`. Returns both columns, the median as `out`.

    Equal values are counted before they are shuffled. Counts over ranges of
    values tell which range holds the middle of a group, and only the values
    there are put in order. Null values don't count; a group without others has
    no row. Rows whose group is null are left out; a struct around the columns
    of the group keeps those where only some or all of them are null.
    """
    counts = (df.where(F.col(group).isNotNull() & F.col(value).isNotNull())
              .groupBy(group, F.col(value).alias("_value")).agg(F.count("*").alias("_n"))
              .withColumn("_range", F.when(F.col("_value") > 0, F.floor(F.log2("_value") * RANGES)).otherwise(-(1 << 62))))
    in_group = Window.partitionBy(group)
    ranges = counts.groupBy(group, "_range").agg(F.sum("_n").alias("_size")).select(
        group, "_range", "_size", F.sum("_size").over(in_group).alias("_total"),
        F.sum("_size").over(in_group.orderBy("_range")).alias("_end"))
    # The middle ranks, from 1: the same one twice if the group's size is odd.
    lower, upper = F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1
    ranges = ranges.where((F.col("_end") >= lower) & (F.col("_end") - F.col("_size") < upper))
    by_value = Window.partitionBy(group, "_range").orderBy("_value")
    end = F.col("_end") - F.col("_size") + F.sum("_n").over(by_value)
    middle = (counts.join(ranges, [group, "_range"]).withColumn("_upto", end)
              .where((F.col("_upto") >= lower) & (F.col("_upto") - F.col("_n") < upper)))
    return middle.groupBy(group).agg(((F.min("_value") + F.max("_value")) / 2).alias(out))
