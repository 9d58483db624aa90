"""Joins and folds of two streams, one slice of record time after another.

Rows of both streams arrive in micro-batches. A pair's time is the later one of
its two rows, so once both streams have moved past a time, no pair before it can
still come up. Each micro-batch takes the slice of time that has become complete
since the last one, and hands it to a batch job that joins and folds it: Spark
plans it by its size, splits hot keys and spills, and no row waits in memory.

`stages/<output>` keeps what the next micro-batch needs, per batch id:

* `held`: rows that can still be part of a later pair;
* `until`: the time up to which all pairs are published;
* `known`: what is known of each title, for as long as the job lives;
* `ready`: rows on their way to `outputs/<output>`.

A replayed batch finds the same rows in these folders, and each is written once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.operators.latest import latest_by_key, merge_latest
from marquee.streaming.io import exists, list_batches, move_files, write_batch_once

# After so many batches, all known titles are written again, not only those that changed.
WHOLE_EVERY = 20

# Called with an output's name, the query's id, the batch id and the number of rows, once they are published.
watchers: list[Callable[[str, str, int, int], None]] = []


@dataclass(frozen=True)
class Output:
    """The output of a streamed job: a folder of Parquet files and the stage behind it."""

    spark: SparkSession
    name: str
    folder: str
    stage: str

    def newest(self, part: str, batch_id: int | None = None) -> int | None:
        """The last batch, before `batch_id` if given, that has written this part of the stage."""
        return max((b for b in list_batches(self.spark, f"{self.stage}/{part}") if batch_id is None or b < batch_id), default=None)

    def until(self, batch_id: int | None = None) -> int | None:
        """The time, in microseconds, up to which all rows are published (before `batch_id`, if given)."""
        newest = self.newest("until", batch_id)
        return None if newest is None else self.spark.read.parquet(f"{self.stage}/until/batch={newest}").first()["until"]

    def reached(self, until: int | None, batch_id: int) -> None:
        if until is not None:
            write_batch_once(self.spark.createDataFrame([(until,)], "until long").coalesce(1), f"{self.stage}/until", batch_id)

    def held(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The rows that earlier batches have left for this one."""
        newest = self.newest("held", batch_id)
        return batch.limit(0) if newest is None else self.spark.read.schema(batch.schema).parquet(f"{self.stage}/held/batch={newest}")

    def hold(self, rows: DataFrame, batch_id: int) -> None:
        write_batch_once(rows, f"{self.stage}/held", batch_id)

    def known(self, batch_id: int) -> DataFrame | None:
        """What earlier batches knew of each title: its row with the highest `version`."""
        batches = [b for b in list_batches(self.spark, f"{self.stage}/known") if b < batch_id]
        if not batches:
            return None
        whole = max((b for b in batches if b % WHOLE_EVERY == 0), default=0)
        rows = self.spark.read.option("basePath", f"{self.stage}/known").parquet(
            *[f"{self.stage}/known/batch={b}" for b in batches if b >= whole]).drop("batch")
        return latest_by_key(rows, ["title_id"], ("version",))

    def learn(self, changed: DataFrame, batch_id: int) -> None:
        if batch_id % WHOLE_EVERY == 0:
            changed = merge_latest(self.known(batch_id), changed, ["title_id"], ("version",))
        write_batch_once(changed, f"{self.stage}/known", batch_id)

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Writes a batch's rows to the stage, unless it has them, and returns them. They are counted in passing."""
        counted = Observation(self.name)
        if write_batch_once(rows.observe(counted, F.count(F.lit(1)).alias("rows")), f"{self.stage}/ready", batch_id):
            query = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            for watch in list(watchers):
                watch(self.name, query, batch_id, counted.get["rows"])
        return self.spark.read.schema(rows.schema).parquet(f"{self.stage}/ready/batch={batch_id}")

    def publish(self, batch_id: int) -> None:
        """Moves what `write` has written to the output. A replayed batch moves what is left."""
        if exists(self.spark, f"{self.stage}/ready/batch={batch_id}"):
            move_files(self.spark, f"{self.stage}/ready/batch={batch_id}", self.folder, f"{batch_id:010d}-")


def side_by_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Two streams as one: each row has either `left` or `right`, a struct of the stream's columns."""
    return left.select(F.struct("*").alias("left"), F.lit(None).cast(right.schema).alias("right")).unionByName(
        right.select(F.lit(None).cast(left.schema).alias("left"), F.struct("*").alias("right")))


def side(rows: DataFrame, name: str) -> DataFrame:
    return rows.where(F.col(name).isNotNull()).select(f"{name}.*")


def _micros(column: str) -> Column:
    return F.unix_micros(F.col(column))


def fold_slices(output: Output, delay_seconds: int, band_seconds: int, last: int,
                fold: Callable[[DataFrame, DataFrame, Column, DataFrame | None], tuple[DataFrame, Callable]]):
    """A function for `foreachBatch` that folds the pairs of two streams (`side_by_side`) in order of their time.

    Rows of a stream come at most `delay_seconds` after later ones. `fold` gets
    the rows of both sides, a condition on a pair's `ts` that selects the
    slice, and what is known of each title. It returns the rows to publish and
    a function that gives, from these, what is then known of the titles it has
    seen. No input follows the time `last`, so nothing is kept beyond it.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        if output.newest("until") == batch_id:
            return
        rows = output.held(batch, batch_id).unionByName(batch)
        before = output.until(batch_id)
        ends = tuple(rows.agg(F.max(_micros("left.ts")), F.max(_micros("right.ts"))).first())
        until = before if None in ends else min(ends) - delay_seconds * 1_000_000
        if before is not None:
            until = max(until, before)
        if until != before:
            complete = _micros("ts") < F.lit(until)
            if before is not None:
                complete &= _micros("ts") >= F.lit(before)
            found, learned = fold(side(rows, "left"), side(rows, "right"), complete, output.known(batch_id))
            written = output.write(found, batch_id)
            if until < last:
                output.learn(learned(written), batch_id)
        if until is not None:
            ts = F.coalesce(_micros("left.ts"), _micros("right.ts"))
            rows = rows.where(ts >= F.lit(until - band_seconds * 1_000_000))
        output.hold(rows, batch_id)
        output.publish(batch_id)
        output.reached(until, batch_id)

    return process


def join_changelogs(output: Output, left: Output, right: Output, band_seconds: int, last: int,
                    join: Callable[[DataFrame, DataFrame], DataFrame]):
    """A function for `foreachBatch` that pairs the rows of two outputs as soon as both are there.

    `join` gets the rows of both sides, each with the column `fresh`, and
    returns the pairs in which one is fresh. A row is held until the other
    output has passed its band; none is once both have reached the time `last`. How far the outputs are is noted before a
    batch's files are listed, so that the batch has all rows up to there.
    """

    def note(batch_id: int) -> None:
        ends = left.until(), right.until()
        output.reached(None if None in ends else min(ends), batch_id)

    def process(batch: DataFrame, batch_id: int) -> None:
        old = output.held(batch, batch_id)
        rows = old.withColumn("fresh", F.lit(False)).unionByName(batch.withColumn("fresh", F.lit(True)))
        sides = (rows.where(F.col(s).isNotNull()).select(f"{s}.*", "fresh") for s in ("left", "right"))
        output.write(join(*sides), batch_id)
        until = output.until(batch_id + 1)
        rows = old.unionByName(batch)
        if until is not None and until >= last:
            rows = rows.limit(0)
        elif until is not None:
            ts = F.coalesce(_micros("left.ts"), _micros("right.ts"))
            rows = rows.where(ts >= F.lit(until - band_seconds * 1_000_000))
        output.hold(rows, batch_id)
        output.publish(batch_id)
        note(batch_id + 1)

    if output.newest("until") is None and output.newest("held") is None:
        note(0)
    return process
