"""Stage 1 of every streamed job: de-duplication and the late-row rule.

A row is late when its record time is more than the allowance before the
greatest record time among rows that arrived before it (lower seq, or lower
offset in its topic partition). That is a running maximum over arrival
order, so it is computed per micro-batch inside `foreachBatch`:

* redelivered messages are dropped first: copies in the same batch, and
  positions that earlier batches have seen within a day. Those are kept as
  runs of positions in `seen/batch=<id>`, a few rows for a batch;
* within the batch, the running maximum goes from span to span of positions
  (`prefix_scan`), for raw topics per topic partition, on top of the maximum
  carried from earlier batches;
* the carried maximum of each batch is written to `progress/batch=<id>`,
  late rows to `late/batch=<id>`, and admitted rows are published to
  `admitted/batch=<id>` once (staged, then renamed).

A replayed batch reads the same input and the same carried maximum, so it
rewrites the same side outputs and finds its admitted folder in place.
Downstream stages read `admitted/` as a file stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import params
from marquee.operators.prefix_scan import SPAN, highest_before_spans, in_spans, running_max_before
from marquee.streaming.io import END_OF_INPUT, FINISHED, exists, list_batches, make_folder, write_batch_once

# How long after a message its redelivery is recognised.
REDELIVERY = "1 day"


class Admission:
    """Admits the rows of one input table (or topic) under the late-row rule.

    A message is known by its position: the column `order`, in its topic
    partition (`groups`) if there is one.
    """

    def __init__(self, spark: SparkSession, folder: str, order: tuple[str, ...] = ("seq",),
                 groups: tuple[str, ...] = (), allowance_seconds: int = params.LATENESS_SECONDS,
                 transform=None):
        self.spark = spark
        self.folder = folder
        self.order = list(order)
        self.groups = list(groups)
        self.allowance = int(allowance_seconds)
        # Applied to the admitted rows before they are published (e.g. decoding).
        self.transform = transform

    @property
    def admitted(self) -> str:
        return f"{self.folder}/admitted"

    @property
    def progress(self) -> str:
        return f"{self.folder}/progress"

    @property
    def late(self) -> str:
        return f"{self.folder}/late"

    @property
    def seen(self) -> str:
        return f"{self.folder}/seen"

    def _carried(self, batch_id: int) -> DataFrame | None:
        """Maxima carried into `batch_id`: each progress row is already the
        running maximum through its batch, so only the newest earlier batch
        is read (found by listing folder names, not by reading files)."""
        earlier = [b for b in list_batches(self.spark, self.progress) if b < batch_id]
        if not earlier:
            return None
        prior = self.spark.read.parquet(f"{self.progress}/batch={max(earlier)}")
        return prior.groupBy(*self.groups).agg(F.max("max_ts").alias("carried_ts"))

    def _seen(self, batch_id: int) -> DataFrame | None:
        """Runs of positions that earlier batches have taken in."""
        earlier = [b for b in list_batches(self.spark, self.seen) if b < batch_id]
        if not earlier:
            return None
        runs = self.spark.read.parquet(f"{self.seen}/batch={max(earlier)}")
        return runs.where(F.col("arrived") > F.current_timestamp() - F.expr(f"INTERVAL {REDELIVERY}"))

    def _messages(self, batch: DataFrame, seen: DataFrame | None) -> DataFrame:
        """The batch's new messages, each once, with their spans."""
        position = F.struct(*self.order)
        w = Window.partitionBy(*self.groups, SPAN).orderBy(*self.order)
        rows = in_spans(batch, self.order[0]).withColumn("_repeats", position.eqNullSafe(F.lag(position).over(w)))
        rows = rows.where(~F.col("_repeats")).drop("_repeats")
        if seen is None:
            return rows
        run = seen.select(*[F.col(c).alias(f"_seen_{c}") for c in [*self.groups, SPAN]], "first", "last")
        same = [F.col(c) == F.col(f"_seen_{c}") for c in [*self.groups, SPAN]]
        return rows.join(run, [*same, F.col(self.order[0]).between(F.col("first"), F.col("last"))], "left_anti")

    def _runs(self, messages: DataFrame, seen: DataFrame | None) -> DataFrame:
        """Runs of consecutive positions in each span, and those seen before."""
        position = F.col(self.order[0])
        w = Window.partitionBy(*self.groups, SPAN).orderBy(*self.order)
        runs = (messages.select(*self.groups, SPAN, *self.order, (position - F.row_number().over(w)).alias("_run"))
                .groupBy(*self.groups, SPAN, "_run").agg(F.min(position).alias("first"), F.max(position).alias("last"))
                .drop("_run").withColumn("arrived", F.current_timestamp()))
        return (runs if seen is None else runs.unionByName(seen)).coalesce(1)

    def _with_max_prior(self, messages: DataFrame, batch: DataFrame, carried: DataFrame | None) -> DataFrame:
        # Redelivered rows raise no maximum, so those of the spans come from the batch as it is.
        group = self.groups[0] if self.groups else None
        earlier = highest_before_spans(batch, self.order[0], "ts", group)
        if not self.groups:
            seed = None
            if carried is not None:
                seed_row = carried.select(F.unix_micros("carried_ts")).first()
                seed = seed_row[0] if seed_row is not None else None
            return running_max_before(messages, self.order, "ts", "max_prior_ts", seed_micros=seed, earlier=earlier)
        out = running_max_before(messages, self.order, "ts", "_within", group=group, earlier=earlier)
        if carried is not None:
            # One row per topic partition: bounded by the partition count.
            out = out.join(F.broadcast(carried), self.groups, "left")
        else:
            out = out.withColumn("carried_ts", F.lit(None).cast("timestamp"))
        return out.withColumn("max_prior_ts", F.greatest("_within", "carried_ts")).drop("_within", "carried_ts")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if exists(self.spark, f"{self.admitted}/batch={batch_id}"):
            return
        if exists(self.spark, f"{self.admitted}/batch={FINISHED}") and not batch.isEmpty():
            raise RuntimeError(f"new input after the end of input was marked in {self.admitted}; use a new work folder")
        carried, seen = self._carried(batch_id), self._seen(batch_id)
        # Several outputs read the messages; keep them for the length of the
        # batch (a lost block is recomputed from the replayable source).
        scanned = self._with_max_prior(self._messages(batch, seen), batch, carried).persist()
        try:
            self._admit(scanned, batch_id, carried, seen)
        finally:
            scanned.unpersist()

    def _admit(self, scanned: DataFrame, batch_id: int, carried: DataFrame | None, seen: DataFrame | None) -> None:
        late = F.col("ts") < F.col("max_prior_ts") - F.expr(f"INTERVAL {self.allowance} SECONDS")
        is_late = F.coalesce(late, F.lit(False))
        write_batch_once(scanned.where(is_late).drop(SPAN), self.late, batch_id)
        batch_max = scanned.groupBy(*self.groups).agg(F.max("ts").alias("max_ts"))
        if carried is not None:
            batch_max = (batch_max.unionByName(carried.withColumnRenamed("carried_ts", "max_ts"))
                         .groupBy(*self.groups).agg(F.max("max_ts").alias("max_ts")))
        write_batch_once(batch_max, self.progress, batch_id)
        write_batch_once(self._runs(scanned, seen), self.seen, batch_id)
        admitted = scanned.where(~is_late).drop("max_prior_ts", SPAN)
        if self.transform is not None:
            admitted = self.transform(admitted, batch_id)
        write_batch_once(admitted, self.admitted, batch_id)


def admitted_stream(spark: SparkSession, folder: str, schema: T.StructType, delay_seconds: int | None = None) -> DataFrame:
    """Streams a stage's admitted rows, with a watermark on `ts` if a delay is given."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    rows = spark.readStream.schema(full).parquet(make_folder(spark, f"{folder}/admitted"))
    return rows if delay_seconds is None else rows.withWatermark("ts", f"{int(delay_seconds)} seconds")


def _filler(field: T.StructField, marker: str):
    t = field.dataType
    if isinstance(t, T.StringType):
        return marker
    if isinstance(t, (T.LongType, T.IntegerType)):
        return 2**31 - 1
    if isinstance(t, T.DoubleType):
        return 0.0
    if isinstance(t, T.BooleanType):
        return False
    if isinstance(t, T.ArrayType):
        return []
    return None


def finish_input(spark: SparkSession, folder: str, schema: T.StructType) -> None:
    """Marks the end of a finite input by publishing a punctuation row.

    Stamped later than any record, it moves the watermark past every real
    row so that results waiting for it are released. Its fields are filled
    (filters below the watermark, such as the vote threshold or inferred
    not-null checks, must let it through), and its text fields hold a
    reserved value unique to this stage, so it never joins anything.
    Real-time feeds never need it.
    """
    marker = "\u0000end of input " + folder.rstrip("/").split("/")[-1]
    row = {f.name: _filler(f, marker) for f in schema.fields}
    row["ts"] = END_OF_INPUT
    df = spark.createDataFrame([row], schema)
    write_batch_once(df, f"{folder}/admitted", FINISHED)
