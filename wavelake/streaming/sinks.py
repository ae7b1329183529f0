"""Replay-safe sinks for micro-batch jobs, on plain Parquet folders.

No storage engine is involved.  Every micro-batch writes into its own ``batch=N``
partition with dynamic partition overwrite, so a batch replayed after a crash (written
but not committed to the checkpoint) replaces its own output and nothing else.  The
stream checkpoint lives inside the table folder, so table and offsets move together.

* :class:`BatchLog` is that per-batch folder;
* :class:`KeyedStreamJob` decodes each batch into changes and quarantined messages; the
  keyed table is the merge (insert, upsert, partial upsert or cell put) of a base table
  with all logged changes, computed on read as one keyed aggregation over the rows the
  changes touch (other base rows pass through a broadcast anti join); ``compact`` drops the changes
  that later ones have superseded;
* :class:`AppendOnceSink` appends rows at most once per key (a topic position), dropping
  redelivered copies within a batch and against earlier batches.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavelake.operators import cells as cell_ops
from wavelake.operators import keyed
from wavelake.operators.decode import ERROR
from wavelake.operators.messages import batch_metrics_rollup
from wavelake.schemas import POSITION, TableSpec
from wavelake.streaming.topic import bounded_batches, numbered_batches, run_available, run_every

log = logging.getLogger(__name__)

OPERATIONS = ("insert", "upsert")
BATCH = "batch"


#: Numbers kept free for the parts of one micro-batch.
PARTS = 1_000_000


class DuplicateKeyError(RuntimeError):
    """A strict insert met a key that is already written; the batch wrote nothing.

    ``conflicts`` lists the keys, with the number of rows that carry each.
    """

    def __init__(self, message: str, conflicts: DataFrame | None = None):
        super().__init__(message)
        self.conflicts = conflicts


def insert_strict(rows: DataFrame, keys: list[str], target: str) -> None:
    """Write ``rows`` as the new Parquet table ``target``, or raise DuplicateKeyError and write nothing.

    The keys are checked before anything is written, on rows that are kept for the write.
    """
    rows = rows.persist()
    try:
        conflicts = keyed.insert_conflicts(rows, keys)
        repeated = conflicts.count()
        if repeated:
            raise DuplicateKeyError(f"{repeated} keys repeat; nothing written to {target}", conflicts)
        rows.write.mode("errorifexists").parquet(target)
    finally:
        rows.unpersist()


def validate_options(table: str | None, operation: str | None) -> str:
    """Check sink options before a query starts; returns the normalised operation."""
    if not table:
        raise ValueError("a target table is required")
    op = (operation or "insert").strip().lower()
    if op not in OPERATIONS:
        raise ValueError(f"operation must be insert or upsert, not {operation!r}")
    return op


class BatchLog:
    """Parquet rows under ``root/.../batch=N``, one partition per micro-batch."""

    def __init__(self, root: str):
        self.root = root

    def write(self, df: DataFrame, batch_id: int | None, partition_by: tuple = ()) -> None:
        """Replace this batch's partition, or without ``batch_id`` those of all batches that
        the column ``batch`` names.  With ``partition_by`` the rows are rebalanced on
        those columns first, so each folder gets few files while AQE still splits a folder
        that holds a large share of the batch."""
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        if batch_id is not None:
            df = df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by, BATCH).parquet(self.root))

    def read(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame | None:
        try:
            return spark.read.parquet(self.root)
        except AnalysisException:
            if schema is None:
                return None
            return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())]))


Decoder = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def split_errors(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, rejected messages) of a decoder output with an ``_error`` column.

    Both keep the column ``batch`` if the messages have one.
    """
    good = decoded.where(F.col(ERROR).isNull()).drop(ERROR)
    number = [BATCH] if BATCH in decoded.columns else []
    bad = decoded.where(F.col(ERROR).isNotNull()).select(*POSITION, F.col(ERROR).alias("reason"), "body", *number)
    return good, bad


@dataclass
class KeyedStreamJob:
    """A stream of messages decoded into changes of a keyed table.

    ``operation`` is 'insert' (first write of a key wins, existing rows kept), 'upsert'
    (last write of each set column wins), or 'put' for cell tables (newest version per
    cell).  ``on_error`` 'quarantine' keeps bad messages in the rejects log; 'fail' fails
    the batch, which then writes nothing.  ``compact_every`` drops superseded
    changes after every that many batches.  ``base_unique`` says the base
    holds one row per key, so reads merge only the keys the changes touch; a base with
    several rows per key (such as a cell table with old versions) is merged whole.  With ``ignore_duplicates=False`` an insert batch that repeats a key
    (within itself, against the base or earlier batches) fails before writing.
    ``batch_messages`` bounds what is written at once: a larger micro-batch is cut into parts
    of at most so many messages, each written as a batch of its own.  One Spark job writes up to
    ``together`` such parts, if the job has nothing to do between two batches (hooks, compaction
    or checks that can fail one); the decoder must then keep the messages' column ``batch``.
    """

    spark: SparkSession
    root: str
    spec: TableSpec
    operation: str
    decoder: Decoder
    base: DataFrame | None = None
    on_error: str = "quarantine"
    after_batch: list = field(default_factory=list)
    compact_every: int | None = None
    base_unique: bool = True
    ignore_duplicates: bool = True
    batch_messages: int | None = None
    together: int = 1

    def __post_init__(self):
        if self.operation != "put":
            self.operation = validate_options(self.root, self.operation)
        self.changes = BatchLog(f"{self.root}/changes")
        self.rejects_log = BatchLog(f"{self.root}/rejects")
        self.ranges_log = BatchLog(f"{self.root}/offset_ranges")
        self.snapshots = f"{self.root}/snapshots"
        self.checkpoint = f"{self.root}/checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch, in parts if ``batch_messages`` asks for it.

        A replayed micro-batch is cut into the same parts, which replace their own output.
        """
        if self.batch_messages is None:
            self._write(batch, batch_id)
            return
        first = batch_id * PARTS
        one_by_one = self.after_batch or self.compact_every or self.on_error == "fail" or not self.ignore_duplicates
        if self.together > 1 and not one_by_one:
            for numbers, parts in numbered_batches(batch, self.batch_messages, self.together, BATCH, first):
                self._write_parts(parts, numbers)
            return
        for number, part in bounded_batches(batch, self.batch_messages):
            self._write(part, first + number)

    def _write_parts(self, parts: DataFrame, numbers: range) -> None:
        """Write the batches ``numbers``, each into its own ``batch=N``, from messages that carry their batch."""
        parts = parts.persist()
        try:
            self._save(parts, *self.decoder(parts), None)
            self._report(numbers)
        finally:
            parts.unpersist()

    def _save(self, batch: DataFrame, changes: DataFrame, rejects: DataFrame, batch_id: int | None) -> None:
        """Write offset ranges, changes and rejects; without ``batch_id`` the rows name their batch."""
        number = [BATCH] if batch_id is None else []
        ranges = (batch.groupBy(*number, "topic", "partition")
                  .agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"),
                       F.count(F.lit(1)).alias("events")))
        keep = [c for c in changes.columns if c in self.spec.columns or c in
                (keyed.SEQ, keyed.UNSET, "partition", "offset", *number)]
        outputs = ((self.ranges_log, ranges), (self.changes, changes.select(*keep)), (self.rejects_log, rejects))
        with ThreadPoolExecutor(len(outputs)) as pool:
            for written in [pool.submit(log_.write, rows, batch_id) for log_, rows in outputs]:
                written.result()

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        """Write one batch: offset ranges, changes and rejects, each into ``batch=N``.

        The batch is persisted while its three outputs are written, so the source is read
        and decoded once; a lost cached block is recomputed from the same input.
        """
        batch = batch.persist()
        try:
            changes, rejects = self.decoder(batch)
            if self.on_error == "fail" and rejects.limit(1).count() > 0:
                raise ValueError(f"batch {batch_id} has undecodable messages")
            if self.operation == "insert" and not self.ignore_duplicates:
                self._check_strict(changes, batch_id)
            self._save(batch, changes, rejects, batch_id)
            self._report(range(batch_id, batch_id + 1))
            for hook in self.after_batch:
                hook(batch, batch_id)
        finally:
            batch.unpersist()
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact()

    def _report(self, numbers: range) -> None:
        """Log the offset ranges (one row per topic partition read) and rejects of these batches."""
        if not log.isEnabledFor(logging.INFO):
            return
        these = F.col(BATCH).between(numbers[0], numbers[-1])
        for r in self.ranges_log.read(self.spark).where(these).orderBy(BATCH).collect():
            log.info("batch %s read %s[%s] offsets %s until %s (%s events)", r[BATCH], r["topic"],
                     r["partition"], r["from_offset"], r["until_offset"], r["events"])
        rejected = self.rejects_log.read(self.spark)
        if rejected is not None:
            name = f"batch {numbers[0]}" if len(numbers) == 1 else f"batches {numbers[0]} to {numbers[-1]}"
            log.info("%s rejected %s messages", name, rejected.where(these).count())

    def _check_strict(self, changes: DataFrame, batch_id: int) -> None:
        """Fail the batch, before it writes, if it would insert a key twice.

        Keys repeated within the batch, present in the base, or written by an earlier batch
        conflict; the batch's own earlier attempt (a replay) does not.
        """
        keys = list(self.spec.keys)
        earlier = self.logged_changes()
        existing = None
        if earlier is not None:
            existing = earlier.where(F.col(BATCH) < batch_id).select(*keys)
        if self.base is not None:
            base_keys = self.base.select(*keys)
            existing = base_keys if existing is None else existing.unionByName(base_keys)
        conflicts = keyed.insert_conflicts(changes, keys, existing)
        if conflicts.limit(1).count() > 0:
            sample = [tuple(r) for r in conflicts.limit(5).collect()]
            raise DuplicateKeyError(f"batch {batch_id} repeats keys, e.g. {sample}; nothing written")

    def writer(self, stream: DataFrame):
        return stream.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)

    def run(self, stream: DataFrame, timeout_s: float | None = None):
        """Drain the stream's available input through this job, then stop."""
        return run_available(self.writer(stream), timeout_s)

    def start(self, stream: DataFrame, every_s: float = 3.0):
        """Run continuously, one micro-batch every ``every_s`` seconds; returns the query."""
        return run_every(self.writer(stream), every_s)

    def logged_changes(self) -> DataFrame | None:
        return self.changes.read(self.spark)

    def _folded(self) -> tuple[int | None, DataFrame | None]:
        """The last batch folded by :meth:`compact`, and the changes of all batches up to it."""
        try:
            folds = self.spark.read.parquet(self.snapshots)
        except AnalysisException:
            return None, None
        upto = folds.agg(F.max("upto")).first()[0]
        return upto, folds.where(F.col("upto") == upto).drop("upto")

    def current(self) -> DataFrame:
        """The keyed table: the base merged with all changes, in message order."""
        upto, folded = self._folded()
        changes, base = self.logged_changes(), self.base
        if changes is not None and upto is not None:
            changes = folded.unionByName(changes.where(F.col(BATCH) > upto).drop(BATCH), allowMissingColumns=True)
        if changes is None:
            if base is not None:
                return base.select(*self.spec.columns)
            return self.spark.createDataFrame([], self.spec.schema)
        if self.operation == "put":
            def merge(cur, ch):
                return cell_ops.put_cells(cur, ch).select(*self.spec.columns)
        elif self.operation == "insert":
            def merge(cur, ch):
                return keyed.insert_ignore(cur, ch, self.spec)
        else:
            def merge(cur, ch):
                return keyed.upsert_partial(cur, ch, self.spec)
        if base is not None:
            base = base.select(*self.spec.columns)
            if not self.base_unique:
                return merge(base, changes)
        return keyed.merge_touched(base, changes, list(self.spec.keys), merge)

    def offset_ranges(self) -> DataFrame | None:
        """Per micro-batch: topic, partition, first offset, one past the last, events read."""
        return self.ranges_log.read(self.spark)

    def sink_metrics(self, batch_size: int = 100) -> DataFrame:
        """Full, underfull and empty sink batches and events drained over the run.

        Each micro-batch is drained ``batch_size`` events at a time.  Spark starts no
        micro-batch without new input, so empty ones are not seen and count as none.
        """
        ranges = self.offset_ranges()
        if ranges is None:
            per_batch = self.spark.createDataFrame([], "batch long, events long")
        else:
            per_batch = ranges.groupBy(BATCH).agg(F.sum("events").alias("events"))
        return batch_metrics_rollup(per_batch, batch_size)

    def rejects(self) -> DataFrame:
        """Quarantined messages, once per topic position."""
        rows = self.rejects_log.read(self.spark)
        if rows is None:
            schema = T.StructType([T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
                                   T.StructField("offset", T.LongType()), T.StructField("reason", T.StringType()),
                                   T.StructField("body", T.BinaryType())])
            return self.spark.createDataFrame([], schema)
        return rows.drop(BATCH).dropDuplicates(POSITION)

    def compact(self) -> int | None:
        """Replace the changes stored so far by those that still matter; returns the last batch's id.

        Superseded changes are no longer read, so reading the table costs its size and not its
        history.  What stays keeps its place in message order, so a later batch with older
        messages merges as it would have without the fold, and a replay of a folded batch
        changes nothing.  Only the last fold and the batches after it are read for the next.
        """
        changes = self.logged_changes()
        if changes is None:
            return None
        upto = changes.agg(F.max(BATCH)).first()[0]
        latest, folded = self._folded()
        if latest is not None:
            if latest >= upto:
                return latest
            changes = changes.where(F.col(BATCH) > latest)
        rows = changes.where(F.col(BATCH) <= upto).drop(BATCH)
        if folded is not None:
            rows = rows.unionByName(folded, allowMissingColumns=True)
        rows = cell_ops.newest_puts(rows) if self.operation == "put" else keyed.effective_changes(rows, self.spec, self.operation)
        rows.hint("rebalance").write.mode("overwrite").parquet(f"{self.snapshots}/upto={upto}")
        return upto


@dataclass
class AppendOnceSink:
    """Append rows at most once per ``key`` across all micro-batches.

    Within a batch copies collapse; against earlier batches an anti join on the key drops
    positions already written (partition columns in ``partition_by`` let Spark prune the
    folders it compares with).  A replayed batch compares only with batches before it and
    overwrites its own partition.
    """

    spark: SparkSession
    root: str
    key: tuple = tuple(POSITION)
    partition_by: tuple = ()
    summaries: dict = field(default_factory=dict)

    def __post_init__(self):
        self.log = BatchLog(f"{self.root}/rows")
        self.checkpoint = f"{self.root}/checkpoint"
        self.summary_logs = {name: BatchLog(f"{self.root}/summaries/{name}") for name in self.summaries}

    def _prior(self, rows: DataFrame) -> DataFrame | None:
        """Rows written earlier in the folders this batch touches.

        The batch's distinct partition values (topics times days: a handful per batch) are
        collected and turned into a path glob, so only those folders are listed and read,
        however long the history.
        """
        if not self.partition_by:
            return self.log.read(self.spark)
        values = rows.select(*self.partition_by).distinct().collect()
        if not values:
            return None
        glob = self.log.root
        for c in self.partition_by:
            vals = sorted({str(v[c]) for v in values})
            glob += f"/{c}={{{','.join(vals)}}}"
        try:
            return self.spark.read.option("basePath", self.log.root).parquet(glob)
        except AnalysisException:
            return None

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Append what the batch holds of new keys.  The batch is kept meanwhile, so it is decoded once."""
        rows = batch.dropDuplicates(list(self.key)).persist()
        kept = [rows]
        try:
            prior = self._prior(rows)
            if prior is not None:
                on = list(dict.fromkeys([*self.partition_by, *self.key]))
                rows = rows.join(prior.where(F.col(BATCH) < batch_id).select(*on), on=on, how="left_anti")
                if self.summaries:
                    kept.append(rows.persist())
            self.log.write(rows, batch_id, self.partition_by)
            for name, summarize in self.summaries.items():
                self.summary_logs[name].write(summarize(rows), batch_id)
        finally:
            for frame in kept:
                frame.unpersist()

    def summary(self, name: str) -> DataFrame | None:
        """The per-batch summary ``name`` of the newly appended rows, all batches."""
        return self.summary_logs[name].read(self.spark)

    def run(self, stream: DataFrame, timeout_s: float | None = None):
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
        return run_available(writer, timeout_s)

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        rows = self.log.read(self.spark, schema)
        if rows is None:
            raise ValueError("nothing written yet and no schema given")
        return rows.drop(BATCH)
