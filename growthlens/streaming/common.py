"""Pieces shared by the streaming jobs.

Sinks are change logs written from ``foreachBatch``: micro-batch ``n`` writes
its partial result to ``<target>/batch_id=<n>`` with overwrite, so a batch
replayed after a failure replaces its own output instead of adding to it.
Readers merge the partials per key (distinct rows for counts, latest-by-time
for upserts).

Finished batches are folded into runs: every 16 batches become one run under
``<target>/_runs``, every 16 such runs a longer one, and so on. A row is thus
rewritten once per length of run, and a reader opens few folders however long
the stream has been going. Batches and shorter runs that a run replaces stay
on disk for readers that have started on them; they can be expired by age.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from growthlens.session import path_exists
from growthlens.sources.raw import RAW_SCHEMAS


def instant(c: str) -> Column:
    """A wall-clock timestamp as an instant for event-time operators.

    Watermarks need zoned timestamps. The wall-clock value is mapped to the
    instant with the same UTC reading, so no time-zone rule (such as a
    daylight-saving change) stretches or shrinks an interval.
    """
    micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {c})")
    return F.timestamp_micros(micros)


def read_stream(spark: SparkSession, landing_dir: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``landing_dir`` (raw ``table`` rows)."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def with_trigger(writer: DataStreamWriter, available_now: bool,
                 interval: str = "1 minute") -> DataStreamWriter:
    """Run until the input present now is processed, or every ``interval``."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


#: How many batches, or runs of equal length, are folded into one longer run.
FOLD = 16
Reduce = Callable[[DataFrame], DataFrame]


def _finished(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder}/_SUCCESS")


def _folders(spark: SparkSession, folder: str, prefix: str) -> dict[str, str]:
    """Path of each folder in ``folder`` by what follows ``prefix`` in its name."""
    if not path_exists(spark, folder):
        return {}
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    paths = {s.getPath().getName(): s.getPath().toString() for s in files.listStatus(path)}
    return {name.removeprefix(prefix): where for name, where in paths.items() if name.startswith(prefix)}


def log_parts(spark: SparkSession, target: str, first: int = 0, end: int | None = None) -> list[str]:
    """Folders that together hold each finished batch from ``first`` to before
    ``end`` once: as few runs as possible, then single batches."""
    target = target.rstrip("/")
    batches = {int(n): path for n, path in _folders(spark, target, "batch_id=").items()}
    runs: dict[int, list[tuple[int, str]]] = {}
    for name, path in _folders(spark, f"{target}/_runs", "batches=").items():
        start, stop = map(int, name.split("-"))
        runs.setdefault(start, []).append((stop, path))
    end = max(batches, default=-1) + 1 if end is None else end
    parts, at = [], first
    while at < end:
        longest = next((run for run in sorted(runs.get(at, []), reverse=True)
                        if run[0] <= end and _finished(spark, run[1])), None)
        if longest:
            at, path = longest
            parts.append(path)
        else:
            if at in batches and _finished(spark, batches[at]):
                parts.append(batches[at])
            at += 1
    return parts


def fold_batches(spark: SparkSession, target: str, end: int, merge: Reduce, fold: int = FOLD) -> None:
    """Write the run that ends before batch ``end``, if one is due and not there yet.

    All batches below ``end`` must be finished. ``merge`` turns partials into
    fewer ones with the same columns. A run that was interrupted is written again.
    """
    length = 1
    while end and end % (length * fold) == 0:
        length *= fold
    run = f"{target.rstrip('/')}/_runs/batches={end - length}-{end}"
    if length == 1 or _finished(spark, run):
        return
    if parts := log_parts(spark, target, end - length, end):
        merge(spark.read.parquet(*parts)).write.mode("overwrite").parquet(run)


def change_log_writer(target: str, reduce: Reduce | None = None, merge: Reduce | None = None,
                      fold: int = FOLD):
    """A foreachBatch function that writes each batch's partial result,
    ``reduce(batch)`` (or the batch itself), under its batch id. With ``merge``,
    which merges partials, earlier batches are folded into runs."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if merge:
            # The batches before this one are finished and never written again.
            fold_batches(batch.sparkSession, target, batch_id, merge, fold)
        partial = reduce(batch) if reduce else batch
        partial.write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch_id={batch_id}")

    return write


def start_change_log(rows: DataFrame, reduce: Reduce | None, merge: Reduce | None,
                     target: str, checkpoint: str, name: str, available_now: bool,
                     interval: str = "1 minute") -> StreamingQuery:
    """Start a query whose micro-batches are reduced to partials in the change log."""
    writer = (
        rows.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .foreachBatch(change_log_writer(target, reduce, merge))
    )
    return with_trigger(writer, available_now, interval).start()


def read_change_log(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """Partials of all finished batches (empty before the first one)."""
    parts = log_parts(spark, target)
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*parts).select(*schema.names)
