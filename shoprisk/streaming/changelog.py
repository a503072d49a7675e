"""Plumbing shared by the streaming jobs: file sources and an idempotent changelog sink.

Sources.  A raw table arrives as Parquet files in a folder (or matching a glob);
files are taken oldest first, ``max_files_per_trigger`` at a time.  Jobs that keep
"the first row" order rows by their arrival position: (file modification time, file
path, row index inside the file), captured at the scan.

Sink.  A stateful streaming operator (deduplication or aggregation; its state lives
in the checkpoint and can use the RocksDB state store on a cluster) emits new or
changed rows per micro-batch.  ``foreachBatch`` writes them to a changelog folder
partitioned by ``batch_id``, overwriting only that partition, so a micro-batch that
is retried after a failure replaces its own earlier attempt instead of adding to it.
The current result is the latest row per key over the changelog.  Every so many
micro-batches that result is written once as a snapshot (partition ``upto`` = the
last micro-batch it covers); later reads start from the newest snapshot and only the
micro-batches after it, which partition pruning reads alone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from ..sources.readers import stored_files
from ..sources.schemas import RAW_TABLES

ARRIVAL = "_arrival"
# A file source ignores files this much older than the newest one seen.  Backfilled files
# keep their old times, so the limit is a century.
MAX_FILE_AGE = "36500d"


def table_glob(root: str, name: str) -> str:
    """The files of a raw table: one file or a folder of that name."""
    return f"{root.rstrip('/')}/{name}.parquet*"


def state_folder(spark: SparkSession, base: str, root: str, tables: Sequence[str]) -> str:
    """The folder below ``base`` that holds a job's state for the present files of its ``tables``.

    New files are streamed into the state that is there.  A stream never reads a file again, though,
    so state that was built from a file which has since been rewritten is left behind, and the
    job starts over in a new folder.  ``base`` lists the files that each folder was used with.
    """
    now = None
    for name in tables:
        files = stored_files(spark, table_glob(root, name))
        now = files if now is None else now.union(files)
    listed = read_or_empty(spark, f"{base}/inputs", "path string, length long, modificationTime timestamp, run long")
    run = listed.agg(F.max("run")).first()[0] or 0
    then = listed.where(F.col("run") == run).select("path", F.struct("length", "modificationTime").alias("then"))
    if now.join(then, "path").where(F.struct("length", "modificationTime") != F.col("then")).take(1):
        run += 1
    (now.withColumn("run", F.lit(run).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(f"{base}/inputs"))
    return f"{base}/{run}"


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None,
                 with_arrival: bool = False, source: str | None = None) -> DataFrame:
    """Stream the raw table ``name`` from ``source`` (default: the files named
    ``<root>/<name>.parquet*``, which covers one file or a folder of that name)."""
    spec = RAW_TABLES[name]
    reader = spark.readStream.schema(spec.schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(source or table_glob(root, name))
    if with_arrival:
        df = df.withColumn(ARRIVAL, F.struct(
            F.col("_metadata.file_modification_time").alias("mtime"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row")))
    return df


def changelog_writer(out_dir: str, after: Callable[[DataFrame, int], None] | None = None
                     ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch as partition ``batch_id``.

    ``after`` gets the rows as they were written, so the stateful plan behind them runs once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(out_dir))
        if after is not None:
            written = read_or_empty(batch.sparkSession, f"{out_dir}/batch_id={batch_id}", batch.schema)
            after(written, batch_id)
    return write


def run_available(df: DataFrame, output_mode: str, checkpoint: str,
                  sink: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Process everything available now, in micro-batches, then stop.  Rerunning with
    the same checkpoint resumes after the last committed micro-batch."""
    q = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(sink).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def latest_per_key(changes: DataFrame, keys: Sequence[str], order: Column | None = None) -> DataFrame:
    """The newest row per key (by ``batch_id`` unless ``order`` is given)."""
    order = order if order is not None else F.col("batch_id")
    others = [c for c in changes.columns if c not in keys and c != "batch_id"]
    picked = changes.groupBy(*keys).agg(F.max_by(F.struct(*others), order).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet folder at ``path`` with ``schema``, or no rows if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


SNAPSHOT_EVERY = 50  # micro-batches between snapshots of a changelog's current rows


def current_rows(spark: SparkSession, work: str, name: str, keys: Sequence[str], schema: str,
                 snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """The latest row per key of changelog ``<work>/<name>``, read from its newest
    snapshot plus the micro-batches after it; writes a new snapshot when more than
    ``snapshot_every`` micro-batches came after the last one."""
    snapshots = read_or_empty(spark, f"{work}/{name}_snapshots", schema + ", upto bigint")
    upto = snapshots.agg(F.max("upto")).first()[0]
    changes = read_or_empty(spark, f"{work}/{name}", schema + ", batch_id bigint")
    if upto is not None:
        base = snapshots.where(F.col("upto") == upto).withColumnRenamed("upto", "batch_id")
        changes = base.unionByName(changes.where(F.col("batch_id") > upto))
    current = latest_per_key(changes, keys)
    last = changes.agg(F.max("batch_id")).first()[0]
    if last is not None and last - (upto if upto is not None else -1) > snapshot_every:
        (current.withColumn("upto", F.lit(last).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("upto")
         .parquet(f"{work}/{name}_snapshots"))
    return current
