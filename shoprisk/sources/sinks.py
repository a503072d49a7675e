"""Writing job outputs so that a failed run leaves nothing half-visible.

Each run writes every output table under ``<out_root>/runs/<run_id>/<table>`` and
only then appends one commit record per table to ``<out_root>/_commits``.  Readers
take the newest committed run, so the tables of a run appear together or not at all,
an interrupted run is simply ignored, and a rerun publishes a new, identical version.
Older versions are kept; removing them is left to the storage's retention policy.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir

COMMITS = "_commits"


def job_output_root(spark: SparkSession, job: str, inputs: str) -> str:
    """Where a job publishes what it makes of given inputs, under the cluster's shared folder."""
    return f"{shared_dir(spark)}/{job}/{hashlib.sha1(inputs.encode()).hexdigest()[:12]}"


def publish_one(spark: SparkSession, name: str, root: str, table: DataFrame) -> DataFrame:
    """Publish the table that a query over the folder ``root`` gives, and read it back."""
    out_root = job_output_root(spark, name, root.rstrip("/"))
    publish_tables(spark, {name: table}, out_root)
    return read_published(spark, out_root, name)


def new_run_id() -> str:
    """Sortable by time, unique across concurrent runs."""
    return dt.datetime.now(dt.UTC).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def run_path(out_root: str, run_id: str, table: str) -> str:
    return f"{out_root.rstrip('/')}/runs/{run_id}/{table}"


def _writer(df: DataFrame, fmt: str):
    w = df.write.mode("errorifexists")
    if fmt == "csv":
        # Headed CSV for spreadsheet and dashboard tools, quotes doubled.  As in any CSV,
        # empty text and null both read back as null.
        return w.format("csv").option("header", True).option("escape", '"')
    return w.format(fmt)


def _reader(spark: SparkSession, fmt: str, schema=None):
    r = spark.read.format(fmt)
    if fmt == "csv":
        r = r.option("header", True).option("escape", '"')
    return r.schema(schema) if schema is not None else r


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], out_root: str,
                   run_id: str | None = None, fmt: str = "parquet", input_signature: str = "") -> DataFrame:
    """Write all ``tables`` for one run (``fmt`` parquet or csv), then commit them together.
    ``input_signature`` identifies the inputs the run was built from.

    Returns the commit records: (run_id, output_table, n_rows, input_signature, committed_at).
    """
    run_id = run_id or new_run_id()
    counts = []
    for name, df in tables.items():
        path = run_path(out_root, run_id, name)
        _writer(df, fmt).save(path)
        counts.append((name, _reader(spark, fmt, df.schema).load(path).count()))
    commit = spark.createDataFrame(
        [(run_id, name, n, input_signature) for name, n in counts],
        "run_id string, output_table string, n_rows bigint, input_signature string",
    ).withColumn("committed_at", F.current_timestamp())
    commit.coalesce(1).write.mode("append").parquet(f"{out_root.rstrip('/')}/{COMMITS}")
    return commit.drop("committed_at")


def _commits(spark: SparkSession, out_root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{out_root.rstrip('/')}/{COMMITS}")
    except Exception as err:  # the commit log does not exist before the first run
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def latest_run(spark: SparkSession, out_root: str) -> str | None:
    """The newest committed run id, or None when nothing was committed yet."""
    commits = _commits(spark, out_root)
    row = commits.agg(F.max("run_id").alias("r")).first() if commits is not None else None
    return row.r if row else None


def latest_input_signature(spark: SparkSession, out_root: str) -> str | None:
    """The input signature recorded by the newest committed run."""
    commits = _commits(spark, out_root)
    if commits is None:
        return None
    row = commits.agg(F.max_by("input_signature", "run_id").alias("s")).first()
    return row.s if row else None


def read_published(spark: SparkSession, out_root: str, table: str, fmt: str = "parquet",
                   schema=None) -> DataFrame:
    """The table as of the newest committed run (CSV needs the table's ``schema``)."""
    run_id = latest_run(spark, out_root)
    if run_id is None:
        raise FileNotFoundError(f"no committed run under {out_root}")
    return _reader(spark, fmt, schema).load(run_path(out_root, run_id, table))
