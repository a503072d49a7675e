"""How many rows Spark hands to Python at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES = 16 << 20


def limit_batches(spark: SparkSession, most_bytes: int = BATCH_BYTES) -> None:
    """Bound the Arrow batches of this session by size, so that a run of very long texts
    does not fill a Python worker's memory (the default bounds their rows only)."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(most_bytes))
