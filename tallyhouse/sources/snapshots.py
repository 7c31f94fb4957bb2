"""Report tables written once per micro-batch.

A streaming job writes each batch's rows under
``<root>/batches/batch_id=<n>/attempt=<id>``, a fresh folder for every attempt,
and records the attempt under ``<root>/finished`` once it is complete.  Readers
take one recorded attempt per batch (all of them hold the same rows), so neither
a repeated nor a half-written attempt shows; then, per key, the row of the
highest batch that wrote it (or the whole highest batch for complete snapshots).
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyhouse.sources.workspace import is_missing_path


_FINISHED = "batch_id BIGINT, attempt STRING"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Writes one micro-batch's rows to a fresh attempt folder and records it."""
    root, attempt = root.rstrip("/"), uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(
        f"{root}/batches/batch_id={int(batch_id)}/attempt={attempt}")
    record = df.sparkSession.createDataFrame([(int(batch_id), attempt)], _FINISHED)
    record.coalesce(1).write.mode("append").parquet(f"{root}/finished")


def _finished(spark: SparkSession, root: str) -> DataFrame | None:
    """One recorded attempt of each batch; None before the first."""
    try:
        recorded = spark.read.schema(_FINISHED).parquet(f"{root.rstrip('/')}/finished")
    except AnalysisException as e:
        if is_missing_path(e):
            return None
        raise
    return recorded.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))


def read_latest_snapshot(spark: SparkSession, root: str, schema: StructType,
                         before: int | None = None) -> DataFrame:
    """Rows of the highest batch: the latest complete snapshot (empty before the first).

    With ``before``, of the highest batch below that number: what a batch that runs again
    after a stop has to start from.
    """
    finished = _finished(spark, root)
    if finished is not None and before is not None:
        finished = finished.where(F.col("batch_id") < before)
    last = None if finished is None else finished.orderBy(F.desc("batch_id")).first()
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(
        f"{root.rstrip('/')}/batches/batch_id={last['batch_id']}/attempt={last['attempt']}")


def read_latest_per_key(spark: SparkSession, root: str, schema: StructType,
                        keys: list[str]) -> DataFrame:
    """For each key, its row from the highest batch that updated it (empty before the first)."""
    finished = _finished(spark, root)
    if finished is None:
        return spark.createDataFrame([], schema)
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType()),
                                             StructField("attempt", StringType())])
    rows = spark.read.schema(full).parquet(f"{root.rstrip('/')}/batches")
    latest = F.max("batch_id").over(Window.partitionBy(*keys))
    return (rows.join(finished, ["batch_id", "attempt"], "left_semi")
            .withColumn("_last", latest)
            .where(F.col("batch_id") == F.col("_last"))
            .select(*schema.fieldNames()))
