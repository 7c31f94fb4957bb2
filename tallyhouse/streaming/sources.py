"""Streaming reads of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def stream_session(spark: SparkSession, state_partitions: int | None) -> SparkSession:
    """The session to build a streaming job in.

    Stateful streaming operators keep as many state partitions as the
    session's ``spark.sql.shuffle.partitions`` when the job first starts
    (the number is then fixed in its checkpoint), and adaptive execution
    does not shrink them.  A job whose state is a few dozen keys can ask for
    ``state_partitions``: it then runs in a new session sharing the same
    cluster, with that setting and all others of the caller, and the caller's
    session is left unchanged.
    """
    if not state_partitions:
        return spark
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", str(int(state_partitions)))
    return session


def parquet_stream(spark: SparkSession, folder: str, schema: StructType,
                   file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files in ``folder`` as a stream, oldest first.

    ``file_glob`` limits the stream to matching file names (for a folder that
    holds several tables); ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.parquet(folder)


def start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Starts ``writer`` with its checkpoint folder, once-through or continuous."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Waits for an available-now query to finish and re-raises its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
