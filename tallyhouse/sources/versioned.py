"""A keyed table kept as a compacted base plus committed delta batches.

Layout under ``root``::

    base/<n>-<id>/   whole table at log entry n, one row per key
    delta/<n>-<id>/  a merged batch, rows as they arrived
    _log/            Parquet rows (seq, kind, path) appended after each write completes

The first batch becomes the first base.  A later merge appends the batch as a
delta and logs it: its cost is the batch, not
the table.  Reading the current table takes the latest base and the deltas
logged after it.  Keys that no delta touches keep their base row, which is
found with a semi/anti join on the deltas' keys and never shuffled; only the
touched keys' rows go through the ranking shuffle.  ``compact`` writes the
current table as a new base so deltas do not pile up.

One writer at a time: two concurrent merges could pick the same sequence
number.  An entry is visible only once its log row exists.  A writer that dies
mid-write leaves the earlier state current; the rerun writes the same
sequence number to a new folder (every write gets a fresh ``<id>``), so
nothing is ever overwritten or removed and the unlogged folder is ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.sources.workspace import is_missing_path

_LOG = "_log"

# Touched keys that every task may hold (a number each) to leave other rows in place.
BROADCAST_KEYS = 100_000

# Picks one row per key from a set of rows (the latest version).
Resolver = Callable[[DataFrame], DataFrame]


def _log(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root}/{_LOG}")
    except AnalysisException as e:
        if is_missing_path(e):
            return None
        raise


def log_entries(spark: SparkSession, root: str) -> list[tuple[int, str, str]]:
    """Committed (seq, kind, path) entries from the latest base on, in order.

    Older entries are not needed to read the table, so what reaches the
    driver stays bounded by the compaction interval, however many merges the
    table has seen.
    """
    log = _log(spark, root)
    if log is None:
        return []
    base = log.where(F.col("kind") == "base").agg(F.max("seq")).first()[0]
    recent = log if base is None else log.where(F.col("seq") >= base)
    return [(r["seq"], r["kind"], r["path"]) for r in recent.orderBy("seq").collect()]


def _next_seq(spark: SparkSession, root: str) -> int:
    log = _log(spark, root)
    last = None if log is None else log.agg(F.max("seq")).first()[0]
    return 1 if last is None else last + 1


def _write_entry(spark: SparkSession, root: str, df: DataFrame, kind: str) -> int:
    """Writes ``df`` to a fresh folder, then logs it as the next entry of ``kind``."""
    seq = _next_seq(spark, root)
    path = f"{root}/{kind}/{seq}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    entry = spark.createDataFrame([(seq, kind, path)], "seq INT, kind STRING, path STRING")
    entry.coalesce(1).write.mode("append").parquet(f"{root}/{_LOG}")
    return seq


def append_delta(spark: SparkSession, root: str, batch: DataFrame, schema: StructType) -> int:
    """Writes ``batch`` as the next delta and logs it; returns its sequence number."""
    return _write_entry(spark, root, batch.select(*schema.fieldNames()), "delta")


def start(spark: SparkSession, root: str, rows: DataFrame, schema: StructType,
          resolve: Resolver) -> bool:
    """Writes ``rows`` as the first base if the table has no entry yet; tells whether it did."""
    if _log(spark, root) is not None:
        return False
    _write_entry(spark, root, resolve(rows.select(*schema.fieldNames())), "base")
    return True


def pending_deltas(spark: SparkSession, root: str) -> int:
    """Deltas logged after the latest base."""
    return sum(1 for _, kind, _ in log_entries(spark, root) if kind == "delta")


def read_current(spark: SparkSession, root: str, schema: StructType, key: str,
                 resolve: Resolver, max_broadcast_keys: int = BROADCAST_KEYS) -> DataFrame:
    """The current table: one row per ``key``, as ``resolve`` picks it."""
    entries = log_entries(spark, root)
    bases = [(s, p) for s, k, p in entries if k == "base"]
    base_seq, base_path = bases[-1] if bases else (None, None)
    delta_paths = [p for s, k, p in entries
                   if k == "delta" and (base_seq is None or s > base_seq)]
    base = spark.read.schema(schema).parquet(base_path) if base_path else None
    if not delta_paths:
        return base if base is not None else spark.createDataFrame([], schema)
    deltas = spark.read.schema(schema).parquet(*delta_paths)
    if base is None:
        return resolve(deltas)
    keys = deltas.select(key).distinct()
    if keys.limit(max_broadcast_keys + 1).count() > max_broadcast_keys:
        return resolve(base.unionByName(deltas))
    keys = F.broadcast(keys)
    untouched = base.join(keys, key, "left_anti")
    touched = base.join(keys, key, "left_semi")
    return untouched.unionByName(resolve(touched.unionByName(deltas)))


def compact(spark: SparkSession, root: str, schema: StructType, key: str,
            resolve: Resolver) -> None:
    """Writes the current table as a new base and logs it."""
    _write_entry(spark, root, read_current(spark, root, schema, key, resolve), "base")
