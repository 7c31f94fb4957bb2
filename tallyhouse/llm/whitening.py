"""Whitening of embeddings: components of equal spread, without correlation.

Entries become whole numbers, so equal vectors can be grouped and sums are exact.  The
covariance is a matrix product over the distinct vectors, each weighted by its number of
copies.  Each distinct vector is whitened once and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tables import stored

# Entries are rounded down to multiples of 1 / SCALE, then moved up by OFFSET steps, which
# makes those of unit vectors positive.
SCALE = 1024
OFFSET = 100_000
# Entries further from 0, in steps, count as this far away.
FURTHEST = 1 << 31
# Components whose variance is below this share of all variance have no usable direction.
LEAST_SHARE = 1e-12
# Vectors are multiplied in blocks of this many.
BLOCK = 1 << 14


def fixed_point(vector: Column, scale: int = SCALE, offset: int = OFFSET) -> Column:
    """``vector`` in whole steps; NULL if it is NULL or empty or has an entry that is no number."""

    def usable(entry: Column) -> Column:
        return entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) != float("inf"))

    def steps(entry: Column) -> Column:
        bounded = F.greatest(F.least(entry.cast("double") * scale, F.lit(FURTHEST)), F.lit(-FURTHEST))
        return F.floor(bounded).cast("bigint") + offset

    return F.when((F.size(vector) > 0) & F.forall(vector, usable), F.transform(vector, steps))


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(
    table: DataFrame,
    column: str,
    partial: Callable[[np.ndarray, np.ndarray], np.ndarray],
    kind: str = "double",
) -> np.ndarray:
    """The sum of ``partial(vectors, weights)`` over blocks of rows.

    Each task sends one array, whose size depends on the number of dimensions alone.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for begin in range(0, len(batch), BLOCK):
                rows = batch.slice(begin, BLOCK)
                part = partial(_matrix(rows.column(column)), rows.column("weight").to_numpy())
                total = part if total is None else total + part
        if total is not None:
            places = pa.array(np.arange(total.size))
            yield pa.RecordBatch.from_arrays([places, pa.array(total.ravel())], ["place", "value"])

    parts = table.select(column, "weight").mapInArrow(task, f"place bigint, value {kind}")
    sums = parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place")
    return np.array([row["value"] for row in sums.collect()])


def _covariance(table: DataFrame, column: str, count: int, whole: np.ndarray, rest: np.ndarray):
    """The weighted covariance of a column of vectors around the mean ``whole + rest``."""

    def scatter(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = (vectors - whole) - rest
        return (centred * weights[:, None]).T @ centred

    size = len(whole)
    return _summed(table, column, scatter).reshape(size, size) / count


def _exact_squares(values: np.ndarray) -> list[int]:
    """The sum of squares of each row of whole numbers, of any size."""
    high, low = values >> 28, values & ((1 << 28) - 1)
    parts = [(a * b).astype(object).sum(1) for a, b in ((high, high), (high, low), (low, low))]
    return [(a << 56) + (b << 29) + c for a, b, c in zip(*parts)]


def whiten(
    table: DataFrame, id_column: str, vector: Column, components: int = 8, by_copies: bool = True
) -> DataFrame:
    """Up to ``components`` whitened components of every vector, one row for each.

    ``vector`` is an array column of whole numbers, such as :func:`fixed_point` makes.  Rows
    where it is NULL are left out, and so are vectors that are not of the most frequent
    length (the longer one of two).  ``by_copies`` fits the covariance to all rows;
    otherwise each distinct vector counts once.

    Returns id_column, component (from 1, by falling variance), n (vectors that the
    covariance is fitted to), deviation (squared distance from their mean, times n squared;
    NULL beyond 63 bits) and exact_deviation (up to 38 digits), whitened, explained (share
    of all variance) and identity_error (how far the covariance of the whitened vectors is
    from the identity at most).  Components without variance have a NULL whitened.
    """
    spark = table.sparkSession
    rows = table.select(F.col(id_column).alias("id"), vector.alias("x")).where("x is not null")
    weight = F.count(F.lit(1)) if by_copies else F.lit(1).cast("bigint")
    distinct = stored(rows.groupBy("x").agg(weight.alias("weight")), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).agg(F.sum("weight").alias("n"))
    most = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    result = (
        f"component int, n bigint, deviation bigint, exact_deviation decimal(38,0), "
        f"whitened double, explained double, identity_error double"
    )
    id_type = table.schema[id_column].dataType.simpleString()
    if most is None:
        return spark.createDataFrame([], f"`{id_column}` {id_type}, {result}")
    length, n = most
    distinct = distinct.where(F.size("x") == length)

    sums = _summed(distinct, "x", lambda vectors, weights: weights @ vectors, "bigint")
    whole, rest = sums // n, sums % n
    variances, directions = np.linalg.eigh(_covariance(distinct, "x", n, whole, rest / n))
    total = variances.sum()
    count = min(components, length)
    variances, directions = variances[::-1][:count], directions[:, ::-1][:, :count]
    usable = variances > LEAST_SHARE * max(total, 1e-300)
    scaled = directions[:, usable] / np.sqrt(variances[usable])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), BLOCK):
                part = batch.slice(begin, BLOCK)
                away = _matrix(part.column("x")) - whole
                found = (away - rest / n) @ scaled
                ends = pa.array(np.arange(len(part) + 1) * found.shape[1], pa.int32())
                squares = [str(one) for one in _exact_squares(away * n - rest)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("x"),
                        part.column("weight"),
                        pa.array(squares),
                        pa.ListArray.from_arrays(ends, pa.array(found.ravel())),
                    ],
                    ["x", "weight", "squares", "whitened"],
                )

    whitened = stored(
        distinct.mapInArrow(
            project, "x array<bigint>, weight bigint, squares string, whitened array<double>"
        ),
        "whitened-vectors",
    )
    error = 0.0
    if usable.any():
        mean = _summed(whitened, "whitened", lambda vectors, weights: weights @ vectors) / n
        spread = _covariance(whitened, "whitened", n, np.zeros(len(mean)), mean)
        error = float(np.abs(spread - np.eye(len(mean))).max())

    shares = (variances / total if total > 0 else np.zeros(count)).tolist()
    numbered = F.array(
        *[
            F.struct(
                F.lit(k + 1).alias("component"),
                (F.get("whitened", F.lit(k)) if usable[k] else F.lit(None).cast("double")).alias(
                    "whitened"
                ),
                F.lit(share).alias("explained"),
            )
            for k, share in enumerate(shares)
        ]
    )
    return (
        rows.join(whitened, "x")
        .select("id", "squares", F.explode(numbered).alias("part"))
        .select(
            F.col("id").alias(id_column),
            "part.component",
            F.lit(n).cast("bigint").alias("n"),
            F.col("squares").try_cast("bigint").alias("deviation"),
            F.col("squares").try_cast("decimal(38,0)").alias("exact_deviation"),
            "part.whitened",
            "part.explained",
            F.lit(error).alias("identity_error"),
        )
    )
