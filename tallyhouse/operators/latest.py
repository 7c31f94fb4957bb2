"""Latest version of each keyed record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Which stored version of a sale wins: the latest arrival, then the larger
# price, then the larger quantity (NULL lowest in each).
SALE_VERSION_ORDER = ("received_at", "price", "quantity")


def latest_per_key(df: DataFrame, key: str | list[str] = "transaction_id",
                   order: tuple[str, ...] = SALE_VERSION_ORDER) -> DataFrame:
    """One row per ``key``: the row that is greatest by ``order``, NULL lowest.

    Remaining columns break any further tie, so the result is deterministic
    and exact copies collapse.  One hash exchange on ``key`` and a sort
    within partitions; ``max`` over a row struct would need the same shuffle
    plus a second, map-side sort (struct buffers rule out hash aggregation),
    and measured slower since few keys have more than one version.
    """
    keys = [key] if isinstance(key, str) else key
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranking = [F.col(c).desc_nulls_last() for c in (*order, *rest)]
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(*ranking))
    return df.withColumn("_rank", first).where(F.col("_rank") == 1).drop("_rank")
