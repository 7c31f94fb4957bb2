"""Top-k by a value with a deterministic tie-break."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, value: str, tie_break: str, k: int,
          rank_col: str = "sales_rank") -> DataFrame:
    """The ``k`` rows with the largest ``value``; ties go to the smaller ``tie_break``.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every
    partition keeps only its own top ``k`` and the final merge sees
    ``k x partitions`` rows, so no full sort or shuffle of ``df`` happens.
    The rank is numbered over those ``k`` rows only.
    """
    order = [F.col(value).desc(), F.col(tie_break).asc()]
    best = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return best.select(rank.alias(rank_col), *best.columns)
