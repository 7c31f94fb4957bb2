"""Text keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.dates import EDGE_SPACE


def folded_key(text: str | Column) -> Column:
    """Lower-cased text without leading or trailing white space; NULL stays NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.lower(F.btrim(c, F.lit(EDGE_SPACE)))
