"""Column-oriented JSON documents: ``{column: {"0": value, "1": value, ...}}``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _column_map(idx: str, col: str) -> Column:
    entries = F.array_sort(F.collect_list(F.struct(F.col(idx), F.col(col))))
    as_text = F.transform(entries, lambda e: F.struct(e[idx].cast("string"), e[col]))
    return F.map_from_entries(as_text)


def columnar_documents(df: DataFrame, columns: list[str], order: list,
                       group_keys: list[str] | None = None,
                       doc_col: str = "document") -> DataFrame:
    """One JSON document per group of ``group_keys`` (or one for the whole table).

    Rows of a group are numbered from 0 in ``order``; each listed column
    becomes an object mapping that number, as decimal text, to the row's
    value (NULL as JSON null).  Numbering and assembly run per group, so
    groups are spread over the cluster; without group keys all rows meet in
    one task, which suits report-sized tables.
    """
    keys = list(group_keys or [])
    idx = "_row_index"
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(*order)
    numbered = df.withColumn(idx, F.row_number().over(w) - 1)
    doc = F.to_json(
        F.struct(*[_column_map(idx, c).alias(c) for c in columns]),
        {"ignoreNullFields": "false"},
    ).alias(doc_col)
    if keys:
        return numbered.groupBy(*keys).agg(doc)
    return numbered.agg(doc)
