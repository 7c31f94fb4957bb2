"""Column helpers: pure Spark expressions, safe inside whole-stage codegen."""
from tallyhouse.functions.dates import (
    calendar_month,
    calendar_year,
    local_day,
    month_index,
    sale_day,
    utc_date,
    utc_text,
)
from tallyhouse.functions.text import folded_key

__all__ = [
    "calendar_month",
    "calendar_year",
    "folded_key",
    "local_day",
    "month_index",
    "sale_day",
    "utc_date",
    "utc_text",
]
