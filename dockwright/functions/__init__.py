"""Column-level helpers: days of instants, key-name tests, text normalisation."""

from dockwright.functions.dates import (
    as_date,
    day_lit,
    day_start,
    days_between,
    format_day,
    plus_hours,
    starts_on_days,
    utc_day,
)
from dockwright.functions.keys import is_warehouse_key, shared_key_columns
from dockwright.functions.text import collation_key, normalised_label

__all__ = [
    "as_date",
    "collation_key",
    "day_lit",
    "day_start",
    "days_between",
    "format_day",
    "is_warehouse_key",
    "normalised_label",
    "plus_hours",
    "shared_key_columns",
    "starts_on_days",
    "utc_day",
]
