"""Column expressions: label rules, calendar parts and delivery measures."""

from supplyspark.functions.dates import (
    calendar_columns, date_key, date_from_key, in_range, week_number, year_month,
)
from supplyspark.functions.labels import (
    carrier_match_key, region_from_country, standardize_label, title_case,
)
from supplyspark.functions.measures import (
    clip_lower, elapsed_days, percent, sla_days, sla_flag,
)

__all__ = [
    "calendar_columns", "date_key", "date_from_key", "in_range", "week_number", "year_month",
    "carrier_match_key", "region_from_country", "standardize_label", "title_case",
    "clip_lower", "elapsed_days", "percent", "sla_days", "sla_flag",
]
