"""Column expressions: built-in Spark functions only, so they stay inside whole-stage codegen."""

from shelterstar.functions.text import missing_to_null, word
from shelterstar.functions.time import (
    date_key,
    month_name_padded,
    local_date,
    time_of_day,
    weekday_name,
)
from shelterstar.functions.age import age_band, completed_years, years_at

__all__ = [
    "missing_to_null",
    "word",
    "date_key",
    "month_name_padded",
    "local_date",
    "time_of_day",
    "weekday_name",
    "age_band",
    "completed_years",
    "years_at",
]
