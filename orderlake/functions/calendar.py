"""Calendar attributes of a date: parts, ISO week, Sunday-based weekday and padded names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(d: Column) -> dict[str, Column]:
    """Derived attributes of date ``d``, keyed by calendar dimension column.

    ``year`` is the calendar year while ``week`` is the ISO week, so 2024-12-30 is year 2024,
    week 1. ``day_of_week`` runs Sunday 0 to Saturday 6; names are English, blank-padded to 9.
    """
    dow = F.dayofweek(d) - 1
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "month_name": F.rpad(F.date_format(d, "MMMM"), 9, " "),
        "week": F.weekofyear(d),
        "day_of_month": F.dayofmonth(d),
        "day_of_week": dow,
        "day_name": F.rpad(F.date_format(d, "EEEE"), 9, " "),
        "is_weekend": dow.isin(0, 6),
        "is_holiday": F.lit(False),
    }
