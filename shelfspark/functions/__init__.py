"""Column expressions shared by the analyses: exact rounding, display text, ordering keys
and calendar helpers. All are built from Spark's own functions, so they stay inside
whole-stage code generation."""

from shelfspark.functions.formatting import (
    double_label,
    hundredths_half_even,
    id_text,
    percent_text,
    round2_half_even,
)
from shelfspark.functions.ordering import listed_position, nulls_last
from shelfspark.functions.time import delay_seconds, month_start, utc_date

__all__ = [
    "delay_seconds",
    "double_label",
    "hundredths_half_even",
    "id_text",
    "listed_position",
    "month_start",
    "nulls_last",
    "percent_text",
    "round2_half_even",
    "utc_date",
]
