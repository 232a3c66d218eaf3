"""Column expressions: validity, integer time arithmetic, tolls, line formats."""

from tollway.functions.expressions import (
    congestion_toll,
    floor_div,
    format_lav,
    is_valid_report,
    minute_of,
    round_lav,
    valid_report_condition,
)
