"""Column expressions shared by the loaders, operators and reports."""

from crimescope.functions.dates import parse_report_date, REPORT_DATE_PATTERN
from crimescope.functions.numbers import (
    whole_int,
    text_double,
    currency_int,
    is_decimal_text,
    decimal_text_value,
)
from crimescope.functions.daypart import (
    part_of_day,
    DAYPARTS,
    register_part_of_day,
    part_of_day_udf,
)
from crimescope.functions.geo import haversine_km, EARTH_RADIUS_KM, usable_point

__all__ = [
    "parse_report_date",
    "REPORT_DATE_PATTERN",
    "whole_int",
    "text_double",
    "currency_int",
    "is_decimal_text",
    "decimal_text_value",
    "part_of_day",
    "DAYPARTS",
    "register_part_of_day",
    "part_of_day_udf",
    "haversine_km",
    "EARTH_RADIUS_KM",
    "usable_point",
]
