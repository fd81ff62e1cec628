"""Date parsing for the incident files.

The source files write days as ``2010 Feb 20 12:00:00 AM``.  Only that layout
is accepted; other layouts (``02/24/2021 12:00:00 AM``), impossible days
(``2010 Feb 30``), empty text and junk become NULL instead of failing the job.
Spark's datetime parser is case-insensitive and uses English month names, so
``FEB`` and ``feb`` parse as well.
"""

from pyspark.sql import Column, functions as F

# Layout of the date columns in the incident source files.
REPORT_DATE_PATTERN = "yyyy MMM dd hh:mm:ss a"


def parse_report_date(col: Column | str, pattern: str = REPORT_DATE_PATTERN) -> Column:
    """Text to DATE, dropping the clock part; NULL when the text does not fit."""
    return F.try_to_date(col, pattern)
