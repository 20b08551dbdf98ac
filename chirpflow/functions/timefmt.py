"""Parsing of the feed's creation time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Creation time as the live feed writes it: weekday, month, day, time,
# UTC offset +0000 and year, e.g. "Mon Oct 05 10:12:33 +0000 2026".
CREATED_AT_SHAPE = r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} \+0000 \d{4}$"
CREATED_AT_PATTERN = "MMM dd HH:mm:ss Z yyyy"


def parse_created_at(created_at: Column) -> Column:
    """The creation time as a UTC timestamp, null when the text has another form."""
    parsed = F.try_to_timestamp(F.substring(created_at, 5, 100), F.lit(CREATED_AT_PATTERN))
    return F.when(created_at.rlike(CREATED_AT_SHAPE), parsed)
