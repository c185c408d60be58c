"""Scalar helpers for device keys and reading times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_LENGTH = 23  # a device key is the first 23 characters of a reading id
LAST_SECOND = (2**63 - 1) // 10**6  # timestamps count microseconds
#: The epoch seconds of the years 1 to 9999.
CALENDAR_SECONDS = (-62_135_596_800, 253_402_300_799)
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"  # text form of a reading time


def prefix_key(reading_id: Column) -> Column:
    """The device key of a reading id: its first 23 characters.

    A shorter id is kept whole and a null id stays null.
    """
    return F.substring(reading_id, 1, KEY_LENGTH)


def format_epoch_seconds(seconds: Column) -> Column:
    """Epoch seconds as 'yyyy-MM-dd HH:mm:ss' text in the session time zone; null beyond what a timestamp holds."""
    return F.when(F.abs(seconds) <= LAST_SECOND, F.from_unixtime(seconds, TIME_FORMAT))


def parse_reading_time(text: Column) -> Column:
    """Reading time text back to a timestamp; text that does not parse is null."""
    return F.try_to_timestamp(text, F.lit(TIME_FORMAT))
