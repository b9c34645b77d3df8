"""Decoding of ``DDDSS`` interval codes used by coded half-hourly logs.

``DDD`` counts days from day 1 = 2009-01-01 and ``SS`` is the half-hour slot.
Slot ``s`` stamps the end of its half hour: the reading time is
2009-01-01 00:00 + (DDD - 1) days + s * 30 minutes. So slot 1 is 00:30, slot 48
is the next midnight and slots 49 and 50 (clock-change days) spill past it.
The arithmetic is plain calendar arithmetic on zone-less timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE_EPOCH = "2009-01-01 00:00:00"


def decode_interval_code(code: str | Column, epoch: str = CODE_EPOCH) -> Column:
    """The zone-less timestamp of a ``DDDSS`` code."""
    c = F.col(code) if isinstance(code, str) else code
    days = (c / 100).cast("int") - 1
    minutes = (c % 100) * 30
    offset = F.make_dt_interval(days, F.lit(0), minutes.cast("int"))
    return F.to_timestamp_ntz(F.lit(epoch)) + offset
