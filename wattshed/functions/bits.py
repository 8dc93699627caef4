"""Bitsets of small integers, stored in a single long.

These allow distinct counts of days in a month or half-hours in a day to use map-side partial
aggregation, avoiding the extra shuffle of a distinct aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bitset_agg(position: Column) -> Column:
    """Aggregate a group's bit positions (0 to 63) into a bitset, ignoring nulls."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
    return F.coalesce(F.bit_or(bit), F.lit(0))


def longest_unset_run(bitset: Column, num_bits: int) -> Column:
    """Return the length of the longest run of unset bits in a bitset of width ``num_bits``."""
    return F.length(F.array_max(F.split(F.lpad(F.bin(bitset), num_bits, "0"), "1")))
