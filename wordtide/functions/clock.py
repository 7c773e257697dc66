"""Epoch-aligned time intervals, computed in whole seconds and independent of the session time zone."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE_S = 60
HOUR_S = 3600
MAX_EPOCH_S = 1 << 43


def align_down(value: Column, step: Column | int) -> Column:
    """Round `value` down to a multiple of `step`. Also handles negative values (times before 1970)."""
    return value - F.pmod(value, F.lit(step))


def interval_start(ts: Column | str, period_s: Column | int) -> Column:
    """Return the start of the interval containing `ts`, in epoch seconds."""
    return align_down(F.unix_seconds(ts), period_s)


def interval_end(ts: Column | str, period_s: Column | int) -> Column:
    """Return the exclusive end of the interval containing `ts`, in epoch seconds."""
    return interval_start(ts, period_s) + period_s


def in_hour_range(ts: Column, first_hour_s: int, last_hour_s: int) -> Column:
    """Check whether the hour of `ts` starts within the inclusive range. Supports Parquet predicate pushdown."""
    start_s = first_hour_s + -first_hour_s % HOUR_S
    end_s = last_hour_s - last_hour_s % HOUR_S + HOUR_S
    return (ts >= F.timestamp_seconds(F.lit(start_s))) & (
        ts < F.timestamp_seconds(F.lit(end_s))
    )


class TimeRanges:
    """A set of epoch seconds, stored as disjoint inclusive ranges."""

    def __init__(self, ranges: Iterable[tuple[int, int]]):
        self.ranges: list[tuple[int, int]] = []
        for first, last in sorted(ranges):
            if self.ranges and first <= self.ranges[-1][1] + 1:
                self.ranges[-1] = (self.ranges[-1][0], max(last, self.ranges[-1][1]))
            else:
                self.ranges.append((first, last))

    def widen(self, before_s: int = 0, after_s: int = 0) -> "TimeRanges":
        return TimeRanges(
            (first - before_s, last + after_s) for first, last in self.ranges
        )

    def overlap(self, first_s: int, last_s: int) -> bool:
        return any(first <= last_s and first_s <= last for first, last in self.ranges)

    def contain(self, time_s: Column) -> Column:
        """Check whether `time_s` falls in any range. Supports Parquet predicate pushdown.

        The predicates are ORed as a balanced tree to keep the expression shallow when there are many ranges.
        """
        predicates = [time_s.between(first, last) for first, last in self.ranges] or [
            F.lit(False)
        ]
        while len(predicates) > 1:
            predicates = [*predicates[2:], predicates[0] | predicates[1]]
        return predicates[0]


ALL_TIME = TimeRanges([(-MAX_EPOCH_S, MAX_EPOCH_S)])
