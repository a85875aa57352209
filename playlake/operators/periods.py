"""Pushdown filters that restrict a scan of a large table to the time ranges found in a small one."""

import operator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.events import all_not_null
from playlake.functions.time import epoch_hour
from playlake.sources.table import EVENT_DATE, with_event_date

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_DAY = 24 * 60 * _MICROS_PER_MINUTE

# Above this limit, ranges are merged across the shortest gaps. The filter may then match more rows, but never fewer.
_MAX_RANGES_PER_FILTER = 8


@dataclass(frozen=True)
class Periods:
    """A small set of inclusive ranges in epoch microseconds.

    The ranges translate to simple comparisons, so predicate pushdown can skip Parquet files and row groups.
    """

    ranges: list[tuple[int, int]]

    @classmethod
    def covering(cls, ranges: list[tuple[int, int]]) -> "Periods":
        if not ranges:
            return cls([])
        starts, ends = zip(*sorted(ranges))
        max_ends = list(accumulate(ends, max))
        gaps = sorted((max_ends[i - 1] - starts[i], i) for i in range(1, len(starts)))
        splits = [
            0,
            *sorted(
                i
                for negated_gap, i in gaps[: _MAX_RANGES_PER_FILTER - 1]
                if negated_gap < -1
            ),
            len(starts),
        ]
        return cls(
            [
                (starts[start_idx], max_ends[stop_idx - 1])
                for start_idx, stop_idx in zip(splits, splits[1:])
            ]
        )

    @classmethod
    def around(
        cls, df: DataFrame, start_col: str, end_col: str | None = None
    ) -> "Periods":
        """Build periods covering each row's `start_col`, or its interval up to `end_col`. Neither may contain nulls."""
        hourly = df.groupBy(epoch_hour(start_col)).agg(
            F.min(F.unix_micros(start_col)), F.max(F.unix_micros(end_col or start_col))
        )
        return cls.covering([(start, end) for _, start, end in hourly.collect()])

    def widened(self, before_minutes: int = 0, after_minutes: int = 0) -> "Periods":
        before_micros = before_minutes * _MICROS_PER_MINUTE
        after_micros = after_minutes * _MICROS_PER_MINUTE
        return Periods(
            [(start - before_micros, end + after_micros) for start, end in self.ranges]
        )

    def hold(self, start_col: str, end_col: str | None = None) -> Column:
        """Return a predicate for whether `start_col`, or the interval up to `end_col`, overlaps any period."""
        bounds = [
            [F.timestamp_micros(F.lit(bound)) for bound in period]
            for period in self.ranges
        ]
        overlaps = [
            (F.col(end_col or start_col) >= start) & (F.col(start_col) <= end)
            for start, end in bounds
        ]
        return reduce(operator.or_, overlaps, F.lit(False))


def filter_by_dates(events: DataFrame, dates: DataFrame) -> DataFrame:
    """Filter `events` to `dates`, adding `event_date` if missing. A null date matches events with no timestamp.

    The dates are inlined as literals to enable partition pruning or, without date partitions, pushdown of `ts` ranges.
    """
    epoch_day = F.unix_date(EVENT_DATE)
    day_set = {row[0] for row in dates.select(epoch_day).distinct().collect()}
    sorted_days = sorted(day_set - {None})
    if EVENT_DATE not in events.columns:
        periods = Periods.covering(
            [
                (day * _MICROS_PER_DAY, (day + 1) * _MICROS_PER_DAY - 1)
                for day in sorted_days
            ]
        )
        events = with_event_date(
            events.filter(
                periods.hold("ts") | (~all_not_null("ts") & F.lit(None in day_set))
            )
        )
    return events.filter(
        epoch_day.isin(sorted_days)
        | (~all_not_null(EVENT_DATE) & F.lit(None in day_set))
    )
