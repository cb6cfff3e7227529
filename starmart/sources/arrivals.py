"""Split a table's history into incremental loads by `modified_date`, the time each row was recorded."""

from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.functions.dates import midnight_timestamp


@dataclass(frozen=True)
class LoadWindow:
    """A load's `modified_date` range, from `start` (inclusive) to `end` (exclusive); None means unbounded."""

    number: int
    start: date | None
    end: date | None

    def snapshot(self, df: DataFrame) -> DataFrame:
        """Return all rows modified before the end of this load window."""
        return (
            df.filter(col("modified_date") < midnight_timestamp(self.end))
            if self.end
            else df
        )

    def new_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows modified within this load window."""
        snapshot = self.snapshot(df)
        return (
            snapshot.filter(col("modified_date") >= midnight_timestamp(self.start))
            if self.start
            else snapshot
        )


def build_load_windows(*cutoffs: date) -> tuple[LoadWindow, ...]:
    """Return load windows numbered from 1 that cover all time, with a new one starting at each cutoff."""
    bounds = pairwise([None, *sorted(cutoffs), None])
    return tuple(
        LoadWindow(number, start, end)
        for number, (start, end) in enumerate(bounds, start=1)
    )


HISTORY_LOADS = build_load_windows(date(2016, 1, 1), date(2017, 1, 1))

# Simulate a scheduler with at-least-once delivery by running the second load twice.
HISTORY_LOADS_WITH_RETRY = (*HISTORY_LOADS[:2], *HISTORY_LOADS[1:])
