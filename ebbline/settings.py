"""Trading rule parameters and defaults for missing instrument data."""

from dataclasses import dataclass
from datetime import date

# Dollars per point and minimum price increment for instruments that do not specify them.
DEFAULT_POINT_VALUE = 20.0
DEFAULT_TICK_SIZE = 0.25


@dataclass(frozen=True)
class Rule:
    """Trading rule that enters on a weak close at a rolling low and exits all positions after a strong close.

    Attributes:
        entry_threshold: A bar is weak if its internal bar strength (IBS) is strictly below this value.
        exit_threshold: A bar is strong if its IBS is strictly above this value. May be lower than
            `entry_threshold`; on a bar that is both weak and strong, the exit precedes the entry.
        min_last_days: Lookback window of the rolling low in bars (not calendar days), including the current bar.
        max_open_positions: Maximum number of concurrent positions per symbol.
    """

    entry_threshold: float = 0.2
    exit_threshold: float = 0.6
    min_last_days: int = 10
    max_open_positions: int = 3

    def __post_init__(self) -> None:
        for name in ("entry_threshold", "exit_threshold"):
            if not 0 <= getattr(self, name) <= 1:
                raise ValueError(
                    f"{name} must lie from 0 to 1, not {getattr(self, name)}"
                )
        for name in ("min_last_days", "max_open_positions"):
            if getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must be at least 1, not {getattr(self, name)}"
                )


@dataclass(frozen=True)
class DateRange:
    """UTC date range from `start` (inclusive) to `end` (exclusive)."""

    start: date = date(2000, 1, 1)
    end: date = date(2026, 2, 15)

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the date range ends on {self.end}, before its start on {self.start}"
            )


DEFAULT_RULE = Rule()
DEFAULT_DATES = DateRange()
ALL_DATES = DateRange(date.min, date.max)
