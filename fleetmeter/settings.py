"""Settings shared by the usage jobs.

One frozen object holds every tunable: the anchor date, trailing windows,
weights, caps and ranges. Jobs take it as an argument so that a run is
reproducible and two runs with equal settings give equal results.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

# Trailing windows in days, reported for every machine.
WINDOW_DAYS: tuple[int, ...] = (10, 30, 90, 180, 365)

# Recency weights of the usage score, by window length in days.
# The 90-day window is reported but carries no weight.
SCORE_WEIGHTS: tuple[tuple[int, float], ...] = ((10, 0.5), (30, 0.3), (180, 0.1), (365, 0.1))

# Tie-break order of sources when two readings at one instant are equal
# (earlier in the list wins; any other source ranks after these).
SOURCE_PRIORITY: tuple[str, ...] = ("Bd", "W", "So")

DEFAULT_AS_OF = datetime(2026, 3, 1, 0, 0, 0)


@dataclass(frozen=True)
class UsageSettings:
    """Parameters of the usage calculation.

    as_of: anchor of the trailing windows (zone-less).
    windows: trailing window lengths in days.
    weights: (window, weight) pairs of the recency-weighted score.
    max_daily_hours: clamp of the reported daily averages.
    interval_cap_hours: hours per elapsed day an interval may be credited.
    smu_range: plausible meter range used by the cleaning jobs.
    rate_range: plausible daily-rate range used by the cleaning jobs.
    source_priority: tie-break order of sources for equal readings.
    bucket_seconds: time grain that splits each machine's series into
        independently processed slices. None, the default, takes the grain from
        each machine's row count: a machine sending a third of all rows is
        spread over thousands of tasks, and most machines are one slice.
    drop_unscored: drop machines whose weighted score is missing.
    """

    as_of: datetime = DEFAULT_AS_OF
    windows: tuple[int, ...] = WINDOW_DAYS
    weights: tuple[tuple[int, float], ...] = SCORE_WEIGHTS
    max_daily_hours: float = 24.0
    interval_cap_hours: float = 24.0
    smu_range: tuple[float, float] = (1.0, 200000.0)
    rate_range: tuple[float, float] = (0.0, 24.0)
    source_priority: tuple[str, ...] = SOURCE_PRIORITY
    bucket_seconds: int | None = None
    drop_unscored: bool = True

    def with_as_of(self, as_of: datetime | str) -> "UsageSettings":
        if isinstance(as_of, str):
            as_of = datetime.fromisoformat(as_of)
        return replace(self, as_of=as_of)


DEFAULT_SETTINGS = UsageSettings()
