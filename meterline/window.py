"""Report parameters shared by every job: the date range and the as-of date."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class ReportWindow:
    """Inclusive usage-date range plus the as-of date.

    ``as_of`` replaces "today" everywhere: it closes open price intervals
    (at ``as_of + 1 day``, 00:00 UTC), decides which mappings are active and
    anchors the trailing windows of the checks, so results are repeatable.
    """

    start: dt.date
    end: dt.date
    as_of: dt.date

    @property
    def open_price_end(self) -> dt.datetime:
        """Instant that closes a price interval with no end: the day after as_of."""
        d = self.as_of + dt.timedelta(days=1)
        return dt.datetime(d.year, d.month, d.day)

    def trailing(self, days: int = 30) -> "ReportWindow":
        """The check window: from ``as_of - days`` to ``as_of``, both inclusive."""
        return ReportWindow(self.as_of - dt.timedelta(days=days), self.as_of, self.as_of)


# The billing quarter the shipped tables cover, with the day after it as as_of.
DEFAULT_WINDOW = ReportWindow(dt.date(2025, 1, 1), dt.date(2025, 3, 31), dt.date(2025, 4, 1))
