"""SQL window clauses for time series."""

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class TimeSeriesWindow:
    """A window specification partitioned by series and ordered by date.

    Each series is processed in a single task. Operators therefore aggregate to one row per series
    and date first, so partition size is bounded by the number of dates rather than the raw row count.
    """

    order: str
    keys: Sequence[str] = ("ts_code",)

    def _over(self, frame: str = "") -> str:
        partition = f"PARTITION BY {', '.join(self.keys)}" if self.keys else ""
        return f"OVER ({partition} ORDER BY {self.order} {frame})"

    @property
    def ordered(self) -> str:
        """Window with no explicit frame, for ``lag``, ``lead`` and ``row_number``."""
        return self._over()

    @property
    def so_far(self) -> str:
        """Expanding window over all rows up to and including the current row."""
        return self._over("ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")

    @property
    def before(self) -> str:
        """Expanding window over all rows before the current row."""
        return self._over("ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")

    @property
    def whole(self) -> str:
        """Unbounded window over all rows of the series."""
        return self._over("ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING")
