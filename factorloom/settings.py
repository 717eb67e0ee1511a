"""Configuration for a study's index, date ranges and trading parameters."""

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Study:
    """The index and date ranges of a study. All bounds are inclusive.

    Extracts are ingested from ``data_start`` to ``data_end``. Models are trained on data from
    ``train_start`` onward and tested on the months after ``train_end`` through ``test_end``.
    Portfolios are valued from the day after ``train_end`` through ``backtest_end``.
    """

    index_code: str = "MAIN.IX"
    data_start: date = date(2010, 1, 1)
    data_end: date = date(2023, 10, 30)
    train_start: date = date(2013, 1, 31)
    train_end: date = date(2021, 1, 31)
    test_end: date = date(2023, 8, 31)
    backtest_end: date = date(2023, 9, 30)

    def __post_init__(self) -> None:
        if self.data_start > self.data_end:
            raise ValueError("data_start must not be after data_end")
        if not self.train_start <= self.train_end <= self.test_end:
            raise ValueError(
                "train_start, train_end and test_end must be in this order"
            )

    @property
    def backtest_start(self) -> date:
        """The first day after the initial training period."""
        return self.train_end + timedelta(days=1)


@dataclass(frozen=True)
class Terms:
    """Trading parameters: initial capital, the fraction invested, and commission and slippage rates."""

    capital: float = 100_000_000.0
    exposure: float = 0.95
    commission: float = 0.0003
    slippage: float = 0.0001


DEFAULT_STUDY = Study()
DEFAULT_TERMS = Terms()
