"""Date expressions: strict parsing, month arithmetic and day-of-month bitsets."""

from datetime import date

COMPACT_DATE_FORMAT = "yyyyMMdd"
ISO_DATE_FORMAT = "yyyy-MM-dd"


def date_literal(day: date) -> str:
    """Return a SQL date literal."""
    return f"DATE'{day.isoformat()}'"


def parse_date(text: str, pattern: str = COMPACT_DATE_FORMAT) -> str:
    """Return SQL that parses a date. Nulls are preserved; malformed values fail the job regardless of ANSI mode."""
    if pattern == COMPACT_DATE_FORMAT:
        # This runs on every raw row, and integer arithmetic is three times as fast as the general parser.
        date_int = f"try_cast({text} AS INT)"
        all_digits = f"({date_int} >= 10000000 OR string({text}) RLIKE '^[0-9]{{8}}')"
        parsed = (
            f"IF(octet_length(string({text})) = 8 AND {all_digits},"
            f" make_date({date_int} DIV 10000, {date_int} DIV 100 % 100, {date_int} % 100), NULL)"
        )
    else:
        parsed = f"try_to_date({text}, '{pattern}')"
    error_expr = f"raise_error(concat('Malformed date, expected {pattern}: ', {text}))"
    return f"coalesce({parsed}, IF({text} IS NULL, NULL, {error_expr}))"


def format_compact_date(day: str) -> str:
    """Return SQL that formats a date as ``COMPACT_DATE_FORMAT``.

    Uses arithmetic because the general formatter is much slower.
    """
    return (
        f"lpad(string(10000 * year({day}) + 100 * month({day}) + day({day})), 8, '0')"
    )


def month_end_after(day: str, months: int | str) -> str:
    """Return SQL for the last day of the month that is ``months`` months after ``day``."""
    return f"last_day(add_months({day}, {months}))"


def calendar_months_between(start_date: str, end_date: str) -> str:
    """Return SQL for the number of calendar months from ``start_date`` to ``end_date``, ignoring the day of month."""
    return f"(12 * (year({end_date}) - year({start_date})) + month({end_date}) - month({start_date}))"


def day_bitset_agg(day: str) -> str:
    """Return SQL that aggregates the days of one month into a bitset, with day 1 as the least significant bit.

    This finds distinct days while shuffling one integer per month instead of one row per day.
    """
    return f"bit_or(shiftleft(1L, day({day}) - 1))"


def bitset_to_dates(bitset: str, month_end: str) -> str:
    """Return SQL that expands a day-of-month bitset into an array of dates."""
    set_bits = f"filter(sequence(0, 30), bit -> bit_get({bitset}, bit) = 1)"
    return f"transform({set_bits}, bit -> date_add(trunc({month_end}, 'MM'), bit))"


def latest_date_in_bitset(bitset: str, max_date: str) -> str:
    """Return SQL for the latest date on or before ``max_date`` in that month's bitset, or null if there is none."""
    masked_bits = f"nullif({bitset} & (shiftleft(1L, day({max_date})) - 1), 0)"
    return f"date_add(trunc({max_date}, 'MM'), length(bin({masked_bits})) - 1)"
