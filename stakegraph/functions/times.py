"""Date expressions in UTC, independent of the session time zone."""

from __future__ import annotations

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    micros = f"unix_micros({timestamp})"
    return f"date_from_unix_date(int(({micros} - pmod({micros}, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY}))"


def utc_quarter(timestamp: str) -> str:
    """Return SQL for the first day of a timestamp's UTC calendar quarter."""
    return f"trunc({utc_date(timestamp)}, 'quarter')"
