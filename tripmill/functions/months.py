"""Helpers for month job parameters in ``YYYY-MM`` format."""

import re
from collections.abc import Iterable

# The year that jobs process by default.
DEFAULT_YEAR = 2016

MONTH_PATTERN = r"[0-9]{4}-(?:0[1-9]|1[0-2])"


def is_month(text: str) -> bool:
    """Check whether the entire string is a valid ``YYYY-MM`` month."""
    return re.fullmatch(MONTH_PATTERN, text) is not None


def validate_months(months: Iterable[str]) -> list[str]:
    """Return the months in input order. They are used in paths, so reject invalid or repeated ones."""
    months = list(months)
    for month in months:
        if not is_month(month):
            raise ValueError(f"expected a month as YYYY-MM, got {month!r}")
    if len(set(months)) < len(months):
        raise ValueError(f"a month is named more than once in {months}")
    return months


def months_of_year(year: int = DEFAULT_YEAR) -> list[str]:
    """Return the twelve months of the year as ``YYYY-MM`` strings."""
    return [f"{year:04d}-{month:02d}" for month in range(1, 13)]


def shift_month(month: str, offset: int) -> str:
    """Add ``offset`` calendar months to a month."""
    year, index = divmod(int(month[:4]) * 12 + int(month[5:]) - 1 + offset, 12)
    return f"{year:04d}-{index + 1:02d}"
