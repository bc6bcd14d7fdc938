"""Argument validation shared by reports and jobs. Invalid values raise ``ValueError``."""

from __future__ import annotations

import datetime as dt
import re

Day = str | dt.date | None

DEFAULT_LIMIT = 10
MAX_LIMIT = 100
DEFAULT_PAGE_SIZE = 100
MAX_PAGE_SIZE = 1000
DEFAULT_SPIKE_PERCENT = 10.0


def parse_optional_date(value: Day, name: str) -> dt.date | None:
    """Parse a ``YYYY-MM-DD`` string into a date; return ``None`` for ``None`` or empty input."""
    if value is None or value == "":
        return None
    if isinstance(value, dt.date):
        return dt.date(value.year, value.month, value.day)
    error_message = f"{name} must be a real date written as YYYY-MM-DD, not {value!r}"
    if not isinstance(value, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", value):
        raise ValueError(error_message)
    try:
        return dt.date.fromisoformat(value)
    except ValueError:
        raise ValueError(error_message) from None


def parse_required_date(value: Day, name: str) -> dt.date:
    """Parse a date like :func:`parse_optional_date`, but raise if it is missing."""
    parsed_date = parse_optional_date(value, name)
    if parsed_date is None:
        raise ValueError(f"{name} is required, written as YYYY-MM-DD")
    return parsed_date


def check_count(value: int, name: str, max_value: int | None = None) -> int:
    """Validate that ``value`` is a positive integer, at most ``max_value`` if given."""
    is_integer = isinstance(value, int) and not isinstance(value, bool)
    if not is_integer or value < 1 or (max_value is not None and value > max_value):
        allowed_range = "1 or more" if max_value is None else f"from 1 to {max_value}"
        raise ValueError(
            f"{name} must be a whole number, {allowed_range}, not {value!r}"
        )
    return value


def check_limit(limit: int) -> int:
    """Validate the row limit of a top-k report."""
    return check_count(limit, "limit", MAX_LIMIT)


def check_page_size(page_size: int) -> int:
    """Validate the page size for the record browser."""
    return check_count(page_size, "page_size", MAX_PAGE_SIZE)


def check_threshold(threshold: float) -> float:
    """Validate that ``threshold`` is a percentage from 0 to 100 and return it as a float."""
    is_numeric = isinstance(threshold, (int, float)) and not isinstance(threshold, bool)
    if not is_numeric or not 0 <= threshold <= 100:
        raise ValueError(f"threshold must be a number from 0 to 100, not {threshold!r}")
    return float(threshold)
