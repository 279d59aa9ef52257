"""Filter predicates built from configuration.

A configuration maps each column to ``value``, ``operator``, ``type``, ``format`` and ``increment``. An increment
of zero or less is a lookback: the operator is applied to the value offset by that amount. A positive increment selects
a window that starts after the value and ignores the operator. Bounds are literals, which enables partition pruning.
"""

import calendar
import operator
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal, InvalidOperation
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwharf.errors import ConfigurationError
from feedwharf.functions.quoting import quote_identifier

# Defaults for settings omitted from an entry.
DEFAULTS = {
    "value": "20220524000000000",
    "operator": ">",
    "increment": 0,
    "type": "datetime",
    "format": "%Y%m%d%H%M%S%f",
}

COMPARISONS = {
    "=": operator.eq,
    "==": operator.eq,
    "!=": operator.ne,
    "<>": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "like": F.like,
    "not like": lambda column, pattern: ~F.like(column, pattern),
    "rlike": F.rlike,
}


@dataclass(frozen=True)
class Bounds:
    """A configured predicate: ``column <comparison> end``, plus ``column > start`` for a window."""

    comparison: str
    end: Any
    start: Any = None

    @classmethod
    def from_config(cls, entry: Mapping[str, Any]) -> "Bounds":
        settings = {**DEFAULTS, **entry}
        try:
            increment = (
                0 if settings["type"] == "string" else int(settings["increment"])
            )
            get_bounds = _BOUNDS_BY_TYPE.get(settings["type"], _get_untyped_bounds)
            start, end = get_bounds(
                str(settings["value"]), increment, settings["format"]
            )
        except (ValueError, OverflowError) as error:
            raise ConfigurationError(
                f"Cannot build a condition from {dict(entry)}: {error}"
            ) from error
        if increment > 0:
            return cls("<=", end, start)
        comparison = settings["operator"].strip().lower()
        if comparison not in COMPARISONS:
            raise ConfigurationError(
                f"Unknown operator {comparison!r}; use one of {list(COMPARISONS)}"
            )
        return cls(comparison, end)

    def applied_to(self, column_name: str) -> Column:
        column = F.col(quote_identifier(column_name))
        condition = COMPARISONS[self.comparison](column, F.lit(self.end))
        return (
            condition
            if self.start is None
            else (column > F.lit(self.start)) & condition
        )


def build_filter_condition(config: Mapping[str, Mapping[str, Any]]) -> Column:
    """Combine all configured predicates with AND."""
    conditions = [
        Bounds.from_config(entry).applied_to(column_name)
        for column_name, entry in config.items()
    ]
    return reduce(operator.and_, conditions, F.lit(True))


def _get_string_bounds(value: str, increment: int, layout: str) -> tuple[str, str]:
    return value, value


def _get_numeric_bounds(value: str, increment: int, layout: str) -> tuple[int, int]:
    return int(value), int(value) + increment


def _get_date_bounds(value: str, increment: int, layout: str) -> tuple[str, str]:
    return value, _format_with_same_precision(
        value, datetime.strptime(value, layout) + timedelta(days=increment), layout
    )


def _get_month_bounds(value: str, increment: int, layout: str) -> tuple[str, str]:
    """Return bounds starting at the previous month end. A window covers the value's month plus ``increment`` more."""
    timestamp = datetime.strptime(value, layout)
    start = _get_month_end(timestamp, -1)
    end = _get_month_end(timestamp, increment if increment > 0 else increment - 1)
    return _format_with_same_precision(
        value, start, layout
    ), _format_with_same_precision(value, end, layout)


def _get_untyped_bounds(value: str, increment: int, layout: str) -> tuple[Any, Any]:
    """Parse an untyped value as a number if possible, else as an optionally quoted string. No offset is applied."""
    for numeric_type in (int, Decimal):
        try:
            return numeric_type(value), numeric_type(value)
        except (ValueError, InvalidOperation):
            continue
    text = value[1:-1] if len(value) > 1 and value[0] == value[-1] == "'" else value
    return text, text


def _get_month_end(timestamp: datetime, month_offset: int) -> datetime:
    year, month = divmod(timestamp.year * 12 + timestamp.month - 1 + month_offset, 12)
    return timestamp.replace(
        year=year, month=month + 1, day=calendar.monthrange(year, month + 1)[1]
    )


def _format_with_same_precision(value: str, timestamp: datetime, layout: str) -> str:
    """Format a timestamp with the fractional-second precision of ``value``, because bounds compare as strings."""
    text = timestamp.strftime(layout)
    extra_digits = len(text) - len(value)
    if "%f" not in layout or extra_digits <= 0:
        return text
    return timestamp.strftime(layout.replace("%f", f"{timestamp:%f}"[:-extra_digits]))


_BOUNDS_BY_TYPE = {
    "string": _get_string_bounds,
    "numeric": _get_numeric_bounds,
    "date": _get_date_bounds,
    "datetime": _get_date_bounds,
    "month": _get_month_bounds,
}
