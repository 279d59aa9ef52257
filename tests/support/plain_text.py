"""Pure-Python reference implementation of the parsing and casting rules. Shares no code with the library."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal


def parse_csv(text: str, delimiter: str) -> list[list[str]]:
    """Parse delimited text into rows, including the header and skipping empty lines."""
    text = text.removeprefix("\ufeff")
    rows, pos = [], 0
    while pos < len(text):
        start, fields = pos, []
        while True:
            field, pos = _parse_field(text, pos, delimiter)
            fields.append(field)
            if not text.startswith(delimiter, pos):
                break
            pos += len(delimiter)
        if pos > start:
            rows.append(fields)
        pos += 2 if text.startswith("\r\n", pos) else 1
    return rows


def _parse_field(text: str, pos: int, delimiter: str) -> tuple[str, int]:
    value = ""
    if text.startswith('"', pos):
        end = pos + 1
        while end < len(text) and (text[end] != '"' or text.startswith('""', end)):
            end += 2 if text[end] == '"' else 1
        if end < len(text):
            value = text[pos + 1 : end].replace('""', '"')
            pos = end + 1
    start = pos
    while pos < len(text) and not text.startswith((delimiter, "\n", "\r\n"), pos):
        pos += 1
    return value + text[start:pos], pos


def parse_date(text: str) -> date | None:
    try:
        return (
            date(int(text[:4]), int(text[4:6]), int(text[6:]))
            if re.fullmatch("[0-9]{8}", text)
            else None
        )
    except ValueError:
        return None


def read(text: str | None, dtype: str):
    """Cast a string to the given data type, returning None if the cast fails."""
    if text is None or dtype == "string":
        return text
    text = text.strip(" ")
    if not text.isascii():
        return None
    if dtype == "bigint":
        return (
            int(text)
            if re.fullmatch(r"[+-]?\d+", text) and -(2**63) <= int(text) < 2**63
            else None
        )
    if dtype == "boolean":
        true_values = dict.fromkeys(["-1", "1", "true", "t", "yes", "y"], True)
        return (true_values | dict.fromkeys(["0", "false", "f", "no", "n"], False)).get(
            text.lower()
        )
    if dtype in ("timestamp", "date"):
        timestamp = _parse_timestamp(text)
        return timestamp.date() if timestamp and dtype == "date" else timestamp
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", text):
        return None
    if dtype == "double":
        return float(text)
    amount = Decimal(text).quantize(
        Decimal("0.00001"), context=Context(prec=len(text) + 9, rounding=ROUND_HALF_UP)
    )
    return amount + 0 if abs(amount) < 10**13 else None


def _parse_timestamp(text: str) -> datetime | None:
    try:
        if match := re.fullmatch(
            r"(\d{4})-(\d\d)-(\d\d)(?: (\d\d):(\d\d):(\d\d))?", text
        ):
            return datetime(*map(int, match.groups("0")))
        if match := re.fullmatch(r"(\d\d?)/(\d\d?)/(\d{4}) (\d\d?):(\d\d)", text):
            return datetime(*map(int, match.group(3, 1, 2, 4, 5)))
    except ValueError:
        pass
    return None


def format_row(values: list) -> str:
    fields = (
        str(value).lower() if isinstance(value, bool) else value for value in values
    )
    return "|".join("" if field is None else str(field) for field in fields)


def ascii_lower(text: str) -> str:
    return "".join(char.lower() if char.isascii() else char for char in text)
