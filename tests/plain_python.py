"""Pure-Python reference parsers used to cross-check the Spark expressions."""

import re
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal


def sheet_time(text: str | None) -> datetime | None:
    text = (text or "").strip(" ")
    iso_match = re.fullmatch(
        r"(\d{4})-(\d\d)-(\d\d)(?: (\d\d):(\d\d):(\d\d))?", text, re.ASCII
    )
    mdy_match = re.fullmatch(r"(\d\d?)/(\d\d?)/(\d{4})", text, re.ASCII)
    if not iso_match and not mdy_match:
        return None
    try:
        return datetime(
            *map(int, iso_match.groups("0") if iso_match else mdy_match.group(3, 1, 2))
        )
    except ValueError:
        return None


def mixed_date(text: str | None) -> date | None:
    excel_serial = _parse_decimal(text)
    if excel_serial is not None and "+" not in text and 1 <= excel_serial < 2958466:
        return date(1899, 12, 30) + timedelta(days=int(excel_serial))
    timestamp = sheet_time(text)
    return timestamp and timestamp.date()


def amount(text: str | None) -> Decimal | None:
    number = _parse_decimal(text and text.replace(",", ""))
    if number is None or abs(number) >= Decimal("9999999999999999.995"):
        return None
    return number.quantize(Decimal("0.01"), ROUND_HALF_UP)


def whole_days(text: str | None) -> int | None:
    number = _parse_decimal(text)
    return (
        int(number) if number is not None and -(2**31) <= int(number) < 2**31 else None
    )


def _parse_decimal(text: str | None) -> Decimal | None:
    match = re.fullmatch(r" *[+-]?\d+(\.\d+)? *", text or "", re.ASCII)
    return Decimal(text) if match else None
