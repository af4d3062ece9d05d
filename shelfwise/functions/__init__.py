"""Column expressions: dates, money, labels, numbers and search patterns."""

from shelfwise.functions.columns import (
    BILL_NO_PATTERN, ISO_DATE_PATTERN, MONEY, RUPEE, WALK_IN, as_date, batch_number,
    bill_number, blank_to_null, contains_literal, contains_pattern, format_datetime,
    format_money, html_escape, iso_date, like_contains, medicine_label, money, money_text,
    or_default, utc_date,
)

__all__ = [
    "BILL_NO_PATTERN", "ISO_DATE_PATTERN", "MONEY", "RUPEE", "WALK_IN", "as_date",
    "batch_number", "bill_number", "blank_to_null", "contains_literal", "contains_pattern",
    "format_datetime", "format_money", "html_escape", "iso_date", "like_contains",
    "medicine_label", "money", "money_text", "or_default", "utc_date",
]
