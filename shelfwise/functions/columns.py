"""Column expressions shared by the operators.

Every function returns a ``Column`` built from Spark's own functions, so all of them stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Text dates must be exactly four-digit year, two-digit month and day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Bill numbers: "INV-", fourteen digits (yyyyMMddHHmmss), optionally "-n" with n >= 2.
BILL_NO_PATTERN = r"^INV-[0-9]{14}(-([2-9]|[1-9][0-9]+))?$"

WALK_IN = "Walk-in Customer"
RUPEE = "₹"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c) -> Column:
    """Parse text as YYYY-MM-DD naming a real calendar day; null otherwise."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def money(c) -> Column:
    """Round a floating-point amount half-up to cents as DECIMAL(18,2).

    The double is first read at its shortest decimal form, so stored noise such as
    ``751.5399999999`` becomes 751.54 and ``2.675`` becomes 2.68.
    """
    return F.round(_col(c).cast("decimal(38,9)"), 2).cast(MONEY)


def money_text(c) -> Column:
    """Money as plain text with two decimals, a minus sign when negative, no grouping."""
    return _col(c).cast(MONEY).cast("string")


def format_money(c) -> Column:
    """Rupee sign and two decimals, null shown as zero."""
    return F.concat(F.lit(RUPEE), money_text(F.coalesce(_col(c).cast(MONEY), F.lit(0).cast(MONEY))))


def blank_to_null(c) -> Column:
    """Null for null or empty text (blanks stay)."""
    c = _col(c)
    return F.when(c != "", c)


def or_default(c, default: str) -> Column:
    """The text, or ``default`` when it is null or empty."""
    return F.coalesce(blank_to_null(c), F.lit(default))


def medicine_label(name, strength) -> Column:
    """Name, a space, then strength; the space stays when strength is null."""
    return F.concat(F.coalesce(_col(name), F.lit("")), F.lit(" "), F.coalesce(_col(strength), F.lit("")))


def batch_number(added, name, expiry) -> Column:
    """Batch number: date added, medicine name and expiry joined by underscores."""
    return F.concat(_col(added).cast("string"), F.lit("_"), _col(name), F.lit("_"), _col(expiry).cast("string"))


def bill_number(ts, seq=None) -> Column:
    """``INV-yyyyMMddHHmmss``, with ``-n`` appended for the n-th bill (n >= 2) in one second."""
    base = F.concat(F.lit("INV-"), F.date_format(_col(ts), "yyyyMMddHHmmss"))
    if seq is None:
        return base
    seq = _col(seq)
    return F.when(seq <= 1, base).otherwise(F.concat(base, F.lit("-"), seq.cast("string")))


def format_datetime(ts) -> Column:
    """Day, short month, year, hour and minute (``05 Jun 2026, 02:30 PM``); ``-`` for null."""
    return F.coalesce(F.date_format(_col(ts), "dd MMM yyyy, hh:mm a"), F.lit("-"))


def like_contains(q: str) -> str:
    """A LIKE pattern matching text that contains ``q``.

    ``%`` and ``_`` in ``q`` keep their wildcard meaning; a backslash is literal.
    """
    return "%" + (q or "").replace("\\", "\\\\") + "%"


def contains_pattern(c, q: str) -> Column:
    """Case-insensitive LIKE search for ``q`` anywhere in the text; nulls never match."""
    if not q:
        return F.lit(True)
    return F.coalesce(_col(c).ilike(like_contains(q)), F.lit(False))


def contains_literal(c, term: str) -> Column:
    """Case-insensitive literal substring test; nulls never match."""
    if not term:
        return F.lit(True)
    return F.coalesce(F.lower(_col(c)).contains(F.lower(F.lit(term))), F.lit(False))


def html_escape(c) -> Column:
    """Escape ``& < > " '`` for safe insertion into HTML."""
    c = F.coalesce(_col(c).cast("string"), F.lit(""))
    for raw, safe in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        c = F.replace(c, F.lit(raw), F.lit(safe))
    return c


def utc_date(ts) -> Column:
    """Calendar date of a UTC wall-clock timestamp."""
    return F.to_date(_col(ts))


def as_date(value) -> Column:
    """A date literal from ``datetime.date`` or ISO text; a Column is used as it is."""
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("date")
