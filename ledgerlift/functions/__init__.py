"""Column expressions: date reading, money split and name canonical forms."""

from ledgerlift.functions.dates import coerce_timestamp, month_start, normalize_date
from ledgerlift.functions.money import credit, debit

__all__ = ["coerce_timestamp", "credit", "debit", "month_start", "normalize_date"]
