"""Text shaping for dashboard tables and the Markdown report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def short_id(c: Column, keep: int = 8) -> Column:
    """First ``keep`` characters followed by ``...``; null stays null."""
    return F.concat(F.substring(c, 1, keep), F.lit("..."))


def thousands(c: Column, decimals: int = 0) -> Column:
    """Number with thousands separators (1,234 or 1,234.50); null prints n/a."""
    return F.when(c.isNull(), F.lit("n/a")).otherwise(F.format_number(c, decimals))


def plain(c: Column, decimals: int = 2) -> Column:
    """Number with a fixed count of decimals and no separators; null prints n/a."""
    return F.when(c.isNull(), F.lit("n/a")).otherwise(F.format_string(f"%.{decimals}f", c))


def euros(text: Column) -> Column:
    """Append the euro sign unless the value is missing."""
    return F.when(text == "n/a", text).otherwise(F.concat(text, F.lit("€")))


def report_time(ts: Column) -> Column:
    """Report stamp as day/month/year hour:minute."""
    return F.date_format(ts, "dd/MM/yyyy HH:mm")
