"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def parse_iso_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """A valid ``yyyy-MM-dd`` text to a date, anything else to NULL
    (``2026-02-30`` and ``14/03/2026`` give NULL). Another ``fmt`` can be
    given for feeds with other layouts; then only the parser checks it."""
    col = F.col(c) if isinstance(c, str) else c
    text = col.cast("string")
    if fmt == "yyyy-MM-dd":
        # A cast reads this layout several times faster than a formatter.
        return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))
    return F.try_to_date(text, fmt)


def day_name(c: Column | str) -> Column:
    """Full English day name, NULL for a NULL date."""
    return F.get(F.array(*map(F.lit, DAY_NAMES)), F.dayofweek(c) - 1)


def is_weekend(c: Column | str) -> Column:
    """True on Saturday and Sunday, false otherwise, also for a NULL date."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.dayofweek(col).isin(1, 7), F.lit(False))


def tenure_years(since: Column | str, as_of: Column) -> Column:
    """Whole days from ``since`` to ``as_of`` over 365.25, half-even at 2 dp."""
    from staykit.functions.numbers import round_half_even

    col = F.col(since) if isinstance(since, str) else since
    return round_half_even(F.datediff(as_of, col).cast("double") / F.lit(365.25), 2)
