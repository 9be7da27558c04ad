"""Number parsing and the two rounding rules used by the reports.

Spark's ``round`` and ``bround`` round the decimal text of a double, so
``bround(1.015, 2)`` gives 1.02, while the reports round the binary value:
1.015 is stored as 1.01499..., which gives 1.01. Scaling first and rounding
the scaled double reproduces the reports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent. No hex, no suffixes, no NaN/Infinity.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Outer white space, Unicode-aware (Spark's trim only removes ASCII spaces).
OUTER_SPACE_PATTERN = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, places: int) -> Column:
    """Round the binary double half to even at ``places`` decimals."""
    scale = float(10**places)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def round_half_away(c: Column | str, places: int) -> Column:
    """Round the binary double half away from zero at ``places`` decimals."""
    scale = float(10**places)
    return F.round(_col(c).cast("double") * F.lit(scale), 0) / F.lit(scale)


def round_mean_half_away(c: Column | str, places: int, scale: int = 10) -> Column:
    """Round a mean of decimal-valued measures half away from zero on its
    decimal value: the double is first fixed at ``scale`` decimals, which
    recovers a mean such as 0.53885 exactly, so the result does not depend
    on the order in which partial sums were added."""
    return F.round(_col(c).cast(f"decimal(38,{scale})"), places).cast("double")


def strip_outer(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and newlines included."""
    return F.regexp_replace(_col(c), OUTER_SPACE_PATTERN, "")


def parse_decimal(c: Column | str) -> Column:
    """Text to double when it is a plain decimal number, else NULL. White
    space is looked for only where the text as it stands is no number."""
    text = _col(c).cast("string")
    stripped = strip_outer(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")).when(
        stripped.rlike(DECIMAL_PATTERN), stripped.try_cast("double")
    )


def parse_currency(c: Column | str) -> Column:
    """``$1,234.00`` to 1234.0: every ``$`` and ``,`` removed, then parsed."""
    return parse_decimal(F.translate(_col(c), "$,", ""))


def parse_percent(c: Column | str) -> Column:
    """``95%`` to 0.95; a bare number is divided by 100 as well."""
    return parse_decimal(F.translate(_col(c), "%", "")) / F.lit(100.0)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Division that gives NULL for a zero or NULL denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
