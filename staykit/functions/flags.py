"""Three-valued flags from token lists.

A plain cast to boolean also accepts ``y`` and ``n``, so every vocabulary is
spelt out. Any other token gives NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from staykit.functions.numbers import strip_outer

# Raw scrape flags: exactly 't' or 'f'.
STRICT_TRUE = ("t",)
STRICT_FALSE = ("f",)

# Superhost flag as written by hand or by other tools, compared lower-cased
# and trimmed.
LENIENT_TRUE = ("t", "true", "1", "yes")
LENIENT_FALSE = ("f", "false", "0", "no")


def token_flag(
    c: Column | str,
    true_tokens: Sequence[str],
    false_tokens: Sequence[str],
    normalise: bool = False,
) -> Column:
    """True for a token of ``true_tokens``, false for one of ``false_tokens``,
    NULL otherwise. With ``normalise`` the text is trimmed and lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    text = col.cast("string")
    if normalise:
        text = F.lower(strip_outer(text))
    return F.when(text.isin(*true_tokens), F.lit(True)).when(text.isin(*false_tokens), F.lit(False))


def strict_flag(c: Column | str) -> Column:
    return token_flag(c, STRICT_TRUE, STRICT_FALSE)


def lenient_flag(c: Column | str) -> Column:
    return token_flag(c, LENIENT_TRUE, LENIENT_FALSE, normalise=True)
