"""Text expressions: title case for categories and review normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staykit.functions.numbers import strip_outer

# Split before every letter that follows a non-letter; each piece then starts
# with its only word-initial letter.
_WORD_START = r"(?<=\P{L})(?=\p{L})"

# A markup tag: '<', anything but '>' or a newline, then '>'.
MARKUP_TAG_PATTERN = r"<[^>\n]*>"
NON_LETTER_RUN_PATTERN = r"[^a-z]+"


def title_case(c: Column | str) -> Column:
    """Upper-case a letter at the start or after any non-letter, lower-case
    every other letter (``entire HOME/apt`` -> ``Entire Home/Apt``,
    ``o'neil 2nd`` -> ``O'Neil 2Nd``). NULL stays NULL.

    Spark's ``initcap`` only starts words after spaces, hence the split."""
    col = F.col(c) if isinstance(c, str) else c
    pieces = F.split(col, _WORD_START)
    titled = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.when(col.isNotNull(), F.array_join(titled, ""))


def clean_category(c: Column | str) -> Column:
    """Trim outer white space, then title-case."""
    return title_case(strip_outer(c))


def normalise_review_text(c: Column | str) -> Column:
    """Lower case, tags to spaces, every non a-z run to one space, trimmed.
    NULL becomes the empty string. Entities are left undecoded, so
    ``café &amp;`` becomes ``caf amp``."""
    col = F.col(c) if isinstance(c, str) else c
    text = F.lower(F.coalesce(col, F.lit("")))
    text = F.regexp_replace(text, MARKUP_TAG_PATTERN, " ")
    text = F.regexp_replace(text, NON_LETTER_RUN_PATTERN, " ")
    return F.trim(text)
