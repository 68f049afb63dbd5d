"""Text columns: message normalisation and word tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from usagekit.functions.columns import col_of

# Unicode punctuation (\p{P}), ASCII punctuation and symbols (\p{Punct}) and
# Unicode white space, removed so message variants group together.
STRIP_ALL = r"[\p{P}\p{Punct}\p{IsWhite_Space}]"
# Punctuation only: Unicode punctuation and ASCII punctuation/symbols.
STRIP_PUNCTUATION = r"[\p{P}\p{Punct}]"


def normalize_message(c: str | Column, keep_space: bool = False) -> Column:
    return F.regexp_replace(col_of(c), STRIP_PUNCTUATION if keep_space else STRIP_ALL, "")


def space_tokens(c: str | Column) -> Column:
    """Split on single spaces and drop the empty tokens that repeated or edge spaces leave."""
    return F.filter(F.split(col_of(c), " "), lambda t: t != "")
