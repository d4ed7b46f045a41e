"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelterstar.codes import MISSING_TOKENS


def missing_to_null(c: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Null when the value is null or exactly one of the missing-value tokens, else the value."""
    return F.when(~c.isin(*tokens), c)


def word(c: Column, index: int, sep: str = " ") -> Column:
    """The index-th (0-based) sep-separated word, or null when there are fewer words."""
    return F.get(F.split(c, sep, -1), index)
