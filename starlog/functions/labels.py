"""Multi-valued labels stored as delimited text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(col: Column | str, sep: str = "|") -> Column:
    """Array of the pieces of a delimited string, split at every separator.

    The separator is matched literally. Pieces are not trimmed or
    de-duplicated, an empty string gives one empty piece and NULL gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, re.escape(sep), -1)
