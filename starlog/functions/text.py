"""Text normalization for free-text keys such as tags and titles."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_SPACE_RUN = re.compile(r"\s+")


def normalize_key(text: str | None) -> str | None:
    """NFKC form, lower case by Unicode rules, ends trimmed, inner space runs
    made one space. Accents, punctuation and emoji are kept."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text).lower()
    return _SPACE_RUN.sub(" ", folded).strip()


@pandas_udf(StringType())
def _normalize_batch(values: pd.Series) -> pd.Series:
    # The same text often repeats within a batch; it is normalized once.
    codes, texts = pd.factorize(values)
    keys = [*map(normalize_key, texts), None]
    return pd.Series([keys[code] for code in codes], dtype=object)


def normalized(col: Column | str) -> Column:
    """Normalized text key of a string column (see normalize_key).

    Unicode compatibility normalization has no Spark built-in, so this runs
    as an Arrow-batched pandas UDF; callers apply it once per row and group on
    the result with built-ins.
    """
    c = F.col(col) if isinstance(col, str) else col
    return _normalize_batch(c)
