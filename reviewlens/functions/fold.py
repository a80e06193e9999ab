"""ASCII folding of labels for charts: NFKD decomposition, then non-ASCII removed.

Spark has no Unicode normalisation function, so this is a vectorised Pandas UDF.
It is meant for short label columns after a limit, not for bulk text.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_text(value: str | None) -> str | None:
    """Fold one string; ``None`` stays ``None``."""
    if value is None:
        return None
    return unicodedata.normalize("NFKD", value).encode("ascii", "ignore").decode("ascii")


def _fold_series(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None or (isinstance(v, float) and pd.isna(v)) else fold_text(v))


def ascii_fold(c: Column | str) -> Column:
    """NFKD-decompose a string column and drop every non-ASCII character."""
    fold = F.pandas_udf(_fold_series, "string")
    return fold(F.col(c) if isinstance(c, str) else c)
