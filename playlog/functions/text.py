"""Text normalisation that Spark has no built-in for.

Unicode normal forms are not among Spark's functions, so the name folding
used by the data-quality reports is a small vectorised pandas UDF. It is only
ever applied to the distinct song names, never to every play.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship these functions to the Python workers by value, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_text(value: str | None) -> str | None:
    """NFC form, lower-cased by Unicode default case mapping, outer white space
    removed and each inner run of white space made one space."""
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFC", value).lower().split())


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    return names.map(fold_text, na_action="ignore")
