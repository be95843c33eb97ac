"""Text folding for comparing catalog names."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_SPACES = re.compile(r"\s+")

# The folding runs in Python workers; shipping this module's code with the task
# means executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_text(s: str | None) -> str | None:
    """Compatibility decomposition, combining marks removed, lower case, blank runs
    collapsed to one space, trimmed."""
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFKD", s)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return _SPACES.sub(" ", bare.lower()).strip()


@pandas_udf(StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Vectorised ``fold_text`` (Spark has no Unicode normalisation built in)."""
    return names.map(fold_text, na_action="ignore")
