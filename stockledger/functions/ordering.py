"""Sort keys that plain string order gets wrong."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def natural_sort_key(name: Column) -> Column:
    """Key that orders names with embedded numbers by value ('Apto 2' < 'Apto 10').

    The lower-cased name is cut into tokens of a text run followed by an optional
    digit run. Each token becomes (text, has_number, digit count, digits) with
    leading zeros dropped, so numbers of any length compare by value; a name that
    ends where another continues sorts first. Array and struct comparison in Spark
    is lexicographic, so the key sorts directly. Ties such as 'Apto 7' and
    'apto 007' need a further key.
    """
    tokens = F.regexp_extract_all(F.lower(name), F.lit(r"[^0-9]+[0-9]*|[0-9]+"), 0)

    def token_key(tok: Column) -> Column:
        text = F.regexp_extract(tok, r"^[^0-9]*", 0)
        digits = F.regexp_extract(tok, r"[0-9]*$", 0)
        stripped = F.regexp_replace(digits, r"^0+(?=[0-9])", "")
        has_number = F.length(digits) > 0
        return F.struct(
            text.alias("text"),
            has_number.alias("has_number"),
            F.when(has_number, F.length(stripped)).otherwise(F.lit(0)).alias("width"),
            stripped.alias("digits"),
        )

    return F.transform(tokens, token_key)
