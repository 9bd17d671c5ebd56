"""Column naming: the snake-case rule of the cleaning layer.

Two passes, then lower case:

1. an underscore goes before every capital that starts a capitalised word (a
   capital followed by lower-case letters), unless it is the first character;
2. an underscore goes between a lower-case letter or digit and a following
   capital.

So ``fastestLapTime`` becomes ``fastest_lap_time``, ``HTTPCode`` becomes
``http_code`` and ``fp1_date`` is unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pass 1: a capitalised word that does not start the name.
_WORD_START = r"(?<=.)([A-Z][a-z]+)"
# Pass 2: a capital right after a lower-case letter or a digit.
_CASE_STEP = r"(?<=[a-z0-9])([A-Z])"


def snake_case(name: str) -> str:
    """Snake-case one column name."""
    first = re.sub(_WORD_START, r"_\1", name, flags=re.DOTALL)
    return re.sub(_CASE_STEP, r"_\1", first).lower()


def snake_case_column(name: Column) -> Column:
    """The same rule as a Spark expression over a column of names."""
    first = F.regexp_replace(name, r"(?s)(?<=.)([A-Z][a-z]+)", r"_$1")
    return F.lower(F.regexp_replace(first, r"(?<=[a-z0-9])([A-Z])", r"_$1"))


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` to its snake-case name, keeping order."""
    return df.toDF(*[snake_case(c) for c in df.columns])
