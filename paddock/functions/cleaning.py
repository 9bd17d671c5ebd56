"""Cleaning steps shared by every silver job.

Each function maps a DataFrame to a DataFrame (use them with
``DataFrame.transform``) or builds a Column, and stays inside built-in Spark
expressions so that whole-stage code generation covers them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The two-character text that marks a missing value in the source CSV files.
MISSING_MARKER = "\\N"


def trim_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Strip outer space characters from ``columns`` in place; tabs stay."""
    return df.withColumns({c: F.trim(F.col(c)) for c in columns})


def null_markers(df: DataFrame, marker: str = MISSING_MARKER) -> DataFrame:
    """Turn string cells exactly equal to ``marker`` into NULL.

    Padded markers, markers inside longer text and empty strings are kept.
    """
    string_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not string_cols:
        return df
    return df.withColumns({
        c: F.when(F.col(c) == F.lit(marker), F.lit(None).cast("string")).otherwise(F.col(c))
        for c in string_cols
    })


def drop_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Remove columns that the cleaned table does not keep."""
    return df.drop(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Give columns new names, for example to keep clashing measures apart."""
    return df.withColumnsRenamed(dict(mapping))


def display_name(forename: Column | str, surname: Column | str) -> Column:
    """Forename, one space, surname; NULL when either part is NULL."""
    first = F.col(forename) if isinstance(forename, str) else forename
    last = F.col(surname) if isinstance(surname, str) else surname
    return F.concat(first, F.lit(" "), last)


def is_missing_text(column: Column) -> Column:
    """True for a NULL cell or the missing marker after trimming outer spaces."""
    return column.isNull() | (F.trim(column) == F.lit(MISSING_MARKER))
