"""Helpers to validate, rename and transform columns. None of them triggers a Spark job."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import DataType, StringType


class MissingColumnError(KeyError):
    """Raised when a DataFrame is missing a required column."""


def column(name: str) -> Column:
    """Reference a column by its literal `name`, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(
    df: DataFrame, names: Iterable[str], table_name: str = "the input"
) -> DataFrame:
    """Return `df` unchanged, or raise `MissingColumnError` for the first missing column."""
    existing_names = {name.lower() for name in df.columns}
    for name in names:
        if name.lower() not in existing_names:
            raise MissingColumnError(f"Column '{name}' is absent from {table_name}")
    return df


def rename(
    df: DataFrame, mapper: Mapping[str, str] | Callable[[str], str]
) -> DataFrame:
    """Rename all columns at once, allowing swaps. Raise `ValueError` on duplicate output names."""
    names = [
        mapper(old) if callable(mapper) else mapper.get(old, old) for old in df.columns
    ]
    duplicates = [
        name for name, n in Counter(name.lower() for name in names).items() if n > 1
    ]
    if duplicates:
        raise ValueError(f"Several columns would be called '{duplicates[0]}'")
    return df.toDF(*names)


def map_columns(
    df: DataFrame,
    selector: Sequence[str] | str | type[DataType],
    func: Callable[[Column], Column],
) -> DataFrame:
    """Apply `func` to the columns selected by a list of names, a glob pattern or a data type."""
    if isinstance(selector, type):
        names = [
            field.name for field in df.schema if isinstance(field.dataType, selector)
        ]
    elif isinstance(selector, str):
        names = [name for name in df.columns if fnmatchcase(name, selector)]
    else:
        names = list(selector)
        require_columns(df, names)
    return df.withColumns({name: func(column(name)) for name in names})


def fill_null_strings(df: DataFrame) -> DataFrame:
    """Replace null strings with empty strings, for statistical software with no null string."""
    return map_columns(df, StringType, lambda col: coalesce(col, lit("")))
