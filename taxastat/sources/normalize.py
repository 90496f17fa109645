"""Text clean-up applied on input and before publishing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from taxastat.config import TRIM_CHARS


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def trim_ws(c: Column | str) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends; inner text stays."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(TRIM_CHARS))


def trim_text(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Trim every string column (or the named ones). Nulls stay null, '' stays ''."""
    cols = string_columns(df) if columns is None else list(columns)
    chars = F.lit(TRIM_CHARS)
    return df.withColumns({c: F.btrim(F.col(c), chars) for c in cols}) if cols else df


def blank_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn exactly-empty strings into nulls in every string column (or the named ones).

    Non-string columns are left alone: comparing a number with '' is not defined.
    """
    cols = string_columns(df) if columns is None else list(columns)
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in cols}) if cols else df
