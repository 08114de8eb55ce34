"""Schema checks and column-level cleaning steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from padron.functions.text import MISSING_TOKENS, blank_missing


def column_presence(
    columns: Iterable[str], required: Mapping[str, tuple[str, ...]]
) -> list[tuple[str, bool]]:
    """For each required column, whether it or one of its alternatives exists."""
    have = set(columns)
    return [(name, any(alt in have for alt in (name, *alts))) for name, alts in required.items()]


def require_columns(
    df: DataFrame, required: Mapping[str, tuple[str, ...]] | Iterable[str], table: str
) -> DataFrame:
    """Raise ValueError naming the table and column when a required column is absent.

    ``required`` maps a column to alternative names that also satisfy it, or is a
    plain list of names.  Only the schema is inspected; no rows are read.
    """
    if not isinstance(required, Mapping):
        required = {name: () for name in required}
    for name, present in column_presence(df.columns, required):
        if not present:
            raise ValueError(f"{table} must include column '{name}'")
    return df


def transform_if_present(
    df: DataFrame, names: Iterable[str], step: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``step`` to each listed column that exists; other columns pass through."""
    present = [n for n in names if n in df.columns]
    return df.withColumns({n: step(F.col(n)) for n in present}) if present else df


def coalesce_alias(
    df: DataFrame, target: str, alias: str, origin: str | None = None
) -> DataFrame:
    """Merge ``alias`` into ``target``: target when not NULL, otherwise alias.

    The alias column is dropped.  With ``origin`` set, a column of that name
    tells which of the two names supplied the value (NULL when neither did).
    """
    has_t, has_a = target in df.columns, alias in df.columns
    t = F.col(target) if has_t else F.lit(None).cast("string")
    a = F.col(alias) if has_a else F.lit(None).cast("string")
    new = {target: F.coalesce(t, a)}
    if origin:
        new[origin] = F.when(t.isNotNull(), F.lit(target)).when(a.isNotNull(), F.lit(alias))
    out = df.withColumns(new)
    return out.drop(alias) if has_a else out


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def fill_missing_text(df: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Turn NULL and missing-value tokens into "" in every text column."""
    return df.withColumns({c: blank_missing(F.col(c), tokens) for c in string_columns(df)})
