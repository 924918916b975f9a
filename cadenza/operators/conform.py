"""Projection, renaming and conversion of rows to a target table's names and types.

Conversions follow the load semantics of the staged tables: a blank value for a non-text
column becomes NULL, fractions going into a scale-0 decimal round half away from zero, and
any other value that does not fit fails the job (ANSI casts), so a bad batch never loads.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.specs import TableSpec

# Log field renames from the player's camel case to the star's snake case.
SNAKE_CASE = {
    "firstName": "first_name",
    "lastName": "last_name",
    "itemInSession": "item_in_session",
    "sessionId": "session_id",
    "userAgent": "user_agent",
    "userId": "user_id",
}


def rename(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Select, order and rename columns: ``[(source, target), ...]`` in output order."""
    pairs = list(mapping.items()) if isinstance(mapping, Mapping) else list(mapping)
    return df.select(*[F.col(src).alias(dst) for src, dst in pairs])


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename columns by position, as a load that ignores source names does."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def to_snake_case(df: DataFrame, drop: Sequence[str] = ("log_file",)) -> DataFrame:
    """Log columns under the star's snake-case names, in source order, minus ``drop``."""
    return df.select(*[F.col(c).alias(SNAKE_CASE.get(c, c)) for c in df.columns if c not in drop])


def convert(value: Column, source: T.DataType, target: T.DataType,
            exponent_text: bool = False) -> Column:
    """Convert one column to ``target`` the way a typed load does.

    Blank text going into a non-text column becomes NULL. The cast is ANSI, so a value that
    does not fit raises an error instead of becoming NULL. With ``exponent_text``, text such as
    ``1.76507E+12`` loads into an integer column as its value (1765070000000).
    """
    if source == target:
        return value
    if isinstance(source, T.StringType) and not isinstance(target, T.StringType):
        value = F.nullif(value, F.lit(""))
        if exponent_text and isinstance(target, (T.IntegerType, T.LongType, T.ShortType)):
            plain = value.rlike(r"^[+-]?[0-9]+$")
            number = value.cast(T.DecimalType(38, 10))
            # A fraction goes through the plain cast, which refuses it.
            return F.when(~plain & (number == F.floor(number)), number.cast(target)).otherwise(
                value.cast(target))
    return value.cast(target)


def conform(df: DataFrame, spec: TableSpec, by_position: bool = False,
            enforce: bool = True, exponent_text: bool = False) -> DataFrame:
    """Conform rows to ``spec``: match columns by name (or by position), convert types and,
    when ``enforce`` is set, fail on NULL required columns and over-long text."""
    target = spec.schema
    if by_position:
        if len(df.columns) != len(target.fields):
            raise ValueError(
                f"{spec.name}: {len(df.columns)} columns for {len(target.fields)} target columns")
        sources = list(zip(df.schema.fields, target.fields))
    else:
        by_name = {f.name.lower(): f for f in df.schema.fields}
        missing = [f.name for f in target.fields if f.name.lower() not in by_name]
        if missing:
            raise ValueError(f"{spec.name}: source lacks columns {missing}")
        sources = [(by_name[f.name.lower()], f) for f in target.fields]
    cols = []
    for src, dst in sources:
        c = convert(F.col(f"`{src.name}`"), src.dataType, dst.dataType, exponent_text)
        if enforce and dst.name in spec.required:
            c = F.when(c.isNull(), F.raise_error(F.lit(
                f"{spec.name}.{dst.name} is required but a row has NULL"))).otherwise(c)
        if enforce and dst.name in spec.max_lengths:
            n = spec.max_lengths[dst.name]
            c = F.when(F.length(c) > n, F.raise_error(F.lit(
                f"{spec.name}.{dst.name} is longer than {n} characters"))).otherwise(c)
        cols.append(c.cast(dst.dataType).alias(dst.name))
    return df.select(*cols)
