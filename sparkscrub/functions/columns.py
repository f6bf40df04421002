"""Column references and data-type tests shared by all layers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def qcol(name: str) -> Column:
    """Reference a top-level column by its exact name, even with dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_string(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StringType, T.CharType, T.VarcharType))


def is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def is_integral(dt: T.DataType) -> bool:
    return isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def is_numeric(dt: T.DataType) -> bool:
    """Integer, decimal and floating types."""
    return isinstance(dt, T.NumericType)


def is_temporal(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType))


def is_flat(dt: T.DataType) -> bool:
    """Scalar types; arrays, maps, structs and variants are not flat."""
    return not isinstance(dt, (T.ArrayType, T.MapType, T.StructType, T.VariantType))


def role_of_type(dt: T.DataType) -> str:
    """Role of a column judged by its type alone."""
    if is_numeric(dt):
        return "numerical"
    if is_temporal(dt):
        return "timestamp"
    if is_string(dt) or isinstance(dt, T.BooleanType):
        return "categorical"
    return "other"
