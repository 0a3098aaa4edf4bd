"""Column expressions shared by the operators. All stay JVM-side (no UDFs)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)


def col_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(col_type(df, name), NUMERIC_TYPES)


def is_text(df: DataFrame, name: str) -> bool:
    return isinstance(col_type(df, name), T.StringType)


def c(name: str) -> Column:
    """Column by name, quoted so names with dots or spaces work."""
    return F.col(f"`{name}`")


def missing(df: DataFrame, name: str) -> Column:
    """True for null, NaN (floating columns) and '' (text columns)."""
    col, dt = c(name), col_type(df, name)
    if isinstance(dt, FLOAT_TYPES):
        return col.isNull() | F.isnan(col)
    if isinstance(dt, T.StringType):
        return col.isNull() | (col == F.lit(""))
    return col.isNull()


def valid_number(col: Column) -> Column:
    """True for a non-null, non-NaN number."""
    return col.isNotNull() & ~F.isnan(col.cast("double"))


def number_or_null(col: Column) -> Column:
    """The value as double, with NaN turned into null."""
    d = col.cast("double")
    return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)


def fmt2(col: Column) -> Column:
    """Two-decimal text of a number, 'inf'/'-inf' for infinities."""
    d = col.cast("double")
    return (F.when(d == F.lit(float("inf")), F.lit("inf"))
             .when(d == F.lit(float("-inf")), F.lit("-inf"))
             .otherwise(F.format_string("%.2f", d)))


def bin_id_expr(col: Column, edges: Sequence[float]) -> Column:
    """Bin id of a value for ascending ``edges``: the number of inner edges
    less than or equal to it, so bins are left-closed, values below the first
    edge fall in bin 0 and values at or above the last inner edge in the last
    bin. Null and NaN give null. Built from comparisons, so it stays inside
    whole-stage code generation."""
    d = col.cast("double")
    inner = list(edges)[1:-1]
    if inner:
        expr = sum((F.when(d >= F.lit(float(e)), 1).otherwise(0) for e in inner), F.lit(0))
    else:
        expr = F.lit(0)
    return F.when(valid_number(d), expr.cast("int"))


def interval_labels(edges: Sequence[float]) -> list[str]:
    """'[a, b)' labels with two decimals; an infinite lower edge gives
    '(-inf, b)' and an infinite upper edge '[a, inf)'."""
    def f(x: float) -> str:
        if x == float("inf"):
            return "inf"
        if x == float("-inf"):
            return "-inf"
        return f"{x:.2f}"
    out = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        left = "(" if lo == float("-inf") else "["
        out.append(f"{left}{f(lo)}, {f(hi)})")
    return out


def tilde_labels(edges: Sequence[float]) -> list[str]:
    """'a~b' labels with two decimals, as used by distribution charts."""
    return [f"{lo:.2f}~{hi:.2f}" for lo, hi in zip(edges[:-1], edges[1:])]


def lookup(index: Column, values: Sequence, cast: str | None = None) -> Column:
    """values[index] from a literal array (null for a null index)."""
    arr = F.array(*[F.lit(v) for v in values])
    out = F.when(index.isNotNull(), F.element_at(arr, index + 1))
    return out.cast(cast) if cast else out


def case_when(conditions: Sequence[tuple[str | Column, object]], otherwise=None) -> Column:
    """Ordered CASE expression: the value of the first true condition, else
    ``otherwise``. Conditions may be SQL text or Columns."""
    expr = None
    for cond, value in conditions:
        cnd = F.expr(cond) if isinstance(cond, str) else cond
        val = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cnd, val) if expr is None else expr.when(cnd, val)
    if expr is None:
        return F.lit(otherwise)
    return expr.otherwise(otherwise if isinstance(otherwise, Column) else F.lit(otherwise))


def relative_diff(diff: Column, base: Column) -> Column:
    """diff / base as double; null when base is null or 0 or diff is null."""
    return F.try_divide(diff.cast("double"), F.when(base != 0, base.cast("double")))
