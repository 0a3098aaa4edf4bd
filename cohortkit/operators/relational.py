"""Projection, SQL over tables, joins and unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import c
from cohortkit.operators.primitives import global_row_index

KEY_TYPES = {"int": "bigint", "float": "double", "string": "string", "str": "string", None: None}
JOIN_TYPES = ("inner", "left", "right", "full", "semi", "anti", "cross")


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Ordered column projection (pruned at the scan by Catalyst)."""
    missing = [x for x in columns if x not in df.columns]
    if missing:
        raise ValueError(f"columns not in the table: {missing}")
    return df.select(*[c(x) for x in columns])


def sql_over(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run Spark SQL with each DataFrame bound to its keyword name
    (``self`` for a single input)."""
    return spark.sql(sql, **tables)


def run_sql_on(df: DataFrame, sql: str) -> DataFrame:
    """Run ``sql`` with ``df`` exposed as the table ``self``."""
    return df.sparkSession.sql(_bind_self(sql), self_=df)


def _bind_self(sql: str) -> str:
    """Replace the table name ``self`` with the keyword placeholder Spark's
    parameterised ``spark.sql`` expects, outside quotes."""
    import re

    out, i, quote = [], 0, None
    while i < len(sql):
        ch = sql[i]
        if quote:
            out.append(ch)
            if ch == quote:
                quote = None
            i += 1
            continue
        if ch in ("'", '"', "`"):
            quote = ch
            out.append(ch)
            i += 1
            continue
        m = re.match(r"\bself\b", sql[i:], flags=re.IGNORECASE)
        if m and (i == 0 or not (sql[i - 1].isalnum() or sql[i - 1] == "_")):
            out.append("{self_}")
            i += len(m.group(0))
            continue
        if ch in "{}":
            out.append(ch * 2)
        else:
            out.append(ch)
        i += 1
    return "".join(out)


def multi_join(frames: Sequence[DataFrame], on: str, how: str = "inner", key_type: str | None = None,
               suffix: str = "_right") -> DataFrame:
    """Left fold of equi-joins of all frames on the one key column ``on``.

    The key may be cast on every side (int, float, string). Null keys never
    match. A non-key column already present on the left gets ``suffix`` on the
    right. Full joins keep one key column, taken from whichever side has it.
    Semi and anti keep the left columns only; cross pairs every row.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"unknown join type {how!r}")
    cast = KEY_TYPES.get(key_type, key_type)

    def prep(df: DataFrame) -> DataFrame:
        return df.withColumn(on, c(on).cast(cast)) if cast and on in df.columns else df

    out = prep(frames[0])
    for right in frames[1:]:
        right = prep(right)
        clashes = [x for x in right.columns if x in out.columns and x != on]
        for x in clashes:
            right = right.withColumnRenamed(x, f"{x}{suffix}")
        if how == "cross":
            if on in right.columns and on in out.columns:
                right = right.withColumnRenamed(on, f"{on}{suffix}")
            out = out.crossJoin(right)
        else:
            spark_how = {"semi": "left_semi", "anti": "left_anti", "full": "full_outer"}.get(how, how)
            cols = out.columns
            out = out.join(right, on=[on], how=spark_how)
            if how in ("semi", "anti"):
                out = out.select(*[c(x) for x in cols])
    return out


BROADCAST_MAX_ROWS = 100_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows
    (counted first), else unchanged so the planner shuffles it."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def cross_join(left: DataFrame, right: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Every pair of rows. The right side is broadcast when its size is
    checked to be small (a dimension such as a campaign list); otherwise Spark
    plans a partitioned product."""
    return left.crossJoin(small_side(right, max_broadcast_rows))


def union_relaxed(first: DataFrame, second: DataFrame) -> DataFrame:
    """Stack by column name; numeric types widen to the common type."""
    return first.unionByName(second)


def union_distinct(first: DataFrame, second: DataFrame, order_by: Sequence[str] | None = None) -> DataFrame:
    """Stack and keep each distinct row once (nulls equal for this purpose).

    With ``order_by`` (columns of both inputs that give each table's row
    order, not part of the row itself) each distinct row keeps its first
    position: rows come back sorted by their first occurrence, the first
    table's rows before the second's."""
    if not order_by:
        return first.unionByName(second).distinct()
    keyed = first.withColumn("_src", F.lit(0)).unionByName(second.withColumn("_src", F.lit(1)))
    values = [x for x in first.columns if x not in order_by]
    key = F.struct(F.col("_src"), *[c(x) for x in order_by])
    firsts = keyed.groupBy(*[c(x) for x in values]).agg(F.min(key).alias("_first"))
    return firsts.orderBy("_first").drop("_first")


def union_by_name(first: DataFrame, second: DataFrame) -> DataFrame:
    """Stack by name; columns missing on one side are null."""
    return first.unionByName(second, allowMissingColumns=True)


def union_horizontal(left: DataFrame, right: DataFrame, left_order: Sequence[str],
                     right_order: Sequence[str]) -> DataFrame:
    """Zip two tables by row position in the given orders; the shorter side
    is padded with nulls. row_index is 1-based."""
    li = global_row_index(left, left_order, "_i")
    ri = global_row_index(right, right_order, "_i")
    out = li.join(ri, "_i", "full_outer")
    cols = [x for x in left.columns] + [x for x in right.columns]
    return out.select((F.col("_i") + 1).cast("bigint").alias("row_index"), *[c(x) for x in cols])


def union_align(left: DataFrame, right: DataFrame) -> DataFrame:
    """Full outer join on the columns both tables share; unmatched rows of
    either side appear once with the other side's columns null."""
    common = [x for x in left.columns if x in right.columns]
    if not common:
        raise ValueError("the tables share no column to align on")
    return left.join(right, on=common, how="full_outer")
