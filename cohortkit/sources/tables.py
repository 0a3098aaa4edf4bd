"""Table access, schema listing, paged preview and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.storage import beside, switch_folder

CSV_OPTIONS = {"header": "true", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def read_table(spark: SparkSession, folder: str, name: str, columns=None) -> DataFrame:
    """Read ``{folder}/{name}.parquet``; an optional column list is pruned at the scan."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def schema_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per top-level column: position (0-based), name, simple type name."""
    rows = [(i, f.name, f.dataType.simpleString().split("<")[0].lower())
            for i, f in enumerate(df.schema.fields)]
    schema = T.StructType([
        T.StructField("position", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
    ])
    return spark.createDataFrame(rows, schema)


def _display_col(field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        c = F.when(F.isnan(c), F.lit(None).cast(field.dataType)).otherwise(c)
    elif isinstance(field.dataType, T.StringType):
        c = F.coalesce(c, F.lit(""))
    elif isinstance(field.dataType, (T.ArrayType, T.StructType, T.MapType)):
        c = F.to_json(c)
    return c.alias(field.name)


def display_clean(df: DataFrame) -> DataFrame:
    """Display cleaning: NaN doubles become null, null text becomes '',
    nested values become JSON text; everything else unchanged."""
    return df.select(*[_display_col(f) for f in df.schema.fields])


def preview_page(df: DataFrame, order_by: list[str], page: int, size: int = 100) -> DataFrame:
    """Page ``page`` (1-based) of ``df`` in the given order with a 1-based
    ``row_number`` and ``n_pages`` on every row, display-cleaned.

    Only the first rows of each partition are ordered globally (see
    ``first_rows``); no task ever holds the whole table."""
    from cohortkit.operators.primitives import first_rows

    if page < 1 or size < 1:
        raise ValueError("page and size must be positive")
    n = df.count()
    n_pages = -(-n // size)
    lo, hi = (page - 1) * size, page * size
    keys = [F.col(f"`{c}`") for c in order_by]
    indexed = first_rows(df, keys, hi, "_idx")
    out = indexed.where((F.col("_idx") >= lo) & (F.col("_idx") < hi))
    sel = [(F.col("_idx") + 1).cast("bigint").alias("row_number")]
    sel += [_display_col(f) for f in df.schema.fields]
    sel.append(F.lit(n_pages).cast("bigint").alias("n_pages"))
    return out.select(*sel)


def export_table(df: DataFrame, parquet_dir: str | None = None, csv_dir: str | None = None) -> None:
    """Write ``df`` to the given folders: Parquet, and CSV with a header row.

    Each table is written beside its folder first and takes its place when it is complete, so a plain reader of the
    folder sees the earlier export or the new one, never parts of either, and a failed write leaves the
    earlier one readable. The earlier export stays in a hidden folder beside it (``_<name>-replaced-…``), for
    its owner to clear. The switch is two renames: where the file system can't rename folders at once, as in object
    stores, read a table format with commits instead.
    """
    for folder, write in ((parquet_dir, DataFrameWriter.parquet), (csv_dir, DataFrameWriter.csv)):
        if folder:
            new = beside(folder, "writing")
            write(df.write.options(**(CSV_OPTIONS if folder is csv_dir else {})), new)
            switch_folder(df.sparkSession, new, folder)


def read_csv_export(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Read a CSV export with the options that it was written with."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(folder)
