"""Which labelled documents models learn from, and which are held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str, parts: int, part: int) -> Column:
    """True for keys whose CRC-32 (of the key as text) leaves the remainder ``part``; false for null keys."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part, F.lit(False))


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """text and label (0 or 1) of at most ``per_class`` labelled documents of each class.

    The sample depends on the keys alone. Its keys are few by that limit, so they are broadcast and
    the texts stay where they are. Rows without key, label or text are left out, and equal texts of a
    class count once.
    """
    classes = labels.select(F.col("doc_id"), (F.col(label) > 0).cast("int").alias("label")).dropna()
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = classes.where("label = 1").orderBy(*order).limit(per_class).unionAll(
        classes.where("label = 0").orderBy(*order).limit(per_class))
    return docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").select("text", "label").distinct()
