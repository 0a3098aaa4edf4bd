"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, written as Parquet, so a
stopped or failed stage never costs the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.held_out import held_out
from cohortkit.llm.line_quality import quality_verdicts, without_lines
from cohortkit.llm.near_duplicates import near_duplicates
from cohortkit.llm.packing import pack_documents
from cohortkit.llm.tables import stored
from cohortkit.llm.tokenizers_io import read_tokenizer
from cohortkit.llm.toxicity import learn_lexicon, toxicity_score
from cohortkit.operators.bitmaps import probably_in, surely_not_in

_ROW = "_row_of_stage"


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the lexicon learnt from the folder's labels doesn't mark as toxic.

    Null and empty texts aren't toxic. Rows are judged one by one, also with equal or null ids.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out("doc_id", 4, 2))
    return docs.where(toxicity_score(F.col("text"), learn_lexicon(docs, labels)) < 0.3)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that many documents of their source share.

    Null, empty and very short texts fail. Repeated rows all stay or all go.
    """
    rows = _numbered(docs)
    verdicts = stored(quality_verdicts(rows.withColumn("doc_id", F.col(_ROW))).where("NOT kept OR removed_lines IS NOT NULL")
                      .select(F.col("doc_id").alias(_ROW), F.col("kept").alias("_kept"), F.col("removed_lines").alias("_removed")))
    text = without_lines(F.col("text"), F.col("_removed"))
    n_chars = F.when(F.col("_removed").isNull(), F.col("n_chars")).otherwise(F.char_length("text"))
    return (_join_listed(rows, verdicts, "left").where("coalesce(_kept, true)").withColumn("text", text)
            .withColumn("n_chars", n_chars.cast("bigint")).select(docs.columns))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, by five-word shingles.

    Of repeated rows one stays, whatever their ids. Texts without words are alike to none, so all of them stay.
    """
    rows = _numbered(docs)
    copies = stored(near_duplicates(rows.withColumn("doc_id", F.col(_ROW))).where("NOT kept").select(F.col("doc_id").alias(_ROW)))
    return _join_listed(rows, copies, "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The texts as training sequences of 2048 tokens. A null or empty text is its end mark alone; every row is packed."""
    return pack_documents(docs, read_tokenizer("byte_bpe_50k.json"))


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for every row, as ids may be null or repeated. It holds for tables read from files."""
    return docs.withColumn(_ROW, F.monotonically_increasing_id())


def _join_listed(rows: DataFrame, listed: DataFrame, how: str) -> DataFrame:
    """``rows`` joined with ``listed`` by row number, keeping rows that aren't listed. Most of those, with their texts, aren't shuffled."""
    joined = probably_in(rows, listed, _ROW).join(listed, _ROW, how)
    return joined.unionByName(surely_not_in(rows, listed, _ROW), allowMissingColumns=True)


STAGES = [("toxicity", drop_toxic), ("quality rules", drop_poor), ("near duplicates", drop_copies), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; every stage's output is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
