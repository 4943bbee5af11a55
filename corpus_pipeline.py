"""Turns raw documents into packed training sequences.

``STAGES`` run one after another; each takes the documents that the stage before has written. All but
the last return documents with the same columns:

1. quality rules: documents without enough content lines go;
2. line dedup: passages of three or more lines that stand earlier in the corpus are cut, and a
   document of which nothing is left goes;
3. near-duplicates: one document of each class stays;
4. benchmark decontamination: documents that hold a benchmark item go;
5. packing: the tokens of the others are placed in sequences of 1,024.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.decontamination import drop_leaks
from salescope.llm.jobs import vocabulary_file
from salescope.llm.line_dedup import remove_repeated_lines
from salescope.llm.near_dedup import drop_near_duplicates
from salescope.llm.packing import pack_documents
from salescope.llm.quality import drop_poor
from salescope.llm.storage import read_table, written


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents of running text; the line model learns from the table ``labels``."""
    return drop_poor(docs, read_table(spark, folder, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts repeated passages, brings ``n_chars`` up to date and drops documents that end up empty."""
    cut = remove_repeated_lines(docs).where("n_removed = 0 OR text != ''")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each class of near-duplicates."""
    return drop_near_duplicates(docs, threshold=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold an item of the table ``benchmark``, exactly or slightly edited."""
    return drop_leaks(docs, read_table(spark, folder, "benchmark"), similarity=0.8)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places all token pieces in sequences of 1,024 tokens."""
    return pack_documents(docs, vocabulary_file(), capacity=1024, end_id=2)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs all stages on ``<folder>/documents.parquet``, each from the files of the one before."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
