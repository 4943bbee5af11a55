"""Each corpus job over a whole table folder, with production settings.

Every function takes the session and the folder of tables (``documents.parquet`` and so on) and
returns the job's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.bpe import count_tokens
from salescope.llm.decontamination import find_leaks
from salescope.llm.line_dedup import remove_repeated_lines
from salescope.llm.near_dedup import find_near_duplicates
from salescope.llm.packing import pack_documents
from salescope.llm.prefix_trie import conversation_turns, prefix_trie, with_shared_openings
from salescope.llm.quality import judge_quality
from salescope.llm.secret_scan import secret_report
from salescope.llm.sharding import shard_documents
from salescope.llm.storage import read_table
from salescope.llm.substring_dedup import remove_repeated_passages
from salescope.llm.suffix_dedup import remove_repeated_bytes
from salescope.llm.vector_links import link_vectors
from salescope.llm.whitening import whiten


def vocabulary_file(name: str = "byte_bpe_50k.json") -> str:
    """The path of a vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 1,024-token context."""
    return count_tokens(read_table(spark, folder, "documents"), vocabulary_file(), limit=1024)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document and whether it holds enough content lines to keep."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines of passages that stand earlier in the corpus."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, as spans."""
    return secret_report(read_table(spark, folder, "documents"))


def sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shuffled shards of equal row counts."""
    return shard_documents(read_table(spark, folder, "documents"), shards=16)


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), vocabulary_file(), capacity=1024, end_id=2)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many repeat a passage of an earlier one, and a checksum of the rest."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document, how many repeat an earlier 100-byte string, and a checksum of the rest."""
    kept = remove_repeated_bytes(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near-duplicates, and whether it stands for the class."""
    return find_near_duplicates(read_table(spark, folder, "documents"), threshold=0.8).drop("text_key")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in documents, word for word or slightly edited."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), similarity=0.8)


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding."""
    return whiten(read_table(spark, folder, "embeddings"), components=32)


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """Every shared beginning of the conversations, after blocks of 20 ids have taken over common openings."""
    return prefix_trie(with_shared_openings(conversation_turns(read_table(spark, folder, "conversations"))))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label that nearly coincide, with the groups they form."""
    return link_vectors(read_table(spark, folder, "embeddings"), cosine=0.93)
